"""Parse and evaluate license expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)``.

OR takes the lower restriction score of its operands and AND takes the higher. WITH followed by a known exception
reduces the score of the preceding license.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from operator import mul

from orderpulse.llm.licenses.catalogue import (
    LICENSE_EXCEPTIONS,
    EXCEPTION_RESTRICTION_FACTOR,
    UNKNOWN_FAMILY,
    LicenseFamily,
    has_identifier_prefix,
    get_license_family,
)

# Maps each operator to its precedence and the function that combines its operands' restriction scores.
OPERATORS = {"OR": (1, min), "AND": (2, max), "WITH": (3, mul)}

# An operator, a parenthesis, or a license's restriction score.
Token = str | float

_TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|(?:DocumentRef-[A-Za-z0-9.-]++:)?[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"
)


def evaluate(tokens: Iterable[Token]) -> float:
    """Compute an expression's restriction score with the shunting-yard algorithm. Raise ValueError if malformed."""
    operand_stack: list[float] = []
    operator_stack: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while (
            operator_stack
            and operator_stack[-1] != "("
            and OPERATORS[operator_stack[-1]][0] >= min_precedence
        ):
            operand_stack.append(
                OPERATORS[operator_stack.pop()][1](
                    operand_stack.pop(), operand_stack.pop()
                )
            )

    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in OPERATORS):
            raise ValueError(f"{token} is out of place")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            apply_operators(0)
            if not operator_stack:
                raise ValueError("a parenthesis is not opened")
            operator_stack.pop()
        elif token in OPERATORS:
            apply_operators(OPERATORS[token][0])
            operator_stack.append(token)
        else:
            operand_stack.append(token)
        expects_operand = token == "(" or token in OPERATORS
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    apply_operators(0)
    return operand_stack[0]


def parse_expression(
    data: bytes, start: int, families: Sequence[LicenseFamily]
) -> tuple[str, list[str], float, int]:
    """Parse the expression at ``start`` and return its text, license labels, restriction score and end offset.

    Parsing stops at the end of the line, or when other text follows a complete expression. It also stops at a
    lowercase operator before an ordinary word, as in "MIT and the like", which is treated as prose.
    A malformed expression gets the label and score of ``UNKNOWN_FAMILY``.
    """
    words, tokens, labels, end = [], [], [], start
    for word, end in _words(data, start, families):
        if word in OPERATORS or word in "()":
            tokens.append(word)
        elif words[-1:] == ["WITH"]:
            tokens.append(
                EXCEPTION_RESTRICTION_FACTOR
                if any(
                    has_identifier_prefix(word, prefix) for prefix in LICENSE_EXCEPTIONS
                )
                else 1.0
            )
        else:
            family = get_license_family(word, families)
            tokens.append(family.restriction)
            labels.append(family.label)
        words.append(word)
    expression = " ".join(words).replace("( ", "(").replace(" )", ")")
    try:
        return expression, labels, evaluate(tokens), end
    except ValueError:
        return (
            expression,
            [*labels, UNKNOWN_FAMILY.label],
            UNKNOWN_FAMILY.restriction,
            end,
        )


def _words(
    data: bytes, offset: int, families: Sequence[LicenseFamily]
) -> Iterator[tuple[str, int]]:
    depth, is_complete = 0, False
    while match := _TOKEN_PATTERN.match(data, offset):
        word, offset = match[1].decode(), match.end()
        if (
            is_complete
            and not depth
            and word.islower()
            and _is_prose(data, offset, families)
        ):
            return
        word = word.upper() if word.upper() in OPERATORS else word
        if is_complete and word not in OPERATORS and not (word == ")" and depth):
            return
        depth += (word == "(") - (word == ")")
        is_complete = word != "(" and word not in OPERATORS
        yield word, offset


def _is_prose(data: bytes, offset: int, families: Sequence[LicenseFamily]) -> bool:
    word = match[1].decode() if (match := _TOKEN_PATTERN.match(data, offset)) else ""
    return (
        word.isalpha()
        and word.islower()
        and get_license_family(word, families) is UNKNOWN_FAMILY
    )
