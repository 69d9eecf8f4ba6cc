"""Parse free-text license notices, such as "the GPLv2, the Apache License or the MIT License", into expressions."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from orderpulse.llm.licenses.catalogue import (
    NEGATED_GRANT_PHRASES,
    LICENSE_EXCEPTIONS,
    EXCEPTION_RESTRICTION_FACTOR,
    LicenseFamily,
)
from orderpulse.llm.licenses.expressions import evaluate
from orderpulse.llm.licenses.phrases import PhraseMatch, normalize_phrase

_EXCEPTION_FAMILIES = {
    normalize_phrase(prefix): LicenseFamily(prefix, EXCEPTION_RESTRICTION_FACTOR)
    for prefix in LICENSE_EXCEPTIONS
}

# Phrases that do not name a license but modify an adjacent notice.
QUALIFIER_PHRASES = (*_EXCEPTION_FAMILIES, *NEGATED_GRANT_PHRASES)

# Maps each conjunction to its operator. A comma takes the operator of the conjunction that ends its list.
_CONJUNCTIONS = {
    b"or": "OR",
    b"nor": "OR",
    b"and/or": "OR",
    b"/": "OR",
    b"and": "AND",
    b"with": "WITH",
}
_COMMA = ","

# Two licenses form one expression if they are separated only by a version, a conjunction and filler words.
# A space in these patterns matches any whitespace, including comment markers at the start of a continuation line.
_SPACE_PATTERN = rb"(?:\n[ \t]*+[#*/;-]++|\s)++"
_OR_LATER_PATTERN = rb"or (?:\(at your option\) )?(?:any )?later"
_PUBLISHER_PATTERN = rb"as published by the free software foundation;?(?:,? either)?"
_VERSION_WORDS = (
    rb"version|international|(?:of the )?licen[cs]e|v?\d++(?:\.\d++)*+|"
    + _OR_LATER_PATTERN
    + b"|"
    + _PUBLISHER_PATTERN
)
_FILLER_WORDS = rb"at your option|alternatively|either|under|terms|of|the|a|gnu"
_VERSION_PATTERN = (rb"(?: |[,()<>]|\b(?:" + _VERSION_WORDS + rb")(?!\w))*+").replace(
    b" ", _SPACE_PATTERN
)
_FILLER_PATTERN = (rb"(?: |[,()]|\b(?:" + _FILLER_WORDS + rb")\b)*+").replace(
    b" ", _SPACE_PATTERN
)
_CONNECTOR_PATTERN = re.compile(
    _VERSION_PATTERN + rb"(/|\b(?:and/or|n?or|and|with)\b)?" + _FILLER_PATTERN,
    re.IGNORECASE,
)
_AFTER_NEGATION_PATTERN = re.compile(_FILLER_PATTERN, re.IGNORECASE)

# The text between a license name and its URL phrase, and the rest of the URL after that phrase.
_URL_PREFIX_PATTERN = re.compile(
    _VERSION_PATTERN + rb"(?:see\s++)?https?://(?:www\.)?", re.IGNORECASE
)
_URL_SUFFIX_PATTERN = re.compile(rb"(?:[\w./-]{0,80}[\w/])?")


@dataclass
class _NoticeChain:
    """Consecutive notices, the operators between them, and whether a negation precedes them."""

    hits: list[PhraseMatch]
    is_denied: bool
    operators: list[str] = field(default_factory=list)


def parse_notices(
    data: bytes,
    matches: list[PhraseMatch],
    family_by_phrase: Mapping[str, LicenseFamily],
) -> Iterator[tuple]:
    """Yield a (first word index, expression, labels, restriction) tuple per statement in one text's sorted matches.

    A negation drops the licenses up to the first AND, since "not under X or Y" neither grants nor requires anything.
    """
    for chain in _build_notice_chains(data, matches, family_by_phrase):
        operators = _resolve_comma_operators(chain.operators)
        start = [*operators, "AND"].index("AND") + 1 if chain.is_denied else 0
        if start < len(chain.hits):
            yield _build_statement(
                chain.hits[start:], operators[start:], family_by_phrase
            )


def _build_notice_chains(
    data: bytes,
    matches: list[PhraseMatch],
    family_by_phrase: Mapping[str, LicenseFamily],
) -> list[_NoticeChain]:
    """Group matches into chains. Exceptions attach only via WITH, and a license's URL merges into the name before it."""
    chains: list[_NoticeChain] = []
    previous = None
    for match in matches:
        tail = previous if chains and previous is chains[-1].hits[-1] else None
        if tail and _is_own_license_url(data, tail, match, family_by_phrase):
            match = chains[-1].hits[-1] = tail._replace(
                end=_URL_SUFFIX_PATTERN.match(data, match.end).end()
            )
        elif tail and (
            operator := _find_operator_between(data, tail, match, family_by_phrase)
        ):
            chains[-1].hits.append(match)
            chains[-1].operators.append(operator)
        elif match.phrase in family_by_phrase:
            negation = (
                previous
                and previous.phrase in NEGATED_GRANT_PHRASES
                and _AFTER_NEGATION_PATTERN.fullmatch(data, previous.end, match.start)
            )
            chains.append(_NoticeChain([match], bool(negation)))
        previous = match
    return chains


def _is_own_license_url(
    data: bytes,
    name_match: PhraseMatch,
    url_match: PhraseMatch,
    family_by_phrase: Mapping[str, LicenseFamily],
) -> bool:
    is_same_family = url_match.phrase in family_by_phrase and family_by_phrase[
        url_match.phrase
    ] is family_by_phrase.get(name_match.phrase)
    return is_same_family and bool(
        _URL_PREFIX_PATTERN.fullmatch(data, name_match.end, url_match.start)
    )


def _find_operator_between(
    data: bytes,
    left: PhraseMatch,
    right: PhraseMatch,
    family_by_phrase: Mapping[str, LicenseFamily],
) -> str | None:
    connector = _CONNECTOR_PATTERN.fullmatch(data, left.end, right.start)
    if not connector or not (connector[1] or b"," in connector[0]):
        return None
    operator = _CONJUNCTIONS[connector[1].lower()] if connector[1] else _COMMA
    return (
        operator
        if right.phrase
        in (_EXCEPTION_FAMILIES if operator == "WITH" else family_by_phrase)
        else None
    )


def _resolve_comma_operators(operators: list[str]) -> list[str]:
    """Replace each comma with the next AND or OR. If none follows, use AND so that every license applies."""
    resolved, next_conjunction = [], "AND"
    for operator in reversed(operators):
        next_conjunction = operator if operator in ("AND", "OR") else next_conjunction
        resolved.append(next_conjunction if operator == _COMMA else operator)
    return resolved[::-1]


def _build_statement(
    matches: list[PhraseMatch],
    operators: list[str],
    family_by_phrase: Mapping[str, LicenseFamily],
) -> tuple:
    operands = [
        family_by_phrase.get(match.phrase) or _EXCEPTION_FAMILIES[match.phrase]
        for match in matches
    ]
    words = [operands[0].label]
    tokens = [operands[0].restriction]
    for operator, operand in zip(operators, operands[1:]):
        words += [operator, operand.label]
        tokens += [operator, operand.restriction]
    labels = [
        family_by_phrase[match.phrase].label
        for match in matches
        if match.phrase in family_by_phrase
    ]
    return matches[0].word, " ".join(words), labels, evaluate(tokens)
