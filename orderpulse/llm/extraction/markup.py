"""Tokenize HTML into tags and text in linear time, without raising on malformed input.

The standard library's parser guarantees neither: it raises on unknown marked sections and rescans the rest of the
page for every unterminated tag. Here, as in a browser, unterminated markup extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# End-tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("iframe", "script", "style", "textarea", "title")
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?  # a tag
      | <!--(?:-?>|.*?(?:--!?>|\Z))                                              # a comment
      | <[!?/][^>]*+>?                                                           # a declaration or the like
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)

# A character reference this long is outside the Unicode range, and Python raises on very long digit strings.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Tag(NamedTuple):
    """A start or end tag. ``name`` is lowercase, and ``written`` holds the raw attribute text that follows it."""

    name: str
    is_end: bool
    written: str = ""

    @property
    def attributes(self) -> dict[str, str]:
        """Raw attribute values keyed by lowercase name. For duplicate names, the first occurrence is kept."""
        return {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(self.written))
        }


def tokens(html: str) -> Iterator[Tag | str]:
    """Yield the page's tags and the text between them, with character references decoded.

    A self-closing tag yields both a start and an end tag. Comments, declarations and raw text content are skipped.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos, (slash, name, raw_attrs) = match.end(), match.groups()
        if not name:
            continue
        name = name.lower()
        yield Tag(name, bool(slash), raw_attrs)
        if not slash and _is_self_closing(raw_attrs):
            yield Tag(name, True)
        elif not slash and name in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
    yield _decode_entities(html[pos:])


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return raw_attrs[-2:].lstrip("\"' \t\r\n") == "/"


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
