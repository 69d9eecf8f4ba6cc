"""Parse a page into text blocks within a tree of block elements, recovering from malformed HTML as browsers do."""

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from orderpulse.llm.extraction.furniture import AD_WORDS, COMMENT_WORDS, hints
from orderpulse.llm.extraction.markup import Tag, tokens

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a text block.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Void elements, plus those that occur exactly once per page, explicitly or implicitly.
UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)

# Elements whose content is not readable page text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# The open elements that each start tag implicitly closes.
_CELL_TAGS = {"td", "th"}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": {"tr", *_CELL_TAGS},
    **dict.fromkeys(
        ("tbody", "tfoot", "thead"), {"tbody", "tfoot", "thead", "tr", *_CELL_TAGS}
    ),
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element or inline ad, with its boilerplate ``hints`` and first CSS class."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    hints: frozenset[str] = frozenset()
    style_class: str = ""


class Run(NamedTuple):
    """A span of a block's text within one element, with whitespace collapsed, and its count of link characters.

    A block consists of a single run unless an inline ad splits it.
    """

    element: Element
    text: str
    link_length: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    silent: bool = False
    in_link: bool = False
    advert: Element | None = None


def parse_outline(html: str) -> tuple[list[Element], list[list[Run]]]:
    """Return the page's block elements (root first) and its visible text blocks, both in document order."""
    parser = _OutlineParser()
    for token in tokens(html):
        if isinstance(token, str):
            parser.add_text(token)
        elif token.is_end:
            parser.end_element(token.name)
        else:
            parser.start_element(token)
    parser.end_block()
    return parser.elements, parser.blocks


class _OutlineParser:
    def __init__(self):
        self.elements, self.blocks = [Element("body")], []
        self._open = [_OpenElement("", self.elements[0])]
        self._open_tags = Counter()
        self._runs, self._pieces, self._link_length, self._owner = (
            [],
            [],
            0,
            self.elements[0],
        )

    def start_element(self, start_tag: Tag) -> None:
        """Open an element after applying any implied end tags. None are implied inside ``NON_CONTENT_TAGS``."""
        tag = start_tag.name
        if tag in UNTRACKED_TAGS:
            if tag in ("br", "hr") and not self._open[-1].silent:
                self.end_block()
            return
        is_block = tag in BLOCK_TAGS
        attrs = start_tag.attributes
        implies_end_tags = is_block and not (
            self._open[-1].silent and any(map(self._open_tags.get, NON_CONTENT_TAGS))
        )
        while implies_end_tags and (
            (open_tag := self._open[-1].element.tag) == "p"
            or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self.end_element(open_tag)

        _, element, skip_text, in_link, ad_element = self._open[-1]
        if is_block and not skip_text:
            self.end_block()
            element = Element(
                tag,
                ad_element or element,
                _extract_hints(start_tag),
                *attrs.get("class", "").split()[:1],
            )
            ad_element = None
            self.elements.append(element)
        elif (
            attrs
            and not skip_text
            and (ad_hints := _extract_hints(start_tag) & AD_WORDS)
        ):
            ad_element = Element(tag, element, ad_hints)
            self.elements.append(ad_element)
        skip_text = skip_text or tag in NON_CONTENT_TAGS or _is_hidden(attrs)
        self._open.append(
            _OpenElement(
                tag,
                element,
                skip_text,
                in_link or tag == "a" and "href" in attrs,
                ad_element,
            )
        )
        self._open_tags[tag] += 1

    def end_element(self, tag: str) -> None:
        """Close the element and its open descendants.

        An inline end tag does not close a visible block element, and unmatched end tags are ignored.
        """
        if not self._open_tags[tag]:
            return
        can_close_blocks = tag in BLOCK_TAGS or self._open[-1].silent
        while can_close_blocks or self._open[-1].tag not in BLOCK_TAGS:
            if self._open[-1].element is not self._open[-2].element:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, text: str) -> None:
        """Append text to the current block, unless it is inside a hidden or non-content element."""
        _, element, skip_text, in_link, ad_element = self._open[-1]
        if skip_text:
            return
        if (ad_element or element) is not self._owner:
            self._end_run()
            self._owner = ad_element or element
        self._pieces.append(text)
        if in_link:
            self._link_length += len(" ".join(text.split()))

    def end_block(self) -> None:
        """Flush the buffered text as a block, discarding it if it is blank."""
        self._end_run()
        if any(not run.text.isspace() for run in self._runs):
            self.blocks.append(self._runs)
        self._runs = []

    def _end_run(self) -> None:
        if text := "".join(self._pieces):
            # Wrap in sentinels so that leading and trailing whitespace collapses to one space instead of being stripped.
            self._runs.append(
                Run(self._owner, " ".join(f"|{text}|".split())[1:-1], self._link_length)
            )
        self._pieces, self._link_length = [], 0


def _extract_hints(start_tag: Tag) -> frozenset[str]:
    """Extract boilerplate hints from a tag's name, role, class and id.

    Heading and section ids are usually topic anchors, so they are ignored, except for ad and comment hints on sections.
    """
    if not (attrs := start_tag.attributes):
        return hints(start_tag.name, "")
    id_hints = (
        frozenset() if start_tag.name in HEADINGS else hints("", attrs.get("id", ""))
    )
    if start_tag.name == "section":
        id_hints &= AD_WORDS | COMMENT_WORDS
    return (
        hints(start_tag.name, f"{attrs.get('role', '')} {attrs.get('class', '')}")
        | id_hints
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
    )
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
