"""Boilerplate hints from an element's tag, id, role and classes. Hints lower scores but never exclude an element."""

import re

# Score multiplier for content inside an element with a boilerplate hint.
BOILERPLATE_HINT_FACTOR = 0.1

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

AD_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())

# Words in ids, roles and classes that indicate ads, comments, menus, headers, footers, sidebars and notices.
BOILERPLATE_WORDS = (
    AD_WORDS
    | COMMENT_WORDS
    | frozenset(
        """breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar
    banner header masthead topbar
    contentinfo copyright foot footer legal
    aside complementary related share sharing side sidebar social widget
    alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe""".split()
    )
)

# Words that describe an element's layout or position rather than its content.
NEUTRAL_WORDS = frozenset(
    """area bar block body bottom box buttons container content icons inner item left links list main outer panel
    posts primary right secondary section slot text thread top unit wrap wrapper""".split()
)

# Prefixes that mark a header as belonging to the article.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Names starting with one of these words describe an element's context or category, not the element itself.
DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_head_words(names: str) -> set[str]:
    """Return the head word (last non-neutral word) of each name, so "side-effects" yields "effects", not "side"."""
    head_words = set()
    for name in names.split():
        words = [
            word
            for word in map(str.lower, _WORD_PATTERN.findall(name))
            if word not in NEUTRAL_WORDS
        ]
        if words and words[0] not in DESCRIPTIVE_WORDS:
            head_words.add(
                "headline"
                if words[-1] == "header" and words[0] in ARTICLE_WORDS
                else words[-1]
            )
    return head_words


def hints(tag: str, names: str) -> frozenset[str]:
    """Return the boilerplate hints in an element's tag and names. An article header yields only ``headline``."""
    head_words = extract_head_words(names)
    if "headline" in head_words:
        return frozenset({"headline"})
    return BOILERPLATE_TAGS.intersection([tag]) | BOILERPLATE_WORDS.intersection(
        head_words
    )
