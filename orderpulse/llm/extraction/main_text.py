"""Extract a page's main text using tag-path ratios (based on Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios").

Article blocks share a tag path from the root and tend to be long and punctuated. Boilerplate blocks are short,
link-heavy or spread over many containers. Text and punctuation features are aggregated per path and fused into one
score, which is weighted by position and tag/class names, smoothed over the path tree, and thresholded at a fraction
of the top score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orderpulse.llm.extraction.furniture import (
    AD_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_HINT_FACTOR,
)
from orderpulse.llm.extraction.outline import HEADINGS, Element, Run, parse_outline
from orderpulse.llm.texts import map_texts

PUNCTUATION = ".,;:!?、。，；：！？"

# Character and punctuation counts at which a block contributes 0.5. Contributions saturate at 1 for long blocks.
HALF_LENGTH, HALF_MARKS = 100, 2

# Baseline punctuation ratio, so that unpunctuated text still gets a score.
UNPUNCTUATED_WEIGHT = 0.1

# Minimum score for a content path, as a fraction of the page's top smoothed score.
DEFAULT_CONTENT_THRESHOLD = 0.5

# Decay factor applied when a score propagates out of a container.
SCORE_DECAY = 0.25

# Score weights for headings, text outside the title's scope, and text outside an <article> or <main> element.
HEADING = 0.1
AWAY_FROM_TITLE = 0.125
OUTSIDE_ARTICLE = 0.05

# Title candidate weights: by heading level, outside <article> or <main>, and under a boilerplate hint.
TITLE_LEVELS = {"h1": 1.0, "h2": 0.25}
UNDECLARED_TITLE = 0.1
HINTED_TITLE = 0.5

# A path under a boilerplate hint has its score capped at that of one block. Outside the title's scope, this penalty
# is also subtracted from its weighted score, so a page with only boilerplate yields no content.
DOUBT = 0.02

# A path above this link density is treated as a menu, unless it ends in a heading or paragraph.
MAX_LINK_DENSITY = 0.7

# Minimum number of non-link characters for a punctuated path to count as prose.
MIN_PROSE_LENGTH = 40

# Minimum fused score for a lead paragraph. This is about one full sentence, which excludes bylines.
MIN_LEAD = 0.45

# Structural elements that do not separate their content from its siblings, so scores pass through without decay.
TRANSPARENT_TAGS = frozenset(
    "blockquote dd details dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)

CONTENT_TAGS = ("article", "main")

_DIGITS_PATTERN = re.compile(r"\d+")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of tags, classes and boilerplate ``hints`` from the root, with aggregate statistics for its direct text.

    ``is_story`` marks a non-root container that has paragraphs as direct children.
    """

    parent: "TagPath | None" = field(repr=False)
    tag: str
    hints: frozenset[str] = frozenset()
    in_article: bool = False
    is_story: bool = False
    length: int = 0
    link_length: int = 0
    text_sum: float = 0.0
    punctuation_sum: float = 0.0
    containers: set[Element] = field(default_factory=set)
    child_counts: list[int] = field(default_factory=list)

    def add(self, run: Run) -> None:
        """Add a text run to the path's statistics."""
        length = len(run.text.strip())
        punctuation_count = sum(map(run.text.count, PUNCTUATION))
        non_link_length = max(length - run.link_length, 0)
        self.length += length
        self.link_length += run.link_length
        self.text_sum += non_link_length / (non_link_length + HALF_LENGTH)
        self.punctuation_sum += punctuation_count / (punctuation_count + HALF_MARKS)
        self.containers.add(run.element.parent)

    def chain(self) -> Iterator["TagPath"]:
        """Yield this path and its ancestors, up to the root."""
        path = self
        while path:
            yield path
            path = path.parent

    @property
    def fused(self) -> float:
        """The geometric mean of two ratios: non-link text per container and punctuation per container."""
        n_containers = len(self.containers) or 1
        return math.sqrt(
            self.text_sum
            / n_containers
            * (UNPUNCTUATED_WEIGHT + self.punctuation_sum / n_containers)
        )

    @property
    def is_prose(self) -> bool:
        """Whether the path has enough non-link text, contains punctuation, and is not a heading."""
        is_long = self.length - self.link_length >= MIN_PROSE_LENGTH
        return is_long and self.punctuation_sum > 0 and self.tag not in HEADINGS

    @property
    def is_menu(self) -> bool:
        """Whether the path's text is mostly links. Paragraphs and headings are exempt."""
        return (
            self.link_length > MAX_LINK_DENSITY * self.length
            and self.tag != "p"
            and self.tag not in HEADINGS
        )

    @property
    def is_transparent(self) -> bool:
        """Whether the path is purely structural, such as a list or a series of single-child wrappers."""
        return (
            self.tag in TRANSPARENT_TAGS
            or len(self.child_counts) > 2
            and set(self.child_counts) == {1}
        )

    @property
    def is_headline(self) -> bool:
        """Whether the path is an article header rather than a page header."""
        return (
            self.hints == {"headline"}
            or self.hints == {"header"}
            and (self.in_article or self.parent.is_story)
        )

    @property
    def is_hinted(self) -> bool:
        """Whether the path's last element looks like boilerplate. This includes non-heading text in article headers."""
        if (
            self.parent
            and self.parent.is_headline
            and self.length
            and self.tag not in HEADINGS
        ):
            return True
        return bool(self.hints) and not self.is_headline


def extract_main_text(html: str, threshold: float = DEFAULT_CONTENT_THRESHOLD) -> str:
    """Return the page's content blocks in document order, one per line."""
    elements, blocks = parse_outline(html)
    element_paths = build_tag_paths(elements, blocks)
    scores = _scores(list(dict.fromkeys(element_paths.values())))
    cutoff = threshold * max(scores.values())
    content_paths = {
        path
        for path, score in scores.items()
        if score >= cutoff and score > 0 and not path.is_menu
    }
    texts = (
        _join_texts(
            [run.text for run in block if element_paths[run.element] in content_paths]
        )
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def main_text(
    html: Column | str, threshold: float = DEFAULT_CONTENT_THRESHOLD
) -> Column:
    """Apply :func:`extract_main_text` to a column. Each page is processed within one task, so there is no shuffle."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), threshold) for page in pages], pa.string()
        )

    return map_texts(extract_batch, html, "string")


def with_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    threshold: float = DEFAULT_CONTENT_THRESHOLD,
) -> DataFrame:
    """Add a ``text`` column with each page's main text, with HTML entities decoded and whitespace collapsed.

    Null HTML, empty HTML and pages without content yield an empty string. Long or deeply nested pages are not
    truncated. Paths with tied scores are all kept. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through unchanged, but an existing ``text`` column is replaced.
    """
    return pages_df.withColumn("text", main_text(html_col, threshold))


def build_tag_paths(
    elements: list[Element], blocks: list[list[Run]]
) -> dict[Element, TagPath]:
    """Map each element to its tag path, parents first, and aggregate the text statistics of each path.

    Digits in class names are ignored. A ``div`` or ``td`` with multiple children and no class is keyed by position.
    """
    element_paths = {elements[0]: TagPath(None, elements[0].tag)}
    paths_by_key = {}
    child_counts = Counter(element.parent for element in elements)
    for position, element in enumerate(elements[1:]):
        parent = element_paths[element.parent]
        is_container = element.tag in ("div", "td") and child_counts[element] > 1
        key = (
            parent,
            element.tag,
            element.hints,
            _DIGITS_PATTERN.sub("", element.style_class)
            or (position if is_container else None),
        )
        if key not in paths_by_key:
            paths_by_key[key] = TagPath(
                *key[:3], parent.in_article or element.tag in CONTENT_TAGS
            )
            parent.is_story |= element.tag == "p" and parent.parent is not None
        element_paths[element] = paths_by_key[key]
        paths_by_key[key].child_counts.append(child_counts[element])
    for block in blocks:
        for run in block:
            element_paths[run.element].add(run)
    return element_paths


def _join_texts(texts: list[str]) -> str:
    return texts[0].strip() if len(texts) == 1 else " ".join("".join(texts).split())


def _scores(paths: list[TagPath]) -> dict[TagPath, float]:
    """Compute the weighted, smoothed score of each path. ``paths`` must list parents before their children."""
    title, scope = _find_title_and_scope(paths)
    # Ignore boilerplate hints on anything that wraps an <article> or <main> scope, or an <h1> title and its prose.
    exempt_paths = (
        set(scope.chain())
        if scope and (scope.in_article or title.tag == "h1")
        else set()
    )
    hinted_roots = {path for path in paths if path.is_hinted} - exempt_paths
    hinted_paths = _collect_subtree_paths(paths, hinted_roots)
    scope_paths = _collect_subtree_paths(paths, {scope} if scope else set())

    outside_weight = (
        OUTSIDE_ARTICLE
        if any(path.in_article for path in scope_paths or paths)
        else 1.0
    )
    base_scores = {}
    for path in paths:
        score = (
            path.fused
            * (1.0 if path.in_article else outside_weight)
            * (HEADING if path.tag in HEADINGS else 1.0)
        )
        if path in hinted_paths:
            score = max(
                min(score, 1.0) * BOILERPLATE_HINT_FACTOR
                - (0.0 if path in scope_paths else DOUBT),
                0.0,
            )
        base_scores[path] = (
            score * AWAY_FROM_TITLE if scope and path not in scope_paths else score
        )

    best_path = max(paths, key=base_scores.get)
    scores = _smooth_scores(
        paths,
        base_scores
        | dict.fromkeys(
            _find_continuation_paths(paths, best_path), base_scores[best_path]
        ),
        hinted_roots,
    )
    if (
        title
        and best_path in scope_paths
        and (best_path in hinted_paths or title not in hinted_paths)
    ):
        # Treat prose between the title and the top-scoring path as a lead paragraph, regardless of its container.
        candidates = paths[paths.index(title) : paths.index(best_path)]
        lead_paths = [
            path
            for path in candidates
            if path.is_prose and path.fused >= MIN_LEAD and path not in hinted_paths
        ]
        scores |= dict.fromkeys([title, *lead_paths], base_scores[best_path])
    return scores


def _find_continuation_paths(paths: list[TagPath], best_path: TagPath) -> list[TagPath]:
    """Find paths with the same tags as ``best_path`` in sibling containers separated from it only by ads.

    The container must start with the matching prose. This excludes user comments, which start with a name or heading.
    """
    container = best_path.parent
    continuations = []
    follows_ad = False
    if not container or not container.parent:
        return continuations
    for path, next_path in pairwise([*paths[paths.index(container) + 1 :], container]):
        if path.parent is not container.parent:
            continue
        is_continuation = (
            path.tag == container.tag
            and next_path.parent is path
            and next_path.tag == best_path.tag
            and next_path.is_prose
        )
        if path.hints & AD_WORDS:
            follows_ad = True
        elif (
            follows_ad
            and is_continuation
            and not (path.hints or next_path.hints or path.length)
        ):
            continuations.append(next_path)
            follows_ad = False
        else:
            break
    return continuations


def _collect_subtree_paths(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    """Return ``roots`` and all their descendants."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_title_and_scope(
    paths: list[TagPath],
) -> tuple[TagPath | None, TagPath | None]:
    """Return the most likely title and its scope, ranking headings outside boilerplate elements by level and prose.

    A heading's scope is its enclosing ``<article>``, or else its nearest ancestor with prose outside a header. If
    there is no title, the scope falls back to the ``<article>`` or ``<main>`` with the highest prose score.
    """
    prose_scores = dict.fromkeys(paths, 0.0)
    for path in reversed(paths):
        if path.is_prose:
            prose_scores[path] = max(prose_scores[path], path.fused)
        if path.parent and not path.is_headline:
            prose_scores[path.parent] = max(
                prose_scores[path.parent], prose_scores[path]
            )
    scopes = {paths[0]: paths[0]}
    for path in paths[1:]:
        starts_scope = (
            prose_scores[path]
            and not path.is_headline
            and scopes[path.parent].tag != "article"
        )
        scopes[path] = (
            path if starts_scope or path.tag == "article" else scopes[path.parent]
        )

    hinted_roots = {path for path in paths if path.is_hinted}
    boilerplate_paths = _collect_subtree_paths(
        paths,
        {
            path
            for path in hinted_roots
            if path.tag in BOILERPLATE_TAGS and path.tag != "form"
        },
    )
    hinted_paths = _collect_subtree_paths(paths, hinted_roots)

    def score_title(heading: TagPath) -> float:
        weight = TITLE_LEVELS[heading.tag] * (
            1.0 if heading.in_article else UNDECLARED_TITLE
        )
        return (
            weight
            * (HINTED_TITLE if heading in hinted_paths else 1.0)
            * max(prose_scores[scopes[heading]], UNPUNCTUATED_WEIGHT)
        )

    headings = (
        path
        for path in paths
        if path.tag in TITLE_LEVELS and path.length and path not in boilerplate_paths
    )
    if title := max(headings, key=score_title, default=None):
        return title, scopes[title]
    article_paths = (
        path
        for path in paths
        if path.tag in CONTENT_TAGS and path not in boilerplate_paths
    )
    return None, max(article_paths, key=prose_scores.get, default=None)


def _smooth_scores(
    paths: list[TagPath], own: dict[TagPath, float], hinted_roots: set[TagPath]
) -> dict[TagPath, float]:
    """Propagate the base scores in ``own`` up and then down the tree, keeping the maximum for each path.

    A score propagates in full to its blocks' container and that container's descendants, which boosts an article's
    headings, lists and tables. It decays each time it leaves a container, except within an article, and each time
    it enters one of ``hinted_roots``.
    """
    article_descendants = set()
    for path in paths[1:]:
        if (
            path.parent.tag == "article"
            or path.parent in article_descendants
            or path.tag == "section"
            and path.in_article
        ):
            article_descendants.add(path)

    subtree_scores = dict.fromkeys(paths, 0.0)
    for path in reversed(paths[1:]):
        decay = (
            1.0 if path in article_descendants or path.is_transparent else SCORE_DECAY
        )
        # Text directly inside a container, rather than in a paragraph, also decays when it leaves that container.
        own_decay = (
            decay if path.tag in ("article", "div", "main", "section", "td") else 1.0
        )
        subtree_scores[path.parent] = max(
            subtree_scores[path.parent],
            own_decay * own[path],
            decay * subtree_scores[path],
        )
    scores = {}
    for path in paths:
        inherited_score = scores.get(path.parent, 0.0) * (
            BOILERPLATE_HINT_FACTOR if path in hinted_roots else 1.0
        )
        scores[path] = max(own[path], subtree_scores[path], inherited_score)
    return scores
