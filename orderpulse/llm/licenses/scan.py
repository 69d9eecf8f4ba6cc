"""Scan a corpus for license statements, and filter or summarize its documents by license."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.licenses.catalogue import (
    COPYRIGHT_WORDS,
    LICENSE_FAMILIES,
    FIELD_PHRASES,
    RIGHTS_RESERVED_PHRASES,
    RESERVED_FAMILY,
    SPDX_TAG_PHRASE,
    UNKNOWN_FAMILY,
    LicenseFamily,
)
from orderpulse.llm.licenses.expressions import parse_expression
from orderpulse.llm.licenses.notices import QUALIFIER_PHRASES, parse_notices
from orderpulse.llm.licenses.phrases import PhraseMatch, WordBatch, normalize_phrase
from orderpulse.llm.rows import unpacked
from orderpulse.llm.texts import map_texts

# Maximum distance in words from the start of a copyright line to "all rights reserved", and from there to the grant.
HEADER_WORDS = 30

_COLON_PATTERN = re.compile(rb"[ \t]*:")
_FIELD_SEPARATOR_PATTERN = re.compile(rb"""["']?[ \t]*+[:=][ \t]*+["']?""")
_VALUE_END_PATTERN = re.compile(rb"""[ \t]*+["'\r\n]""")

_SCAN_RESULT_SCHEMA = (
    "n_words bigint, phrases array<struct<phrase: string, word: bigint, label: string>>, "
    "statements array<struct<word: bigint, expression: string, labels: array<string>, restriction: double>>"
)
_PHRASE_TYPE = pa.struct(
    {"phrase": pa.string(), "word": pa.int64(), "label": pa.string()}
)
_STATEMENT_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)


def with_licenses(
    docs: DataFrame, families: Sequence[LicenseFamily] = LICENSE_FAMILIES
) -> DataFrame:
    """Add columns describing the licenses detected in each row's ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    ``n_words`` is the word count, and ``phrases`` lists every match of a family's phrase, including overlaps.
    ``statements`` lists the expressions parsed from tags, manifest fields and notices, each with its restriction score.
    Statements use the longest match at each position, so CC BY-NC is not mistaken for CC BY. Negated licenses are
    excluded, as is "all rights reserved" in a copyright line that is followed by a license grant.
    ``labels`` holds the sorted distinct labels from both lists. All statements apply, so ``score`` is the maximum
    restriction, or 0 if there are no statements.

    Null and empty texts have no words. Long texts are scanned in full, in linear time. Rows are processed
    independently, so duplicates get identical results. All rows and input columns are preserved, except that the five
    new columns overwrite any with the same names.
    """
    scan_result = F.col("found")
    scanned_df = docs.select(
        F.struct("*").alias("row"),
        map_texts(partial(_scan, families), "text", _SCAN_RESULT_SCHEMA).alias("found"),
    )
    new_columns = {
        **{name: scan_result[name] for name in ("n_words", "phrases", "statements")},
        "labels": sorted_distinct_labels(
            F.concat(
                scan_result["phrases"]["label"],
                F.flatten(scan_result["statements"]["labels"]),
            )
        ),
        "score": F.coalesce(
            F.array_max(scan_result["statements"]["restriction"]), F.lit(0.0)
        ),
    }
    return unpacked(scanned_df, new_columns)


def filter_by_license(
    docs: DataFrame,
    allowed_labels: Collection[str],
    keep_unstated: bool = True,
    families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose statements can all be satisfied using only ``allowed_labels``.

    OR requires one allowed operand and AND requires both. An exception never makes a license allowed, and unknown
    licenses and malformed expressions are never allowed. Texts without a statement, including nulls, are kept only
    if ``keep_unstated`` is true.
    """
    if unknown_labels := set(allowed_labels).difference(
        family.label for family in families
    ):
        raise ValueError(f"no licence family has the labels {sorted(unknown_labels)}")
    rescored_families = [
        family._replace(restriction=float(family.label not in allowed_labels))
        for family in families
    ]
    restrictions = map_texts(
        partial(_scan, rescored_families), "text", _SCAN_RESULT_SCHEMA
    )["statements"]["restriction"]
    return docs.filter(F.coalesce(F.array_max(restrictions) == 0, F.lit(keep_unstated)))


def build_license_inventory(scanned_df: DataFrame) -> DataFrame:
    """Count documents and words in the output of :func:`with_licenses`, grouped by strictest ``expression``.

    Ties go to the document's first such statement. Documents without a statement have a null ``expression``.
    """
    strictest_statement = F.get(
        F.filter(
            "statements", lambda statement: statement["restriction"] == F.col("score")
        ),
        0,
    )
    grouped = scanned_df.groupBy(
        strictest_statement["expression"].alias("expression"), "score"
    )
    return grouped.agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))


def sorted_distinct_labels(labels: Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return F.sort_array(F.array_distinct(labels))


def _scan(families: Sequence[LicenseFamily], texts: pa.Array) -> pa.StructArray:
    family_by_phrase = {
        normalize_phrase(phrase): family
        for family in families
        for phrase in family.phrases
    }
    batch = WordBatch(texts)
    matches_by_text = defaultdict(list)
    for text_index, match in batch.find(
        [
            *family_by_phrase,
            *QUALIFIER_PHRASES,
            SPDX_TAG_PHRASE,
            *FIELD_PHRASES,
            *COPYRIGHT_WORDS,
        ]
    ):
        matches_by_text[text_index].append(match)

    phrases = [[]] * len(texts)
    statements = [[]] * len(texts)
    for text_index, matches in matches_by_text.items():
        matches.sort(key=lambda match: (match.start, -match.end))
        phrases[text_index] = [
            (match.phrase, match.word, family_by_phrase[match.phrase].label)
            for match in matches
            if match.phrase in family_by_phrase
        ]
        statements[text_index] = _extract_statements(
            batch.data, matches, family_by_phrase, families
        )
    columns = [
        batch.n_words,
        pa.array(phrases, pa.list_(_PHRASE_TYPE)),
        pa.array(statements, pa.list_(_STATEMENT_TYPE)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "phrases", "statements"])


def _extract_statements(
    data: bytes,
    matches: list[PhraseMatch],
    family_by_phrase: Mapping[str, LicenseFamily],
    families: Sequence[LicenseFamily],
) -> list[tuple]:
    """Return one text's statements in order, skipping matches contained in a longer match or a tagged expression."""
    tagged_statements = []
    notices = []
    consumed_offset = 0
    for match in matches:
        if match.end <= consumed_offset:
            continue
        consumed_offset = match.end
        if parsed := _parse_tagged_expression(data, match, families):
            *statement, consumed_offset = parsed
            tagged_statements.append((match.word, *statement))
        elif match.phrase in family_by_phrase or match.phrase in QUALIFIER_PHRASES:
            notices.append(match)
    return _drop_superseded_reservations(
        sorted([*tagged_statements, *parse_notices(data, notices, family_by_phrase)]),
        matches,
    )


def _parse_tagged_expression(
    data: bytes, match: PhraseMatch, families: Sequence[LicenseFamily]
) -> tuple | None:
    """Parse the expression after a tag or field. Field names are common words, so the whole value must be recognized."""
    if match.phrase == SPDX_TAG_PHRASE and (
        colon := _COLON_PATTERN.match(data, match.end)
    ):
        return parse_expression(data, colon.end(), families)
    if match.phrase in FIELD_PHRASES and (
        separator := _FIELD_SEPARATOR_PATTERN.match(data, match.end)
    ):
        _, labels, _, end = parsed = parse_expression(data, separator.end(), families)
        if UNKNOWN_FAMILY.label not in labels and _VALUE_END_PATTERN.match(data, end):
            return parsed
    return None


def _drop_superseded_reservations(
    statements: list[tuple], matches: list[PhraseMatch]
) -> list[tuple]:
    """Drop "all rights reserved" from copyright lines followed by a license grant, as is common in open-source headers."""
    in_copyright_lines = {
        match.word
        for previous, match in pairwise(matches)
        if previous.phrase in COPYRIGHT_WORDS
        and match.phrase in RIGHTS_RESERVED_PHRASES
        and match.word - previous.word <= HEADER_WORDS
    }
    before_grants = {
        word_index
        for (word_index, expression, *_), (next_word_index, _, labels, _) in pairwise(
            statements
        )
        if expression == RESERVED_FAMILY.label
        and next_word_index - word_index <= HEADER_WORDS
        and {RESERVED_FAMILY.label, UNKNOWN_FAMILY.label}.isdisjoint(labels)
    }
    superseded = in_copyright_lines & before_grants
    return [statement for statement in statements if statement[0] not in superseded]
