"""Tests that rank/select split points match direct text splitting and that fill-in-the-middle outputs round-trip."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.llm import jobs, jobs_sql
from orderpulse.llm.fill_in_middle import (
    InfillConfig,
    restore_text,
    with_context_infill,
    with_infill,
)
from orderpulse.llm.wavelet_matrix import WaveletMatrix
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import documents, generate_text, run_sql, add_conflicting_columns

RESULT_COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output")

UNIT_PATTERNS = {
    "character": r".",
    "token": r"[A-Za-z]+|[^A-Za-z]",
    "word": r"(?=.)\S*[^\S\n]*\n?",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_fill_in_middle(
    doc_id: int | str | None, text: str | None, config: InfillConfig
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text, re.DOTALL | re.ASCII)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or hash_values[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:low], units[low:high], units[high:])
    )
    parts = [config.prefix_mark + prefix, config.suffix_mark + suffix]
    form = "psm"
    if hash_values[3] % 100 < config.suffix_first_percent:
        parts, form = parts[::-1], "spm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(parts) + config.middle_mark + middle,
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 6), max_size=300), st.sets(st.integers(0, 6), min_size=1)
)
def test_rank_and_select_match_brute_force(symbols, query_symbols):
    matrix = WaveletMatrix(np.array(symbols, np.uint8), 7)
    positions = [pos for pos, symbol in enumerate(symbols) if symbol in query_symbols]
    offsets = np.arange(len(symbols) + 1)
    assert matrix.rank(query_symbols, offsets).tolist() == [
        sum(pos < offset for pos in positions) for offset in offsets
    ]
    ranks = np.arange(len(positions) + 1)
    actual = matrix.select(
        query_symbols, ranks, np.zeros_like(ranks), np.full_like(ranks, len(symbols))
    )
    assert actual.tolist() == [*positions, len(symbols)]


@pytest.mark.parametrize(
    "rule",
    [
        InfillConfig(),
        InfillConfig("character", 100, 50, 7, "«pre»", "«suf»", "«mid»"),
        InfillConfig("word", 70),
        InfillConfig("line", seed=-3),
    ],
    ids=lambda rule: rule.unit,
)
def test_infill_matches_reference_and_round_trips(spark, rule):
    rng = random.Random(5)
    # Synthetic fragments, including partial sentinel tokens and two-, three- and four-byte UTF-8 characters.
    fragments = [
        "a",
        "Bc",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "7",
        "é",
        "語",
        "🙂",
        "\0",
        "<",
        "P>",
        "<S",
        "M",
        ">",
        "«",
        "[`",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 40))))
        for doc_id in range(-20, 600)
    ]
    examples_df = with_infill(documents(spark, rows), rule)
    assert collect_sorted(examples_df, *RESULT_COLUMNS) == [
        reference_fill_in_middle(*row, rule) for row in rows
    ]
    restored_df = examples_df.withColumn(
        "text", restore_text(F.col("output"), F.col("form"), rule)
    )
    assert collect_sorted(restored_df, "doc_id", "text") == rows


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "no id at all"),
        (1, None),
        (2, ""),
        (3, generate_text(3, 500_000)),
        (4, "a" * 3_000_000),
        *[(5, "b c")] * 2,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "row digest cuts Form output"
    )
    examples_df = with_infill(docs_df)
    assert examples_df.columns == [
        "doc_id",
        "text",
        "row",
        "digest",
        "cuts",
        *RESULT_COLUMNS[1:],
    ]
    assert collect_sorted(examples_df, *RESULT_COLUMNS, "cuts") == [
        (*reference_fill_in_middle(*row, InfillConfig()), "clash") for row in rows
    ]
    assert collect_sorted(with_infill(docs_df.limit(0))) == []


@pytest.mark.parametrize(
    ("unit", "max_units"), [("character", 7), ("token", 5), ("word", 3), ("line", 1)]
)
def test_applies_infill_to_each_context_independently(spark, unit, max_units):
    rng, config = random.Random(2), InfillConfig(unit)
    # Synthetic fragments, including a sentinel token and multibyte characters.
    fragments = ["a", "Bc", " ", "\n", "7", "é", "🙂", "<P>"]
    rows = [
        (None, "no id"),
        (0, None),
        *((n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1, 200)),
    ]
    expected = []
    for doc_id, text in rows:
        units = re.findall(UNIT_PATTERNS[unit], text or "", re.DOTALL | re.ASCII)
        for context_index, start in enumerate(range(0, len(units) or 1, max_units)):
            key = f"{'' if doc_id is None else doc_id}:{context_index}"
            chunk = "".join(units[start : start + max_units])
            expected.append(
                (
                    doc_id,
                    context_index,
                    chunk,
                    *reference_fill_in_middle(key, chunk, config)[1:],
                    "clash",
                )
            )
    docs_df = add_conflicting_columns(documents(spark, rows), "row Context")
    actual = collect_sorted(
        with_context_infill(docs_df, max_units, config),
        "doc_id",
        "context",
        "text",
        *RESULT_COLUMNS[1:],
        "row",
    )
    assert actual == expected
    assert (
        collect_sorted(with_context_infill(docs_df.limit(0), max_units, config)) == []
    )


def test_job_contexts_reassemble_into_original_documents(spark, medium_dir):
    examples_df = jobs.infill_examples(spark, medium_dir, max_units=64)
    chunks = F.sort_array(
        F.collect_list(
            F.struct("context", restore_text(F.col("output"), F.col("form")).alias("t"))
        )
    )
    restored_df = (
        examples_df.filter("n_units <= 64")
        .groupBy("doc_id")
        .agg(F.array_join(chunks["t"], "").alias("text"))
    )
    assert_same_rows(
        restored_df,
        run_sql(medium_dir, "SELECT doc_id, coalesce(text, '') AS text FROM documents"),
    )


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<b>"), ("ab", "bc", "d"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_ambiguous_sentinel_tokens(marks):
    with pytest.raises(ValueError, match="restored"):
        InfillConfig("token", 90, 20, 1, *marks)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.infill_digests(spark, medium_dir),
        run_sql(medium_dir, jobs_sql.INFILL_DIGESTS),
    )
