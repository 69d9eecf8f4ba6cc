"""Tests that spaced-seed matching finds the same overlaps as a brute-force comparison of all window pairs."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from orderpulse.llm import decontamination, jobs
from orderpulse.llm.decontamination import (
    OverlapRule,
    compute_contamination,
    decontaminate,
    find_overlaps,
)
from orderpulse.llm.rows import read_corpus_table
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)

RULE = OverlapRule()


def make_benchmark_df(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def brute_force_overlaps(docs: list[list[str]], items: list[list[str]]) -> list[tuple]:
    spans_by_alignment = defaultdict(list)
    for item_id, item in enumerate(items):
        length = min(len(item), RULE.window)
        max_mismatches = RULE.tolerance(length)
        for doc_id, doc in enumerate(docs):
            for start in range(len(doc) - length + 1):
                for item_start in range(len(item) - length + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(doc[start : start + length], item[item_start:])
                    )
                    if mismatches <= max_mismatches:
                        spans_by_alignment[doc_id, item_id, start - item_start].append(
                            (start, start + length, mismatches)
                        )
    return sorted(
        (
            doc_id,
            item_id,
            spans[0][0],
            spans[0][0] - offset,
            spans[-1][1] - spans[0][0],
            min(s[2] for s in spans),
        )
        for (doc_id, item_id, offset), spans in spans_by_alignment.items()
    )


@pytest.mark.parametrize(("max_contexts", "filter_bits"), [(8, 20), (1, 3)])
def test_overlaps_match_brute_force_on_two_word_vocabulary(
    spark, monkeypatch, max_contexts, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS", max_contexts)
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(2)
    docs = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(40)]
    items = [
        rng.choices("ab", k=size)
        for size in (1, 3, 6, 7, 8, 9, 10, 11, 12, 12, 13, 14, 30, 90)
    ]
    doc_rows, item_rows = (enumerate(map(" ".join, texts)) for texts in (docs, items))
    overlaps_df = find_overlaps(
        documents(spark, doc_rows), make_benchmark_df(spark, item_rows)
    )
    expected = brute_force_overlaps(docs, items)
    assert len(expected) > 100 and collect_sorted(overlaps_df) == expected


def test_detects_short_and_cjk_items(spark):
    items = [
        "What is the capital city of Australia?",
        "Name it!",
        "澳大利亚的首都是哪一座城市，它有多少居民？",
    ]
    texts = [
        f"{generate_text(1)} {items[0]}",
        f"NAME it, {generate_text(2)}",
        "问题：澳大利亚的首都是那一座城市它有多少居民",
        "Name one. 首都",
    ]
    result_df = compute_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    assert collect_sorted(result_df, "doc_id", "item_id", "longest_overlap") == [
        (0, 0, 7),
        (1, 1, 2),
        (2, 2, 19),
        (3, None, 0),
    ]


@pytest.mark.parametrize("stem_words", [9, 20])
def test_intermediate_rows_scale_linearly_when_documents_and_items_share_a_stem(
    spark, monkeypatch, stem_words
):
    verify = decontamination._verified
    align = decontamination._aligned
    intermediate_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda hits, rule: intermediate_dfs.append(hits) or verify(hits, rule),
    )
    monkeypatch.setattr(
        decontamination,
        "_aligned",
        lambda *args: intermediate_dfs.append(align(*args)) or intermediate_dfs[-1],
    )
    stem, row_counts = words(0, stem_words), []
    for size in (100, 400):
        docs = [
            [f"a{n}", *stem, *(f"d{n}x{pos}" for pos in range(8))] for n in range(size)
        ]
        items = [[*stem, *(f"i{n}x{pos}" for pos in range(8))] for n in range(size)]
        docs[5] = [*items[7][:-2], "other", items[7][-1]]
        doc_rows, item_rows = (
            enumerate(map(" ".join, texts)) for texts in (docs, items)
        )
        actual = collect_sorted(
            compute_contamination(
                documents(spark, doc_rows), make_benchmark_df(spark, item_rows)
            )
        )
        stem_result = (
            (True, size, stem_words + 2, 0) if stem_words > 10 else (False, 0, 0, None)
        )
        assert actual == [
            (
                (5, True, stem_result[1] or 1, stem_words + 8, 7)
                if n == 5
                else (n, *stem_result)
            )
            for n in range(size)
        ]
        row_counts.append(sum(df.count() for df in intermediate_dfs[-2:]))
    assert row_counts[1] <= 4 * row_counts[0] and row_counts[1] < 400 * 20


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = words(3, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    ]
    result_df = compute_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, [(0, " ".join(item))]),
    )
    assert collect_sorted(result_df, "doc_id", "contaminated") == [
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = " ".join(words(4, 20))
    reformatted = item.upper().replace(" ", ",\n ")
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(5, 100_000)} {item}"),
        (4, reformatted),
        (4, reformatted),
        (None, item),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "seed words place item_id row contaminated"
    )
    items_df = add_conflicting_columns(
        make_benchmark_df(
            spark, [(8, item), (7, item), (7, item), (9, None), (None, "")]
        ),
        "seed doc_id",
    )
    contaminated = (True, 2, 20, 7)
    expected = [
        (None, *contaminated),
        (1, False, 0, 0, None),
        (2, False, 0, 0, None),
        (3, *contaminated),
        *[(4, *contaminated)] * 2,
    ]
    assert collect_sorted(compute_contamination(docs_df, items_df)) == expected
    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_sorted(
        clean_df, "doc_id", "row"
    ) == [(1, "clash"), (2, "clash")]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, generate_text(1))])
    items_df = make_benchmark_df(spark, [(1, generate_text(1))])
    assert collect_sorted(compute_contamination(docs_df, items_df.limit(0))) == [
        (1, False, 0, 0, None)
    ]
    assert collect_sorted(compute_contamination(docs_df.limit(0), items_df)) == []


def test_job_flags_documents_that_quote_a_benchmark_item(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[start:] for start in range(13))))

    docs, items = (
        read_corpus_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(row.text) for row in items))
    expected = {
        row.doc_id for row in docs if extract_ngrams(row.text) & benchmark_ngrams
    }
    contaminated_df = jobs.benchmark_contamination(spark, medium_dir).filter(
        "contaminated"
    )
    assert expected and {row.doc_id for row in contaminated_df.collect()} == expected
