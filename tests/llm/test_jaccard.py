"""Tests that the Jaccard similarity join finds the same pairs and groups as a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.llm import jobs, jobs_sql
from orderpulse.llm.jaccard import join, shingles, tallies
from orderpulse.llm.jaccard.signatures import compute_signatures
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    documents,
    generate_text,
    run_sql,
    add_conflicting_columns,
    words,
)
from tests.stopping import SimulatedCrash, stop


def shingle_set(text: str, width: int) -> frozenset:
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def drifting_texts(count: int) -> list[str]:
    """Generate clusters of similar texts by substituting, inserting or deleting at most one word of an earlier text."""
    rng = random.Random(count)
    texts = [words(seed, size) for seed, size in enumerate((3, 9, 14, 30, 60, 120))]
    while len(texts) < count:
        text = list(rng.choice(texts))
        pos = rng.randint(0, len(text))
        text[pos : pos + rng.randint(0, 1)] = rng.choices("xy", k=rng.randint(0, 1))
        texts.append(text)
    return [" ".join(text) for text in rng.sample(texts, count)]


def template_texts(count: int) -> list[str]:
    """Generate variants of a 100-word template, each with two words replaced by unique values."""
    rng = random.Random(count)
    edit_positions = [rng.sample(range(100), 2) for _ in range(count)]
    return [
        " ".join(f"w{pos}" + f"x{n}" * (pos in edit_positions[n]) for pos in range(100))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("make_texts", "width", "threshold"),
    [
        (drifting_texts, 5, "0.8"),
        (drifting_texts, 2, "0.6"),
        (template_texts, 5, "0.8"),
    ],
)
def test_pairs_and_groups_match_brute_force(
    spark, monkeypatch, make_texts, width, threshold
):
    monkeypatch.setattr(shingles, "CLASS_LIMITS", (3, 20))
    monkeypatch.setattr(join, "TILE_SETS", 7)
    texts = make_texts(300)
    sets = [shingle_set(text, width) for text in texts]
    class_ids = [
        sets.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(sets)
    ]
    candidate_pairs = [
        (a, b) for a, b in combinations(sorted(set(class_ids)), 2) if sets[a] & sets[b]
    ]
    scored_pairs = [
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in candidate_pairs
    ]
    expected_pairs = [
        (a, b, float(jaccard))
        for a, b, jaccard in scored_pairs
        if jaccard >= Fraction(threshold)
    ]
    groups = class_ids
    for a, b, _ in expected_pairs:
        groups = [
            min(groups[a], groups[b]) if group in (groups[a], groups[b]) else group
            for group in groups
        ]

    docs_df = documents(spark, enumerate(texts))
    pairs_df, members_df = join.find_similar_pairs(docs_df, width, float(threshold))
    assert collect_sorted(pairs_df) == expected_pairs
    assert collect_sorted(members_df, "doc_id", "class_id") == list(
        enumerate(class_ids)
    )
    groups_df = join.similarity_groups(docs_df, width, float(threshold))
    assert collect_sorted(groups_df) == list(
        zip(range(len(sets)), map(len, sets), groups)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(1, 400),
    st.sampled_from(["0.3", "0.8", "0.95", "1"]),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature_with_sufficient_overlap_bound(
    overlap, threshold, differences_first, seed
):
    rng = np.random.default_rng(seed)
    threshold = Fraction(threshold)
    union_size = int(overlap / threshold)
    tokens = rng.integers(-(2**63), 2**63, union_size)
    classes = np.sort(rng.choice(3, union_size, p=rng.dirichlet([0.3] * 3)))
    membership = np.append(
        rng.choice([1, 2], union_size - overlap, p=rng.dirichlet([0.3] * 2)),
        np.full(overlap, 3),
    )
    membership = membership if differences_first else rng.permutation(membership)
    eligible_signatures = []
    for mask in (membership != 1, membership != 2):
        class_sizes = np.bincount(classes[mask], minlength=3).tolist()
        signatures, overlap_bounds = compute_signatures(
            tokens[mask], class_sizes, int(mask.sum()), threshold
        )
        eligible_signatures.append(set(signatures[overlap_bounds >= overlap]))
    assert eligible_signatures[0] & eligible_signatures[1]


def test_signature_count_is_linear_for_long_text():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    assert len(
        compute_signatures(tokens, [0, 0, len(tokens)], len(tokens), Fraction(4, 5))[0]
    ) < 4 * len(tokens)


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    candidate_counts = []
    original_verified = join._verified

    def spy_verified(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("doc_id", "other_id").distinct().count()
        )
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(join, "_verified", spy_verified)
    base_words = words(1, 200)
    texts = [
        " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]])
        for n in range(2000)
    ]
    groups_df = join.similarity_groups(documents(spark, enumerate(texts)))
    assert collect_sorted(groups_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(candidate_counts) < 5 * len(texts)


def test_candidate_count_is_subquadratic_for_template_variants(spark, monkeypatch):
    candidate_counts = []
    original_across_groups = join._across_groups

    def count_candidates_and_stop(*args):
        with monkeypatch.context() as patch:
            for filter_name in ("_within_reach", "_look_alike"):
                patch.setattr(join, filter_name, lambda _threshold: F.lit(True))
            candidate_counts.append(original_across_groups(*args).count())
        stop()

    monkeypatch.setattr(join, "_across_groups", count_candidates_and_stop)
    for count in (2000, 16_000):
        with pytest.raises(SimulatedCrash):
            join.similarity_groups(documents(spark, enumerate(template_texts(count))))
    assert candidate_counts[1] < 8**1.25 * candidate_counts[0]


def test_multilevel_aggregation_matches_single_level_with_bounded_fan_in_and_out(
    spark, monkeypatch
):
    docs_df = documents(spark, enumerate(drifting_texts(300)))
    threshold = Fraction(4, 5)
    monkeypatch.setattr(shingles, "SHARD_BYTES", 2000)
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 3000)
    single_level_rows = collect_sorted(
        shingles.build_ordered_shingle_sets(docs_df, 5, threshold)
    )

    calls = []
    original_repeated_totals = tallies.repeated_totals
    monkeypatch.setattr(tallies, "MAX_FAN", 5)
    monkeypatch.setattr(
        tallies,
        "repeated_totals",
        lambda *args: calls.append(args) or original_repeated_totals(*args),
    )
    assert (
        collect_sorted(shingles.build_ordered_shingle_sets(docs_df, 5, threshold))
        == single_level_rows
    )
    assert len(calls) == 2
    for df, level in calls:
        for group_keys in (
            [F.expr(f"sender div {level.fan}"), "range"],
            ["sender", F.expr(f"range div {level.fan}")],
        ):
            assert df.groupBy(*group_keys).count().agg(F.max("count")).first()[0] <= 5


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  WORDS"),
        (5, "two\x0bwords"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (None, "é"),
        (8, long_text),
        (9, f"{long_text} more"),
        (10, generate_text(1)),
        (10, generate_text(1)),
    ]
    rows += [(11, "a b c d e f g h"), (12, "a b c d e f g h i")]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "shard size group n_shingles component_id rows row"
    )
    assert collect_sorted(join.similarity_groups(docs_df)) == [
        *[
            (None, 1, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
        ],
        *[
            (8, 99_996, 8),
            (9, 99_997, 8),
            (10, 56, 10),
            (10, 56, 10),
            (11, 4, 11),
            (12, 5, 11),
        ],
    ]
    deduplicated_df = join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 2, 3, 4, 6, 7, 8, 10, 11)
    ]


def test_doc_id_with_multiple_texts_merges_their_groups(spark):
    rows = [
        (1, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(2)),
        (5, generate_text(3)),
        (3, generate_text(2)),
        (7, generate_text(2) + " more"),
    ]
    groups_df = join.similarity_groups(
        documents(spark, [*rows, (9, generate_text(4)), (9, None)])
    )
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (3, 1),
        *[(5, 1)] * 3,
        (7, 1),
        (9, 9),
        (9, 9),
    ]


def test_deduplicates_heavily_repeated_rows_before_sharding(spark, monkeypatch):
    row_counts = []
    original_sets_by_shard = shingles._sets_by_shard

    def spy_sets_by_shard(texts_df, *args):
        row_counts.append(texts_df.count())
        return original_sets_by_shard(texts_df, *args)

    monkeypatch.setattr(shingles, "_sets_by_shard", spy_sets_by_shard)
    monkeypatch.setattr(shingles, "SHARD_BYTES", 10_000)
    repeated_rows = [
        (2, generate_text(1)),
        (3, generate_text(2)),
        (None, generate_text(1)),
        (None, None),
    ]
    docs_df = documents(
        spark,
        [
            (1, generate_text(1) + " more"),
            (4, generate_text(3)),
            (4, generate_text(3)),
            *repeated_rows * 500,
        ],
    )
    groups_df = join.similarity_groups(docs_df)
    assert collect_sorted(groups_df.groupBy(groups_df.columns).count()) == [
        *[(None, 0, None, 500), (None, 56, None, 500)],
        *[(1, 57, 1, 1), (2, 56, 1, 500), (3, 56, 3, 500), (4, 56, 4, 2)],
    ]
    assert row_counts == [7]


def test_handles_empty_input(spark):
    assert collect_sorted(join.similarity_groups(documents(spark, []))) == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, medium_dir),
        run_sql(medium_dir, jobs_sql.NEAR_DUPLICATE_GROUPS),
    )
