"""Test source mixing: target allocation, the min-cost flow solver and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderpulse.llm import jobs, jobs_sql, mixing
from orderpulse.llm.flow import allocate_capped_shares, solve_min_cost_flow
from orderpulse.llm.mixing import SourcePool
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import run_sql, table, add_conflicting_columns


def make_sized_docs_df(spark, rows):
    return table(spark, "doc_id bigint, sources array<string>, size bigint", rows)


def test_redistributes_excess_from_capped_sources():
    caps = {"a": 900, "b": 230, "c": 30, "d": 900}
    assert allocate_capped_shares({"a": 1, "b": 2, "c": 3}, caps, 600) == {
        "a": 340,
        "b": 230,
        "c": 30,
        "d": 0,
    }


def test_shared_pattern_prioritizes_source_without_other_supply():
    flow = solve_min_cost_flow(
        {("a", "b"): 160, ("a",): 160}, {"a": 200, "b": 120}, max_epochs=3
    )
    assert flow == {("a", "b"): {"a": 40, "b": 120}, ("a",): {"a": 160}}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 2)
        for pattern in rng.sample(["a", "b", "c", "ab", "bc", "ac"], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts: tuple[int, ...]) -> tuple[int, float]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        feasible = all(outflow[p] <= 2 * sizes[p] for p in sizes) and all(
            inflow[s] <= quotas[s] for s in quotas
        )
        cost = sum(
            token / sizes[pattern]
            for pattern in sizes
            for token in range(1, outflow[pattern] + 1)
        )
        return (sum(amounts), -cost) if feasible else (-1, 0)

    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    best_score = max(map(score_flow, product(range(5), repeat=len(arcs))))
    assert (
        score_flow(tuple(flow[pattern][source] for pattern, source in arcs))
        == best_score
    )


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark, configure):
    rng = random.Random(1)
    patterns = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web", "news"],
        ["books"],
        ["books", "news"],
    ]
    docs_df = make_sized_docs_df(
        spark,
        [(doc_id, rng.choice(patterns), rng.randint(1, 20)) for doc_id in range(1500)],
    )
    weights = {"web": 1, "news": 2, "books": 5}
    mix_df = SourcePool.gather(docs_df).mix(weights, budget=20_000)
    by_source = mix_df.select("size", F.inline("shares")).groupBy("source", "target")
    source_totals = collect_sorted(by_source.agg(F.expr("sum(size * copies) AS taken")))
    assert [row[:2] for row in source_totals] == [
        ("books", 12_500),
        ("news", 5000),
        ("web", 2500),
    ]
    assert all(abs(total - target) <= 40 for _, target, total in source_totals)
    expected = collect_sorted(mix_df)
    assert max(copies for *_, copies in expected) == 3

    configure({"spark.sql.shuffle.partitions": 3})
    pool = SourcePool.gather(docs_df.repartition(5))
    assert (
        collect_sorted(pool.mix(weights, budget=20_000))
        == expected
        != collect_sorted(pool.mix(weights, budget=20_000, seed=1))
    )


@pytest.mark.parametrize("seed", range(3))
def test_meets_target_despite_large_document(spark, seed):
    docs_df = make_sized_docs_df(
        spark, [(0, ["a"], 4000), *((doc_id, ["a"], 10) for doc_id in range(1, 601))]
    )
    mix_df = SourcePool.gather(docs_df).mix({"a": 1}, budget=5000, seed=seed)
    assert mix_df.agg(F.expr("sum(size * copies)")).first()[0] == 5000


@pytest.mark.parametrize("budget", [9000, 70_002])
def test_large_pool_meets_targets_exactly(spark, budget):
    rng = random.Random(budget)
    docs_df = make_sized_docs_df(
        spark, [(doc_id, ["a", "b"], rng.randint(1, 30)) for doc_id in range(3000)]
    )
    mix_df = SourcePool.gather(docs_df).mix({"a": 1, "b": 2}, budget=budget)
    source_totals_df = (
        mix_df.select("size", F.inline("shares"))
        .groupBy("source")
        .agg(F.expr("sum(size * copies) AS taken"))
    )
    assert collect_sorted(source_totals_df) == [
        ("a", budget // 3),
        ("b", 2 * budget // 3),
    ]
    assert mix_df.agg(F.expr("max(copies) - min(copies)")).first()[0] == 1


def test_copy_counts_match_sequential_selection_in_seeded_order(spark, monkeypatch):
    rng = random.Random(7)
    docs_df = make_sized_docs_df(
        spark, [(n, [rng.choice("aab")], rng.randint(1, 9)) for n in range(1500)]
    )
    ordered_docs = docs_df.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id"), 1)
    ).collect()
    expected = Counter()
    for source, target in {"a": 3000, "b": 6000}.items():
        cumulative_size = 0
        for doc in [doc for doc in ordered_docs if doc.sources == [source]] * 3:
            expected[doc.doc_id] += cumulative_size + doc.size / 2 < target
            cumulative_size += doc.size

    pool = SourcePool.gather(docs_df)
    max_trim_moves = mixing.TRIM_MOVES
    trimmed_rows = collect_sorted(
        pool.mix({"a": 1, "b": 2}, 9000, seed=5), "doc_id", "copies", "size"
    )
    assert (
        sum(abs(copies - expected[doc_id]) for doc_id, copies, _ in trimmed_rows)
        <= 2 * max_trim_moves
    )
    assert sum(copies * size for _, copies, size in trimmed_rows) == 9000
    monkeypatch.setattr(mixing, "TRIM_MOVES", 0)
    assert collect_sorted(
        pool.mix({"a": 1, "b": 2}, 9000, seed=5), "doc_id", "copies"
    ) == sorted(expected.items())


def test_handles_edge_case_rows(spark):
    rows = [(None, ["a"], 5), (1, [None], 5), (1, [None], 5), (2, None, 5), (3, [], 5)]
    rows += [(4, ["a"], None), (5, ["b"], -1)]
    pool = SourcePool.gather(
        add_conflicting_columns(
            make_sized_docs_df(spark, rows), "pattern draw copies shares routes"
        )
    )
    copy_counts = collect_sorted(
        pool.mix({"a": 1, "b": 1, None: 3}), "doc_id", "copies"
    )
    assert copy_counts == [(None, 1), (1, 3), (2, 0), (3, 0), (4, 0), (5, 0)]


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_sorted(SourcePool.gather(make_sized_docs_df(spark, [])).mix({"a": 1}))
        == []
    )


def test_raises_when_max_patterns_exceeded(spark):
    with pytest.raises(ValueError, match="combinations"):
        SourcePool.gather(
            make_sized_docs_df(spark, [(1, ["a"], 1), (2, ["b"], 1)]), max_patterns=1
        )


def test_job_caps_small_sources_and_orders_null_last_for_weighting(spark, tmp_path):
    rows = [
        (n, "one two\tthree four\n five", source)
        for n, source in enumerate(["Z"] * 30 + ["a"] * 20 + ["é"])
    ]
    rows += [(60, None, "a"), (61, "", "a"), (62, "word " * 100_000, None)]
    table(spark, "doc_id bigint, text string, source string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mix_df = jobs.source_mix(spark, str(tmp_path))
    source_totals = collect_sorted(
        mix_df.groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    )
    assert source_totals == [
        (None, 99_490, 100_000),
        ("Z", 450, 450),
        ("a", 300, 300),
        ("é", 15, 15),
    ]
    assert_same_rows(
        mix_df.drop("taken", "source", "copies"),
        run_sql(tmp_path, jobs_sql.SOURCE_TARGETS),
    )


def test_job_meets_each_target_within_half_a_document(spark, medium_dir):
    mix_df = jobs.source_mix(spark, medium_dir)
    assert_same_rows(
        mix_df.drop("taken", "source", "copies"),
        run_sql(medium_dir, jobs_sql.SOURCE_TARGETS),
    )
    within_limits = F.expr(
        "abs(sum(taken) - target) <= (max(size) + 1) / 2 AND max(copies) <= 3"
    )
    assert all(
        row[2]
        for row in mix_df.groupBy("source", "target").agg(within_limits).collect()
    )
    relative_errors_df = mix_df.groupBy("source", "target").agg(
        F.expr("abs(sum(taken) / target - 1) AS miss")
    )
    assert relative_errors_df.agg(F.max("miss")).first()[0] < 0.01
