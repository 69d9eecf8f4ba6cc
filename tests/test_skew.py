"""Skew-handling operators match plain Python references and split hot keys across tasks."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.operators import cooccurrence, skew
from orderpulse.operators.arrays import top_k_per_row, concatenate_ranges, slice_by_cost
from orderpulse.operators.medians import (
    aggregate_with_medians,
    compute_weighted_medians,
)
from orderpulse.operators.ordering import (
    add_global_row_number,
    add_group_row_number,
    top_k,
)
from orderpulse.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    attach,
    heavy_groups,
    split_heavy,
)
from tests.comparing import get_executed_plan, collect_sorted

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return (key, unique id, value) rows. Key 0 has a third of the rows, and null is also a hot key."""
    rng = random.Random(1)
    keys = [0] * 100 + [None] * 30 + [rng.randrange(1, 60) for _ in range(170)]
    ids = rng.sample(range(-999, 999), len(keys))
    return [
        (key, row_id, rng.choice([None, *range(-5, 20)]))
        for key, row_id in zip(keys, ids)
    ]


@pytest.fixture
def table(spark, records):
    return spark.createDataFrame(records, "key bigint, id bigint, value int")


def group_records(records: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in records:
        groups[key].append(rest)
    return groups


def test_attach_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    joined_df = attach(df, df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_split_heavy_preserves_each_row_exactly_once(table, records):
    regular_df, skewed_df = split_heavy(table, ["key"], max_rows=20)
    assert {key for (key,) in collect_sorted(skewed_df, "key")} == {0, None}
    assert Counter(collect_sorted(regular_df) + collect_sorted(skewed_df)) == Counter(
        records
    )
    assert split_heavy(table, ["key"], max_rows=100)[1] is None


@pytest.mark.parametrize(
    ("literal_keys", "broadcast_keys"), [(16, 99), (0, 99), (0, 1)]
)
def test_detects_skewed_groups_regardless_of_key_count(
    spark, configure, monkeypatch, literal_keys, broadcast_keys
):
    configure({MAX_GROUP_ROWS_SETTING: 3})
    monkeypatch.setattr(skew, "MAX_LITERAL_KEYS", literal_keys)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    group_sizes = {
        (1, 1): 2,
        (1, 2): 2,
        (2, None): 4,
        (2, 1): 1,
        (None, 1): 4,
        (3, 1): 3,
    }
    df = spark.createDataFrame(
        list(Counter(group_sizes).elements()), "key int, day int"
    )
    skewed_by_key = heavy_groups(df, ["key"])
    skewed_by_key_day = heavy_groups(df, ["key", "day"])
    assert [
        set(collect_sorted(split_df, "key"))
        for split_df in skewed_by_key.split(df, ["key"])
    ] == [{(3,)}, {(1,), (2,), (None,)}]
    assert Counter(collect_sorted(skewed_by_key_day.split(df, ["key", "day"])[1])) == {
        (2, None): 4,
        (None, 1): 4,
    }


def test_reuses_precomputed_skewed_groups_without_recounting(table, monkeypatch):
    skewed_groups = heavy_groups(table, ["key"], max_rows=20)
    renamed_df = table.withColumnRenamed("key", "user")
    expected = collect_sorted(
        add_group_row_number(table, ["key"], ["id"]), "id", "position"
    )
    monkeypatch.setattr(
        skew, "heavy_groups", lambda *_: pytest.fail("the groups were counted again")
    )
    assert (
        collect_sorted(
            add_group_row_number(renamed_df, ["user"], ["id"], heavy=skewed_groups),
            "id",
            "position",
        )
        == expected
    )


def test_group_with_a_third_of_rows_is_skewed_even_below_row_limit(spark):
    _, skewed_df = split_heavy(
        spark.range(9000).selectExpr("if(id < 3000, -1, id div 100) AS key"), ["key"]
    )
    assert collect_sorted(skewed_df.distinct()) == [(-1,)]


@pytest.mark.parametrize("max_rows", [4, 1000])
def test_group_row_numbers_match_reference(table, records, configure, max_rows):
    configure(NO_COALESCE_SETTINGS | {MAX_GROUP_ROWS_SETTING: max_rows})
    expected = [
        (row_id, position, len(rows))
        for rows in group_records(records).values()
        for position, row_id in enumerate(sorted(row_id for row_id, _ in rows), 1)
    ]
    assert collect_sorted(
        add_group_row_number(table, ["key"], ["id"]), "id", "position", "group_rows"
    ) == sorted(expected)


def test_global_row_numbers_are_consecutive_across_partitions(
    table, records, configure
):
    configure(NO_COALESCE_SETTINGS)
    expected = list(
        enumerate(sorted((row_id for _, row_id, _ in records), reverse=True), 1)
    )
    assert (
        collect_sorted(
            add_global_row_number(table, [F.desc("id")], "place"), "place", "id"
        )
        == expected
    )


def test_top_k_limits_groups_before_shuffle(table):
    _, _, pre_shuffle_plan = get_executed_plan(
        top_k(table, ["key"], ["id"], 3)
    ).rpartition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("max_rows", [4, 1000])
def test_medians_match_reference(table, records, configure, max_rows):
    configure(NO_COALESCE_SETTINGS | {MAX_GROUP_ROWS_SETTING: max_rows})
    expected = {}
    for key, rows in group_records(records).items():
        values = [value for _, value in rows if value is not None]
        expected[key] = (len(rows), statistics.median(values) if values else None)
    actual_df = aggregate_with_medians(
        table, ["key"], [F.count("*").alias("rows")], {"median": "value"}
    )
    assert {
        key: (n_rows, median) for key, n_rows, median in actual_df.collect()
    } == expected


def test_weighted_medians_treat_weights_as_frequencies(spark):
    histogram = [("even", 1, 2), ("even", 9, 2), ("odd", 1, 2), ("odd", 9, 3)]
    df = spark.createDataFrame(histogram, "key string, x int, n int")
    assert collect_sorted(
        compute_weighted_medians(df, ["key"], {"median": "x"}, F.col("n"))
    ) == [("even", 5.0), ("odd", 9.0)]


@pytest.mark.parametrize("max_rows", [4, 1000])
@pytest.mark.parametrize("new_from", [-99, 12])
def test_cooccurrence_with_string_item_ids(
    table, records, configure, monkeypatch, max_rows, new_from
):
    configure(NO_COALESCE_SETTINGS | {MAX_GROUP_ROWS_SETTING: max_rows})
    monkeypatch.setattr(cooccurrence, "WORKING_SET", 16)
    expected = Counter(
        tuple(sorted(map(str, pair)))
        for rows in group_records(
            [record for record in records if None not in record]
        ).values()
        for pair in combinations({value for _, value in rows}, 2)
        if max(pair) >= new_from
    )
    items_df = table.dropna().withColumn("item_id", F.col("value").cast("string"))
    counts_df = cooccurrence.count_cooccurrence(
        items_df, ["key"], is_new=F.col("value") >= new_from
    )
    assert {
        (item_id, other_item_id): count
        for item_id, other_item_id, count in counts_df.collect()
    } == expected


@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 5)), min_size=1))
def test_concatenate_ranges_matches_reference(ranges):
    starts, sizes = map(np.array, zip(*ranges))
    expected = [start + offset for start, size in ranges for offset in range(size)]
    assert concatenate_ranges(starts, sizes).tolist() == expected


@given(st.lists(st.integers(0, 30), min_size=1), st.integers(1, 40))
def test_slice_by_cost_covers_input_within_budget(costs, budget):
    chunks = [
        costs[chunk_slice] for chunk_slice in slice_by_cost(np.array(costs), budget)
    ]
    assert sum(chunks, []) == costs
    assert all(sum(chunk[1:]) <= budget for chunk in chunks)


@given(
    st.lists(st.lists(st.integers(-2, 3), min_size=6, max_size=6), min_size=1),
    st.integers(1, 8),
)
def test_top_k_per_row_breaks_ties_by_column_index(matrix, k):
    actual = top_k_per_row(np.array(matrix, dtype=float), k, above=0.0)
    expected = [
        (row, column, rank)
        for row, scores in enumerate(matrix)
        for rank, column in enumerate(
            sorted(range(6), key=lambda column: -scores[column])[:k], 1
        )
        if scores[column] > 0
    ]
    assert list(zip(actual.groups, actual.members, actual.ranks)) == expected
