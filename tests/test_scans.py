"""Prefix scans match a loop over each sorted group, whether the group fits in one task or is range-partitioned."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import scans
from orderpulse.operators.scans import (
    LAST,
    MAX,
    MIN,
    SUM,
    before,
    apply_prefix_scans,
    so_far,
    whole,
)
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.comparing import collect_sorted

SCHEMA = "customer int, moment bigint, amount bigint"

# Prevent AQE from coalescing the range partitions of a small table.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_history(n_rows: int) -> list[tuple]:
    """Generate data where customer 1 has about half the rows and a run of null amounts longer than a range partition."""
    rng = random.Random(4)
    rows = []
    for timestamp in rng.sample(range(10 * n_rows), n_rows):
        customer = rng.choice(
            [1, 1, 1, 1, 2, None, rng.randrange(3, 40), rng.randrange(3, 40)]
        )
        is_null = rng.random() < 0.3 or (
            customer == 1 and 2 * n_rows < timestamp < 7 * n_rows
        )
        rows.append((customer, timestamp, None if is_null else rng.randint(-50, 50)))
    return rows


def reference_scan(rows: list[tuple]) -> list[tuple]:
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] or 0, row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        min_amount = min(
            (amount for *_, amount in group if amount is not None), default=None
        )
        non_null_amounts = []
        gaps = []
        prev_timestamp = None
        for customer, timestamp, amount in group:
            non_null_amounts += [] if amount is None else [amount]
            gaps += [] if prev_timestamp is None else [timestamp - prev_timestamp]
            running_stats = (
                (non_null_amounts[-1], sum(non_null_amounts))
                if non_null_amounts
                else (None, None)
            )
            expected.append(
                (
                    customer,
                    timestamp,
                    amount,
                    prev_timestamp,
                    *running_stats,
                    min_amount,
                    max(gaps, default=None),
                )
            )
            prev_timestamp = timestamp
    return expected


def run_scan(df):
    first_pass = {
        "previous": before(LAST, "moment"),
        "filled": so_far(LAST, "amount"),
        "total": so_far(SUM, "amount"),
        "lowest": whole(MIN, "amount"),
    }
    second_pass = {"longest_gap": so_far(MAX, F.col("moment") - F.col("previous"))}
    return apply_prefix_scans(df, ["customer"], ["moment"], first_pass, second_pass)


@pytest.mark.parametrize("max_group_rows", [10_000, 40])
def test_prefix_scans_match_reference(spark, configure, max_group_rows):
    configure(NO_COALESCE_SETTINGS | {MAX_GROUP_ROWS_SETTING: max_group_rows})
    rows = make_skewed_history(800)
    assert collect_sorted(
        run_scan(spark.createDataFrame(rows, SCHEMA))
    ) == reference_scan(rows)


def test_skewed_group_is_split_across_range_partitions(spark, configure, monkeypatch):
    configure(NO_COALESCE_SETTINGS | {MAX_GROUP_ROWS_SETTING: 300})
    original_partitioner = scans.in_sorted_ranges
    captured_dfs = []
    monkeypatch.setattr(
        scans,
        "in_sorted_ranges",
        lambda *args: captured_dfs.append(original_partitioner(*args))
        or captured_dfs[-1],
    )
    run_scan(spark.createDataFrame(make_skewed_history(1600), SCHEMA))
    range_sizes = [
        row["count"]
        for row in captured_dfs[0].groupBy("customer", "_range").count().collect()
    ]
    assert sum(range_sizes) > 700 and max(range_sizes) < sum(range_sizes) / 4


def test_handles_empty_input(spark):
    assert collect_sorted(run_scan(spark.createDataFrame([], SCHEMA))) == []
