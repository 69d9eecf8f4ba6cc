"""Stateful output is independent of arrival order, and micro-batch cost scales with batch size rather than history size."""

import random
from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from orderpulse.plans import streams
from orderpulse.streaming.customer_days import advance_alerts, advance_spells
from orderpulse.streaming.job import StreamJob
from orderpulse.streaming.ratings import advance_items
from orderpulse.streaming.state import pre_aggregate_partitions
from tests.comparing import collect_sorted
from tests.reading import measured_reads
from tests.tables import TODAY, make_ledger, make_line, utc_timestamp, write_tables

AMOUNTS = st.sampled_from(
    [Decimal(text) for text in ("-5.00", "0.00", "0.10", "1.00", "19.00", "500.00")]
)
PARTIAL_AGGREGATES = st.lists(
    st.tuples(
        st.integers(0, 40).map(lambda step: 30 * step + step % 2), st.just(1), AMOUNTS
    ),
    min_size=1,
)
BATCHES = st.lists(PARTIAL_AGGREGATES, min_size=1, max_size=6)


def replay_batches(update_state, batches: list[list[tuple]]) -> list[tuple]:
    """Apply each batch's upserts and deletes, and return the final table as sorted rows."""
    state, table = [], {}
    for batch in batches:
        state, (changes,) = update_state(state, iter(batch))
        assert len({key for key, *_ in changes}) == len(changes)
        for *row, is_deleted in changes:
            assert (table.pop(row[0], None) == tuple(row)) == is_deleted
            table |= {} if is_deleted else {row[0]: tuple(row)}
    return sorted(table.values())


@settings(max_examples=200, deadline=None)
@given(BATCHES)
def test_incremental_spells_match_full_recompute(batches):
    spells = []
    for day, _, amount in sorted(agg for batch in batches for agg in batch):
        if not spells or day - spells[-1][-1][0] > 120:
            spells.append([])
        spells[-1].append((day, amount))
    expected = [
        (spell[0][0], spell[-1][0], len(spell), sum(amount for _, amount in spell))
        for spell in spells
    ]
    assert replay_batches(advance_spells, batches) == expected


@settings(max_examples=200, deadline=None)
@given(BATCHES)
def test_incremental_alerts_match_full_recompute(batches):
    partials = [agg for batch in batches for agg in batch]
    daily_totals = [
        (day, sum(agg[2] for agg in partials if agg[0] == day))
        for day in sorted({agg[0] for agg in partials})
    ]
    expected = []
    for index, (day, amount) in enumerate(daily_totals):
        window_amounts = [
            amount for _, amount in daily_totals[max(index - 11, 0) : index + 1]
        ]
        if amount * 10 * len(window_amounts) < sum(window_amounts):
            expected.append(
                (day, amount, float(sum(window_amounts)) / len(window_amounts))
            )
    assert replay_batches(advance_alerts, batches) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 25)))), st.integers(1, 8))
def test_tiles_are_bounded_and_cover_each_pair_once(batches, chunk_size):
    state, pair_counts = [], Counter()
    for batch in batches:
        state, output_chunks = advance_items(chunk_size, state, iter(batch))
        for ((items, left_count, right_start),) in output_chunks:
            assert len(items) <= 2 * chunk_size
            for index in range(left_count):
                pair_counts.update(
                    tuple(sorted((items[index], right_item)))
                    for right_item in items[max(index, right_start) :]
                )
    rated_items = sorted({item for batch in batches for (item,) in batch})
    assert pair_counts == Counter(combinations_with_replacement(rated_items, 2))


def test_cooccurrence_handles_user_exceeding_max_group_rows(spark, tmp_path, configure):
    configure({MAX_GROUP_ROWS_SETTING: 4, "spark.sql.shuffle.partitions": 2})
    items = random.Random(1).sample(range(100), 30)
    for batch_items in (items[:13], items[9:]):
        data_dir = write_tables(
            tmp_path, ratings=[(1, item, 0, 1.0) for item in batch_items]
        )
        pairs_df = streams.stream_item_cooccurrence(
            spark, data_dir, output_dir=tmp_path
        )
    assert collect_sorted(pairs_df) == [
        (left, right, 1, 1.0)
        for left in sorted(items)
        for right in sorted(items)
        if left < right
    ]


def test_hot_key_is_pre_aggregated_before_shuffle(spark):
    df = spark.range(0, 90_000, 1, 3).select(
        (F.col("id") % 3 > 0).alias("key"), F.lit(1).cast("bigint").alias("n")
    )
    assert (
        collect_sorted(pre_aggregate_partitions(df, ["key"], {"n": "sum"}))
        == [(False, 10_000)] * 3 + [(True, 20_000)] * 3
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_active_spells,
        streams.stream_soft_churn_alerts,
        streams.stream_user_affinity,
        streams.stream_item_cooccurrence,
        streams.stream_recommendation_hits,
    ],
)
def test_batch_reads_do_not_grow_with_history_size(spark, tmp_path, monkeypatch, job):
    def write_batch(keys: range, age: int, shared_item: int) -> str:
        ratings = [
            (key, item, int(utc_timestamp(TODAY, age).timestamp()), 3.0)
            for key in keys
            for item in (key, shared_item)
        ]
        lines = make_ledger(
            *(
                make_line(key, age + offset, price=1 + 999 * offset)
                for key in keys
                for offset in (0, 1)
            )
        )
        impressions = [(key, key, None, utc_timestamp(TODAY)) for key in keys]
        return write_tables(
            tmp_path, invoice_lines=lines, ratings=ratings, served_lists=impressions
        )

    for job_class in StreamJob.__subclasses__():
        monkeypatch.setattr(job_class, "result", lambda job: None)
    run_job = partial(job, spark, output_dir=tmp_path)
    run_job(write_batch(range(2_000), 5, -1))
    with measured_reads(spark) as baseline_reads:
        run_job(write_batch(range(0, 2_000, 2), 0, -2))
    run_job(write_batch(range(2_000, 20_000), 5, -1))
    with measured_reads(spark) as scaled_reads:
        run_job(write_batch(range(1, 2_000, 2), 0, -2))
    assert (
        0 < scaled_reads.file_rows <= baseline_reads.file_rows
        and 0 < scaled_reads.state_entries <= 1.01 * baseline_reads.state_entries
    )
