"""With a lateness threshold, streams produce the same output for on-time data and evict expired state."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from orderpulse.plans import streams
from orderpulse.streaming.customer_days import (
    advance_alerts,
    advance_spells,
    days_in_open_averages,
    open_spells,
)
from orderpulse.streaming.job import STATE_STORE_SETTINGS
from tests.comparing import collect_sorted
from tests.tables import (
    DAY_S,
    TODAY,
    days_ago,
    make_ledger,
    make_line,
    utc_timestamp,
    write_tables,
)

MAX_LATENESS_DAYS = 10

# Each batch advances the watermark by some days and holds partial aggregates at day offsets from the first open day.
PARTIAL_AGGREGATES = st.lists(
    st.tuples(st.integers(0, 20), st.sampled_from([0, 1, 500]).map(Decimal)),
    min_size=1,
    max_size=20,
)
BATCHES = st.lists(
    st.tuples(st.sampled_from([0, 1, 15, 100, 120, 121, 140]), PARTIAL_AGGREGATES),
    max_size=12,
)


@pytest.fixture
def one_state_partition(configure):
    configure({"spark.sql.shuffle.partitions": 1, **STATE_STORE_SETTINGS})


def read_state_store(spark, checkpoint_dir, **options) -> DataFrame:
    return spark.read.format("statestore").options(**options).load(str(checkpoint_dir))


@pytest.mark.parametrize(
    "advance, needed",
    [(advance_spells, open_spells), (advance_alerts, days_in_open_averages)],
)
@settings(max_examples=300, deadline=None)
@given(BATCHES)
def test_state_eviction_does_not_change_output(advance, needed, batches):
    full_state, pruned_state, first_open_day = [], [], 0
    for days_advanced, offsets in batches:
        first_open_day += days_advanced
        partials = [(first_open_day + offset, 1, amount) for offset, amount in offsets]
        full_state, expected = advance(full_state, iter(partials))
        pruned_state, emitted = advance(
            needed(pruned_state, first_open_day), iter(partials)
        )
        assert emitted == expected


def test_inactive_customers_are_evicted_from_spell_state(
    spark, tmp_path, one_state_partition
):
    future_dated_line = make_line(5, invoice_date=dt.date(2204, 12, 31))
    first_batch = [
        make_line(1, MAX_LATENESS_DAYS + 121),
        make_line(2, MAX_LATENESS_DAYS + 120),
        make_line(3, 0),
        future_dated_line,
    ]
    on_time = [make_line(1, MAX_LATENESS_DAYS), make_line(2, MAX_LATENESS_DAYS)]
    too_late = [make_line(4, MAX_LATENESS_DAYS + 1)]
    state_keys = []
    for lines in (first_batch, on_time + too_late):
        data_dir = write_tables(tmp_path, invoice_lines=make_ledger(*lines))
        spells_df = streams.stream_active_spells(
            spark, data_dir, output_dir=tmp_path, max_lateness_days=MAX_LATENESS_DAYS
        )
        state_keys.append(
            [
                key
                for (key,) in collect_sorted(
                    read_state_store(spark, tmp_path / "checkpoints/active_spells"),
                    "key.*",
                )
            ]
        )
    assert state_keys == [[2, 3, 5], [1, 2, 3, 5]]
    assert collect_sorted(spells_df, "customer_id", "line_count") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 1),
        (5, 1),
    ]


def test_alert_state_retains_open_days_and_eleven_lookback_days(
    spark, tmp_path, one_state_partition
):
    history = [
        make_line(1, age, price=1 if age in (MAX_LATENESS_DAYS, 300) else 100)
        for age in range(400)
    ]
    for lines in (
        history,
        [make_line(1, 0)],
        [make_line(1, MAX_LATENESS_DAYS, price=3), make_line(1, 300, price=100)],
    ):
        data_dir = write_tables(tmp_path, invoice_lines=make_ledger(*lines))
        alerts_df = streams.stream_soft_churn_alerts(
            spark, data_dir, output_dir=tmp_path, max_lateness_days=MAX_LATENESS_DAYS
        )
    assert collect_sorted(alerts_df) == [
        (1, days_ago(300), 1, 1101 / 12),
        (1, days_ago(MAX_LATENESS_DAYS), 4, 1104 / 12),
    ]
    state_df = read_state_store(spark, tmp_path / "checkpoints/soft_churn_alerts")
    assert (
        state_df.selectExpr("size(value.groupState.invoice_date)").first()[0]
        == MAX_LATENESS_DAYS + 1 + 11
    )


def test_expired_periods_are_evicted_from_hit_join_state(
    spark, tmp_path, one_state_partition
):
    def make_impression(user: int, age: int) -> tuple:
        return user, 1, None, utc_timestamp(days_ago(age))

    def make_rating(user: int, age: int, delay_s: int) -> tuple:
        return user, 1, int(utc_timestamp(days_ago(age), delay_s).timestamp()), 3.0

    ages, window_s = range(35, 3000, 7), 30 * DAY_S
    impressions = [make_impression(age, age) for age in ages] + [
        make_impression(1, MAX_LATENESS_DAYS + 30),
        make_impression(2, 0),
    ]
    ratings = [make_rating(age, age, window_s + age % 2) for age in ages] + [
        make_rating(3, 0, 0),
        make_rating(2, 0, 0),
    ]
    second_batch = [
        make_impression(3, MAX_LATENESS_DAYS),
        make_impression(2, 0),
        make_impression(4, 500),
    ], [
        make_rating(1, MAX_LATENESS_DAYS, 0),
        make_rating(2, 0, 5),
        make_rating(4, 500, 1),
    ]
    for batch_impressions, batch_ratings in ((impressions, ratings), second_batch):
        data_dir = write_tables(
            tmp_path, served_lists=batch_impressions, ratings=batch_ratings
        )
        daily_hits_df = streams.stream_recommendation_hits(
            spark, data_dir, output_dir=tmp_path, max_lateness_days=MAX_LATENESS_DAYS
        )
    hits_by_age = {age: 1 - age % 2 for age in ages} | dict.fromkeys(
        [MAX_LATENESS_DAYS + 30, MAX_LATENESS_DAYS, 0], 1
    )
    expected = sorted(
        (days_ago(age), 1, hit_count) for age, hit_count in hits_by_age.items()
    )
    assert (
        collect_sorted(daily_hits_df, "served_date", "showing_count", "hit_count")
        == expected
    )
    for store_options in (
        {"operatorId": 0},
        {"operatorId": 1, "joinSide": "left"},
        {"operatorId": 1, "joinSide": "right"},
    ):
        assert (
            0
            < read_state_store(
                spark, tmp_path / "checkpoints/recommendation_hits", **store_options
            ).count()
            < len(ages) / 10
        )


def test_rejects_negative_max_lateness(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_lines=[])
    with pytest.raises(ValueError, match="negative"):
        streams.stream_active_spells(
            spark, data_dir, output_dir=tmp_path, max_lateness_days=-1
        )
