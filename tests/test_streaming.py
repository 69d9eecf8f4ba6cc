"""Streams handle late and duplicate rows correctly, and recover from a crash without data loss or duplication."""

import pytest
from pyspark.errors import StreamingQueryException

from orderpulse.plans import streams
from orderpulse.sources.tables import OutputFolder
from orderpulse.sources.versions import VersionedFolder
from orderpulse.streaming.job import STATE_STORE_SETTINGS
from tests.comparing import collect_sorted
from tests.stopping import stop
from tests.tables import (
    DAY_S,
    TODAY,
    days_ago,
    make_export_row,
    make_ledger,
    make_line,
    utc_timestamp,
    write_tables,
)

SECONDS_PER_MONTH = 30 * DAY_S


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Write input rows and run a job on them. With ``crash``, fail right after the batch's first table commit, then restart."""
    original_commit = VersionedFolder.commit

    def commit_and_crash(folder, record):
        original_commit(folder, record)
        stop()

    def run_job(job, *, crash: bool = False, **tables) -> list[tuple]:
        data_dir = write_tables(tmp_path / "landing", **tables)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="was stopped"
            ):
                patch.setattr(VersionedFolder, "commit", commit_and_crash)
                job(spark, data_dir, output_dir=tmp_path)
        return collect_sorted(job(spark, data_dir, output_dir=tmp_path))

    return run_job


def test_late_line_updates_daily_totals(spark, deliver):
    deliver(
        streams.stream_dayorder_totals,
        invoice_lines=make_ledger(
            make_line(age=400), make_line(age=0, price=None), make_line(None)
        ),
    )
    late_lines = make_ledger(
        make_line(age=400, price=30, posted_at=utc_timestamp(TODAY)), first_id=9
    )
    assert deliver(
        streams.stream_dayorder_totals, crash=True, invoice_lines=late_lines
    ) == [
        (1, days_ago(400), 2, 1, 40, 2, 0, 10, 30, 20.0),
        (1, TODAY, 1, 0, 0, 1, 0, None, None, None),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_new_lines_update_served_risk_scores(spark, tmp_path, deliver):
    job = streams.stream_customer_risk
    customers = [(1, "buys"), (2, "never buys"), (4, "bought years ago")]
    initial_scores = deliver(
        job,
        customers=customers,
        invoice_lines=make_ledger(make_line(1), make_line(3), make_line(4, 1000)),
    )
    assert initial_scores == [(1, 0.6), (2, -0.8), (4, -0.8)]
    updated_scores = deliver(
        job,
        crash=True,
        invoice_lines=make_ledger(make_line(1, 200), make_line(5), first_id=9),
    )
    served_df = OutputFolder(spark, tmp_path).read(f"{TODAY}/customer_risk")
    assert (
        updated_scores == collect_sorted(served_df) == [(1, 0.0), (2, -0.8), (4, -0.8)]
    )


def test_late_line_merges_two_spells(deliver):
    job = streams.stream_active_spells
    assert (
        len(
            deliver(
                job,
                invoice_lines=make_ledger(
                    make_line(age=361), make_line(age=240), make_line(age=0)
                ),
            )
        )
        == 3
    )
    assert deliver(
        job, crash=True, invoice_lines=make_ledger(make_line(age=120), first_id=9)
    ) == [
        (1, days_ago(361), days_ago(361), 1, 10, True),
        (1, days_ago(240), TODAY, 3, 30, False),
    ]


def test_alerts_are_raised_updated_and_retracted(deliver):
    job = streams.stream_soft_churn_alerts
    spend_drop_lines = [
        make_line(customer, age, price=price)
        for customer in (1, 2, 3)
        for age, price in ((9, 999), (0, 1))
    ]
    assert len(deliver(job, invoice_lines=make_ledger(*spend_drop_lines))) == 3
    late_lines = make_ledger(
        make_line(1, 0, price=500), make_line(2, 0, price=2), first_id=9
    )
    assert deliver(job, crash=True, invoice_lines=late_lines) == [
        (2, TODAY, 3, 501.0),
        (3, TODAY, 1, 500.0),
    ]


def test_export_rows_are_deduplicated_across_batches(spark, tmp_path, deliver):
    # The malformed prices are synthetic test data.
    valid_row = make_export_row(1, price="2.50")
    invalid_row = make_export_row(2, price="n/a")
    deliver(
        streams.stream_export_ingest, export_rows=[valid_row, valid_row, invalid_row]
    )
    second_batch = [
        valid_row,
        invalid_row,
        make_export_row(3, price="1"),
        make_export_row(4, price=" 3,50"),
    ]
    assert deliver(
        streams.stream_export_ingest, crash=True, export_rows=second_batch
    ) == [("sheet.csv", 2, 2, 3.5)]
    assert collect_sorted(
        OutputFolder(spark, tmp_path).read("rejected_arrivals"), "price"
    ) == [(" 3,50",), ("n/a",)]


def test_risk_requests_are_processed_exactly_once(deliver):
    job = streams.stream_risk_requests
    scored_request = (1, 5, utc_timestamp(TODAY, DAY_S - 1))
    unscored_request = (2, None, utc_timestamp(TODAY))
    deliver(
        job,
        risk_table=[(1, 5, 1.5), (2, 5, 0.1)],
        risk_requests=[scored_request, scored_request],
    )
    counts = deliver(job, crash=True, risk_requests=[scored_request, unscored_request])
    assert counts == [(TODAY, 0, "unscored", 1), (TODAY, 23, "low_risk", 1)]


def test_time_decay_applies_to_affinities_without_new_ratings(deliver):
    job = streams.stream_user_affinity
    deliver(
        job, ratings=[(1, 1, SECONDS_PER_MONTH, 4.0), (2, 1, SECONDS_PER_MONTH, 4.0)]
    )
    second_batch = [
        (1, 1, SECONDS_PER_MONTH, 4.0),
        (1, 1, 0, 4.0),
        (3, 1, 2 * SECONDS_PER_MONTH, 1.0),
    ]
    assert deliver(job, crash=True, ratings=second_batch) == [
        (1, 1, 2, SECONDS_PER_MONTH, 3.0),
        (2, 1, 1, SECONDS_PER_MONTH, 2.0),
        (3, 1, 1, 2 * SECONDS_PER_MONTH, 1.0),
    ]


def test_item_cooccurrence_is_counted_across_batches(deliver):
    job = streams.stream_item_cooccurrence
    assert deliver(
        job, ratings=[(1, 10, 0, 1.0), (1, 11, 0, 1.0), (2, 11, 0, 1.0)]
    ) == [(10, 11, 1, 0.5)]
    second_batch = [(1, 10, 5, 2.0), (2, 10, 5, 2.0), (2, 12, 5, 2.0)]
    assert deliver(job, crash=True, ratings=second_batch) == [
        (10, 11, 2, 1.0),
        (10, 12, 1, 0.5),
        (11, 12, 1, 0.5),
    ]


def test_hit_join_matches_regardless_of_arrival_order(deliver):
    job = streams.stream_recommendation_hits
    served_at_s = int(utc_timestamp(TODAY).timestamp())
    delays = {
        1: [0, 5],
        2: [SECONDS_PER_MONTH],
        3: [-1, SECONDS_PER_MONTH + 1],
        4: [7],
        5: [0],
    }
    ratings = {
        item: [(1, item, served_at_s + delay, 3.0) for delay in item_delays]
        for item, item_delays in delays.items()
    }
    impressions = {
        item: (1, item, None, utc_timestamp(TODAY, 0.5 if item == 5 else 0))
        for item in delays
    }

    initial_hits = deliver(
        job,
        served_lists=[impressions[1], impressions[2], impressions[3]],
        ratings=ratings[1] + ratings[4],
    )
    assert initial_hits == [(TODAY, 3, 1, 1 / 3)]
    second_batch_ratings = ratings[1] + ratings[2] + ratings[3] + ratings[5]
    updated_hits = deliver(
        job,
        crash=True,
        served_lists=[impressions[1], impressions[4], impressions[5]],
        ratings=second_batch_ratings,
    )
    assert updated_hits == [(TODAY, 5, 3, 0.6)]
