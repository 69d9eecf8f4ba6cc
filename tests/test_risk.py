"""Test risk scores against hand-computed cases, and the stored tables that serve them."""

import math

import pytest
from orderpulse.plans import risk
from orderpulse.sources.schemas import SchemaError
from orderpulse.sources.tables import OutputFolder
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted, run_sql
from tests.tables import (
    NAN,
    TODAY,
    make_df,
    make_ledger,
    make_line,
    utc_timestamp,
    write_tables,
)

CASES = {
    "growing": [make_line(age=10, price=130), make_line(age=200, price=100)],
    "previous sum is zero": [
        make_line(age=10),
        make_line(age=200, price=5),
        make_line(age=201, price=-5),
    ],
    "previous quantity is null": [make_line(age=10), make_line(age=200, quantity=None)],
    "new": [make_line(age=10)],
    "on the boundaries": [make_line(age=120, price=1), make_line(age=240, price=20)],
    "free sample": [make_line(age=10, price=0)],
    "dated ahead": [make_line(age=-3)],
    "never bought": [],
}


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory) -> dict:
    lines = make_ledger(
        *(
            row | {"customer_id": customer_id}
            for customer_id, rows in enumerate(CASES.values())
            for row in rows
        )
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("risk"),
        invoice_lines=lines,
        customers=list(enumerate(CASES)),
    )
    return {
        row.customer_name: row for row in risk.customer_risk(spark, data_dir).collect()
    }


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        (
            "growing",
            {
                "risk_sum": 0.5,
                "risk_quantity": 0.0,
                "risk_avg": math.atan2(15, 185) / (math.pi / 2),
            },
        ),
        ("previous sum is zero", {"risk_sum": -1.0}),
        (
            "previous quantity is null",
            {"risk_quantity": 1.0, "risk_total_transactions": -1.0},
        ),
        (
            "new",
            {
                "risk_total_transactions": 1.0,
                "count_prev": 0,
                "count_old": None,
                "risk": 0.6,
            },
        ),
        (
            "on the boundaries",
            {"price_cur": 1.0, "price_prev": 21.0, "price_old": 20.0},
        ),
        ("free sample", {"risk_sum": -1.0, "risk_avg": -1.0, "risk_quantity": 1.0}),
        ("dated ahead", {"price_cur": 10.0}),
        ("never bought", {"risk": -0.8, "avg_year": 0.0, "avg_two_years": None}),
    ],
)
def test_customer_risk(scores, case, expected):
    assert {name: scores[case][name] for name in expected} == pytest.approx(expected)


def test_scoring_pushes_down_date_filter_and_prunes_columns(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(risk.product_risk(spark, small_dir))
    assert "GreaterThanOrEqual(invoice_date,2022-12-31)" in plan
    assert (
        "struct<product_id:bigint,invoice_date:date,quantity:int,price:decimal(12,2)>"
        in plan
    )


def test_schema_error_lists_all_invalid_columns(spark, tmp_path):
    lines_df = make_df(spark, "invoice_lines", make_ledger(make_line())).drop(
        "cost", "quantity"
    )
    lines_df.withColumn("price", lines_df.price.cast("string")).write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    with pytest.raises(
        SchemaError,
        match=r": quantity is missing; price is string, not decimal\(12,2\)$",
    ):
        risk.customer_risk(spark, write_tables(tmp_path, customers=[]))


def test_risk_band_and_churn_threshold_boundaries(spark, tmp_path):
    risk_scores = [1.31, 1.3, 0.7, 0.69, None, NAN]
    data_dir = write_tables(
        tmp_path,
        risk_table=[
            (entry_id, None, score) for entry_id, score in enumerate(risk_scores)
        ],
    )
    bands = [
        band
        for _, band in collect_sorted(
            risk.risk_bands(spark, data_dir), "entry_id", "band"
        )
    ]
    assert bands == [
        "low_risk",
        "medium_risk",
        "medium_risk",
        "high_risk",
        "high_risk",
        "high_risk",
    ]
    assert collect_sorted(
        risk.churners_below(spark, data_dir, threshold=1.3), "risk"
    ) == [(0.69,), (0.7,)]


def test_lookup_uses_first_entry_and_reports_unknown_customers(spark, tmp_path):
    requests = [
        (1, 5, utc_timestamp(TODAY)),
        (1, 5, utc_timestamp(TODAY)),
        (2, 6, utc_timestamp(TODAY)),
        (3, None, utc_timestamp(TODAY)),
    ]
    data_dir = write_tables(
        tmp_path,
        risk_requests=requests,
        risk_table=[(2, 5, 1.0), (1, 5, NAN), (3, None, 1.0)],
    )
    output = OutputFolder(spark, tmp_path / "out")
    responses_df = risk.risk_lookup(spark, data_dir, output_dir=output.root)
    assert collect_sorted(responses_df) == [
        (1, 5, True, None),
        (2, 6, False, None),
        (3, None, False, None),
    ]
    assert collect_sorted(output.read("unanswered_requests")) == [(2, 6), (3, None)]


def test_refresh_is_idempotent(spark, odd_dir, tmp_path):
    first_result = risk.risk_table_refresh(
        spark, odd_dir, output_dir=tmp_path
    ).toArrow()
    assert_same_rows(
        risk.risk_table_refresh(spark, odd_dir, output_dir=tmp_path), first_result
    )


def test_lookups_read_refreshed_table(spark, tmp_path):
    entries = [(1, 5, 1.5), (2, 6, 0.1), (3, 6, 0.2)]
    data_dir = write_tables(
        tmp_path, invoice_lines=[], customers=[(5, "gone quiet")], risk_table=entries
    )
    risk.risk_table_refresh(spark, data_dir, output_dir=data_dir)
    assert collect_sorted(
        risk.churners_below(spark, data_dir), "customer_number", "risk"
    ) == [(5, -0.8), (6, 0.1)]


def test_rerun_overwrites_only_requested_month(spark, tmp_path):
    inactive_dir = write_tables(
        tmp_path / "quiet", invoice_lines=[], customers=[(1, "one")]
    )
    active_dir = write_tables(
        tmp_path / "busy",
        invoice_lines=make_ledger(make_line(age=70)),
        customers=[(1, "one")],
    )
    risk.risk_history(
        spark, inactive_dir, months=[10, 11, 12], output_dir=tmp_path / "out"
    )
    history_df = risk.risk_history(
        spark, active_dir, months=[11], output_dir=tmp_path / "out"
    )
    actual = [
        (as_of.month, score, change)
        for as_of, score, change in collect_sorted(
            history_df, "as_of", "risk", "risk_change"
        )
    ]
    assert actual == [(10, -0.8, None), (11, 0.6, 1.4), (12, -0.8, -1.4)]

    backfilled_df = risk.risk_history(
        spark,
        active_dir,
        months=[9, 10],
        only_missing=True,
        output_dir=tmp_path / "out",
    )
    assert [score for _, score in collect_sorted(backfilled_df, "as_of", "risk")] == [
        -0.8,
        -0.8,
        0.6,
        -0.8,
    ]
