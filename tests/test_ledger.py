"""Tests for ingesting invoice lines from spreadsheets, CSV files and tenant databases."""

import datetime as dt
import json
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpulse.operators.exports import parse_export
from orderpulse.plans import ledger as jobs
from orderpulse.sources.sales_files import (
    RAW_RECORD_COLUMN,
    read_sales_files,
    write_sales_files,
)
from orderpulse.sources.schemas import TABLE_SCHEMAS
from orderpulse.sources.tables import OutputFolder, read_table
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import make_export_row, make_df, make_ledger, make_line, write_tables

# Synthetic spreadsheet cells, many deliberately malformed, as (column, raw text, expected parsed value).
CELL_CASES = [
    ("invoice", " 007.0 ", 7),
    ("invoice", "-" + "9" * 18, -(10**18 - 1)),
    ("invoice", "9" * 19, None),
    ("invoice", "12.00", None),
    ("invoice", "12\n", None),
    ("invoice", "\t12", None),
    ("invoice", "１２", None),
    ("invoice", "", None),
    ("posting_month", "12.0", 12),
    ("posting_month", "0", None),
    ("quantity", "1" * 10, None),
    ("price", "-9999999999.99", Decimal("-9999999999.99")),
    ("price", "1.234", None),
    ("price", ".5", None),
    ("price", "1.2E+5", None),
    ("invoice_date", "2024-02-29 00:00:00", dt.date(2024, 2, 29)),
    ("invoice_date", "0001-01-01", dt.date(1, 1, 1)),
    ("invoice_date", "0000-01-01", None),
    ("invoice_date", "2023-02-29", None),
    ("invoice_date", "2024-3-5", None),
    ("invoice_date", "2024-03-05 10:00:00", None),
]


def test_cells_are_parsed_strictly(spark, tmp_path):
    rows = [
        make_export_row(row_id, **{column: text})
        for row_id, (column, text, _) in enumerate(CELL_CASES)
    ]
    parsed = (
        jobs.export_ingest(spark, write_tables(tmp_path, export_rows=rows))
        .orderBy("row_id")
        .collect()
    )
    actual = [
        (row[column], row.bad_column)
        for row, (column, _, _) in zip(parsed, CELL_CASES, strict=True)
    ]
    assert actual == [
        (value, column if value is None else None) for column, _, value in CELL_CASES
    ]


def test_parse_export_reports_first_invalid_column(spark):
    rows = [
        make_export_row(1, None, price="x"),
        make_export_row(2, kam_id="x", cost="x"),
        make_export_row(3, price="  "),
    ]
    parsed = parse_export(make_df(spark, "export_rows", rows))
    assert collect_sorted(parsed, "row_id", "bad_column") == [
        (1, "line_id"),
        (2, "cost"),
        (3, None),
    ]


def test_incremental_ingest_adds_only_new_rows(spark, tmp_path):
    output = OutputFolder(spark, tmp_path / "out")
    for export_rows in (
        [make_export_row(1), make_export_row(2, price=" 3,50")],
        [make_export_row(3)],
    ):
        jobs.export_ingest(
            spark,
            write_tables(tmp_path, export_rows=export_rows),
            output_dir=output.root,
        )
    assert collect_sorted(output.read("accepted_rows"), "row_id", "invoice") == [
        (1, 7),
        (3, 7),
    ]
    assert collect_sorted(
        output.read("rejected_rows"), "row_id", "price", "bad_column"
    ) == [(2, " 3,50", "price")]


def test_stale_export_does_not_overwrite_newer_rows(spark, tmp_path):
    lines = make_ledger(make_line(), make_line())
    newer_rows = [make_export_row(8, 1, price="80"), make_export_row(9, 3, price="90")]
    older_rows = [make_export_row(4, 1, price="40"), make_export_row(5, 3, price="50")]
    for name, export_rows in (
        ("newer", newer_rows),
        ("older", older_rows),
        ("again", newer_rows),
    ):
        data_dir = write_tables(
            tmp_path / name, invoice_lines=lines, export_rows=export_rows
        )
        merged = jobs.export_merge(spark, data_dir, output_dir=tmp_path / "out")
        actual = collect_sorted(merged, "line_id", "price", "origin")
        assert actual == [(1, 80, "updated"), (2, 10, "kept"), (3, 90, "inserted")]


def test_sales_files_round_trip_preserves_values(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "invoice_lines")
    lines = lines.withColumn(
        "posted_at", F.col("posted_at") + F.expr("INTERVAL 1 MICROSECOND")
    )
    write_sales_files(lines.repartition(3), tmp_path / "csv")
    assert_same_rows(
        read_sales_files(spark, tmp_path / "csv").drop(RAW_RECORD_COLUMN), lines
    )


def test_reloading_month_overwrites_only_its_partition(spark, tmp_path):
    undated_lines = [make_line(age=None), make_line(age=None)]
    for name, price in (("first", 10), ("second", 99)):
        lines = make_ledger(
            *undated_lines,
            make_line(age=0, price=price),
            make_line(age=40, price=price),
        )
        write_sales_files(make_df(spark, "invoice_lines", lines), tmp_path / name)
    # Add a deliberately malformed record.
    (tmp_path / "first" / "broken.csv").write_text(
        ",".join(TABLE_SCHEMAS["invoice_lines"]) + "\n5,x,1,1,2024-12-01\n"
    )

    output = OutputFolder(spark, tmp_path / "out")
    jobs.load_sales_files(spark, tmp_path / "first", output_dir=output.root)
    totals = jobs.load_sales_files(
        spark, tmp_path / "second", months=["2024-12"], output_dir=output.root
    )
    actual = collect_sorted(totals, "bucket", "line_count", "price_sum")
    assert actual == [("2024-11", 1, 10), ("2024-12", 1, 99), ("quarantine", 3, 20)]
    assert collect_sorted(output.read("quarantine"), RAW_RECORD_COLUMN)[-1] == (
        "5,x,1,1,2024-12-01",
    )
    assert jobs.sales_profile(spark, output.root).first().total_transactions == 2


@pytest.fixture
def database_url() -> str:
    """Return the JDBC URL of an embedded in-memory Derby database, which needs no server."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
