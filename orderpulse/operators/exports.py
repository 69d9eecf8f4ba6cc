"""Parse and validate spreadsheet exports, and build ledger upserts from their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.cells import (
    trim_to_null,
    parse_amount,
    parse_count,
    parse_date,
    parse_id,
    parse_month,
)
from orderpulse.functions.labels import origin_after_upsert
from orderpulse.sources.schemas import LINE_CONTENT_SCHEMA

PARSERS = {
    "invoice": parse_id,
    "customer_id": parse_id,
    "product_id": parse_id,
    "invoice_date": parse_date,
    "posting_month": parse_month,
    "quantity": parse_count,
    "price": parse_amount,
    "cost": parse_amount,
    "margin": parse_amount,
    "unit_price": parse_amount,
    "kam_id": parse_id,
}
REQUIRED_COLUMNS = (
    "invoice",
    "customer_id",
    "product_id",
    "invoice_date",
    "posting_month",
)
ROW_ID_COLUMNS = ("row_id", "file_name", "line_id")


def parse_export(raw: DataFrame) -> DataFrame:
    """Parse every cell, keeping the raw values in ``cells`` and the first invalid column's name in ``bad_column``.

    A column is invalid if its value is malformed, or if it is required and empty.
    """
    checks = [F.when(F.col("line_id").isNull(), "line_id")]
    for name in PARSERS:
        expects_value = (
            F.lit(True)
            if name in REQUIRED_COLUMNS
            else trim_to_null(F.col("cells")[name]).isNotNull()
        )
        checks.append(F.when(expects_value & F.col(name).isNull(), name))
    parsed_columns = (
        parse(trim_to_null(F.col(name))).alias(name) for name, parse in PARSERS.items()
    )
    parsed = raw.select(
        *ROW_ID_COLUMNS, *parsed_columns, F.struct(*PARSERS).alias("cells")
    )
    return parsed.withColumn("bad_column", F.coalesce(*checks))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows of a parsed export with their typed values."""
    return parsed.filter(F.col("bad_column").isNull()).select(*ROW_ID_COLUMNS, *PARSERS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows of a parsed export with their raw values and ``bad_column``."""
    return parsed.filter(F.col("bad_column").isNotNull()).select(
        *ROW_ID_COLUMNS, "cells.*", "bad_column"
    )


def initialise_ledger(lines: DataFrame) -> DataFrame:
    """Convert invoice lines to the ledger schema, with ``origin`` set to ``kept`` and a null ``export_row_id``."""
    lineage_columns = [
        F.lit("kept").alias("origin"),
        F.lit(None).cast("bigint").alias("export_row_id"),
    ]
    return lines.select("line_id", *LINE_CONTENT_SCHEMA, *lineage_columns)


def build_ledger_upserts(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the latest accepted version of each line, unless the ledger already has that version or a newer one.

    ``origin`` is relative to the uncorrected ledger, so a line added by an export remains ``inserted``.
    """
    latest = accepted.groupBy("line_id").agg(
        *(F.max_by(name, "row_id").alias(name) for name in LINE_CONTENT_SCHEMA),
        F.max("row_id").alias("row_id")
    )
    origin = origin_after_upsert(F.col("origin"))
    return (
        latest.join(
            ledger.select("line_id", "origin", "export_row_id"), "line_id", "left"
        )
        .filter(
            F.col("export_row_id").isNull() | (F.col("row_id") > F.col("export_row_id"))
        )
        .select(
            "line_id",
            *LINE_CONTENT_SCHEMA,
            origin.alias("origin"),
            F.col("row_id").alias("export_row_id")
        )
    )
