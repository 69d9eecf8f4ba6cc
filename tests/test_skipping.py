"""Data-skipping lookups match a join and scan about the same number of rows regardless of table size."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.plans import risk
from orderpulse.plans.features import apply_load
from orderpulse.sources.skipping import (
    MAX_PUSHED_KEYS_SETTING,
    PAGE_ROWS,
    SMALL_TABLE_BYTES_SETTING,
    compute_covering_ranges,
    lookup,
)
from orderpulse.sources.stored import StoredTable
from orderpulse.sources.tables import InputFolder, OutputFolder, stream_table
from orderpulse.streaming.intake import RiskLookupStream
from tests.comparing import collect_sorted
from tests.reading import measured_reads
from tests.tables import TODAY, utc_timestamp, write_tables

KEYS_BY_TYPE = {
    "bigint": [-(2**63), -1, 2**63 - 1, *range(0, 900, 3)],
    "string": ["", " ", "it's", "\\", "é", "🙂", "￿", *map(str, range(300))],
    "date": [dt.date(1900, 1, 1), *(TODAY + dt.timedelta(days) for days in range(300))],
}


def make_purchases_df(spark, customer_ids: range) -> DataFrame:
    """Build a DataFrame with one invoice line per customer."""
    constant_columns = {
        "product_id": F.lit(1),
        "invoice_date": F.lit(TODAY),
        "invoice": F.lit(1),
        "quantity": F.lit(2),
    }
    return (
        spark.range(customer_ids.start, customer_ids.stop, customer_ids.step)
        .toDF("customer_id")
        .withColumns(constant_columns)
    )


@pytest.mark.parametrize("kind", KEYS_BY_TYPE)
def test_lookup_matches_semi_join(spark, tmp_path, configure, kind):
    stored_rows = [
        (key, row_id) for row_id, key in enumerate([None, *KEYS_BY_TYPE[kind][:-5] * 2])
    ]
    table = StoredTable(spark, tmp_path, ["key"]).replace(
        spark.createDataFrame(stored_rows, f"key {kind}, number int")
    )
    lookup_keys = [*KEYS_BY_TYPE[kind][:8], *KEYS_BY_TYPE[kind][::4]]
    keys_df = spark.createDataFrame(
        [(key,) for key in [None, *lookup_keys]], f"key {kind}"
    )
    for max_pushed_keys, small_table_bytes in (
        (1000, 0),
        (30, 0),
        (0, 0),
        (5, 1 << 30),
    ):
        configure(
            {
                MAX_PUSHED_KEYS_SETTING: max_pushed_keys,
                SMALL_TABLE_BYTES_SETTING: small_table_bytes,
            }
        )
        assert collect_sorted(lookup(table, keys_df), "number") == [
            (row_id,) for key, row_id in stored_rows if key in lookup_keys
        ]
    assert collect_sorted(lookup(table, keys_df.limit(0))) == []


@pytest.mark.parametrize(
    ("kind", "spell"),
    [
        ("bigint", int),
        ("string", "customer-{:04}".format),
        ("date", lambda days: TODAY + dt.timedelta(days)),
    ],
)
def test_covering_ranges_split_at_largest_key_gaps(spark, configure, kind, spell):
    configure({MAX_PUSHED_KEYS_SETTING: 3})
    keys = [None, *map(spell, [*range(50), 4000, *range(9000, 9060, 2)])]
    ranges = compute_covering_ranges(
        spark.createDataFrame([(key,) for key in keys * 2], f"key {kind}"), "key"
    )
    assert ranges == [
        (spell(low), spell(high)) for low, high in [(0, 49), (4000, 4000), (9000, 9058)]
    ]


def test_evenly_distributed_keys_collapse_to_one_range(spark, configure):
    configure({MAX_PUSHED_KEYS_SETTING: 20})
    assert compute_covering_ranges(
        spark.range(1000).filter("id % 100 != 50"), "id"
    ) == [(0, 999)]


def test_lookup_scan_does_not_grow_with_table_size_when_keys_exceed_pushdown_limit(
    spark, tmp_path, configure
):
    configure({SMALL_TABLE_BYTES_SETTING: 100_000})
    rows_read = []
    for n_rows in (200_000, 2_000_000):
        table = StoredTable(spark, tmp_path / str(n_rows), ["id"]).replace(
            spark.range(n_rows)
        )
        lookup_keys = sorted(
            {*range(0, n_rows, n_rows // 200), *range(n_rows - 30_000, n_rows)}
        )
        with measured_reads(spark) as read_metrics:
            actual_df = lookup(
                table, spark.createDataFrame(pa.table({"id": lookup_keys}))
            )
        assert collect_sorted(actual_df) == [(key,) for key in lookup_keys]
        rows_read.append(read_metrics.file_rows)
    assert 0 < rows_read[1] <= 1.05 * rows_read[0] < 150_000


def test_risk_lookup_reads_at_most_one_page_per_request(spark, tmp_path):
    n_entries = 1_000_000
    lookup_keys = [7, 400_000, 999_999, 2_000_000]
    permuted_key_col = (F.col("id") * 7919 % n_entries).alias("customer_number")
    entries_df = spark.range(n_entries).select(
        F.col("id").alias("entry_id"), permuted_key_col
    )
    entries_df.withColumn("risk", F.col("customer_number") / 2).write.parquet(
        f"{tmp_path}/risk_table.parquet"
    )
    data_dir = write_tables(
        tmp_path,
        risk_requests=[(key, key, utc_timestamp(TODAY)) for key in lookup_keys],
    )
    risk.risk_table_index(spark, data_dir, output_dir=data_dir)

    with measured_reads(spark) as read_metrics:
        responses_df = risk.risk_lookup(
            spark, InputFolder(data_dir, {"risk_table": f"{data_dir}/risk_index"})
        )
    assert collect_sorted(responses_df, "customer_id", "risk") == [
        (key, key / 2 if key < n_entries else None) for key in lookup_keys
    ]
    assert 0 < read_metrics.file_rows <= len(lookup_keys) * PAGE_ROWS


def test_streaming_risk_lookup_reads_about_one_page_per_request(
    spark, tmp_path, configure
):
    configure({SMALL_TABLE_BYTES_SETTING: 100_000})
    entries_df = spark.range(500_000).selectExpr(
        "id AS entry_id", "id AS customer_number", "id / 2 AS risk"
    )
    lookup_keys = [7, 250_000, 499_999]
    job = RiskLookupStream(OutputFolder(spark, tmp_path / "out"), entries_df)
    write_tables(
        tmp_path,
        risk_requests=[(key, key, utc_timestamp(TODAY)) for key in lookup_keys],
    )
    with measured_reads(spark) as read_metrics:
        job.catch_up(
            stream_table(spark, tmp_path / "risk_requests.parquet", "risk_requests"),
            state_partitions=1,
        )
    assert collect_sorted(job.output.read("answers"), "customer_id", "risk") == [
        (key, key / 2) for key in lookup_keys
    ]
    assert 0 < read_metrics.file_rows <= (len(lookup_keys) + 1) * PAGE_ROWS


def test_incremental_load_scan_does_not_grow_with_history_size(spark, tmp_path):
    rows_read = []
    for n_customers in (200_000, 2_000_000):
        output, returning_ids = OutputFolder(spark, tmp_path / str(n_customers)), range(
            0, n_customers, n_customers // 1000
        )
        apply_load(make_purchases_df(spark, range(n_customers)), 0, output)
        with measured_reads(spark) as read_metrics:
            features_df = apply_load(make_purchases_df(spark, returning_ids), 1, output)
        rows_read.append(read_metrics.file_rows)
        updated_df = features_df.filter(
            "line_count = 2 AND order_count = 1 AND quantity_sum = 4"
        )
        assert collect_sorted(updated_df, "customer_id") == [
            (customer_id,) for customer_id in returning_ids
        ]
    assert 0 < rows_read[1] <= 1.05 * rows_read[0] < 2.2 * 1000 * PAGE_ROWS
