"""Check that storage layouts enable monthly partition pruning and avoid unnecessary shuffles and scans."""

import re

import pytest
from pyspark.sql import functions as F
from orderpulse.operators.features.grains import is_purchase
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from orderpulse.plans import (
    churn,
    churn_sql,
    features,
    features_sql,
    ledger,
    ratings,
    ratings_sql,
    risk,
)
from orderpulse.session import temporary_settings
from orderpulse.sources.months import filter_date_range
from orderpulse.sources.sales_files import write_sales_files
from orderpulse.sources.tables import (
    InputFolder,
    OutputFolder,
    read_customer_histories,
    read_table,
)
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted, run_sql
from tests.reading import measured_reads
from tests.tables import TODAY


def make_bucketed_input(spark, data_dir: str, folder) -> InputFolder:
    ledger.ledger_by_customer(spark, data_dir, buckets=3, output_dir=folder)
    return InputFolder(data_dir, {"invoice_lines": f"{folder}/customer_ledger"})


@pytest.fixture(scope="module")
def with_heavy_customer(spark, odd_dir, tmp_path_factory) -> InputFolder:
    with temporary_settings(spark, {MAX_GROUP_ROWS_SETTING: 100}):
        return make_bucketed_input(
            spark, odd_dir, tmp_path_factory.mktemp("it's bucketed")
        )


def test_bucketing_and_skew_isolation_survive_dropped_catalog_tables(
    spark, with_heavy_customer
):
    for table in spark.catalog.listTables(pattern="orderpulse_*"):
        spark.sql(f"DROP TABLE {table.name}")
    lines = read_customer_histories(spark, with_heavy_customer)
    assert collect_sorted(
        lines.filter("_heavy_customer_id").select("customer_id").distinct()
    ) == [(0,)]
    assert "Exchange" not in get_executed_plan(
        lines.filter("NOT _heavy_customer_id").groupBy("customer_id").count()
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.line_time_features, features_sql.LINE_TIME_FEATURES),
        (features.sales_feature_table, features_sql.SALES_FEATURE_TABLE),
        (ratings.implicit_rating, ratings_sql.IMPLICIT_RATING),
        (churn.dayorder_features, churn_sql.DAYORDER_FEATURES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_reference_sql_on_bucketed_ledger(
    spark, odd_dir, with_heavy_customer, job, statement
):
    assert_same_rows(job(spark, with_heavy_customer), run_sql(odd_dir, statement))


def test_risk_jobs_prune_partitions_older_than_two_years(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "invoice_lines").filter(is_purchase())
    lines.write.parquet(f"{tmp_path}/plain.parquet")
    write_sales_files(lines, tmp_path / "files")
    ledger.load_sales_files(spark, tmp_path / "files", output_dir=tmp_path)
    old_files = [
        path
        for path in tmp_path.glob("invoice_lines/*/*/*.parquet")
        if path.parent.name < "month=2022-12"
    ]
    for path in old_files:
        path.write_bytes(b"deliberately corrupted for the test")

    partitioned_input = InputFolder(
        odd_dir, {"invoice_lines": f"{tmp_path}/invoice_lines"}
    )
    unpartitioned_input = InputFolder(odd_dir, {"invoice_lines": f"{tmp_path}/plain"})
    for job in (risk.customer_risk, risk.manager_revenue_at_risk):
        assert_same_rows(job(spark, partitioned_input), job(spark, unpartitioned_input))
    plan = get_executed_plan(risk.product_risk(spark, partitioned_input))
    assert old_files and re.search(r"PartitionFilters: .*>= 2022-12\)", plan)


def test_date_filter_ignores_user_defined_month_column(spark):
    df = spark.range(1).select(
        F.lit(TODAY).alias("invoice_date"), F.lit("1999-01").alias("month")
    )
    assert collect_sorted(filter_date_range(df, TODAY, TODAY)) == [(TODAY, "1999-01")]


def test_load_profiles_files_without_extra_scan(spark, medium_dir, tmp_path):
    lines = read_table(spark, medium_dir, "invoice_lines")
    write_sales_files(lines, tmp_path / "files")
    with measured_reads(spark) as metrics:
        ledger.load_sales_files(spark, tmp_path / "files", output_dir=tmp_path)
    load_profile = OutputFolder(spark, tmp_path).read("load_profile").first()
    exact_profile = ledger.sales_profile(spark, medium_dir)
    n_customers, n_products, *dates, n_lines, _ = exact_profile.first()
    assert (
        load_profile.line_count,
        load_profile.first_date,
        load_profile.last_date,
    ) == (n_lines, *dates)
    assert load_profile.unusable_lines == lines.filter(~is_purchase()).count()
    assert (
        load_profile.estimated_customers,
        load_profile.estimated_products,
    ) == pytest.approx((n_customers, n_products), rel=0.03)
    # Expect three scans: one to parse, one to write the monthly partitions and one to write the quarantine table.
    assert round(metrics.file_rows / n_lines) == 3
