"""Iterative selection matches sort-based order statistics and yields exact outlier fences."""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderpulse.operators.outliers import unpivot_measures, compute_upper_fences
from orderpulse.operators.selection import compute_order_statistics
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from orderpulse.plans.ledger import ledger_outlier_screen
from orderpulse.sources.tables import OutputFolder
from tests.comparing import collect_sorted
from tests.reading import measured_reads
from tests.tables import NAN, make_ledger, make_line, write_tables


def test_skewed_group_quartiles_match_numpy_without_full_shuffle(
    spark, tmp_path, configure
):
    configure({MAX_GROUP_ROWS_SETTING: 200})
    rng = np.random.default_rng(8)
    groups = {
        0: rng.lognormal(0, 3, 300_002),
        1: rng.integers(0, 3, 5_000) * 1.0,
        2: rng.normal(size=7),
    }
    keys = np.repeat(list(groups), list(map(len, groups.values())))
    pq.write_table(
        pa.table({"key": keys, "value": np.concatenate(list(groups.values()))}),
        tmp_path / "values.parquet",
    )
    with measured_reads(spark) as read_metrics:
        actual = collect_sorted(
            compute_upper_fences(spark.read.parquet(str(tmp_path)), ["key"])
        )
    for (key, count, *stats), values in zip(actual, groups.values(), strict=True):
        q1, q3 = np.quantile(values, [0.25, 0.75])
        assert (count, stats) == (
            len(values),
            pytest.approx([q1, q3, q3 + 1.5 * (q3 - q1)], rel=1e-14),
        ), key
    assert read_metrics.shuffled_rows < len(groups[0]) / 20


def test_order_statistics_support_strings_with_ties_and_nulls(spark, tight_limits):
    tied_values = ["m"] * 400 + [f"{number:03}" for number in range(300)] + ["z"]
    texts_by_key = {"tied": tied_values, None: [None] * 9, "same": ["a"] * 9}
    df = spark.createDataFrame(
        [(key, text) for key in texts_by_key for text in texts_by_key[key]],
        "key string, text string",
    )
    positions = {
        "second": lambda count: F.lit(1),
        "middle": lambda count: F.floor(count / 2),
        "last": lambda count: count - 1,
    }
    expected = [
        (None, 0, None, None, None),
        ("same", 9, "a", "a", "a"),
        ("tied", 701, "001", "m", "z"),
    ]
    assert (
        collect_sorted(compute_order_statistics(df, ["key"], "text", positions))
        == expected
    )


def test_value_equal_to_upper_fence_is_not_an_outlier(spark, tmp_path):
    # The quartiles are 0.10 and 0.30. Floating-point arithmetic would put the upper fence just below 0.60.
    prices = ["0.10"] * 3 + ["0.20"] * 3 + ["0.30", "0.60", "0.61", None]
    lines = make_ledger(
        *(make_line(price=price, kam_id=7) for price in prices),
        make_line(price=None, kam_id=8),
        make_line(price=None),
    )
    scopes = {"all": [], "desk": ["kam_id", "posting_month"]}
    data_dir = write_tables(tmp_path, invoice_lines=lines)
    output = OutputFolder(spark, tmp_path)
    report_df = ledger_outlier_screen(
        spark, data_dir, measures=["price"], scopes=scopes, output_dir=output.root
    )
    expected_stats = ("price", 9, 0.1, 0.3, 0.6, 1, Decimal("0.61"))
    desk_key_template = '{"kam_id":%d,"posting_month":12}'
    null_price_row = ("desk", desk_key_template % 8, "price", 0, None, None, None, 0, 0)
    assert collect_sorted(report_df) == [
        ("all", "0", *expected_stats),
        ("desk", desk_key_template % 7, *expected_stats),
        null_price_row,
    ]
    outliers = collect_sorted(
        output.read("outlier_lines"), "line_id", "scope", "measure", "upper_fence"
    )
    assert outliers == [(9, scope, "price", Decimal("0.6")) for scope in scopes]


def test_unpivot_converts_nan_to_null_and_rejects_non_numeric_measures(spark):
    df = spark.createDataFrame([("a", NAN, 2)], "name string, score double, units int")
    assert collect_sorted(
        unpivot_measures(df, ["score", "units"]), "measure", "value"
    ) == [("score", None), ("units", 2.0)]
    with pytest.raises(ValueError, match="name holds no numbers"):
        unpivot_measures(df, ["name"])


def test_extreme_bigint_values_do_not_overflow(spark):
    df = spark.createDataFrame([(0, -(2**63)), (0, 2**63 - 4)], "key int, value bigint")
    assert collect_sorted(compute_upper_fences(df, ["key"])) == [
        (0, 2, -(2**62) - 1, 2**62 - 3, 2**64 - 6)
    ]
