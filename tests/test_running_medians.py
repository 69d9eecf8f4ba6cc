"""Running medians match a brute-force reference on both the regular and skew paths, at roughly linear cost."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from orderpulse.operators.running_medians import compute_running_medians
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.comparing import collect_sorted
from tests.reading import measured_reads


def reference_running_medians(pdf: pd.DataFrame) -> list[tuple]:
    expanding_windows = (
        (key, day, group.value[group.day <= day].dropna())
        for key, group in pdf.groupby("key")
        for day in sorted(set(group.day))
    )
    return [
        (key, day, values.median())
        for key, day, values in expanding_windows
        if len(values)
    ]


def collect_running_medians(spark, pdf: pd.DataFrame) -> list[tuple]:
    return collect_sorted(
        compute_running_medians(
            spark.createDataFrame(pa.table(pdf)), ["key"], "day", "value", "median"
        )
    )


@pytest.mark.parametrize("max_group_rows", [10_000, 5])
def test_handles_ties_nulls_and_drifting_values(spark, configure, max_group_rows):
    configure({MAX_GROUP_ROWS_SETTING: max_group_rows})
    rng, n_rows = np.random.default_rng(3), 3_000
    pdf = pd.DataFrame(
        {"key": rng.zipf(1.4, n_rows) % 50, "day": rng.integers(0, 40, n_rows)}
    )
    pdf["value"] = np.where(
        pdf.key % 2,
        rng.integers(-200, 200, n_rows) + 9 * pdf.day,
        rng.integers(0, 3, n_rows),
    )
    pdf["value"] = pdf.value.mask(
        (rng.random(n_rows) < 0.1) | pdf.day.isin([0, 7]) | (pdf.key == 3)
    )
    assert collect_running_medians(spark, pdf) == reference_running_medians(pdf)


def test_handles_null_key_and_empty_input(spark, tight_limits):
    df = spark.createDataFrame(
        [(None, day, 4) for day in range(8)], "key int, day int, value int"
    )
    assert collect_sorted(
        compute_running_medians(df, ["key"], "day", "value", "median")
    ) == [(None, day, 4) for day in range(8)]
    assert (
        collect_sorted(
            compute_running_medians(df.limit(0), ["key"], "day", "value", "median")
        )
        == []
    )


def test_high_cardinality_group_is_not_replicated_per_day(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, n_rows = np.random.default_rng(4), 60_000
    pdf = pd.DataFrame(
        {
            "key": 1,
            "day": rng.integers(0, 1_000, n_rows),
            "value": rng.permutation(n_rows),
        }
    )
    with measured_reads(spark) as read_metrics:
        actual = collect_running_medians(spark, pdf)
    assert actual == reference_running_medians(pdf)
    assert (
        read_metrics.shuffled_rows < 12 * n_rows
        and read_metrics.most_shuffled_to_a_task < n_rows / 3
    )
