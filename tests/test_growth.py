"""Scalability tests for disk usage and per-task data volume as input tables grow."""

import random

import pyarrow as pa
import pytest

from orderpulse.models.factors import FactorRecommender, FactorSettings
from orderpulse.models.item_similarity import ItemRecommender
from orderpulse.operators import outliers
from orderpulse.operators.features import histories
from orderpulse.operators.features.incremental import (
    aggregate_order_items,
    compute_pair_increments,
)
from orderpulse.operators.medians import compute_weighted_medians
from orderpulse.operators.scoring import MAX_MATRIX_ITEMS_SETTING
from orderpulse.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    limit_task_size,
)
from orderpulse.plans import features, recommendations, streams
from orderpulse.sources.tables import read_table
from orderpulse.streaming import state
from orderpulse.streaming.job import STATE_STORE_SETTINGS
from tests.comparing import collect_sorted
from tests.reading import measured_reads
from tests.tables import make_arrow_table, make_df, make_ledger, make_line, write_tables

NOTE_BYTES, NOTED_LINES = 20_000, 200
TOTAL_NOTE_BYTES = NOTE_BYTES * NOTED_LINES

LARGE_LINE_COUNT = 8_000

JOBS_THAT_SORT_HISTORIES = [
    features.line_seasonality,
    features.pair_reorder_features,
    features.point_in_time_feature_run,
    features.preference_score,
    features.product_reorder_statistics,
    recommendations.recommendation_run,
    features.line_order_numbers,
    features.customer_gap_statistics,
]


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def noted_lines(spark, no_broadcasts):
    """Return lines with a large random `note` payload, used to measure how often full rows are shuffled or written."""
    lines = make_ledger(*(make_line(i % 10, i, i % 13) for i in range(NOTED_LINES)))
    notes = pa.array(
        [random.Random(i).randbytes(NOTE_BYTES) for i in range(NOTED_LINES)]
    )
    return spark.createDataFrame(
        make_arrow_table("invoice_lines", lines).append_column("note", notes)
    )


@pytest.fixture
def one_partition_and_short_tasks(configure):
    configure({"spark.sql.shuffle.partitions": 1, TASK_ROWS_SETTING: 1_000})


@pytest.fixture(scope="module")
def many_lines_dir(tmp_path_factory) -> str:
    lines = (
        make_line(i % 200, i % 3, i // 200, invoice=i % 600)
        for i in range(LARGE_LINE_COUNT)
    )
    return write_tables(
        tmp_path_factory.mktemp("many"), invoice_lines=make_ledger(*lines)
    )


@pytest.fixture(scope="module")
def one_customer_dir(tmp_path_factory) -> str:
    lines = (make_line(1, i % 7, i // 200, invoice=i) for i in range(LARGE_LINE_COUNT))
    return write_tables(
        tmp_path_factory.mktemp("one"), invoice_lines=make_ledger(*lines)
    )


@pytest.fixture
def three_state_buckets(configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": 1, **STATE_STORE_SETTINGS})
    monkeypatch.setattr(state, "STATE_BUCKETS", 3)


@pytest.mark.parametrize("broadcast_groups", [0, 1000])
def test_outlier_detection_does_not_shuffle_skewed_group_to_one_task(
    spark, no_broadcasts, configure, monkeypatch, broadcast_groups
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            MAX_GROUP_ROWS_SETTING: 200,
        }
    )
    monkeypatch.setattr(outliers, "MAX_BROADCAST_SUMMARIES", broadcast_groups)
    columns = [
        "id",
        "if(id < 19000, 0, id div 100) AS shop",
        "if(id IN (5, 19005), 99, id % 7) AS units",
    ]
    df = spark.range(20_000, numPartitions=4).selectExpr(*columns)
    with measured_reads(spark) as metrics:
        outlier_rows = collect_sorted(
            outliers.detect_outliers(df, ["units"], {"all": [], "shop": ["shop"]})[1],
            "id",
            "scope",
            "group_id",
        )
    assert outlier_rows == [
        (5, "all", 0),
        (5, "shop", 0),
        (19005, "all", 0),
        (19005, "shop", 190),
    ]
    assert metrics.most_shuffled_to_a_task < 2_000


@pytest.mark.parametrize("job", JOBS_THAT_SORT_HISTORIES)
def test_window_task_count_scales_with_input_size(
    spark, many_lines_dir, one_partition_and_short_tasks, job
):
    with measured_reads(spark) as metrics:
        job(spark, many_lines_dir).toArrow()
    assert 0 < metrics.most_shuffled_to_a_window < LARGE_LINE_COUNT / 2


@pytest.mark.parametrize("matrix_items", [0, 100])
def test_ranks_by_variant_returns_one_row_per_user_item(spark, configure, matrix_items):
    configure({MAX_MATRIX_ITEMS_SETTING: matrix_items})
    ratings = [
        (user, item, 0, 1.0)
        for user, item in [(1, 1), (1, 3), (2, 2), (2, 4), (3, 1), (3, 2)]
    ]
    scorer = ItemRecommender.fit(make_df(spark, "ratings", ratings)).scorer
    schema = "user_id bigint, item_id bigint, a double, b double, c double"
    affinity = spark.createDataFrame(
        [(9, 1, 2.0, 1.0, 0.0), (9, 2, 1.0, 2.0, 1.0), (8, 4, 0.0, 0.0, 0.0)], schema
    )
    assert collect_sorted(scorer.ranks_by_variant(affinity, 2, ["a", "b", "c"])) == [
        (9, 3, [1, 2, 0]),
        (9, 4, [2, 1, 1]),
    ]


def test_factor_model_shuffle_size_is_independent_of_arrow_batch_size(spark, configure):
    def measure_shuffle_bytes(batch_size: int) -> int:
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
        with measured_reads(spark) as metrics:
            FactorRecommender.fit(
                make_df(spark, "ratings", ratings), FactorSettings(iterations=1)
            )
        return metrics.shuffled_bytes

    rng = random.Random(1)
    ratings = [
        (user, item, 0, rng.uniform(1, 5)) for user in range(800) for item in range(5)
    ]
    assert measure_shuffle_bytes(10) < 1.1 * measure_shuffle_bytes(1_000)


def test_bucketed_state_tracks_active_spells_per_customer(
    spark, tmp_path, three_state_buckets
):
    initial_lines = [make_line(key, age) for key in range(40) for age in (0, 200)]
    gap_filling_lines = [make_line(key, 100) for key in range(20)]
    for lines in (initial_lines, gap_filling_lines):
        data_dir = write_tables(tmp_path, invoice_lines=make_ledger(*lines))
        spells = streams.stream_active_spells(spark, data_dir, output_dir=tmp_path)
    expected = [(key, 3) for key in range(20)] + [(key, 1) for key in range(20, 40)] * 2
    assert collect_sorted(spells, "customer_id", "line_count") == sorted(expected)
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoints/active_spells")
        .count()
        == 3
    )


def test_bucketed_state_tracks_churn_alerts_per_customer(
    spark, tmp_path, three_state_buckets
):
    spend_drop_lines = [
        make_line(key, age, price=price)
        for key in range(40)
        for age, price in ((1, 999 + 2 * key), (0, 1))
    ]
    for lines in (
        spend_drop_lines,
        [make_line(key, 0, price=500) for key in range(20)],
    ):
        data_dir = write_tables(tmp_path, invoice_lines=make_ledger(*lines))
        alerts = streams.stream_soft_churn_alerts(spark, data_dir, output_dir=tmp_path)
    assert collect_sorted(alerts, "customer_id", "recent_average") == [
        (key, 500 + key) for key in range(20, 40)
    ]
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoints/soft_churn_alerts")
        .count()
        == 3
    )


def test_incremental_aggregation_limits_task_size(
    spark, many_lines_dir, one_partition_and_short_tasks
):
    with measured_reads(spark) as metrics:
        order_items = aggregate_order_items(
            read_table(spark, many_lines_dir, "invoice_lines")
        )
        assert (
            compute_pair_increments(order_items, order_items.limit(0))
            .toArrow()
            .num_rows
            == LARGE_LINE_COUNT
        )
    assert metrics.most_shuffled_to_a_task < LARGE_LINE_COUNT / 2


@pytest.mark.usefixtures("one_partition_and_short_tasks", "no_broadcasts")
def test_seasonality_limits_task_size_under_customer_skew(spark, one_customer_dir):
    with measured_reads(spark) as metrics:
        seasonality = features.line_seasonality(spark, one_customer_dir).toArrow()
    expected = {
        "total_orders_in_quarter": LARGE_LINE_COUNT,
        "total_orders_in_month_cxp": 200,
        "mean_ratio_in_month_cxp": 1.0,
    }
    assert (
        seasonality.select(list(expected)).to_pylist() == [expected] * LARGE_LINE_COUNT
    )
    assert metrics.most_shuffled_to_a_task < LARGE_LINE_COUNT / 2


def test_aggregates_join_to_lines_within_and_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(histories, "MAX_BROADCAST_SUMMARIES", 2)
    lines = make_df(
        spark,
        "invoice_lines",
        make_ledger(make_line(1, 2, 1), make_line(1, 1, 2), make_line(1, 0, 1)),
    )
    enriched = histories.DistributedHistories(lines).with_order_count(
        "of_pair", ["customer_id", "product_id"]
    )
    enriched = enriched.with_date_count("of_invoice", ["customer_id", "invoice"])
    assert collect_sorted(enriched.lines, "line_id", "of_pair", "of_invoice") == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_limit_task_size_restores_session_config_on_error(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"})
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), limit_task_size(spark, 10**9):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "4000"
        )
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("one_partition_and_short_tasks", "no_broadcasts")
def test_pair_reorder_features_limit_task_size_under_customer_skew(
    spark, one_customer_dir
):
    with measured_reads(spark) as metrics:
        pair_features = features.pair_reorder_features(
            spark, one_customer_dir
        ).toArrow()
    assert (
        pair_features["cxp_times_bought"].to_pylist(),
        pair_features["median_quantity_cxp"].to_pylist(),
    ) == ([200] * 40, [1.0] * 40)
    assert metrics.most_shuffled_to_a_task < LARGE_LINE_COUNT / 2


@pytest.mark.usefixtures("one_partition_and_short_tasks", "no_broadcasts")
@pytest.mark.parametrize(
    ("folder", "n_pairs"),
    [("many_lines_dir", LARGE_LINE_COUNT), ("one_customer_dir", 40)],
)
def test_preference_score_limits_task_size(spark, request, folder, n_pairs):
    with measured_reads(spark) as metrics:
        scores = features.preference_score(
            spark, request.getfixturevalue(folder)
        ).toArrow()["preference_score"]
    assert (len(scores), scores.null_count) == (n_pairs, 0)
    assert metrics.most_shuffled_to_a_task < LARGE_LINE_COUNT / 2


@pytest.mark.usefixtures("one_partition_and_short_tasks", "no_broadcasts")
def test_product_statistics_limit_task_size_under_customer_skew(
    spark, one_customer_dir
):
    with measured_reads(spark) as metrics:
        product_stats = features.product_reorder_statistics(
            spark, one_customer_dir
        ).toArrow()
    assert (
        product_stats["median_cxp_times_bought_for_product"].to_pylist() == [200.0] * 40
    )
    assert metrics.most_shuffled_to_a_task < LARGE_LINE_COUNT / 2


@pytest.mark.usefixtures("one_partition_and_short_tasks", "no_broadcasts")
def test_weighted_medians_limit_task_size_for_large_histogram(spark):
    df = spark.range(LARGE_LINE_COUNT).selectExpr(
        "id % 40 AS shop", "id div 40 AS units", "2 AS weight"
    )
    with measured_reads(spark) as metrics:
        medians = collect_sorted(
            compute_weighted_medians(df, ["shop"], {"median": "units"}, df["weight"])
        )
    assert medians == [(shop, 99.5) for shop in range(40)]
    assert metrics.most_shuffled_to_a_task < LARGE_LINE_COUNT / 2


@pytest.mark.usefixtures("one_partition_and_short_tasks", "no_broadcasts")
def test_recommender_training_and_evaluation_limit_task_size(spark, many_lines_dir):
    with measured_reads(spark) as metrics:
        assert (
            recommendations.recommendation_run(spark, many_lines_dir).toArrow().num_rows
            == 200 * 10
        )
    assert metrics.most_shuffled_to_a_task < LARGE_LINE_COUNT / 2
