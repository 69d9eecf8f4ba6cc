"""Tests for job chaining, shared output directories, and custom column names, types and settings."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpulse.models import item_similarity
from orderpulse.models.item_similarity import ItemRecommender, RecommenderSettings
from orderpulse.models.saving import ModelNotFittedError
from orderpulse.operators import purchase_log
from orderpulse.operators.splits import SplitSettings
from orderpulse.plans import (
    churn,
    churn_sql,
    evaluation,
    learning,
    recommendations,
    risk,
    streams,
)
from orderpulse.plans import ledger as ledger_jobs
from orderpulse.sources.schemas import SchemaError
from orderpulse.sources.tables import InputFolder, read_table
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.stopping import SimulatedCrash, stop
from tests.tables import (
    DAY_S,
    TODAY,
    make_export_row,
    make_df,
    make_ledger,
    make_line,
    write_tables,
)


def test_corrected_ledger_feeds_downstream_jobs(spark, tmp_path):
    tables = {
        "invoice_lines": make_ledger(make_line(1)),
        "customers": [(1, "loses the line"), (2, "gains it"), (3, "idle")],
    }
    correction = make_export_row(
        1, 1, customer_id="2", invoice_date=str(TODAY), quantity="1", price="7"
    )
    data_dir = write_tables(tmp_path, export_rows=[correction], **tables)
    for _ in range(2):
        assert collect_sorted(
            ledger_jobs.ledger_correction_run(spark, data_dir, output_dir=data_dir)
        ) == [
            (1, 1, 1, 0, 10, 0, 0.6, -0.8, 0, -1),
            (2, 1, 0, 1, 0, 7, -0.8, 0.6, -1, 0),
            (3, 0, 0, 0, 0, 0, -0.8, -0.8, -1, -1),
        ]
    corrected_input = InputFolder(
        data_dir, {"invoice_lines": f"{data_dir}/merged_lines"}
    )
    assert collect_sorted(
        risk.customer_risk(spark, corrected_input), "customer_id", "risk"
    ) == [(1, -0.8), (2, 0.6), (3, -0.8)]
    with pytest.raises(SchemaError, match="posted_at is missing"):
        churn.churn_backtest(spark, corrected_input)


def test_risk_scores_match_with_custom_column_names_and_types(spark, odd_dir, tmp_path):
    end_of_day = F.timestamp_seconds(
        F.unix_date("invoice_date").cast("bigint") * DAY_S + DAY_S - 1
    )
    lines = read_table(spark, odd_dir, "invoice_lines").withColumn(
        "sold_at", end_of_day
    )
    lines = lines.selectExpr(
        "int(customer_id) client",
        "sold_at",
        "smallint(quantity)",
        "cast(price AS decimal(10,2))",
    )
    lines.write.parquet(f"{tmp_path}/sales.parquet")
    column_mapping = {
        "invoice_lines": {"customer_id": "client", "invoice_date": "sold_at"}
    }
    mapped_input = InputFolder(
        odd_dir, {"invoice_lines": f"{tmp_path}/sales"}, column_mapping
    )
    assert_same_rows(
        risk.customer_risk(spark, mapped_input), risk.customer_risk(spark, odd_dir)
    )


def test_risk_change_is_null_after_missing_month(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_lines=[], customers=[(1, "idle")])
    history = risk.risk_history(spark, data_dir, months=[1, 3, 4])
    assert [
        change for _, change in collect_sorted(history, "as_of", "risk_change")
    ] == [None, None, 0.0]


def test_models_and_checkpoints_are_isolated_in_shared_output_dir(
    spark, odd_dir, tmp_path
):
    shared_options = {"output_dir": tmp_path}
    lift_settings = RecommenderSettings("lift", time_decay=False, normalize=False)
    recommendations.recommender_fit(
        spark, odd_dir, settings=lift_settings, **shared_options
    )
    evaluation.recommender_evaluate(spark, odd_dir, **shared_options)
    classifiers = (learning.churn_classifier, learning.reorder_classifier)
    for job, expected in [
        (job, job(spark, odd_dir, **shared_options)) for job in classifiers
    ]:
        assert_same_rows(job(spark, odd_dir, refit=False, **shared_options), expected)
    predictions = recommendations.recommender_predict(
        spark, odd_dir, refit=False, **shared_options
    )
    assert_same_rows(
        predictions, recommendations.recommend_lift_no_decay(spark, odd_dir)
    )
    with pytest.raises(ModelNotFittedError, match="'reorder', not 'item similarity'"):
        ItemRecommender.load(spark, tmp_path / "reorder_model")

    valid_line_count = (
        read_table(spark, odd_dir, "invoice_lines")
        .dropna(subset=["customer_id", "invoice_date"])
        .count()
    )
    for job in (streams.stream_dayorder_totals, streams.stream_active_spells):
        assert (
            job(spark, odd_dir, **shared_options).agg(F.sum("line_count")).first()[0]
            == valid_line_count
        )


def test_evaluation_uses_custom_settings_and_split(spark, odd_dir):
    settings = RecommenderSettings("cooccurrence", half_life_days=400)
    split = SplitSettings("stratified", 0.5, "item")
    train, test = split.stored(read_table(spark, odd_dir, "ratings"))
    (actual,) = collect_sorted(
        evaluation.recommender_evaluate(
            spark, odd_dir, k=3, settings=settings, split=split
        )
    )
    assert actual == pytest.approx(
        collect_sorted(
            ItemRecommender.fit(train, settings).evaluate(test, 3).drop("k")
        )[0]
    )


def test_incumbent_model_stays_released_after_tie_or_crash(
    spark, tmp_path, monkeypatch
):
    rows = [
        (user, (user + step) % 6, step, 3.0) for user in range(12) for step in range(4)
    ]
    ratings = make_df(spark, "ratings", rows).selectExpr(
        "string(user_id) who", "item_id what", "epoch_s", "rating stars"
    )
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    incumbent_settings = RecommenderSettings("lift", time_decay=False, normalize=False)
    options = {
        "user": "who",
        "item": "what",
        "rating": "stars",
        "split": SplitSettings("random"),
        "k": 2,
    }
    options |= {
        "incumbent": incumbent_settings,
        "challenger": RecommenderSettings("lift", time_decay=False),
        "output_dir": tmp_path,
    }
    result = recommendations.recommender_release(spark, tmp_path, **options)
    assert (
        collect_sorted(
            result.selectExpr("released", "incumbent_ndcg = challenger_ndcg tie")
        )
        == [("incumbent", True)] * 24
    )

    monkeypatch.setattr(item_similarity, "with_similarities", stop)
    with pytest.raises(SimulatedCrash):
        ItemRecommender.fit(
            make_df(spark, "ratings", rows[:1]), path=tmp_path / "released_model"
        )
    released_model = ItemRecommender.load(spark, tmp_path / "released_model")
    assert (
        released_model.settings == incumbent_settings
        and released_model.affinity.count() == len(rows)
    )


@pytest.mark.parametrize(
    ("time_type", "bound", "silence"), [("timestamp", 1.0, 3), ("date", 1.5, 4)]
)
def test_event_log_churn_counts_elapsed_days_with_string_ids(
    spark, tmp_path, configure, time_type, bound, silence
):
    configure({"spark.sql.session.timeZone": "UTC"})
    events = [
        ("9", 23, 100),
        ("9", 25, 100),
        ("9", 74, 1),
        ("10", 25, 5),
        ("10", 74, 5),
        ("10", 120, 5),
        ("x", 168, 5),
    ]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    rows = [
        (customer_id, start + dt.timedelta(hours=hour), Decimal(amount))
        for customer_id, hour, amount in events
    ]
    event_log = spark.createDataFrame(
        rows, "who string, at timestamp, paid decimal(5,0)"
    )
    event_log.withColumn("at", F.col("at").cast(time_type)).write.parquet(
        f"{tmp_path}/log.parquet"
    )
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    options = {"table": "log", "customer": "who", "time": "at", "purchase_when": {}}
    assert collect_sorted(
        churn.event_log_churn(spark, tmp_path, amount="paid", **options)
    ) == [
        ("10", 3, 0.0, 2, -1, 0),
        ("9", 3, bound, silence, -1, 1),
        ("x", 1, 0.0, 0, 0, 0),
    ]
    with pytest.raises(SchemaError, match="^who must be a column of numbers$"):
        churn.event_log_churn(spark, tmp_path, amount="who", **options)


def test_block_partitioned_windows_match_full_history_windows(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(purchase_log, "BLOCK_ORDERS", 5)
    assert_same_rows(
        churn.event_log_churn(spark, odd_dir),
        run_sql(odd_dir, churn_sql.EVENT_LOG_CHURN),
    )
