"""Tests for train/test splits."""

import math

import pytest
from pyspark.sql import functions as F

from orderpulse.operators import splits
from orderpulse.plans import ratings as jobs
from orderpulse.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import make_df


def count_rows_and_train(grouped) -> list:
    return grouped.agg(F.count("*"), F.count_if(F.col("side") == "train")).collect()


def test_train_counts_round_half_to_even(spark):
    ratings_df = make_df(
        spark,
        "ratings",
        [
            (n_rows, 1, epoch_s, 3.0)
            for n_rows in (1, 5, 15, 45)
            for epoch_s in range(n_rows)
        ]
        * 2,
    )
    train_df, test_df = splits.split_train_test(splits.assign_split(ratings_df))
    assert collect_sorted(train_df.groupBy("user_id").count()) == [
        (1, 1),
        (5, 4),
        (15, 10),
        (45, 31),
    ]
    assert collect_sorted(
        test_df.groupBy("user_id").agg(F.min("epoch_s").alias("first"))
    ) == [(5, 4), (15, 10), (45, 31)]


@pytest.mark.parametrize(
    "options", [{"kind": "alphabetic"}, {"by": "manager"}, {"train_share": 1.0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        splits.assign_split(make_df(spark, "ratings", []), **options)


@pytest.mark.parametrize("kind", ["random", "stratified"])
def test_split_depends_on_seed_not_partitioning(spark, odd_dir, kind):
    ratings_df = read_table(spark, odd_dir, "ratings")
    split_df = splits.assign_split(ratings_df, kind, seed=1)
    assert_same_rows(
        splits.assign_split(ratings_df.repartition(5), kind, seed=1), split_df
    )
    assert_same_rows(split_df.select(*ratings_df.columns), ratings_df.distinct())
    assert collect_sorted(
        splits.assign_split(ratings_df, kind, seed=2)
    ) != collect_sorted(split_df)


@pytest.mark.parametrize("job", [jobs.split_random, jobs.split_stratified])
def test_random_splits_are_unbiased_by_user_item_month_and_rating(
    spark, medium_dir, job
):
    split_df = job(spark, medium_dir)
    for group_key in (
        F.lit("all"),
        "user_id",
        "item_id",
        F.floor(F.col("epoch_s") / 2_592_000),
        F.floor("rating"),
    ):
        for _, n_rows, n_train in count_rows_and_train(split_df.groupBy(group_key)):
            assert abs(n_train - 0.75 * n_rows) <= 3 * math.sqrt(n_rows) + 1


@pytest.mark.usefixtures("tight_limits")
def test_stratified_split_is_exact_for_every_user(spark, odd_dir):
    grouped_by_user = jobs.split_stratified(spark, odd_dir).groupBy(
        "user_id", "user_rows", "user_train_rows"
    )
    for _, reported_n_rows, reported_n_train, n_rows, n_train in count_rows_and_train(
        grouped_by_user
    ):
        assert (reported_n_rows, reported_n_train, n_train) == (
            n_rows,
            round(0.75 * n_rows),
            round(0.75 * n_rows),
        )
