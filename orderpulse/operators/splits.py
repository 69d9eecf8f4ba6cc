"""Reproducible train/test splits of ratings. Rows are deduplicated, and input order does not affect the result."""

from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.ordering import add_group_row_number
from orderpulse.operators.skew import HeavyGroups, attach
from orderpulse.sources.schemas import RATING_COLUMNS
from orderpulse.sources.scratch import materialize

# Default training fraction for each split strategy.
TRAIN_SHARES = {"chrono": 0.70, "random": 0.75, "stratified": 0.75}
DEFAULT_SEED = 42

_GROUPINGS = {"user": ("user_id", "item_id"), "item": ("item_id", "user_id")}


class Split(NamedTuple):
    """The training and test sets of a split."""

    train: DataFrame
    test: DataFrame


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split configuration. See :func:`assign_split` for the options."""

    kind: str = "chrono"
    train_share: float | None = None
    by: str = "user"
    seed: int = DEFAULT_SEED

    def sides(
        self, ratings: DataFrame, heavy_users: HeavyGroups | None = None
    ) -> DataFrame:
        """Return the deduplicated ratings with only the ``side`` column added."""
        return assign_split(ratings, **asdict(self), heavy_users=heavy_users).select(
            *RATING_COLUMNS, "side"
        )

    def stored(self, ratings: DataFrame) -> Split:
        """Return the training and test sets, materialized for reuse."""
        return split_train_test(materialize(self.sides(ratings), "split"))


def assign_split(
    ratings: DataFrame,
    kind: str = "chrono",
    train_share: float | None = None,
    by: str = "user",
    seed: int = DEFAULT_SEED,
    heavy_users: HeavyGroups | None = None,
) -> DataFrame:
    """Deduplicate the ratings and label each as ``train`` or ``test`` in the ``side`` column.

    ``chrono`` trains on the earliest fraction of each user's or item's rows, depending on ``by``, and
    ``stratified`` on a random fraction of them; both also add ``group_rows`` and ``group_train_rows``.
    ``random`` assigns each row independently. Pass precomputed ``heavy_users`` to skip the count in a split by user.
    """
    if kind not in TRAIN_SHARES:
        raise ValueError(f"unknown split {kind!r}; choose from {list(TRAIN_SHARES)}")
    if by not in _GROUPINGS:
        raise ValueError(f"cannot split by {by!r}; choose from {list(_GROUPINGS)}")
    fraction = TRAIN_SHARES[kind] if train_share is None else train_share
    if not 0 < fraction < 1:
        raise ValueError("train_share must lie between 0 and 1")

    def prepare_ratings(rows: DataFrame) -> DataFrame:
        deduplicated = rows.select(*RATING_COLUMNS).distinct()
        return (
            deduplicated
            if kind == "chrono"
            else deduplicated.withColumn("_draw", _deterministic_uniform(seed))
        )

    if kind == "random":
        return (
            prepare_ratings(ratings)
            .withColumn("side", _split_label(F.col("_draw") < fraction))
            .drop("_draw")
        )

    group_key, other_key = _GROUPINGS[by]
    order_by = ["epoch_s", other_key, "rating"]
    heavy = heavy_users if by == "user" else None
    return (
        add_group_row_number(
            ratings,
            [group_key],
            order_by if kind == "chrono" else ["_draw", *order_by],
            prepare_ratings,
            heavy,
        )
        .withColumn(
            "group_train_rows", F.rint(F.col("group_rows") * fraction).cast("bigint")
        )
        .withColumn(
            "side", _split_label(F.col("position") <= F.col("group_train_rows"))
        )
        .drop("position", "_draw")
    )


def mark_unknown_users(split_ratings: DataFrame) -> DataFrame:
    """Set ``side`` to ``unknown_user`` for the test rows of users who have no training rows."""
    users = split_ratings.groupBy("user_id").agg(
        F.bool_or(F.col("side") == "train").alias("_known")
    )
    joined = attach(split_ratings, users, ["user_id"])
    return joined.withColumn(
        "side", F.when(F.col("_known"), F.col("side")).otherwise("unknown_user")
    ).drop("_known")


def split_train_test(split_ratings: DataFrame) -> Split:
    """Separate the ratings into training and test DataFrames by their ``side`` column."""
    return Split(
        *(
            split_ratings.filter(F.col("side") == side).select(*RATING_COLUMNS)
            for side in Split._fields
        )
    )


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def _deterministic_uniform(seed: int) -> Column:
    """Hash the seed and the row to a uniform value in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *RATING_COLUMNS), 11) / float(
        2**53
    )
