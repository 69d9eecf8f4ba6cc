"""DuckDB SQL equivalents of the rating and train/test split jobs with their default options."""

from orderpulse.plans.features_sql import RATING_SIGNALS, implicit_rating_sql


def chronological_split_sql(
    ratings: str,
    group_key: str = "user_id",
    tiebreaker: str = "item_id",
    train_share: float = 0.7,
) -> str:
    """Build SQL that deduplicates ``ratings`` and assigns the earliest ``train_share`` of each group to training."""
    return f"""
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY {group_key} ORDER BY epoch_s, {tiebreaker}, rating)
                        <= round_even({train_share}::DOUBLE * count(*) OVER (PARTITION BY {group_key}), 0)
                   THEN 'train' ELSE 'test' END AS side
    FROM (SELECT DISTINCT * FROM {ratings})"""


_FALLBACK_SIGNALS = {
    "score_freq": (0.4, "ln(1 + total_transaction_dates_cxp)"),
    "score_recency": (0.21, "exp(-time_diff_customer / 60)"),
    "score_quantity": (0.11, "ln(1 + greatest(mean_quantity_cxp, 0))"),
    "score_monetary": (0.2, "greatest(coalesce(price, 0) - coalesce(cost, 0), 0)"),
}

IMPLICIT_RATING = implicit_rating_sql(
    "line_id, customer_id, product_id", RATING_SIGNALS
)

RATING_WITH_FALLBACKS = implicit_rating_sql("line_id", _FALLBACK_SIGNALS)

RATED_INTERACTIONS = f"""
SELECT DISTINCT customer_id AS user_id, product_id AS item_id, epoch_s, rating
FROM ({implicit_rating_sql("customer_id, product_id, epoch_s", RATING_SIGNALS)})"""

SPLIT_CHRONO_BY_USER = chronological_split_sql("ratings")

SPLIT_CHRONO_BY_ITEM = f"""
SELECT * REPLACE (CASE WHEN bool_or(side = 'train') OVER (PARTITION BY user_id) THEN side
                       ELSE 'unknown_user' END AS side)
FROM ({chronological_split_sql("ratings", "item_id", "user_id")})"""
