"""DuckDB reference queries for the evaluation jobs with their default options."""

from orderpulse.plans.ratings_sql import SPLIT_CHRONO_BY_USER
from orderpulse.plans.recommendations_sql import (
    top_k_unseen_sql,
    ranking_metrics_sql,
    scores,
)

_TIME_SPLIT = f"""
WITH sided AS MATERIALIZED ({SPLIT_CHRONO_BY_USER}),
train AS (SELECT * FROM sided WHERE side = 'train'),
test AS (SELECT * FROM sided WHERE side = 'test')"""

_HOLDOUT_RATINGS = (
    "(SELECT DISTINCT * FROM ratings WHERE epoch_s >= epoch(DATE '2024-09-01'))"
)

_PREDICTIONS = """(
    SELECT user_id, item_id, max(prediction) AS prediction
    FROM served_lists WHERE NOT isnan(prediction) GROUP BY ALL)"""

_SERVED = f"""(
    FROM (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS rank
          FROM {_PREDICTIONS})
    WHERE rank <= 10)"""

RECOMMENDER_EVALUATE = f"{_TIME_SPLIT} SELECT * FROM {ranking_metrics_sql(top_k_unseen_sql(scores('train')), 'test', 10, '10')}"

RECOMMENDER_COMPARISON = _TIME_SPLIT + " UNION ALL".join(
    f"""
    SELECT '{measure}' AS similarity, {decay} AS time_decay, user_count, precision_at_10, recall_at_10
    FROM {ranking_metrics_sql(top_k_unseen_sql(scores("train", measure, weight)), "test", 10, "10")}"""
    for measure in ("cooccurrence", "jaccard", "lift")
    for decay, weight in (("true", "affinity"), ("false", "latest_rating"))
)

RANKING_METRICS = " UNION ALL ".join(
    f"SELECT {k} AS k, * FROM {ranking_metrics_sql(_SERVED, _HOLDOUT_RATINGS, k, 'k')}"
    for k in (1, 5, 10)
)

RATING_ERRORS = f"""
SELECT count(*) AS pair_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       1 - avg(error * error) / nullif(var_pop(rating), 0) AS r_squared,
       1 - var_pop(error) / nullif(var_pop(rating), 0) AS explained_variance
FROM (SELECT rating, rating - prediction AS error FROM {_PREDICTIONS} JOIN {_HOLDOUT_RATINGS} USING (user_id, item_id))"""

HIT_REPORT = f"""
SELECT user_id, count(*) AS total_transactions, coalesce(any_value(listed), 0) AS total_recommendations,
       count(rank) AS total_correct
FROM {_HOLDOUT_RATINGS}
LEFT JOIN {_SERVED} USING (user_id, item_id)
LEFT JOIN (SELECT user_id, count(*) AS listed FROM {_SERVED} GROUP BY ALL) USING (user_id)
GROUP BY user_id"""

CATALOGUE_COVERAGE = f"""
SELECT product_id, product_name, count(rank) AS listed_users, avg(rank) AS mean_rank,
       listed_users / nullif((SELECT count(*) FROM {_SERVED}), 0) AS exposure_share,
       (SELECT count(DISTINCT user_id) FROM ratings WHERE item_id = product_id) AS rating_users
FROM products LEFT JOIN {_SERVED} ON item_id = product_id GROUP BY product_id, product_name"""
