"""DuckDB SQL equivalents of the recommendation jobs with their default options."""

from orderpulse.plans.items_sql import similarities
from orderpulse.plans.ratings_sql import RATED_INTERACTIONS, chronological_split_sql

# Round scores to about twelve significant digits so that floating-point summation order does not affect ranks.
_ROUNDED_SCORE_DESC = "score * 2049 - (score * 2049 - score) DESC"


def affinities_sql(ratings: str, half_life_days: int = 30) -> str:
    """Build SQL for the time-decayed affinity, unit affinity and latest rating per user-item pair in ``ratings``."""
    return f"""(
        SELECT user_id, item_id, sum(rating * weight) AS affinity, sum(weight) AS unit_affinity,
               last(rating ORDER BY epoch_s, rating) AS latest_rating
        FROM (SELECT *, pow(2, (epoch_s - max(epoch_s) OVER ()) / {half_life_days * 86400}) AS weight
              FROM (SELECT DISTINCT user_id, item_id, epoch_s, rating FROM {ratings}))
        GROUP BY ALL)"""


def scores(
    ratings: str,
    similarity: str = "jaccard",
    weight_column: str = "affinity",
    half_life_days: int = 30,
) -> str:
    """Build SQL that scores items similar to those each user has rated, and flags the ones already seen."""
    return f"""(
        SELECT user_id, other_item_id AS item_id, sum({weight_column} * {similarity}) AS score,
               sum(unit_affinity * {similarity}) AS unit_score, bool_or(a.item_id = other_item_id) AS seen
        FROM {affinities_sql(ratings, half_life_days)} a JOIN {similarities(ratings)} USING (item_id)
        GROUP BY user_id, other_item_id)"""


def top_k_unseen_sql(
    candidates: str, k: int = 10, owner: str = "user_id", listed: str = "item_id"
) -> str:
    """Build SQL for the top ``k`` unseen candidates with a positive score, partitioned by the ``owner`` column."""
    return f"""(
        SELECT {owner}, (row_number() OVER (PARTITION BY {owner} ORDER BY {_ROUNDED_SCORE_DESC}, {listed}))::INT AS rank,
               {listed}, score
        FROM {candidates} WHERE NOT seen AND score > 0 QUALIFY rank <= {k})"""


def ranking_metrics_sql(
    recommendations: str, ground_truth: str, k: int, suffix: str
) -> str:
    """Build SQL for MAP, NDCG, precision and recall at ``k``, with column names ending in ``suffix``."""
    return f"""(
        WITH lists AS MATERIALIZED {recommendations},
        truth AS (SELECT DISTINCT user_id, item_id FROM {ground_truth}),
        hits AS (
            SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS hits_so_far
            FROM lists JOIN truth USING (user_id, item_id) WHERE rank <= {k}),
        users AS (
            SELECT wanted, count(rank) AS found, coalesce(sum(hits_so_far / rank), 0) AS precisions,
                   coalesce(sum(1 / ln(1 + rank)), 0) AS gain
            FROM (SELECT user_id, count(*) AS wanted FROM truth SEMI JOIN lists USING (user_id) GROUP BY ALL)
            LEFT JOIN hits USING (user_id) GROUP BY user_id, wanted)
        SELECT count(*) AS user_count, avg(precisions / wanted) AS map_at_{suffix},
               avg(gain / list_sum([1 / ln(1 + r) FOR r IN generate_series(1, least(wanted, {k}))]))
                   AS ndcg_at_{suffix},
               avg(found / {k}) AS precision_at_{suffix}, avg(found / wanted) AS recall_at_{suffix}
        FROM users)"""


def normalised_recommendations_sql(ratings: str) -> str:
    return f"""(
        WITH scored AS MATERIALIZED {scores(ratings)},
        ranges AS (
            SELECT user_id, max(unit_score) AS unit_max,
                   CASE WHEN count(*) = (SELECT count(DISTINCT item_id) FROM {ratings}) THEN min(unit_score)
                        ELSE 0 END AS unit_min,
                   (SELECT min(affinity) FROM {affinities_sql(ratings)}) AS low,
                   (SELECT max(affinity) FROM {affinities_sql(ratings)}) AS high
            FROM scored GROUP BY user_id)
        SELECT user_id, rank, item_id,
               low + (score - low * unit_min) / nullif(high * unit_max - low * unit_min, 0) * (high - low) AS prediction
        FROM {top_k_unseen_sql("scored")} JOIN ranges USING (user_id))"""


USER_AFFINITY = f"SELECT * FROM {affinities_sql('ratings')}"

RECOMMENDER_FIT = f"SELECT * FROM {similarities('ratings')}"

RECOMMENDER_PREDICT = f"SELECT * FROM {normalised_recommendations_sql('ratings')}"

RECOMMEND_LIFT_NO_DECAY = f"""
SELECT user_id, rank, item_id, score AS prediction FROM {top_k_unseen_sql(scores("ratings", "lift", "latest_rating"))}"""

ITEM_PROSPECTS = f"SELECT * FROM {top_k_unseen_sql(scores('ratings'), owner='item_id', listed='user_id')}"

RECOMMEND_WITH_FALLBACK = f"""
WITH popularity AS (SELECT item_id, count(DISTINCT user_id) AS users FROM ratings GROUP BY ALL),
offers AS (SELECT customer_id AS user_id, unnest((SELECT list(item_id) FROM popularity)) AS item_id FROM customers)
SELECT user_id AS customer_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY {_ROUNDED_SCORE_DESC}, CASE WHEN score = 0 THEN users END DESC, item_id))::INT AS rank,
       item_id, score, CASE WHEN score > 0 THEN 'model' ELSE 'popular' END AS origin
FROM (SELECT user_id, item_id, users, coalesce(score, 0) AS score
      FROM offers JOIN popularity USING (item_id) LEFT JOIN {scores("ratings")} USING (user_id, item_id)
      WHERE seen IS NOT TRUE)
QUALIFY rank <= 10"""

WINBACK_OFFERS = f"""
SELECT customer_id, customer_name, risk, rank, item_id, score
FROM customers
JOIN (SELECT customer_number AS customer_id, min(risk) AS risk FROM risk_table WHERE risk < 0.7 GROUP BY ALL)
USING (customer_id)
JOIN {top_k_unseen_sql(scores("ratings"), 3)} ON user_id = customer_id"""

RECOMMENDATION_RUN = f"""
WITH sided AS MATERIALIZED ({chronological_split_sql(f"({RATED_INTERACTIONS})")}),
train AS (SELECT * FROM sided WHERE side = 'train'),
later AS (SELECT user_id, list(item_id) AS items FROM sided WHERE side = 'test' GROUP BY ALL)
SELECT user_id AS customer_id, rank, item_id AS product_id, prediction, list_contains(items, item_id) AS hit
FROM {normalised_recommendations_sql("train")} JOIN later USING (user_id)"""


def _release_ndcg_sql(half_life_days: int) -> str:
    return f"(SELECT ndcg_at_k FROM {ranking_metrics_sql(top_k_unseen_sql(scores('train', half_life_days=half_life_days)), 'test', 10, 'k')})"


RECOMMENDER_RELEASE = f"""
WITH sided AS MATERIALIZED ({chronological_split_sql("ratings", "item_id", "user_id", 0.8)}),
train AS (SELECT * FROM sided WHERE side = 'train'),
test AS (SELECT * FROM sided WHERE side = 'test'),
verdict AS (
    SELECT if(challenger_ndcg > incumbent_ndcg, 'challenger', 'incumbent') AS released, *
    FROM (SELECT {_release_ndcg_sql(30)} AS incumbent_ndcg, {_release_ndcg_sql(180)} AS challenger_ndcg))
FROM (SELECT *, 'incumbent' AS released FROM {top_k_unseen_sql(scores("ratings"))}
      UNION ALL SELECT *, 'challenger' FROM {top_k_unseen_sql(scores("ratings", half_life_days=180))})
JOIN verdict USING (released)"""
