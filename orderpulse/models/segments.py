"""K-means customer segmentation on recency, order count, distinct product count and revenue."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import clamped_log1p, sum_money
from orderpulse.operators.scaling import with_min_max_scaled
from orderpulse.sources.scratch import materialize

MEASURES = ("days_from_last_order", "order_count", "product_count", "revenue")

# K-means can converge to a poor local optimum, so run it several times and keep the lowest-cost model.
NUM_INITIALISATIONS = 3


def compute_customer_measures(lines: DataFrame) -> DataFrame:
    """Compute days since the last order, order count, distinct product count and revenue per customer."""
    latest_date = lines.agg(F.max("invoice_date")).scalar()
    orders = lines.groupBy("customer_id", "invoice", "invoice_date").agg(
        F.sum("price").alias("price")
    )
    customers = orders.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count("*").alias("order_count"),
        sum_money("price").alias("revenue"),
    )
    product_counts = lines.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    measures_df = customers.join(product_counts, "customer_id").withColumn(
        "days_from_last_order", F.datediff(latest_date, "_last")
    )
    return measures_df.select("customer_id", *MEASURES)


def assign_segments(customers: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a zero-based ``segment`` for each customer. Measures are log-transformed and min-max scaled first."""
    customers = materialize(customers, "customer-measures")
    log_features = {f"_{name}": clamped_log1p(F.col(name)) for name in MEASURES}
    features_df = with_min_max_scaled(customers, log_features)
    num_segments = min(
        num_segments, features_df.select(*log_features).distinct().count()
    )
    if num_segments < 2:
        return customers.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(features_df)

    @inheritable_thread_target(customers.sparkSession)
    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed + seed_offset,
            maxIter=50,
            tol=2e-3,
            predictionCol="segment",
        ).fit(features_df)

    with ThreadPoolExecutor(NUM_INITIALISATIONS) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(NUM_INITIALISATIONS)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(features_df).select(*customers.columns, "segment")
