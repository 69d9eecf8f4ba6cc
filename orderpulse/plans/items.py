"""Item similarity jobs based on co-occurrence by user or by order."""

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import item_graph
from orderpulse.operators.cooccurrence import (
    find_nearest_items,
    compute_pair_similarities,
)
from orderpulse.operators.features.grains import ORDER_KEY, select_purchases
from orderpulse.sources.scratch import materialize
from orderpulse.sources.tables import read_table

NUM_NEIGHBOURS = 10


def similar_items_top(
    spark: SparkSession, data_dir: str, *, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by the Jaccard similarity of their users."""
    neighbours = find_nearest_items(
        compute_pair_similarities(read_table(spark, data_dir, "ratings"), ["user_id"]),
        k,
    )
    return neighbours.select(
        "item_id", "rank", "other_item_id", "cooccurrence", "jaccard"
    )


def item_families(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.2
) -> DataFrame:
    """Group items into connected components, linking pairs with a similarity of at least ``min_jaccard``."""
    ratings = read_table(spark, data_dir, "ratings")
    pairs = compute_pair_similarities(ratings, ["user_id"])
    return item_graph.find_connected_components(
        ratings.select("item_id").distinct(),
        pairs.filter(pairs["jaccard"] >= min_jaccard),
    )


def item_centrality(
    spark: SparkSession, data_dir: str, *, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Rank items by weighted PageRank on the nearest-neighbour graph, for cold-start recommendations."""
    items = read_table(spark, data_dir, "ratings").select("item_id").distinct()
    edges = materialize(similar_items_top(spark, data_dir, k=k), "suggestions")
    return item_graph.compute_pagerank(items, edges, "jaccard")


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two products co-occur in the same order, for cross-selling at order entry."""
    lines = select_purchases(read_table(spark, data_dir, "invoice_lines"))
    pairs = compute_pair_similarities(
        lines.withColumnRenamed("product_id", "item_id"), ORDER_KEY
    )
    return pairs.withColumnsRenamed(
        {"item_id": "product_id", "other_item_id": "other_product_id"}
    )
