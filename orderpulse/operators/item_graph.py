"""Connected components and PageRank for the item similarity graph.

Both algorithms iterate over joins and aggregations. Intermediate state is checkpointed to shared storage,
which truncates the query plan and preserves progress if an executor is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.skew import attach
from orderpulse.sources.scratch import materialize

# Probability that the random walk follows an edge instead of teleporting to a random item.
DAMPING_FACTOR = 0.85

# Number of PageRank iterations between convergence checks.
ITERATIONS_PER_CHECK = 8


def find_connected_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``item_id`` with the minimum id (``family_id``) and the size of its connected component.

    Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond") until each component is a star rooted at its minimum id. Long
    paths shrink by a constant factor per iteration, and the edge count never grows.
    """
    endpoints = ("item_id", "other_item_id")
    edges = links.select(
        F.greatest(*endpoints).alias("high"),
        F.least(*endpoints).alias("low"),
        F.lit(True).alias("moved"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")), "family-links")
    while not edges.filter("moved").isEmpty():
        edges = materialize(_small_star(_large_star(edges)), "family-links")

    roots = edges.select(F.col("high").alias("item_id"), "low")
    components = items.join(roots, "item_id", "left").select(
        "item_id", F.coalesce("low", "item_id").alias("family_id")
    )
    component_sizes = edges.groupBy(F.col("low").alias("family_id")).agg(
        (F.count("*") + 1).alias("family_size")
    )
    return attach(components, component_sizes, ["family_id"]).fillna({"family_size": 1})


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    is_rewired = F.col("lowest").isNotNull().alias("moved")
    return attach(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low"), is_rewired
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each vertex's edge to its minimum neighbour and rewire its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_rewiring = F.col("low") != F.col("lowest")
    rewired_edges = attach(edges, min_neighbours, ["high"]).select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def compute_pagerank(
    items: DataFrame, links: DataFrame, weight_col: str, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the in-degree (``in_links``) and weighted PageRank (``centrality``) of each ``item_id``.

    Scores are scaled so that every item receives ``1 - DAMPING_FACTOR`` from teleportation. Dangling nodes
    only add to the uniform teleport term, which the final normalization to a sum of 1 accounts for. Once no
    score changes by more than ``e * (1 - DAMPING_FACTOR)`` in an iteration, all have a relative error of at
    most ``e``. Iteration stops when this bound makes the normalized result accurate to within ``tolerance``.
    """
    out_weights = links.groupBy("item_id").agg(F.sum(weight_col).alias("_out"))
    transitions = links.join(out_weights, "item_id").select(
        "item_id",
        "other_item_id",
        (DAMPING_FACTOR * F.col(weight_col) / F.col("_out")).alias("share"),
    )
    # Zero-weight self-loops keep items with no incoming edges in the state table.
    self_loops = items.select(
        "item_id", F.col("item_id").alias("other_item_id"), F.lit(0.0).alias("share")
    )
    graph = materialize(transitions.unionByName(self_loops), "walk-links")

    edge_weight = F.col("share")
    incoming_edges = graph.groupBy(F.col("other_item_id").alias("item_id"))
    state = incoming_edges.agg(
        (1 - DAMPING_FACTOR + F.sum(edge_weight)).alias("visits"),
        (F.sum(edge_weight) - DAMPING_FACTOR).alias("change"),
    )
    while not state.filter(
        F.abs("change") > tolerance / 2 * (1 - DAMPING_FACTOR)
    ).isEmpty():
        for _ in range(ITERATIONS_PER_CHECK):
            state = (
                graph.join(state, "item_id")
                .groupBy(F.col("other_item_id").alias("item_id"))
                .agg(
                    (1 - DAMPING_FACTOR + F.sum(edge_weight * F.col("visits"))).alias(
                        "visits"
                    ),
                    F.sum(edge_weight * F.col("change")).alias("change"),
                )
            )
        state = materialize(state, "walk-state")

    in_degrees = incoming_edges.agg((F.count("*") - 1).alias("in_links"))
    centrality = F.col("visits") / state.agg(F.sum("visits")).scalar()
    return in_degrees.join(state, "item_id").select(
        "item_id", "in_links", centrality.alias("centrality")
    )
