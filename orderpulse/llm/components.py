"""Connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.rows import materialize_table
from orderpulse.operators.skew import attach


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. These root nodes have no output row.

    ``edges`` must have two columns of the same orderable type. Edge direction, duplicate edges, self-loops and
    edges with a null endpoint are ignored.

    In each iteration, a node selects its smallest neighbour as its parent. The edge to that parent is redirected
    to the grandparent, and every other edge is redirected to the parents of its endpoints (based on Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components"). Path lengths halve in each iteration, the
    edge count never grows, and no task collects a node's adjacency list. Every iteration is materialized.
    """
    src, dst = (F.col(name) for name in ("one", "other"))
    edges = edges.toDF("one", "other").filter(src != dst)
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize_table(edges.withColumn("moved", F.lit(True)), "edges")
    while not edges.filter("moved").isEmpty():
        edges = materialize_table(_redirect_edges_to_parents(edges), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def replace_with_component(
    df: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace each node in ``column`` with its component id."""
    joined = attach(df, components.toDF(column, "_component"), [column])
    return joined.withColumn(column, F.coalesce("_component", column)).drop(
        "_component"
    )


def _redirect_edges_to_parents(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    edges = attach(edges, parents.toDF("high", "high_parent"), ["high"])
    edges = attach(edges, parents.toDF("low", "low_parent"), ["low"])
    is_parent_edge = F.col("low") == F.col("high_parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    dst = F.coalesce("low_parent", "low")
    return (
        edges.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .agg(
            F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved")
        )
    )
