"""Select the shared prefixes that are most valuable to cache within a token budget."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.prefix_trie.trie import NODE_KEY_COLUMNS
from orderpulse.llm.rows import materialize_table
from orderpulse.operators.scans import SUM, apply_prefix_scans, so_far


def select_nodes_to_cache(nodes: DataFrame, max_tokens: int) -> DataFrame:
    """Return the most shared trie ``nodes``, unchanged, stopping before the first that would exceed ``max_tokens``.

    A node can only be reused together with its ancestors. No node has more conversations than its parent, so ordering
    by descending conversation count, then by depth and id, always selects ancestors first. Each cached token saves
    one read per additional conversation, so no other selection with the same token count saves more.

    Nodes with a single conversation save nothing and are never selected. The result is empty if no nodes are shared.
    """
    shared_df = nodes.filter("n_convs > 1").select(
        *NODE_KEY_COLUMNS, "tokens", (-F.col("n_convs")).alias("rarity")
    )
    single_group_df = materialize_table(shared_df, "shared-nodes").withColumn(
        "group", F.lit(0)
    )
    cumulative_df = apply_prefix_scans(
        single_group_df,
        ["group"],
        ["rarity", "depth", "conv_id"],
        {"used": so_far(SUM, "tokens")},
    )
    return nodes.join(
        cumulative_df.filter(F.col("used") <= max_tokens),
        list(NODE_KEY_COLUMNS),
        "left_semi",
    )
