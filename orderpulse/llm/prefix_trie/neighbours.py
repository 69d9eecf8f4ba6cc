"""Sort conversations lexicographically by turn and compute each one's longest common prefix with its predecessor.

A turn is identified by its fingerprint (``mark``), 128 bits of the SHA-256 of its role and text, so no text is
shuffled. A conversation is stored as a path: rows of at most ``TURNS_PER_BLOCK`` turns each, which bounds the row
size regardless of conversation length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.rows import materialize_table
from orderpulse.llm.texts import sanitize_text
from orderpulse.operators.ordering import add_global_row_number
from orderpulse.operators.scans import SUM, apply_prefix_scans, so_far
from orderpulse.operators.skew import attach

TURNS_PER_BLOCK = 512


def turn_fingerprint() -> Column:
    """Return the fingerprint of a row's ``role`` and ``text``. The role's length prefix keeps the input unambiguous."""
    role = sanitize_text("role")
    return F.substring(
        F.sha2(F.concat_ws(":", F.length(role), role, sanitize_text("text")), 256),
        1,
        32,
    )


def get_block_index(position: Column, block_size: int) -> Column:
    """Return the 0-based block index of a 1-based position. Position 0 maps to the first block."""
    return F.call_function("div", F.greatest(position - 1, F.lit(0)), F.lit(block_size))


def build_conversation_paths(
    turns_df: DataFrame,
    conversations_df: DataFrame | None,
    tokens: Column,
    block_size: int,
) -> DataFrame:
    """Materialize a table of ``conv_id``, ``block`` and ``turns`` (``depth``, ``mark``, ``tokens``, ``total``).

    ``total`` is the running token count, including the current turn. A conversation without turns has one empty block.
    """
    conv_id = F.col("conv_id").cast("bigint")
    token_count = F.coalesce(tokens.cast("bigint"), F.lit(0)).alias("tokens")
    fingerprints_df = turns_df.select(
        conv_id, "turn", turn_fingerprint().alias("mark"), token_count
    )
    if conversations_df is not None:
        fingerprints_df = fingerprints_df.unionByName(
            conversations_df.select(conv_id), allowMissingColumns=True
        )
    fingerprints_df = materialize_table(
        fingerprints_df.filter(conv_id.isNotNull()), "turns"
    )

    is_turn = F.col("mark").isNotNull()
    running_sums = {
        "depth": so_far(SUM, is_turn.cast("int")),
        "total": so_far(SUM, "tokens"),
    }
    numbered_df = apply_prefix_scans(
        fingerprints_df, ["conv_id"], ["turn", "mark"], running_sums
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.when(is_turn, F.struct("depth", "mark", "tokens", "total")))
    )
    by_block = numbered_df.groupBy(
        "conv_id", get_block_index(F.col("depth"), block_size).alias("block")
    )
    return materialize_table(by_block.agg(sorted_turns.alias("turns")), "paths")


def build_sorted_neighbours(paths_df: DataFrame, block_size: int) -> DataFrame:
    """Materialize each conversation's 1-based ``rank``, its ``length``, and its edge to the previous rank.

    The edge is the longest common prefix of the two conversations: ``edge_depth`` turns with ``edge_tokens`` tokens.
    A conversation sorts before any that it is a prefix of, and ties are broken by id.
    """
    ranked_df = attach(
        paths_df,
        add_global_row_number(
            _build_sort_keys(paths_df, block_size), ["key", "conv_id"], "rank"
        ).drop("key"),
        ["conv_id"],
    )
    previous_df = ranked_df.select(
        (F.col("rank") + 1).alias("rank"), "block", F.col("turns.mark").alias("earlier")
    )
    turn_matches = F.zip_with(
        "turns.mark",
        F.coalesce("earlier", F.array()),
        lambda left, right: left.eqNullSafe(right),
    )
    first_mismatch = F.get(
        "turns", (F.array_position(turn_matches, False) - 1).cast("int")
    )
    compared_df = ranked_df.join(previous_df, ["rank", "block"], "left").select(
        "rank",
        "conv_id",
        first_mismatch.alias("parting"),
        F.try_element_at("turns", F.lit(-1)).alias("last"),
    )
    length, total_tokens = (
        F.coalesce(F.max(name), F.lit(0)) for name in ("last.depth", "last.total")
    )
    edges_df = compared_df.groupBy("rank", "conv_id").agg(
        length.alias("length"),
        F.coalesce(F.min("parting.depth") - 1, length).alias("edge_depth"),
        F.coalesce(
            F.min(F.col("parting.total") - F.col("parting.tokens")), total_tokens
        ).alias("edge_tokens"),
    )
    return materialize_table(edges_df, "neighbours")


def _build_sort_keys(paths_df: DataFrame, block_size: int) -> DataFrame:
    """Build one bounded-length ``key`` per conversation that sorts in the same order as its turn fingerprints.

    While any conversation spans multiple blocks, each block is replaced by its rank among all blocks, and
    the ranks are regrouped into the blocks of a sequence that is ``block_size`` times shorter.
    """
    keys_df = paths_df.select(
        "conv_id", "block", F.array_join("turns.mark", "").alias("key")
    )
    max_block_index = paths_df.agg(F.max("block")).first()[0]
    while max_block_index:
        ranked_df = attach(
            keys_df,
            add_global_row_number(keys_df.select("key").distinct(), ["key"], "rank"),
            ["key"],
        )
        symbols = F.sort_array(
            F.collect_list(
                F.struct("block", F.lpad(F.hex("rank"), 16, "0").alias("symbol"))
            )
        )
        by_parent_block = ranked_df.groupBy(
            "conv_id", get_block_index(F.col("block") + 1, block_size)
        )
        keys_df = materialize_table(
            by_parent_block.agg(F.array_join(symbols["symbol"], "")).toDF(
                *keys_df.columns
            ),
            "sort-keys",
        )
        max_block_index //= block_size
    return keys_df.drop("block")
