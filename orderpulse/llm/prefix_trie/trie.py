"""Prefix trie over a table of conversations, exposed as tables of its nodes and each conversation's terminal node."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.prefix_trie.forest import (
    FAN_IN,
    CONVERSATIONS_PER_SECTION,
    branches,
)
from orderpulse.llm.prefix_trie.neighbours import (
    TURNS_PER_BLOCK,
    get_block_index,
    build_conversation_paths,
    build_sorted_neighbours,
    turn_fingerprint,
)
from orderpulse.llm.texts import sanitize_text
from orderpulse.operators.skew import attach, spread

# A node is keyed by its smallest member id and its depth.
NODE_KEY_COLUMNS = ("conv_id", "depth")

_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TriePartitionConfig:
    """Partitioning settings for building the trie. They do not affect the result."""

    block_turns: int = TURNS_PER_BLOCK
    section_conversations: int = CONVERSATIONS_PER_SECTION
    fan_in: int = FAN_IN

    def __post_init__(self):
        if min(self.block_turns, self.fan_in) < 2 or self.section_conversations < 1:
            raise ValueError(
                "blocks need two turns, sections a conversation, and merges two sections"
            )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    A training or serving job that traverses the trie reads each node's turn once instead of once per member.
    """

    paths: DataFrame
    neighbours: DataFrame
    branches: DataFrame
    layout: TriePartitionConfig

    @classmethod
    def build(
        cls,
        turns_df: DataFrame,
        conversations_df: DataFrame | None = None,
        tokens: Column | None = None,
        layout: TriePartitionConfig = TriePartitionConfig(),
    ) -> "PrefixTrie":
        """Build the trie from ``turns_df``, which has an integer ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conversations_df`` may list additional ids in ``conv_id``; those without turns belong only to the root.
        ``tokens`` computes a turn's size from its role and text, and defaults to the text length in code points.

        A null role or text is treated as empty, a null turn sorts first, and rows with a null ``conv_id`` are dropped.
        Every row counts as a turn, including duplicates. Turns with the same number are ordered by fingerprint, so
        identical sets of rows produce identical conversations. Texts and conversations may have any length. Other
        columns are ignored. With no conversations the trie has no nodes, not even a root.
        """
        tokens = F.length(sanitize_text("text")) if tokens is None else tokens
        paths_df = build_conversation_paths(
            turns_df, conversations_df, tokens, layout.block_turns
        )
        neighbours_df = build_sorted_neighbours(paths_df, layout.block_turns)
        return cls(
            paths_df,
            neighbours_df,
            branches(neighbours_df, layout.section_conversations, layout.fan_in),
            layout,
        )

    def nodes(self) -> DataFrame:
        """Return one row per node, including the root at depth 0. The parent is ``parent_conv_id`` at ``depth - 1``.

        ``n_convs`` counts the node's members, ``n_children`` its children and ``n_leaves`` the leaves of its
        subtree. ``saved_tokens`` is the number of tokens saved by reading the node and each descendant only once.
        ``mark`` and ``tokens`` describe its last turn. Its members have consecutive ranks starting at ``first_rank``.
        """
        block_size = self.layout.block_turns
        depth = F.col("depth")
        top_depth = F.col("top")
        bottom_depth = F.col("bottom")
        chains_df = self._with_node_at(
            self.branches.withColumnRenamed("depth", "bottom"), "parent_depth"
        )
        chains_df = chains_df.withColumn("top", F.col("parent_depth") + 1)
        chain_blocks_df = chains_df.withColumn(
            "block",
            F.explode(
                F.sequence(
                    get_block_index(top_depth, block_size),
                    get_block_index(bottom_depth, block_size),
                )
            ),
        )
        block_offset = F.col("block") * block_size
        start_depth = F.when(
            block_offset > 0, F.greatest(top_depth, block_offset + 1)
        ).otherwise(top_depth)
        depths = F.explode(
            F.sequence(start_depth, F.least(bottom_depth, block_offset + block_size))
        )
        nodes_df = chain_blocks_df.join(self.paths, ["conv_id", "block"]).withColumn(
            "depth", depths
        )

        turn = F.get("turns", (depth - block_offset - 1).cast("int"))
        ancestor_tokens = F.coalesce(turn["total"] - turn["tokens"], F.lit(0))
        return nodes_df.select(
            *NODE_KEY_COLUMNS,
            F.when(depth == top_depth, F.col("node"))
            .otherwise(F.col("conv_id"))
            .alias("parent_conv_id"),
            "n_convs",
            F.when(depth == bottom_depth, F.col("n_children"))
            .otherwise(1)
            .alias("n_children"),
            F.greatest("leaves_below", F.lit(1)).alias("n_leaves"),
            (F.col("shared_tokens") - (F.col("n_convs") - 1) * ancestor_tokens).alias(
                "saved_tokens"
            ),
            turn["mark"].alias("mark"),
            F.coalesce(turn["tokens"], F.lit(0)).alias("tokens"),
            F.col("rank").alias("first_rank"),
        )

    def nodes_with_texts(self, turns_df: DataFrame) -> DataFrame:
        """Return :meth:`nodes` with each last turn's ``role`` and ``text``, joined from the trie's input rows."""
        texts_df = turns_df.select(
            turn_fingerprint().alias("mark"),
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        return attach(self.nodes(), texts_df.distinct(), ["mark"])

    def endings(self) -> DataFrame:
        """Return the terminal node of each conversation (``member``) and its ``rank`` in trie traversal order."""
        members_df = self.neighbours.select(
            F.col("conv_id").alias("member"), "rank", "length"
        )
        terminals_df = self._with_node_at(members_df, "length")
        return terminals_df.select(
            "member",
            F.col("node").alias("conv_id"),
            F.col("length").alias("depth"),
            "rank",
        )

    def ending_digests(self) -> DataFrame:
        """Return each terminal node's ``n_ends`` and the SHA-256 of the ascending, comma-joined ids that end there.

        The ids are serialized in one chunk per section. A digest must be computed sequentially, so each node's
        chunks are then streamed through the hash in order, without being collected in memory.
        """
        section = get_block_index(
            F.col("rank"), self.layout.section_conversations
        ).alias("section")
        serialized_ids = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        ).cast("binary")
        chunks_df = (
            self.endings()
            .groupBy(*NODE_KEY_COLUMNS, section)
            .agg(F.count("*").alias("n_ends"), serialized_ids.alias("ids"))
        )
        sorted_df = (
            chunks_df.repartition(*NODE_KEY_COLUMNS)
            .sortWithinPartitions(*NODE_KEY_COLUMNS, "section")
            .drop("section")
        )
        return sorted_df.mapInArrow(
            _compute_digest_batches,
            "conv_id bigint, depth bigint, n_ends bigint, ends_sha256 string",
        )

    def _with_node_at(self, df: DataFrame, depth_col: str) -> DataFrame:
        """Add ``node``: the smallest member of the branch that ends at the row's ``depth_col`` and covers its ``rank``.

        Branches at the same depth cover disjoint rank ranges, so the match is the last one starting at or before the
        row. Each branch is replicated to every section it overlaps, which keeps each window within one section.
        """
        section_size = self.layout.section_conversations
        rank = F.col("rank")
        overlapping_sections = F.sequence(
            get_block_index(rank, section_size),
            get_block_index(rank + F.col("n_convs") - 1, section_size),
        )
        branch_starts_df = self.branches.select(
            F.explode(overlapping_sections).alias("section"),
            F.col("depth").alias(depth_col),
            rank,
            F.col("conv_id").alias("node"),
        )
        probe_df = df.withColumns(
            {"section": get_block_index(rank, section_size), "asks": F.lit(True)}
        )
        running_window = (
            Window.partitionBy("section", depth_col)
            .orderBy("rank", "asks")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        combined_df = probe_df.unionByName(branch_starts_df, allowMissingColumns=True)
        return (
            combined_df.withColumn("node", F.last("node", True).over(running_window))
            .filter("asks")
            .drop("section", "asks")
        )


def restore_turns(
    nodes_df: DataFrame,
    endings_df: DataFrame,
    layout: TriePartitionConfig = TriePartitionConfig(),
) -> DataFrame:
    """Reconstruct the turns of the conversations in ``endings_df`` from nodes with texts. Turns are numbered from 0.

    Each node's turn is exploded over its members' rank range, so no path traversal is needed at any depth. Long ranges
    are split into sections and repartitioned before being exploded. Conversations without turns produce no rows.
    """
    section_size = layout.section_conversations
    last_rank = F.col("first_rank") + F.col("n_convs") - 1
    sections_df = nodes_df.filter("depth > 0").withColumn(
        "start", F.explode(F.sequence("first_rank", last_rank, F.lit(section_size)))
    )
    ranks = F.explode(
        F.sequence("start", F.least(last_rank, F.col("start") + section_size - 1))
    ).alias("rank")
    turns_df = spread(sections_df, ["start", "depth"]).select(
        ranks, (F.col("depth") - 1).alias("turn"), "role", "text"
    )
    return (
        endings_df.select("rank", F.col("member").alias("conv_id"))
        .join(turns_df, "rank")
        .drop("rank")
    )


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for node_key, node_chunks in groupby(chunks, itemgetter(0, 1)):
            digest, n_ends = hashlib.sha256(), 0
            for *_, count, ids in node_chunks:
                digest.update(b"," + ids if n_ends else ids)
                n_ends += count
            yield *node_key, n_ends, digest.hexdigest()

    rows = iter_digests()
    while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch_rows)],
            [*NODE_KEY_COLUMNS, "n_ends", "ends_sha256"],
        )
