"""Test the union-find trie against a reference built by inserting every prefix. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.llm import jobs
from orderpulse.llm.prefix_trie.cache import select_nodes_to_cache
from orderpulse.llm.prefix_trie.forest import Component, contract_components
from orderpulse.llm.prefix_trie.trie import (
    PrefixTrie,
    TriePartitionConfig,
    restore_turns,
)
from orderpulse.llm.rows import read_corpus_table
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from orderpulse.sources.tables import OutputFolder
from tests.comparing import collect_sorted
from tests.llm.corpus import generate_text, table, add_conflicting_columns

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

# Small enough that conversations span many blocks and the forests are merged over several levels.
SMALL_LAYOUT = TriePartitionConfig(block_turns=3, section_conversations=5, fan_in=4)


def make_turns_df(spark, rows):
    return table(spark, "conv_id bigint, turn bigint, role string, text string", rows)


def build(
    spark, conversations: dict[int, tuple], layout: TriePartitionConfig
) -> PrefixTrie:
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = table(
        spark, "conv_id bigint", [(conv_id,) for conv_id in conversations]
    )
    return PrefixTrie.build(make_turns_df(spark, rows), conv_ids_df, layout=layout)


def build_reference_trie(
    conversations: dict[int, tuple],
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected trie nodes and the digests of the nodes where conversations end."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = {
        prefix: sum(other[:-1] == prefix for other in conv_ids_by_prefix if other)
        for prefix in conv_ids_by_prefix
    }
    nodes, digests = [], []
    for prefix, conv_ids in conv_ids_by_prefix.items():
        subtree = [
            other for other in conv_ids_by_prefix if other[: len(prefix)] == prefix
        ]
        n_leaves = sum(child_counts[other] == 0 for other in subtree)
        saved_tokens = sum(
            (len(conv_ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        parent_conv_id = conv_ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_conv_id,
                len(conv_ids),
                child_counts[prefix],
                n_leaves,
                saved_tokens,
            )
        )
        if ending_ids := [
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        ]:
            digests.append(
                (
                    conv_ids[0],
                    len(prefix),
                    len(ending_ids),
                    hashlib.sha256(",".join(ending_ids).encode()).hexdigest(),
                )
            )
    return sorted(nodes), sorted(digests)


def random_conversations(seed: int, count: int) -> dict[int, tuple]:
    """Generate short conversations, duplicates (a third of count) and branches at increasing depths of a long one."""
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("user", "héllo 🙂"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    long_conv = tuple(rng.choices(turns, k=30))
    paths = [tuple(rng.choices(turns, k=rng.randint(0, 6))) for _ in range(count // 2)]
    paths += [long_conv[:2]] * (count // 3) + [
        long_conv[:length] + (turns[length % 2],) for length in range(0, 31, 2)
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(paths)), paths))


@pytest.mark.parametrize("layout", [TriePartitionConfig(), SMALL_LAYOUT])
def test_trie_matches_reference_implementation(spark, layout):
    conversations = random_conversations(1, 90)
    trie = build(spark, conversations, layout)
    expected_nodes, expected_digests = build_reference_trie(conversations)
    assert collect_sorted(trie.nodes(), *NODE_COLUMNS) == expected_nodes
    assert collect_sorted(trie.ending_digests()) == expected_digests


def test_splits_oversized_conversations_into_blocks(spark, configure):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: 20,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    long_conv = tuple(("user", str(turn_index % 7)) for turn_index in range(150))
    conversations = {
        5: long_conv,
        3: (*long_conv[:130], ("user", "else")),
        9: long_conv,
        4: long_conv[:2],
    }
    trie = build(spark, conversations, TriePartitionConfig(block_turns=16))
    assert trie.paths.agg(F.max(F.size("turns"))).first()[0] == 16
    assert (
        collect_sorted(trie.nodes(), *NODE_COLUMNS)
        == build_reference_trie(conversations)[0]
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=6), min_size=1, max_size=40), st.integers(1, 9))
def test_contraction_by_section_matches_single_pass(paths, section_size):
    def make_singletons() -> list[Component]:
        sorted_paths = sorted(paths)
        common_prefix_lengths = [
            max(
                length
                for length in range(len(path) + 1)
                if path[:length] == previous[:length]
            )
            for previous, path in zip(["", *sorted_paths], sorted_paths)
        ]
        return [
            Component(n + 1, lcp, lcp, len(sorted_paths[n]), n, 1, 0, 0, 0)
            for n, lcp in enumerate(common_prefix_lengths)
        ]

    sections = [
        contract_components(make_singletons()[start : start + section_size], len(paths))
        for start in range(0, len(paths), section_size)
    ]
    closed_rows = [
        row for section in sections for row in section if row[-1] is not None
    ]
    if open_components := [
        Component(*row[:-1])
        for section in sections
        for row in section
        if row[-1] is None
    ]:
        closed_rows += contract_components(open_components, len(paths))
    assert sorted(closed_rows) == sorted(
        contract_components(make_singletons(), len(paths))
    )


def test_section_of_duplicates_contracts_to_two_components():
    duplicates = [
        Component(rank, 4, 10, 4, rank, 1, 0, 0, 0) for rank in range(100, 1100)
    ]
    assert [row[-1] for row in contract_components(duplicates, 5000)] == [None, None]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *[(1, None, None, None), (1, 0, "user", long_text)],
        *[(2, 7, "user", long_text), (2, 3, "", "")],
        *[(3, 0, "user", "a"), (3, 0, "user", "b"), (3, 0, "user", "b")],
        *[(4, 5, "user", "b"), (4, 5, "user", "b"), (4, 5, "user", "a")],
        (None, 0, "user", "a"),
    ]
    turns_df = add_conflicting_columns(
        make_turns_df(spark, rows), "depth mark tokens total rank block key node"
    )
    nodes = collect_sorted(
        PrefixTrie.build(turns_df).nodes(),
        "conv_id",
        "depth",
        "n_convs",
        "saved_tokens",
    )
    n_chars = len(long_text)
    assert nodes == [
        (1, 0, 4, n_chars + 3),
        (1, 1, 2, n_chars),
        (1, 2, 2, n_chars),
        (3, 1, 2, 3),
        (3, 2, 2, 2),
        (3, 3, 2, 1),
    ]


def test_handles_empty_input_and_empty_conversations(spark):
    assert collect_sorted(PrefixTrie.build(make_turns_df(spark, [])).nodes()) == []
    assert collect_sorted(
        build(spark, {8: (), 6: ()}, SMALL_LAYOUT).nodes(), *NODE_COLUMNS
    ) == [(6, 0, None, 2, 0, 1, 0)]


def test_supports_custom_token_count_expression(spark):
    turns_df = make_turns_df(
        spark,
        [
            (1, 0, "user", "one two"),
            (2, 0, "user", "one two"),
            (3, 0, "user", "one two"),
        ],
    )
    trie = PrefixTrie.build(turns_df, tokens=jobs.word_count("text") + 1)
    assert collect_sorted(trie.nodes(), "depth", "tokens", "saved_tokens") == [
        (0, 0, 6),
        (1, 3, 6),
    ]


def test_stored_trie_round_trips_all_conversations(spark, medium_dir, tmp_path):
    nodes = {
        (row.conv_id, row.depth): row
        for row in jobs.conversation_trie(spark, medium_dir, tmp_path).collect()
    }
    restored_turns = []
    for member, conv_id, length, _ in (
        OutputFolder(spark, tmp_path).read("endings").collect()
    ):
        for depth in range(length, 0, -1):
            node = nodes[conv_id, depth]
            restored_turns.append((member, depth - 1, node.role, node.text))
            conv_id = node.parent_conv_id
    assert sorted(restored_turns) == collect_sorted(
        read_corpus_table(spark, medium_dir, "conversations")
    )
    assert collect_sorted(jobs.restored_conversations(spark, tmp_path)) == sorted(
        restored_turns
    )


def test_restores_shared_turns_for_all_or_selected_conversations(spark):
    conversations = sorted(random_conversations(2, 90).items())
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations
        for turn_index, turn in enumerate(turns)
    ]
    trie = build(spark, dict(conversations), TriePartitionConfig())
    nodes_df = trie.nodes_with_texts(make_turns_df(spark, rows))
    endings_df = trie.endings()
    assert collect_sorted(restore_turns(nodes_df, endings_df, SMALL_LAYOUT)) == rows
    assert collect_sorted(
        restore_turns(nodes_df, endings_df.filter("member > 500"))
    ) == [row for row in rows if row[0] > 500]


def test_cache_includes_ancestors_and_maximizes_savings_for_tokens_used(
    spark, configure, tmp_path
):
    trie_df = build(spark, random_conversations(4, 150), TriePartitionConfig()).nodes()
    nodes_df = OutputFolder(spark, tmp_path).publish(
        "nodes", add_conflicting_columns(trie_df, "group used rarity")
    )
    knapsack_items = [
        (node.tokens, node.tokens * (node.n_convs - 1)) for node in nodes_df.collect()
    ]
    configure({MAX_GROUP_ROWS_SETTING: 5})
    for budget in (0, 25, 10_000):
        cached_nodes = {
            (node.conv_id, node.depth): node
            for node in jobs.prefix_cache(spark, tmp_path, budget).collect()
        }
        assert all(
            (node.parent_conv_id, node.depth - 1) in cached_nodes
            for node in cached_nodes.values()
            if node.depth
        )
        used_tokens = sum(node.tokens for node in cached_nodes.values())
        saved_tokens = sum(
            node.tokens * (node.n_convs - 1) for node in cached_nodes.values()
        )
        max_savings = [0] * (used_tokens + 1)
        for tokens, saving in knapsack_items:
            max_savings = [
                (
                    max(current, max_savings[capacity - tokens] + saving)
                    if capacity >= tokens
                    else current
                )
                for capacity, current in enumerate(max_savings)
            ]
        assert saved_tokens == max_savings[used_tokens]
        assert budget - max(knapsack_items)[
            0
        ] < used_tokens <= budget or saved_tokens == sum(
            saving for _, saving in knapsack_items
        )
    assert collect_sorted(select_nodes_to_cache(nodes_df.limit(0), 10)) == []
