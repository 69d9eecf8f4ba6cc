"""Tests for connected components and the shared row sampling and filtering helpers."""

import random

from orderpulse.llm.components import connected_components
from orderpulse.llm.rows import (
    MAX_BROADCAST_ROWS_SETTING,
    bounded_sample,
    sample_labelled_rows,
    exclude_by_doc_id,
)
from tests.comparing import collect_sorted
from tests.llm.corpus import documents, table


def test_components_match_reference_on_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        *((n, n + 1) for n in range(400, 500)),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)]
    labels = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }

    components_df = connected_components(
        table(spark, "a bigint, b bigint", [*edges, *edges, (5, None), (900, 900)])
    )
    assert collect_sorted(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_empty_edge_list_returns_no_components(spark):
    assert (
        collect_sorted(connected_components(table(spark, "a string, b string", [])))
        == []
    )


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted(bounded_sample(spark.range(0, 5000, 1, num_partitions), 40))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_samples_only_existing_documents_with_unambiguous_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (5, 1), (None, 1)]
    sample_df = sample_labelled_rows(
        docs_df, table(spark, "doc_id bigint, label int", labels), "text", 10
    )
    assert collect_sorted(sample_df) == [(1, 1, "b"), (4, 0, None)]


def test_exclude_by_doc_id_returns_same_rows_with_and_without_broadcast(
    spark, configure
):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")])
    rejected_df = documents(spark, [(1, "")] * 2)
    expected = [(None, "c"), (2, "b"), (2, "b")]
    assert collect_sorted(exclude_by_doc_id(docs_df, rejected_df)) == expected
    configure(
        {MAX_BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert collect_sorted(exclude_by_doc_id(docs_df, rejected_df)) == expected
