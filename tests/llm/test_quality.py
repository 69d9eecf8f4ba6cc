"""Test the pairwise quality ranker on held-out documents and the quantile-based rejection threshold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import jobs
from orderpulse.llm.quality import (
    FEATURE_NAMES,
    QualityRanker,
    score_quality,
    extract_quality_features,
    estimate_low_quality_share,
)
from orderpulse.llm.rows import read_corpus_table
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.comparing import collect_sorted
from tests.llm.corpus import documents, generate_text, table, add_conflicting_columns

LENGTH_RANKER = QualityRanker(
    tuple(10.0 * (name == "length") for name in FEATURE_NAMES)
)


def test_features_match_hand_computed_values(spark):
    actual = dict(
        zip(
            FEATURE_NAMES,
            extract_quality_features(documents(spark, [(1, "AB AB AB cdef\n#1")]))
            .first()
            .measures,
        )
    )
    char_counts = {
        "capitals": 6,
        "digits": 1,
        "spaces": 3,
        "line_breaks": 1,
        "symbols": 1,
    }
    expected = dict.fromkeys(FEATURE_NAMES, 0) | {
        char_class: (count / 16) ** 0.5 for char_class, count in char_counts.items()
    }
    expected |= {
        "short_words": 0.8,
        "stutters": 0.4,
        "brevity": 10 / 15,
        "length": 5 / 305,
    }
    assert actual == pytest.approx(
        expected | {"repeated_words": 0.4**2, "repeated_word_pairs": 0.2**2}
    )


def test_learns_ranking_from_pairwise_preferences(spark):
    # Synthetic corrupted text: the higher the noise level (doc_id % 4), the more symbols are inserted.
    texts = [
        generate_text(doc_id).replace(" ", " ## ", 15 * (doc_id % 4))
        for doc_id in range(120)
    ]
    features_df = extract_quality_features(documents(spark, enumerate(texts)))
    pairs = [(doc_id, doc_id + 1) for doc_id in range(80) if doc_id % 4 < 3] + [
        (None, 1),
        (1, 999),
    ]
    ranker = QualityRanker.from_preferences(
        features_df, table(spark, "winner_id bigint, loser_id bigint", pairs)
    )
    held_out_rows = (
        score_quality(features_df.filter("doc_id >= 80"), ranker, reject_share=0.25)
        .orderBy(F.desc("score"))
        .collect()
    )
    assert [row.doc_id % 4 for row in held_out_rows] == sorted(n % 4 for n in range(40))
    assert [row.kept for row in held_out_rows] == [True] * 30 + [False] * 10


@pytest.mark.parametrize(
    "share, rejected", [(0, 0), (0.2, 1), (0.4, 1), (0.8, 4), (1, 5)]
)
def test_keeps_ties_at_quantile_threshold(spark, share, rejected):
    features_df = extract_quality_features(
        documents(
            spark, enumerate(generate_text(1, size) for size in (10, 50, 50, 50, 90))
        )
    )
    scored_rows = (
        score_quality(features_df, LENGTH_RANKER, share, score_at_cut=0.3)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.kept for row in scored_rows]
        == [row.score >= 0.3 for row in scored_rows]
        == [n >= rejected for n in range(5)]
    )


def test_ranking_matches_reference_fit_on_all_pairs(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    features_df = extract_quality_features(docs_df)
    labels_df = labels_df.select("doc_id", F.col("quality").alias("label"))
    rows = features_df.join(labels_df, "doc_id").collect()
    features = np.array([row.measures for row in rows])
    is_positive = np.array([row.label == 1 for row in rows])
    differences = (features[is_positive][:, None] - features[~is_positive]).reshape(
        -1, len(FEATURE_NAMES)
    )
    reference_weights = np.zeros(len(FEATURE_NAMES))
    for _ in range(40):
        misrank_probs = (1 - np.tanh(differences @ reference_weights / 2)) / 2
        hessian = (
            differences.T * misrank_probs * (1 - misrank_probs)
        ) @ differences + 0.01 * np.eye(len(reference_weights))
        reference_weights += np.linalg.solve(
            hessian, differences.T @ misrank_probs - 0.01 * reference_weights
        )
    fitted_weights = np.array(QualityRanker.from_labels(features_df, labels_df).weights)
    assert (
        np.mean(
            (differences @ reference_weights > 0) == (differences @ fitted_weights > 0)
        )
        >= 0.999
    )
    assert (
        np.corrcoef(
            [
                np.argsort(np.argsort(features @ weights))
                for weights in (reference_weights, fitted_weights)
            ]
        )[0, 1]
        >= 0.9
    )


def test_low_quality_share_reweights_labels_to_corpus_distribution(spark):
    features_df = extract_quality_features(
        documents(
            spark, enumerate([generate_text(1, 10)] * 10 + [generate_text(1, 900)] * 30)
        )
    )
    labels_df = table(
        spark,
        "doc_id bigint, label int",
        [(0, 0), (1, 0), (2, 0), (3, 1), (10, 1), (11, 1), (12, 0)],
    )
    assert estimate_low_quality_share(
        features_df, LENGTH_RANKER, labels_df
    ) == pytest.approx((10 * 3 / 4 + 30 * 1 / 3) / 40)


def test_threshold_matches_full_sort(spark, medium_dir, configure):
    configure({MAX_GROUP_ROWS_SETTING: 20})
    ranker = QualityRanker(tuple(np.linspace(-1, 1, len(FEATURE_NAMES)).tolist()))
    scored_df = score_quality(
        extract_quality_features(read_corpus_table(spark, medium_dir, "documents")),
        ranker,
        0.37,
        0.3,
    )
    rows = scored_df.orderBy("strength").collect()
    threshold = rows[round(0.37 * len(rows))].strength
    assert (
        [row.kept for row in rows]
        == [row.score >= 0.3 for row in rows]
        == [row.strength >= threshold for row in rows]
    )


def test_outlier_does_not_affect_scores_when_reject_share_is_zero(spark):
    features_df = extract_quality_features(
        documents(
            spark, [(1, generate_text(1, 500)), (2, generate_text(2, 900)), (3, "")]
        )
    )
    without_outlier_df = score_quality(
        features_df.filter("doc_id < 3"), LENGTH_RANKER, 0
    )
    assert collect_sorted(score_quality(features_df, LENGTH_RANKER, 0))[
        :2
    ] == collect_sorted(without_outlier_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 200_000)),
        (4, "word"),
        (4, "word"),
        (None, "word"),
    ]
    features_df = extract_quality_features(
        add_conflicting_columns(documents(spark, rows), "measures score strength label")
    )
    scores = collect_sorted(
        score_quality(features_df, LENGTH_RANKER, 0), "doc_id", "score"
    )
    null_id_score, null_text_score, empty_score, long_score, *duplicate_scores = (
        score for _, score in scores
    )
    assert (
        0
        < null_text_score
        == empty_score
        < null_id_score
        == duplicate_scores[0]
        == duplicate_scores[1]
        < long_score
        <= 1
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    labels = table(spark, "doc_id bigint, quality int", labels)
    docs_df = documents(spark, [(1, generate_text(1)), (2, "###")])
    assert (
        collect_sorted(
            jobs.classify_document_quality(docs_df, labels), "strength", "kept"
        )
        == [(0.0, True)] * 2
    )
    assert (
        collect_sorted(jobs.classify_document_quality(docs_df.limit(0), labels)) == []
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = jobs.quality_scores(spark, medium_dir)
    labeled_df = scored_df.join(labels_df, "doc_id")
    assert (
        labeled_df.filter("held_out")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .first()[0]
        >= 0.97
    )
    flipped_labels_df = labeled_df.select(
        "doc_id", F.expr("if(held_out, 1 - quality, quality) AS quality")
    )
    assert collect_sorted(
        jobs.classify_document_quality(docs_df, flipped_labels_df), "doc_id", "score"
    ) == collect_sorted(scored_df, "doc_id", "score")
