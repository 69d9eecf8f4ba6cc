"""A quality classifier trained on pairwise preferences between documents (Bradley-Terry).

A document's strength is a linear function of its text features, and the probability that it is preferred to another
is the sigmoid of their difference in strength. The corpus is then thresholded at a quantile of its strengths.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.logistic import fit_logistic, sigmoid
from orderpulse.llm.rows import (
    get_consistent_labels,
    bounded_sample,
    sample_labelled_rows,
    materialize_table,
)
from orderpulse.llm.texts import (
    Words,
    to_byte_buffer,
    to_list_array,
    map_texts,
    segment_sums,
    split_words,
    translate_bytes,
)
from orderpulse.operators.selection import compute_order_statistics
from orderpulse.operators.skew import attach

# Character classes used as features. Each feature is the square root of the class's ratio, to amplify small ratios.
CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}

# Word ratio features and the exponent applied to each. Repetition ratios are squared because some repetition is natural.
WORD_RATIO_FEATURES = {
    "short_words": 1,
    "long_words": 1,
    "stutters": 1,
    "repeated_words": 2,
    "repeated_word_pairs": 2,
}

FEATURE_NAMES = (*CHARACTER_KINDS, *WORD_RATIO_FEATURES, "brevity", "length")

# Word length thresholds in bytes. Short words are a language-independent proxy for function words.
SHORT_WORD, LONG_WORD = 3, 20

# Word counts at which the brevity and length features, respectively, equal 0.5.
BRIEF_WORDS, LONG_WORDS = 10, 300

# Minimum number of comparisons between each labelled document and documents with the opposite label.
NUM_PAIRWISE_COMPARISONS = 4

# L2 regularization strength, which shrinks the weights towards 0.
RIDGE_PENALTY = 0.001

# Strata are strengths rounded to the nearest integer and clipped to this absolute value.
MAX_STRATUM = 100

_BYTE_KIND_TABLE = bytes(
    next(
        (
            kind
            for kind, chars in enumerate(CHARACTER_KINDS.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def extract_quality_features(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the features (``measures``) of each full ``text``, materialized so texts are read once."""
    return materialize_table(
        docs_df.select(
            "doc_id",
            map_texts(_compute_text_features, "text", "array<float>").alias("measures"),
        ),
        "measures",
    )


@dataclass(frozen=True)
class QualityRanker:
    """A linear model with one weight per ``FEATURE_NAMES`` entry. ``offset`` puts the decision boundary at strength 0."""

    weights: tuple[float, ...]
    offset: float = 0.0

    @classmethod
    def from_preferences(
        cls, features_df: DataFrame, pairs_df: DataFrame, max_pairs: int = 100_000
    ) -> "QualityRanker":
        """Train on at most ``max_pairs`` rows of ``winner_id`` and ``loser_id``. Pairs with unknown ids are skipped."""
        pairs_df = materialize_table(
            bounded_sample(
                pairs_df.select("winner_id", "loser_id").dropna(), max_pairs
            ),
            "preferences",
        )
        pair_ids_df = pairs_df.select(
            F.explode(F.array("winner_id", "loser_id")).alias("doc_id")
        )
        matched_features_df = (
            features_df.join(F.broadcast(pair_ids_df), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("measures"))
        )
        for side in ("winner", "loser"):
            pairs_df = pairs_df.join(
                matched_features_df.toDF(f"{side}_id", side), f"{side}_id"
            )
        sample = pairs_df.toArrow().sort_by(
            [("winner_id", "ascending"), ("loser_id", "ascending")]
        )
        return cls._fit(
            _to_feature_matrix(sample["winner"]), _to_feature_matrix(sample["loser"])
        )

    @classmethod
    def from_labels(
        cls, features_df: DataFrame, labels_df: DataFrame, max_examples: int = 50_000
    ) -> "QualityRanker":
        """Train on at most ``max_examples`` rows of ``doc_id`` and ``label``, where 1 is preferred to 0.

        Each example is paired with a small seeded sample of the opposite class rather than all of it.
        All strengths are 0 unless both labels are present.
        """
        sample = (
            sample_labelled_rows(features_df, labels_df, "measures", max_examples)
            .toArrow()
            .sort_by("doc_id")
        )
        features = _to_feature_matrix(sample["measures"])
        is_positive = sample["label"].to_numpy() == 1
        features_by_class = features[is_positive], features[~is_positive]
        if not all(map(len, features_by_class)):
            return cls((0.0,) * len(FEATURE_NAMES))
        rng = np.random.default_rng(0)
        n_pairs = NUM_PAIRWISE_COMPARISONS * max(map(len, features_by_class))
        return cls._fit(
            *(
                class_features[rng.permutation(n_pairs) % len(class_features)]
                for class_features in features_by_class
            )
        )

    @classmethod
    def _fit(cls, winners: np.ndarray, losers: np.ndarray) -> "QualityRanker":
        weights = fit_logistic(
            winners - losers,
            np.ones(len(winners)),
            np.zeros(len(FEATURE_NAMES)),
            RIDGE_PENALTY,
        )
        # Pairwise differences do not determine the intercept, so put 0 where winning and losing are equally likely.
        strengths = np.concatenate([winners, losers]) @ weights
        design_matrix = np.column_stack([strengths, np.ones(len(strengths))])
        slope, intercept = fit_logistic(
            design_matrix,
            np.repeat([1, 0], len(winners)),
            np.array([1.0, 0.0]),
            RIDGE_PENALTY,
        )
        return cls(tuple(weights.tolist()), float(intercept / slope))

    def strength(self, features: Column) -> Column:
        """Compute a document's strength from its feature vector."""
        return sum(
            (weight * features[index] for index, weight in enumerate(self.weights)),
            F.lit(self.offset),
        )


def estimate_low_quality_share(
    features_df: DataFrame, ranker: QualityRanker, labels_df: DataFrame
) -> float:
    """Estimate the fraction of low-quality documents in the corpus. Returns 0 unless both labels are present.

    The raw fraction of 0 labels is subject to sampling error, which directly causes good documents to be rejected
    or poor ones to be kept. The estimate is therefore post-stratified: the fraction is computed per strength stratum
    and weighted by the stratum's size in the corpus. Strata without labels are interpolated from their neighbours.
    """
    strength = F.least(
        F.greatest(ranker.strength(F.col("measures")), F.lit(-MAX_STRATUM)),
        F.lit(MAX_STRATUM),
    )
    labelled_df = attach(
        features_df.select("doc_id", F.round(strength).alias("stratum")),
        get_consistent_labels(labels_df),
        ["doc_id"],
    )
    counts_df = labelled_df.groupBy("stratum").agg(
        F.count("*"), F.count_if(F.col("label") == 0), F.count("label")
    )
    strata, n_rows, n_negative, n_labelled = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("stratum").columns
    )
    if not 0 < n_negative.sum() < n_labelled.sum():
        return 0.0
    negative_rates = np.interp(
        strata,
        strata[n_labelled > 0],
        n_negative[n_labelled > 0] / n_labelled[n_labelled > 0],
    )
    return float(np.average(negative_rates, weights=n_rows))


def score_quality(
    features_df: DataFrame,
    ranker: QualityRanker,
    reject_share: float,
    score_at_cut: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` between 0 and 1, and ``kept`` flag.

    The ``reject_share`` fraction of rows with the lowest strength, rounded to a whole number of rows, is rejected. The
    score increases with strength and crosses ``score_at_cut`` between the last rejected row and the first kept one.

    A null text is scored as empty, and long texts are not truncated. Duplicate rows and null ids are preserved,
    empty input gives empty output, and other columns are ignored. Rows that tie at the quantile are all kept.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError(
            f"the share to reject must lie from 0 to 1, not at {reject_share}"
        )
    strength = F.col("strength")
    strengths_df = features_df.select(
        "doc_id", ranker.strength(F.col("measures")).alias("strength")
    )
    last_rejected, first_kept = _find_quantile_bounds(strengths_df, reject_share)
    if last_rejected is None:
        is_kept = F.lit(True)
        score = score_at_cut + (1 - score_at_cut) * sigmoid(strength)
    elif first_kept is None:
        is_kept = F.lit(False)
        score = score_at_cut * sigmoid(strength)
    else:
        logit_shift = (
            math.log(score_at_cut / (1 - score_at_cut))
            - (last_rejected + first_kept) / 2
        )
        is_kept = strength >= first_kept
        score = sigmoid(strength + logit_shift)
    # Clamp scores so that floating-point rounding cannot push them across the threshold.
    kept_score = F.greatest(score, F.lit(score_at_cut))
    rejected_score = F.least(score, F.lit(math.nextafter(score_at_cut, 0)))
    return strengths_df.withColumns(
        {
            "score": F.when(is_kept, kept_score).otherwise(rejected_score),
            "kept": is_kept,
        }
    )


def _find_quantile_bounds(
    strengths_df: DataFrame, quantile: float
) -> tuple[float | None, float | None]:
    """Return the exact strengths on either side of the quantile, with None for a side that has no rows."""
    n_rows = strengths_df.count()
    n_rejected = round(quantile * n_rows)
    positions = {
        "below": lambda _: F.lit(max(n_rejected - 1, 0)),
        "above": lambda _: F.lit(min(n_rejected, n_rows - 1)),
    }
    bounds = compute_order_statistics(
        strengths_df.withColumn("corpus", F.lit(0)), ["corpus"], "strength", positions
    ).collect()
    return bounds[0].below if n_rejected else None, (
        bounds[0].above if n_rejected < n_rows else None
    )


def _to_feature_matrix(feature_lists: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(feature_lists)
        .to_numpy()
        .astype(float)
        .reshape(-1, len(FEATURE_NAMES))
    )


def _compute_text_features(texts: pa.LargeStringArray) -> pa.Array:
    """Compute the features in ``FEATURE_NAMES`` for each text. All values are between 0 and 1."""
    data, offsets = to_byte_buffer(texts)
    n_bytes = np.diff(offsets)
    n_kinds = len(CHARACTER_KINDS) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_kinds, n_bytes) + translate_bytes(
        data, _BYTE_KIND_TABLE
    )
    char_counts = np.bincount(bin_indices, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )[:, 1:]

    words = split_words(texts)
    features = np.column_stack(
        [
            np.sqrt(char_counts / np.maximum(n_bytes, 1)[:, None]),
            (_count_words_by_kind(words) / np.maximum(words.sizes, 1)[:, None])
            ** list(WORD_RATIO_FEATURES.values()),
            BRIEF_WORDS / (words.sizes + BRIEF_WORDS),
            words.sizes / (words.sizes + LONG_WORDS),
        ]
    )
    return to_list_array(
        features.astype(np.float32).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )


def _count_words_by_kind(words: Words) -> np.ndarray:
    """Count the words of each kind in ``WORD_RATIO_FEATURES`` for each text."""
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    sentinel_code = len(words.vocabulary)
    previous_codes = np.roll(words.codes, 1)
    previous_codes[words.starts[words.sizes > 0]] = sentinel_code
    # Keys are prefixed with the text index, so sorting keeps each text's words within its own range.
    unigram_keys = words.owners * (sentinel_code + 1) + words.codes
    repeat_masks = [
        np.diff(np.sort(keys), prepend=-1) == 0
        for keys in (unigram_keys, unigram_keys * (sentinel_code + 1) + previous_codes)
    ]
    kind_masks = [
        word_lengths <= SHORT_WORD,
        word_lengths >= LONG_WORD,
        words.codes == previous_codes,
        *repeat_masks,
    ]
    return np.column_stack([segment_sums(mask, words.sizes) for mask in kind_masks])
