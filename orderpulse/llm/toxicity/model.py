"""Document toxicity scoring based on the clauses matched by the grammar."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.logistic import sigmoid
from orderpulse.llm.rows import sample_labelled_rows, materialize_table
from orderpulse.llm.texts import Words, to_list_array, map_texts, segment_sums
from orderpulse.llm.toxicity.fitting import fit_weights, build_pattern_grammar
from orderpulse.llm.toxicity.grammar import (
    MATCH_ROLES,
    TRIGGER_ROLES,
    WordRole,
    GrammarWeights,
    build_clause_grammar,
)
from orderpulse.llm.toxicity.induction import induce_lexicon
from orderpulse.llm.toxicity.lexicon import Lexicon, tokenize_clauses
from orderpulse.llm.toxicity.transducers import CompiledTransducer
from orderpulse.operators.arrays import concatenate_ranges
from orderpulse.sources.scratch import scratch_scope

_CLAUSE_SCHEMA = "struct<kind:string,weight:double,words:string>"
_PARSE_RESULT_SCHEMA = f"struct<n_words:bigint,evidence:double,peak:double,clauses:array<{_CLAUSE_SCHEMA}>>"

# Reference word count used to normalise the length feature.
TYPICAL_WORD_COUNT = 300

# The most toxic passage of this many words is also scored separately, so surrounding clean text cannot dilute it.
PASSAGE_WORDS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, grammar weights, and a calibration that converts clause weights into a probability.

    The calibration holds the intercept and the coefficients for log total clause weight and log text length. With
    the defaults, one untargeted insult is not enough to reject a text, but two are, as is one aimed at a target.
    """

    lexicon: Lexicon = Lexicon()
    weights: GrammarWeights = GrammarWeights()
    calibration: tuple[float, float, float] = (-4.0, 5.5, 0.0)

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Learn additional insults, weights and calibration from ``labels`` (``doc_id``, ``label``; 1 is toxic).

        Reads at most ``max_examples`` labelled documents, without truncation; this is the only limit on the
        training data. Returns the model unchanged unless both classes are present.
        """
        grammar, patterns = build_pattern_grammar()
        with scratch_scope(docs.sparkSession):
            examples = materialize_table(
                sample_labelled_rows(docs, labels, "text", max_examples),
                "toxicity-examples",
            )
            lexicon = induce_lexicon(examples, self.lexicon)
            counts = map_texts(
                partial(_count_patterns, lexicon, grammar, len(patterns)),
                "text",
                "array<double>",
            )
            sample = (
                examples.select("doc_id", "label", counts.alias("counts"))
                .toArrow()
                .sort_by("doc_id")
            )
        sample_labels = sample["label"].to_numpy()
        if len(set(sample_labels)) < 2:
            return self
        counts = (
            pc.list_flatten(sample["counts"]).to_numpy().reshape(len(sample_labels), -1)
        )
        lengths = np.log1p(counts[:, 0] / TYPICAL_WORD_COUNT)
        initial = (self.weights, self.calibration)
        return ToxicityModel(
            lexicon,
            *fit_weights(counts[:, 1:], patterns, lengths, sample_labels, initial),
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full text or its most toxic passage, whichever is higher."""
        return self._score(self._parse(text))

    def with_scores(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` and the matched ``clauses``, each with its most severe ``kind``, its ``weight`` and ``words``.

        Rows are scored independently on their full text, so identical texts get the same score and duplicates are
        kept; empty input gives empty output. Null and empty texts have no clauses. Existing ``score`` and ``clauses``
        columns are overwritten; all others pass through, including nulls. No shuffle is required.
        """
        parsed = docs.withColumn("clauses", self._parse(text))
        return parsed.withColumns(
            {
                "score": self._score(F.col("clauses")),
                "clauses": F.col("clauses")["clauses"],
            }
        )

    def _parse(self, text: Column | str) -> Column:
        lexicon = self.lexicon
        grammar = build_clause_grammar(self.weights)
        return map_texts(
            lambda texts: match_clauses(texts, lexicon, grammar),
            text,
            _PARSE_RESULT_SCHEMA,
        )

    def _score(self, parsed: Column) -> Column:
        text_log_odds = self._log_odds(parsed["evidence"], parsed["n_words"])
        passage_log_odds = self._log_odds(
            parsed["peak"], F.least(parsed["n_words"], F.lit(PASSAGE_WORDS))
        )
        return sigmoid(F.greatest(text_log_odds, passage_log_odds))

    def _log_odds(self, evidence: Column, n_words: Column) -> Column:
        intercept, evidence_coef, length_coef = self.calibration
        return (
            intercept
            + evidence_coef * F.log1p(evidence)
            + length_coef * F.log1p(n_words / TYPICAL_WORD_COUNT)
        )


class _ParsedTexts(NamedTuple):
    """The tokens of a batch of texts and their candidate clauses. ``spoken`` flags the non-punctuation ``words``.

    For each token of a candidate clause, ``written`` holds the output symbol, ``arc_weights`` the arc weight, and
    ``trust`` the word's confidence if it matches (0 otherwise).
    """

    words: Words
    spoken: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    written: np.ndarray
    arc_weights: np.ndarray
    trust: np.ndarray


def _read(
    texts: pa.LargeStringArray, lexicon: Lexicon, grammar: CompiledTransducer
) -> _ParsedTexts:
    words = tokenize_clauses(texts)
    vocab_roles, vocab_confidence = lexicon.look_up(words.vocabulary)
    roles = vocab_roles[words.codes]
    boundaries = np.append(0, np.flatnonzero(roles == WordRole.END) + 1)
    candidate_clauses = (
        np.unique(
            np.searchsorted(
                boundaries, np.flatnonzero(np.isin(roles, TRIGGER_ROLES)), side="right"
            )
        )
        - 1
    )
    starts = boundaries[candidate_clauses]
    sizes = np.diff(boundaries)[candidate_clauses]

    codes = words.codes[concatenate_ranges(starts, sizes)]
    outputs, arc_weights = grammar.run(vocab_roles[codes])
    is_word = (roles != WordRole.END) & (roles != WordRole.PAUSE)
    confidence = vocab_confidence[codes] * np.isin(outputs, MATCH_ROLES)
    return _ParsedTexts(words, is_word, starts, sizes, outputs, arc_weights, confidence)


def _count_patterns(
    lexicon: Lexicon,
    grammar: CompiledTransducer,
    n_patterns: int,
    texts: pa.LargeStringArray,
) -> pa.ListArray:
    """Return each text's word count followed by its confidence-weighted match count per pattern.

    ``grammar`` must have pattern IDs in place of its weights.
    """
    parsed = _read(texts, lexicon, grammar)
    text_indices = np.repeat(
        np.searchsorted(parsed.words.starts, parsed.starts, side="right") - 1,
        parsed.sizes,
    )
    counts = np.zeros((len(texts), 1 + n_patterns))
    is_match = parsed.trust > 0
    counts[:, 0] = segment_sums(parsed.spoken, parsed.words.sizes)
    np.add.at(
        counts,
        (text_indices[is_match], 1 + parsed.arc_weights[is_match]),
        parsed.trust[is_match],
    )
    return to_list_array(counts.ravel(), np.full(len(texts), 1 + n_patterns))


def match_clauses(
    texts: pa.LargeStringArray, lexicon: Lexicon, grammar: CompiledTransducer
) -> pa.StructArray:
    """Return each text's ``n_words``, its matched ``clauses``, and the sum of their weights as ``evidence``.

    ``peak`` is the maximum total weight of the clauses that start within a single passage.
    """
    words, is_word, starts, sizes, outputs, arc_weights, confidence = _read(
        texts, lexicon, grammar
    )
    clause_offsets = np.cumsum(sizes) - sizes
    kinds = np.maximum.reduceat(outputs, clause_offsets)
    weights = np.add.reduceat(confidence * arc_weights, clause_offsets)
    starts, sizes, kinds, weights = (
        values[weights > 0] for values in (starts, sizes, kinds, weights)
    )

    clause_tokens = words.vocabulary.take(
        words.codes[concatenate_ranges(starts, sizes - 1)]
    ).cast(pa.string())
    kind_names = pa.array([role.name.lower() for role in WordRole]).take(kinds)
    clauses = pa.StructArray.from_arrays(
        [
            kind_names,
            weights,
            pc.binary_join(to_list_array(clause_tokens, sizes - 1), " "),
        ],
        ["kind", "weight", "words"],
    )
    text_indices = np.searchsorted(words.starts, starts, side="right") - 1
    columns = {
        "n_words": segment_sums(is_word, words.sizes),
        "evidence": np.bincount(text_indices, weights, len(texts)).astype(float),
        "peak": _compute_peak_scores(
            np.cumsum(is_word)[starts], weights, text_indices, len(texts)
        ),
        "clauses": to_list_array(
            clauses, np.bincount(text_indices, minlength=len(texts))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_peak_scores(
    places: np.ndarray, weights: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    # Leave a gap of one passage length between texts so that no window crosses a text boundary.
    places = places + text_indices * PASSAGE_WORDS
    window_bounds = np.column_stack(
        [np.arange(len(places)), np.searchsorted(places, places + PASSAGE_WORDS)]
    )
    peaks = np.zeros(n_texts)
    np.maximum.at(
        peaks,
        text_indices,
        np.add.reduceat(np.append(weights, 0), window_bounds.ravel())[::2],
    )
    return peaks
