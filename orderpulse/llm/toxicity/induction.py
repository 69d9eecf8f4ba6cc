"""Lexicon induction: learning corpus-specific insults from labelled documents.

Spark computes the toxic and clean document frequencies of each word and stem. Terms that occur mostly in toxic
documents become candidates, with that proportion as their confidence. Many qualify by chance or through duplicate
toxic documents, so a candidate is accepted only if it covers documents that stronger candidates have not covered.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.rows import broadcast_if_small, materialize_table
from orderpulse.llm.texts import to_list_array, map_texts
from orderpulse.llm.toxicity.grammar import WordRole
from orderpulse.llm.toxicity.lexicon import (
    STEM_LENGTHS,
    STEM_MARK,
    Lexicon,
    tokenize_clauses,
)

# Minimum number and minimum fraction of a candidate's occurrences that must be in toxic documents.
MIN_TOXIC_USES, MIN_PRECISION = 3, 0.5

# Minimum ratio of a candidate's relative frequency in toxic documents to that in clean documents.
MIN_CONTRAST = 8

# Minimum marginal coverage gain for a candidate, in documents. Each insult halves a toxic document's residual weight.
MIN_GAIN = 1.2

TermOccurrence = tuple[int, str]

_OFFENSIVE_ROLES = (WordRole.LOADED, WordRole.INSULT)


def induce_lexicon(examples: DataFrame, seed: Lexicon) -> Lexicon:
    """Extend the ``seed`` lexicon from a sample with ``doc_id``, ``label`` and ``text`` columns.

    All candidates are compared using all their occurrences in the sample's toxic documents. Seed insults that
    occur mostly in clean documents are downgraded to ``SLIGHT``, which counts only when aimed at a target.
    """
    distinct_words = F.array_distinct(
        map_texts(_to_word_lists, "text", "array<string>")
    )
    doc_words = materialize_table(
        examples.select("doc_id", "label", F.explode(distinct_words).alias("word")),
        "word-uses",
    )
    label_totals = defaultdict(int, doc_words.groupBy("label").count().collect())
    if not label_totals[0] or not label_totals[1]:
        return seed

    toxic, clean = F.col("toxic"), F.col("clean")
    counts = doc_words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    counts = (
        _explode_terms(counts)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    is_precise = (toxic >= MIN_TOXIC_USES) & (toxic >= MIN_PRECISION * (toxic + clean))
    is_candidate = is_precise & (
        toxic / label_totals[1] >= MIN_CONTRAST * (clean + 0.5) / label_totals[0]
    )
    is_seed_insult = F.col("term").isin(
        [word for word, role in seed.roles.items() if role in _OFFENSIVE_ROLES]
    )
    candidates = materialize_table(
        counts.filter(is_candidate | is_seed_insult), "insult-candidates"
    )

    candidate_rows = candidates.withColumn(
        "harmless", is_seed_insult & (clean > toxic + 1)
    ).collect()
    roles = {
        **seed.roles,
        **{row.term: int(WordRole.SLIGHT) for row in candidate_rows if row.harmless},
    }
    confidence = {
        row.term: row.toxic / (row.toxic + row.clean + 1) for row in candidate_rows
    }
    toxic_occurrences = _explode_terms(doc_words.filter("label = 1")).join(
        broadcast_if_small(candidates), "term", "left_semi"
    )
    postings = defaultdict(set)
    for term, doc_id, word in zip(
        *toxic_occurrences.select("term", "doc_id", "word")
        .toArrow()
        .to_pydict()
        .values()
    ):
        postings[term].add((doc_id, word))

    seed_hits = [
        hit
        for term, hits in postings.items()
        if roles.get(term) in _OFFENSIVE_ROLES
        for hit in hits
    ]
    selected = _select_terms_greedily(
        {term: hits for term, hits in postings.items() if term not in roles},
        confidence,
        seed_hits,
    )
    return Lexicon(
        roles, {**seed.learned, **{term: confidence[term] for term in selected}}
    )


def _to_word_lists(texts: pa.LargeStringArray) -> pa.ListArray:
    words = tokenize_clauses(texts)
    return to_list_array(words.vocabulary.cast("string").take(words.codes), words.sizes)


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode each ``word`` into a ``term`` column, with one row for the word itself and one per stem."""
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= size, F.concat(word.substr(1, size), F.lit(STEM_MARK)))
        for size in STEM_LENGTHS
    ]
    return df.withColumn("term", F.explode(F.array(word, *stems))).filter(
        F.col("term").isNotNull()
    )


def _select_terms_greedily(
    postings: dict[str, set[TermOccurrence]],
    confidence: dict[str, float],
    seed_hits: Iterable[TermOccurrence],
) -> list[str]:
    """Select terms greedily by marginal coverage gain, breaking ties in favour of the most specific term."""
    residuals = defaultdict(lambda: 1.0)
    covered = set()
    selected = []

    def mark_covered(hits: Iterable[TermOccurrence]) -> None:
        for hit in set(hits) - covered:
            covered.add(hit)
            residuals[hit[0]] /= 2

    def compute_priority(term: str) -> tuple[float, bool, int, str]:
        new_residuals = {}
        for doc_id, _ in postings[term] - covered:
            new_residuals[doc_id] = new_residuals.get(doc_id, residuals[doc_id]) / 2
        gain = round(
            confidence[term]
            * sum(
                residuals[doc_id] - remaining
                for doc_id, remaining in new_residuals.items()
            ),
            9,
        )
        return -gain, term.endswith(STEM_MARK), -len(term), term

    mark_covered(seed_hits)
    # Lazy greedy selection: gains never increase, so a term that still ranks first after recomputation is the best.
    heap = sorted(map(compute_priority, postings))
    while heap and -heap[0][0] >= MIN_GAIN:
        term = heap[0][-1]
        if (priority := compute_priority(term)) == heap[0]:
            selected.append(heapq.heappop(heap)[-1])
            mark_covered(postings[term])
        else:
            heapq.heapreplace(heap, priority)
    return selected
