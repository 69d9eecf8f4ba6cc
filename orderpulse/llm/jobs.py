"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

import os
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import quality
from orderpulse.llm.decontamination import compute_contamination
from orderpulse.llm.extraction.main_text import with_main_text
from orderpulse.llm.fill_in_middle import (
    InfillConfig,
    restore_text,
    with_context_infill,
    with_infill,
)
from orderpulse.llm.jaccard.join import similarity_groups
from orderpulse.llm.licenses.scan import (
    filter_by_license,
    sorted_distinct_labels,
    with_licenses,
)
from orderpulse.llm.mixing import SourcePool
from orderpulse.llm.prefix_trie.cache import select_nodes_to_cache
from orderpulse.llm.prefix_trie.trie import PrefixTrie, restore_turns
from orderpulse.llm.rows import read_corpus_table
from orderpulse.llm.search import top_k_search
from orderpulse.llm.token_counts import PieceModel, with_token_counts
from orderpulse.llm.toxicity.model import ToxicityModel
from orderpulse.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from orderpulse.llm.warc.reader import extract_page_records, read_chunks
from orderpulse.llm.warc.writer import write_pages
from orderpulse.sources.tables import OutputFolder

# Minimum scores for classifying a document as good quality and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7

# Each classifier holds out one fold of the labels for evaluation: (number of folds, held-out fold index).
QUALITY_FOLD, TOXICITY_FOLD = (5, 0), (3, 1)

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

TOKENIZER_FILE = "piece_bpe_32k.model"

# The pages table has no fetch timestamp, so WARC records use the Unix epoch as a placeholder.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

# Phrases whose positions the license scan reports separately from its other matches.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")

# Licenses that require at most attribution.
PERMISSIVE_LICENSES = (
    "public-domain",
    "mit",
    "isc",
    "bsd",
    "zlib",
    "bsl",
    "apache",
    "cc-by",
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item, allowing up to two word substitutions."""
    return compute_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on four fifths of the labels."""
    scored = classify_document_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return scored.select(*_prediction_columns(QUALITY_FOLD, GOOD_FROM), "strength")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run an exact k-nearest-neighbor search over all embeddings for each id that is a multiple of ``query_every``.

    Components are scaled by 256 and rounded down. Vectors with null, infinite or NaN components are excluded.
    """

    def quantize(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value.cast("double")))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k_search(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k, skip_own=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to the rules matching its aliases."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str = "", max_tokens: int = 4096
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length, ``max_tokens``.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the directory set by ``TOKENIZER_DIR``.
    """
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give model_path, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    model = PieceModel.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    doc_counts = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return doc_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar whose insult lexicon is learned from two thirds of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = fit_toxicity_model(docs, labels).with_scores(docs.select("doc_id", "text"))
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD, TOXIC_FROM),
        F.size("clauses").alias("n_clauses"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by the Jaccard similarity of their shingle sets."""
    return similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), width, threshold
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``archives``, read them back, and publish their contents as ``records``."""
    output = OutputFolder(spark, output_dir)
    archives = write_pages(
        read_corpus_table(spark, data_dir, "pages"),
        output.path("archives"),
        UNKNOWN_CAPTURE_TIME,
    )
    return output.publish(
        "records", extract_page_records(read_chunks(archives)).drop("url")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words sampled from each document for a weighted source mix the size of the corpus."""
    return mix_documents(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def infill_examples(
    spark: SparkSession,
    data_dir: str,
    rule: InfillConfig = InfillConfig(),
    max_units: int | None = None,
) -> DataFrame:
    """Build fill-in-the-middle training examples, either per document or per context of ``max_units`` units."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    examples = (
        with_infill(docs, rule)
        if max_units is None
        else with_context_infill(docs, max_units, rule)
    )
    return examples.drop("text")


def infill_digests(
    spark: SparkSession, data_dir: str, rule: InfillConfig = InfillConfig()
) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the training and restored texts."""
    return infill_examples(spark, data_dir, rule).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form"), rule), 256).alias(
            "restored_sha256"
        ),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license notices and tags, and score their restrictiveness from 0 to 1."""
    scanned = with_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "base", F.filter("phrases", lambda match: match["phrase"].isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(sorted_distinct_labels(F.col("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.array_join(F.array_distinct("statements.expression"), "; ").alias(
            "expressions"
        ),
    )


def permitted_documents(
    spark: SparkSession,
    data_dir: str,
    allowed: Sequence[str] = PERMISSIVE_LICENSES,
    keep_unstated: bool = True,
) -> DataFrame:
    """Keep the documents whose license statements can all be satisfied by the allowed licenses."""
    return filter_by_license(
        read_corpus_table(spark, data_dir, "documents"), allowed, keep_unstated
    )


def conversation_trie(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate shared conversation prefixes into a trie, and publish its ``nodes`` and ``endings`` tables."""
    output = OutputFolder(spark, output_dir)
    turns = read_corpus_table(spark, data_dir, "conversations")
    trie = PrefixTrie.build(turns)
    output.publish_all(
        {"nodes": trie.nodes_with_texts(turns), "endings": trie.endings()}
    )
    return output.read("nodes")


def restored_conversations(spark: SparkSession, trie_dir: str) -> DataFrame:
    """Reconstruct the turns of all conversations from a trie written by ``conversation_trie``."""
    return restore_turns(*map(OutputFolder(spark, trie_dir).read, ("nodes", "endings")))


def prefix_cache(spark: SparkSession, trie_dir: str, max_tokens: int) -> DataFrame:
    """Select the nodes from ``conversation_trie`` output that maximize cache savings within a token budget."""
    return select_nodes_to_cache(
        OutputFolder(spark, trie_dir).read("nodes"), max_tokens
    )


def classify_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank ``docs`` with a model fit on the training folds of ``labels``; reject the estimated low-quality share."""
    features = quality.extract_quality_features(docs)
    training_labels = _get_training_labels(labels, "quality", QUALITY_FOLD)
    ranker = quality.QualityRanker.from_labels(features, training_labels)
    return quality.score_quality(
        features,
        ranker,
        quality.estimate_low_quality_share(features, ranker, training_labels),
        GOOD_FROM,
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the training folds of ``labels``."""
    return ToxicityModel().fit(
        docs, _get_training_labels(labels, "toxic", TOXICITY_FOLD)
    )


def word_count(text: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Build a weighted mix of documents that each have one ``source``, sized by word count.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources sorted by name, nulls last.
    """
    doc_sizes = docs.select(
        "doc_id", F.array("source").alias("sources"), word_count("text").alias("size")
    )
    pool = SourcePool.gather(doc_sizes)
    sorted_sources = sorted(
        pool.source_sizes, key=lambda source: (source is None, source)
    )
    share = F.col("shares")[0]
    return pool.mix(dict(zip(sorted_sources, cycle(SOURCE_WEIGHTS)))).select(
        "doc_id",
        "size",
        share["source_size"].alias("source_size"),
        share["target"].alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        share["source"].alias("source"),
        "copies",
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    n_folds, held_out_index = fold
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(held_out_index)


def _get_training_labels(
    labels: DataFrame, label_column: str, fold: tuple[int, int]
) -> DataFrame:
    return labels.filter(~_is_held_out(fold)).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out(fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
