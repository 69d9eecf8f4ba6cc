"""Build each document's shingle set, ordered by document frequency across the corpus.

Documents are hash-partitioned into shards. Each shard pre-aggregates its shingle counts and sends them to buckets,
which sum them and return totals only for shingles that occur more than once. A shingle is therefore shuffled once per
shard, as a few bytes, regardless of how many documents contain it, and most shingles are never sent back.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderpulse.llm.jaccard.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    Level,
    repeated_totals,
    lookup_totals,
)
from orderpulse.llm.jaccard.threshold import min_required_overlap
from orderpulse.llm.rows import broadcast_if_small, materialize_table
from orderpulse.llm.texts import (
    release_unused_memory,
    to_list_array,
    sanitize_text,
    segment_sums,
    split_words,
)
from orderpulse.operators.arrays import concatenate_ranges
from orderpulse.operators.skew import attach, get_shuffle_partitions

# Target bytes of text per shard, target bytes of text per aggregation bucket, and per-row overhead in bytes.
SHARD_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
ROW_BYTES = 64

# Frequency class limits: rare (up to 16 documents), frequent (up to 1,024) and very frequent (the rest).
CLASS_LIMITS = (16, 1024)

# Number of 64-bit words per sketch. Each shingle flips one bit, so the Hamming distance between two sketches
# is at most the size of the symmetric difference of their sets.
SKETCH_WORDS = 8

_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, shingles array<bigint>, class_sizes array<bigint>, "
    "typicality double, sketch array<bigint>, row_key bigint"
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, plus its shingle set if it shares enough shingles to match.

    A matchable row has the ``shingles`` that also occur in other rows, rarest first, their count per frequency class
    (``class_sizes``), their mean log frequency (``typicality``) and their ``sketch``. Identical sets have the same
    ``fingerprint``. All other rows have a null fingerprint and no shingles.

    Rows with the same id and text hash to the same shard. If they would exceed the shard size, only one is processed
    and its result is joined back to all of them.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    texts, key_columns = texts.withColumn("row_key", F.xxhash64("doc_id", "text")), [
        "row_key"
    ]
    key_bytes = F.sum(F.octet_length("text") + ROW_BYTES)
    is_skewed = (F.count("*") > 1) & (key_bytes > SHARD_BYTES)
    key_stats = texts.groupBy(key_columns).agg(
        key_bytes.alias("weight"), is_skewed.alias("floods")
    )
    n_bytes, has_skew = key_stats.agg(F.sum("weight"), F.bool_or("floods")).first()
    n_shards = max(
        math.ceil((n_bytes or 0) / SHARD_BYTES),
        get_shuffle_partitions(docs.sparkSession),
    )
    if not has_skew:
        return _sets_by_shard(texts, n_shards, width, threshold).drop(*key_columns)

    skewed_keys = broadcast_if_small(
        materialize_table(
            key_stats.filter("floods").select(key_columns), "flooding-rows"
        )
    )
    skewed_rows, regular_rows = (
        attach(texts, skewed_keys, key_columns, how)
        for how in ("left_semi", "left_anti")
    )
    sets = materialize_table(
        _sets_by_shard(
            regular_rows.union(skewed_rows.distinct()), n_shards, width, threshold
        ),
        "distinct-sets",
    )
    skewed_sets, regular_sets = (
        attach(sets, skewed_keys, key_columns, how)
        for how in ("left_semi", "left_anti")
    )
    return regular_sets.unionByName(
        attach(skewed_rows.select(key_columns), skewed_sets, key_columns, "inner")
    ).drop(*key_columns)


def _sets_by_shard(
    texts: DataFrame, n_shards: int, width: int, threshold: Fraction
) -> DataFrame:
    n_buckets = math.ceil(n_shards * SHARD_BYTES / BUCKET_BYTES)
    level = Level.first(n_shards)

    def group_by_shard() -> GroupedData:
        return texts.withColumn("shard", F.pmod("row_key", F.lit(n_shards))).groupBy(
            "shard"
        )

    def count_shingles(shard: pa.Table) -> pa.Table:
        return release_unused_memory(
            _count_shard_shingles(shard, width, n_buckets, level)
        )

    def build_sets(shard: pa.Table, totals: pa.Table) -> pa.Table:
        sets = _build_sets_table(
            shard["doc_id"],
            *_get_shingle_sets_with_frequencies(shard, totals, width, n_buckets, level),
            threshold
        )
        return release_unused_memory(sets.append_column("row_key", shard["row_key"]))

    totals = repeated_totals(
        group_by_shard().applyInArrow(count_shingles, PARTIAL_COUNTS_SCHEMA), level
    )
    return (
        group_by_shard()
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(build_sets, _SHINGLE_SETS_SCHEMA)
    )


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles as one flat array, and the count per text."""
    words = split_words(pc.ascii_lower(texts.cast(pa.large_string()).combine_chunks()))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    starts = words.starts + np.arange(len(texts)) * width
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded[concatenate_ranges(starts, words.sizes)] = word_hashes[words.codes]
    window_hashes = padded[:-width]
    for offset in range(1, width):
        window_hashes = mixed(window_hashes) + padded[offset : offset - width]

    sizes = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    shingles = window_hashes[concatenate_ranges(starts, sizes)]
    bounds = np.append(0, np.cumsum(sizes))
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], segment_sums(is_first[:-1], sizes)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer, so that combining hashes by addition is order-dependent."""
    return (hashes ^ hashes >> 31) * np.uint64(0x9E3779B97F4A7C15)


def _get_shingle_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket and the low 32 hash bits into a key. Collisions inflate frequencies but never lose a match."""
    return ((shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF).astype(np.int64)


def _count_shard_shingles(
    shard: pa.Table, width: int, n_buckets: int, level: Level
) -> pa.Table:
    keys, counts = np.unique(
        _get_shingle_keys(shingle_sets(shard["text"], width)[0], n_buckets),
        return_counts=True,
    )
    return level.packed(np.full(len(keys), shard["shard"][0].as_py()), keys, counts)


def _get_shingle_sets_with_frequencies(
    shard: pa.Table, totals: pa.Table, width: int, n_buckets: int, level: Level
) -> tuple[np.ndarray, ...]:
    """Return the shard's :func:`shingle_sets` and the document frequency of each shingle."""
    shingles, sizes = shingle_sets(shard["text"], width)
    return (
        shingles,
        sizes,
        lookup_totals(_get_shingle_keys(shingles, n_buckets), totals, level),
    )


def _build_sets_table(
    doc_ids: pa.ChunkedArray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    n_shared = segment_sums(frequencies > 1, sizes)
    is_matchable = (sizes > 0) & (n_shared >= min_required_overlap(sizes, threshold))
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[end - size : end]) if can_match else None
        for end, size, can_match in zip(np.cumsum(sizes), sizes, is_matchable)
    ]
    keep_mask = (frequencies > 1) & np.repeat(is_matchable, sizes)
    n_kept = n_shared * is_matchable
    row_indices, shingles, frequencies = (
        np.repeat(np.arange(len(sizes)), n_kept),
        shingles[keep_mask],
        frequencies[keep_mask],
    )
    n_classes = len(CLASS_LIMITS) + 1
    class_indices = row_indices * n_classes + np.searchsorted(CLASS_LIMITS, frequencies)
    class_sizes = np.bincount(class_indices, minlength=len(sizes) * n_classes)
    sketches = np.zeros((len(sizes), SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(
        sketches,
        (row_indices, (shingles >> 26) % SKETCH_WORDS),
        1 << (shingles >> 20) % 64,
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shingles": to_list_array(
                shingles[np.lexsort((frequencies, row_indices))].view(np.int64), n_kept
            ),
            "class_sizes": to_list_array(class_sizes, np.full(len(sizes), n_classes)),
            "typicality": np.bincount(row_indices, np.log(frequencies), len(sizes))
            / np.maximum(sizes, 1),
            "sketch": to_list_array(
                sketches.view(np.int64).ravel(), np.full(len(sizes), SKETCH_WORDS)
            ),
        }
    )
