"""Jaccard similarity self-join over document shingle sets, and clustering of the matching pairs.

Each document is represented by its distinct shingles of ``width`` words, split on ASCII whitespace, with A-Z
lowercased. A shorter text yields one shingle. Shingles are compared by 64-bit hash. Two documents match if the size
of their intersection is at least ``threshold`` times the size of their union.

Null, empty and blank texts have an empty set and never match; neither do rows with a null id. Long texts are not
truncated, and the threshold is inclusive. Rows that share an id are treated as one document, which matches if any of
its texts does. Empty input produces empty output. Only ``doc_id`` and ``text`` are read.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.components import connected_components, replace_with_component
from orderpulse.llm.jaccard.shingles import SKETCH_WORDS, build_ordered_shingle_sets
from orderpulse.llm.jaccard.signatures import build_postings
from orderpulse.llm.jaccard.threshold import threshold_to_fraction, meets_threshold
from orderpulse.llm.rows import (
    filter_by_doc_id,
    materialize_table,
    materialize_result,
    exclude_by_doc_id,
)
from orderpulse.operators.skew import attach

# Approximate number of sets per tile. Sets sharing a signature are split into tiles, each with its own join key.
TILE_SETS = 256

# Number of segments a sketch is split into. Each segment covers a disjoint subset of the shingles.
SKETCH_PARTS = 4


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the equivalence class of each row.

    Identical sets form a class, identified by its smallest id. The first DataFrame has ``class_id``, ``other_id`` and
    ``jaccard``, with one row per pair. The second has ``doc_id``, ``n_shingles`` and ``class_id``. See the module
    docstring for edge cases.
    """
    threshold = threshold_to_fraction(threshold)
    members, classes, shared_postings = _index(
        build_ordered_shingle_sets(docs, width, threshold), threshold
    )
    pairs = _across_groups(
        shared_postings.withColumn("group", F.col("doc_id")), classes, threshold
    )
    ordered_ids = F.least("doc_id", "other_id").alias("doc_id"), F.greatest(
        "doc_id", "other_id"
    ).alias("other_id")
    return (
        _verified(pairs.select(*ordered_ids), classes, threshold).withColumnRenamed(
            "doc_id", "class_id"
        ),
        members,
    )


def similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The groups are exact even though most matching pairs are never evaluated. The first pass compares each set with
    the representative (most typical set) of each of its signatures, which merges a cluster of near-duplicates in
    linear time. The second pass compares all candidates that are still in different groups. See the module docstring
    for edge cases.
    """
    threshold = threshold_to_fraction(threshold)

    def compute_groups() -> DataFrame:
        members, classes, shared_postings = _index(
            _merge_equivalent_sets(
                build_ordered_shingle_sets(docs, width, threshold), threshold
            ),
            threshold,
        )
        representative_pairs = shared_postings.filter(_within_reach(threshold)).select(
            "doc_id", "other_id"
        )
        edges = _verified(representative_pairs, classes, threshold).drop("jaccard")
        initial_components = connected_components(
            edges.union(_link_classes_by_doc_id(members))
        )
        grouped_postings = replace_with_component(
            shared_postings.withColumn("group", F.col("doc_id")),
            initial_components,
            "group",
        )
        cross_group_edges = _verified(
            _across_groups(grouped_postings, classes, threshold), classes, threshold
        )
        merged_components = connected_components(
            cross_group_edges.select("group", "other_group")
        )
        members = members.withColumnRenamed("class_id", "component_id")
        return replace_with_component(
            replace_with_component(members, initial_components, "component_id"),
            merged_components,
            "component_id",
        )

    return materialize_result(docs.sparkSession, "similarity-groups", compute_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each similarity group unchanged.

    Rows with the same id and text are reduced to one. Rows with a null id belong to no group and are otherwise kept.
    """
    groups = similarity_groups(docs, width, threshold)
    id_stats = groups.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows")
    )
    is_near_duplicate = ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    is_repeated_id = F.col("rows") > 1
    duplicate_ids = materialize_table(
        id_stats.filter(is_near_duplicate | is_repeated_id), "duplicate-ids"
    )
    deduplicated = filter_by_doc_id(
        docs, duplicate_ids.filter(~is_near_duplicate)
    ).dropDuplicates(["doc_id", "text"])
    return exclude_by_doc_id(docs, duplicate_ids).union(deduplicated)


def _merge_equivalent_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign the same fingerprint to sets that match each other and differ only in shingles unique to each set.

    Such sets have the same matches, so one can represent them all. Documents generated from a template collapse
    into a few classes this way.
    """
    n_shared = F.size("shingles").cast("bigint")
    size = F.col("n_shingles")
    shared_fingerprint = F.concat_ws(
        " ", *(F.xxhash64(F.lit(seed), size, "shingles") for seed in range(2))
    ).cast("binary")
    is_mergeable = n_shared.between(1, size - 1) & meets_threshold(
        n_shared, size, size, threshold
    )
    return sets.withColumn(
        "fingerprint",
        F.when(is_mergeable, shared_fingerprint).otherwise(F.col("fingerprint")),
    )


def _index(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the inverted index: each row's class, the classes with their shingles, and the candidate postings.

    Each posting carries its signature's representative (most typical set) as ``other_id``, ``other_size`` and
    ``other_reach``.
    """
    sets = materialize_table(sets, "shingle-sets")
    is_matchable = F.col("fingerprint").isNotNull() & F.col("doc_id").isNotNull()
    class_aggs = (
        F.any_value(name).alias(name)
        for name in sets.drop("doc_id", "fingerprint").columns
    )
    classes = materialize_table(
        sets.filter(is_matchable)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), *class_aggs),
        "classes",
    )

    class_ids = classes.select("fingerprint", F.col("doc_id").alias("class_id"))
    matchable_members = attach(
        sets.filter(is_matchable), class_ids, ["fingerprint"]
    ).select("doc_id", "n_shingles", "class_id")
    members = matchable_members.union(
        sets.filter(~is_matchable).select("doc_id", "n_shingles", "doc_id")
    )

    postings = materialize_table(build_postings(classes, threshold), "postings")
    # Break ties by hash, consistently across signatures, so that a cluster picks a single representative.
    postings = postings.withColumn(
        "typicality", F.col("typicality") + F.hash("doc_id") * 1e-15
    )
    representative_columns = {
        "other_id": "doc_id",
        "other_size": "size",
        "other_reach": "reach",
    }
    buckets = postings.groupBy("signature").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("least_size"),
        *(
            F.max_by(name, "typicality").alias(alias)
            for alias, name in representative_columns.items()
        ),
    )
    shared_postings = attach(
        postings, buckets.filter("sets > 1"), ["signature"], "inner"
    )
    candidate_postings = shared_postings.filter(
        meets_threshold(F.col("reach"), F.col("size"), F.col("least_size"), threshold)
    )
    return (
        materialize_table(members, "members"),
        classes,
        materialize_table(
            candidate_postings.drop("sets", "least_size"), "shared-postings"
        ),
    )


def _link_classes_by_doc_id(members: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` and ``class_id`` pairs of documents whose rows span multiple classes."""
    multi_class_ids = (
        members.groupBy("doc_id")
        .agg((F.min("class_id") != F.max("class_id")).alias("split"))
        .filter("split")
    )
    return (
        attach(members, multi_class_ids, ["doc_id"], "left_semi")
        .select("doc_id", "class_id")
        .distinct()
    )


def _within_reach(threshold: Fraction) -> Column:
    max_overlap = F.least("reach", "other_reach")
    return (F.col("doc_id") != F.col("other_id")) & meets_threshold(
        max_overlap, F.col("size"), F.col("other_size"), threshold
    )


def _across_groups(
    entries: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs of sets that share a signature but belong to different groups.

    In any such pair, at least one set is outside the ``group`` of the signature's representative. Only those sets go
    on the probe side of the join, so a large cluster adds no comparisons once it is merged. A sketch filter prunes
    most of the joined pairs.

    For signatures that are still frequent, the join key is extended with the hash of a sketch segment. Two sets that
    each tolerate few misses differ in fewer shingles than there are segments, so by the pigeonhole principle they
    agree on at least one segment and only need to be joined on segment hashes.
    """
    entries = entries.select(
        "signature", "doc_id", "size", "reach", "group", "typicality"
    )
    buckets = entries.groupBy("signature").agg(
        F.max_by("group", F.struct("typicality", "group")).alias("main_group"),
        (F.min("group") != F.max("group")).alias("mixed"),
        F.ceil(F.count("*") / TILE_SETS).alias("tiles"),
    )
    n_shared = F.aggregate(
        "class_sizes", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    sketches = classes.select(
        "doc_id",
        F.struct(n_shared.alias("size"), F.col("sketch").alias("bits")).alias("sketch"),
    )
    entries = attach(
        attach(entries, buckets.filter("mixed"), ["signature"], "inner"),
        sketches,
        ["doc_id"],
        "inner",
    )
    entries = materialize_table(entries, "open-postings")

    size = F.col("size")
    use_segments = (F.col("tiles") > 1) & ~meets_threshold(
        F.col("sketch.size") - SKETCH_PARTS // 2, size, size, threshold
    )
    segment_width = SKETCH_WORDS // SKETCH_PARTS
    segment_hashes = F.array(
        *(
            F.xxhash64(
                F.lit(i), F.slice("sketch.bits", 1 + i * segment_width, segment_width)
            )
            for i in range(SKETCH_PARTS)
        )
    )

    # Sets keyed by segment also go into a second range of tiles, which only the other sets probe.
    n_tiles = F.col("tiles")
    tile_id = F.pmod(F.xxhash64("doc_id"), "tiles")
    build_keys = F.when(
        use_segments, F.array_append(segment_hashes, tile_id + n_tiles)
    ).otherwise(F.array(tile_id))
    probe_tiles = F.sequence(
        F.lit(0),
        F.when(use_segments | (n_tiles == 1), n_tiles).otherwise(2 * n_tiles) - 1,
    )
    probe_entries = entries.filter(F.col("group") != F.col("main_group"))
    probe_side = probe_entries.withColumn(
        "tile",
        F.explode(
            F.when(use_segments, F.concat(segment_hashes, probe_tiles)).otherwise(
                probe_tiles
            )
        ),
    )
    other_columns = (
        F.col(name).alias(f"other_{name}")
        for name in ("size", "reach", "group", "sketch")
    )
    build_side = entries.select(
        "signature",
        F.explode(build_keys).alias("tile"),
        F.col("doc_id").alias("other_id"),
        *other_columns,
    )
    is_canonical_order = (F.col("other_group") == F.col("main_group")) | (
        F.col("other_group") < F.col("group")
    )
    pairs = probe_side.join(build_side, ["signature", "tile"]).filter(
        is_canonical_order & _within_reach(threshold) & _look_alike(threshold)
    )
    return pairs.select("doc_id", "other_id", "group", "other_group")


def _look_alike(threshold: Fraction) -> Column:
    left = F.col("sketch")
    right = F.col("other_sketch")
    hamming_distance = sum(
        F.bit_count(left["bits"][word].bitwiseXOR(right["bits"][word]))
        for word in range(SKETCH_WORDS)
    )
    max_overlap = F.shiftright(left["size"] + right["size"] - hamming_distance, 1)
    return meets_threshold(max_overlap, F.col("size"), F.col("other_size"), threshold)


def _verified(
    candidates: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct candidates whose ``doc_id`` and ``other_id`` match, with their exact ``jaccard``."""
    sets = classes.select("doc_id", "n_shingles", "shingles")
    pairs = attach(candidates.distinct(), sets, ["doc_id"], "inner")
    pairs = attach(
        pairs,
        sets.toDF("other_id", "other_n_shingles", "other_shingles"),
        ["other_id"],
        "inner",
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint")
    size = F.col("n_shingles")
    other_size = F.col("other_n_shingles")
    matches = pairs.filter(meets_threshold(overlap, size, other_size, threshold))
    return matches.select(
        *candidates.columns, (overlap / (size + other_size - overlap)).alias("jaccard")
    )
