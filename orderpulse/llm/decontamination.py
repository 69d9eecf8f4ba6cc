"""Finding benchmark passages in training text with spaced seeds, using DataFrame functions only.

A document overlaps an item where a window of their words agrees but for a few substitutions. A seed
is the hash of the words under a mask's ones. The masks are chosen so that, wherever the substitutions
fall, some mask fits between them, so every such window shares a seed (Kucherov, Noé and Roytberg,
"Multiseed Lossless Filtration"). Seeds are joined, and the words around each hit decide.

Many items may share a seed, for instance in a question stem. A document's seed is verified once per distinct
context, and only against a few. A seed with more contexts gives way to masks that span a whole window, whose hits
are matches already. So the work grows with the documents plus the items, not with their product.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.rows import materialize_table, exclude_by_doc_id
from orderpulse.operators.skew import attach

# The scripts that put no spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{323AF}"
WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
)

# A seed with more distinct contexts in the benchmark is crowded.
MAX_CONTEXTS = 8

# The benchmark's seeds are broadcast as a Bloom filter of at most 2 ** FILTER_BITS rows. A row grows by 64 bits
# for every two of its seeds, up to a limit beyond which the filter merely lets more pass.
FILTER_BITS, SEEDS_PER_LANE, MAX_LANES = 20, 2, 16


def _get_mask_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """``window`` aligned words of which at most ``substitutions`` differ, and the masks that find them all.

    An item shorter than the window must occur whole, with as many substitutions as the masks are sure to bridge at its
    length; with none if no mask fits it. So an item of one common word matches every document that has this word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")

    def __post_init__(self):
        if max(map(len, self.masks)) > self.window:
            raise ValueError("all masks must fit the window")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"the masks miss some windows with {self.substitutions} substitutions"
            )

    @property
    def shortest_mask(self) -> int:
        """The fewest words that a spaced seed spans."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """How many words before a seed a window that holds it can begin."""
        return self.window - self.shortest_mask

    def tolerance(self, length: int) -> int:
        """The most substitutions, up to the rule's, that always leave a seed intact among ``length`` words."""
        placements = [
            {start + place for place in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        bridged = (
            count
            for count in range(min(self.substitutions, length) + 1)
            if all(
                any(used.isdisjoint(wrong) for used in placements)
                for wrong in combinations(range(length), count)
            )
        )
        return max(bridged, default=0)

    def tolerance_at(self, length: Column) -> Column:
        """The :meth:`tolerance` for a column of lengths up to the window."""
        return F.lit([self.tolerance(words) for words in range(self.window + 1)])[
            length
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row for each way in which a document (``doc_id``, ``text``) lines up with an item (``item_id``, ``text``).

    ``first_word`` and ``item_first_word`` count from 0, ``n_words`` runs from the first matching window to the
    end of the last, and ``substitutions`` is the fewest in any window. Words are runs of letters and digits,
    compared in lower case by 64-bit hashes, so punctuation and spacing do not matter. In scripts without
    spaces, every character is a word.

    Null and empty texts match nothing, and long ones are searched whole. Rows that share an id, null
    included, are reported under it together, so repeats add nothing. Other columns are not read.
    """
    return _aligned(*_find_matches(docs, benchmark, rule))


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """For every row of ``docs``: whether its ``doc_id`` is ``contaminated``, by ``n_items``, and how badly.

    ``longest_overlap`` is in words, and ``item_id`` names its item, the smallest on ties. Clean documents
    have 0 and null, as all have against an empty benchmark. For odd rows see :func:`overlaps`.

    Documents whose matches are alike, as when they quote a preamble of many items, are paired with those items once.
    """
    matches, targets = _find_matches(docs, benchmark, rule)
    firsts = matches.groupBy("doc_id").agg(F.min("place").alias("first"))
    shape = F.xxhash64("target", F.col("place") - F.col("first"), "begin", "end").cast(
        "decimal(20,0)"
    )
    kinds = materialize_table(
        attach(matches, firsts, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.sum(shape).alias("kind")),
        "kinds",
    )
    examples = kinds.groupBy("kind").agg(F.min("doc_id").alias("doc_id"))

    aligned = _aligned(attach(matches, examples, ["doc_id"], "inner"), targets, "kind")
    found = aligned.groupBy("kind", "item_id").agg(F.max("n_words").alias("n_words"))
    summary = found.groupBy("kind").agg(
        F.count("*").alias("n_items"),
        F.max("n_words").alias("longest_overlap"),
        F.min_by("item_id", F.struct(-F.col("n_words"), "item_id")).alias("item_id"),
    )
    judged = attach(docs.select("doc_id"), attach(kinds, summary, ["kind"]), ["doc_id"])
    judged = judged.fillna(0, ["n_items", "longest_overlap"])
    return judged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), *summary.columns[1:]
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose ``doc_id`` has no :func:`overlaps`."""
    return exclude_by_doc_id(docs, _find_matches(docs, benchmark, rule)[0])


def _aligned(
    matches: DataFrame, targets: DataFrame, owner: str = "doc_id"
) -> DataFrame:
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    first = F.min(F.col("place") + F.col("begin"))
    end = F.max(F.col("place") + F.col("end"))
    spans = attach(matches, targets, ["target"], "inner").groupBy(
        owner, "item_id", shift
    )
    spans = spans.agg(
        first.alias("first_word"),
        (end - first).alias("n_words"),
        F.min("wrong").alias("substitutions"),
    )
    item_first = (F.col("first_word") - F.col("shift")).alias("item_first_word")
    return spans.select(
        owner, "item_id", "first_word", item_first, "n_words", "substitutions"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """The stored matches of the documents, and the ``item_id`` and ``item_place`` of each ``target`` that they name.

    A match has a ``doc_id``, the ``place`` that lines up with its target, the ``begin`` and ``end`` of its windows
    from there, and the fewest ``wrong`` words in one of them.
    """
    items = benchmark.select("item_id", "text").distinct()
    sizes = items.select(F.regexp_count("text", F.lit(WORD_PATTERN)).alias("size"))
    too_short = (
        sizes.filter(F.col("size").between(1, rule.shortest_mask - 1))
        .distinct()
        .orderBy("size")
        .collect()
    )
    masks = [*rule.masks, *("1" * size for (size,) in too_short)]

    item_seeds = materialize_table(_build_item_seeds(items, masks, rule), "item-seeds")
    doc_seeds = materialize_table(
        _prefilter_seeds(_build_seeds(docs, "doc", masks, rule), item_seeds),
        "document-seeds",
    )
    contexts = item_seeds.drop("item_id", "item_place").distinct()
    crowds = contexts.groupBy("seed").agg(
        F.count("*").alias("contexts"), F.collect_set("length").alias("lengths")
    )
    crowds = materialize_table(
        crowds.filter(F.col("contexts") > MAX_CONTEXTS), "crowded-seeds"
    )

    hits = attach(
        doc_seeds, attach(contexts, crowds, ["seed"], "left_anti"), ["seed"], "inner"
    )
    matches = _verified(hits, rule)
    targets = item_seeds.select("target", "item_id", "item_place")
    if not crowds.isEmpty():
        item_windows = materialize_table(
            _build_window_seeds(
                attach(item_seeds, crowds, ["seed"], "left_semi"), "item", rule
            ),
            "windows",
        )
        crowded = attach(doc_seeds, crowds, ["seed"], "inner").withColumn(
            "length", F.explode("lengths")
        )
        doc_windows = _prefilter_seeds(
            _build_window_seeds(crowded, "doc", rule), item_windows
        )
        found = attach(
            doc_windows, item_windows.select("seed").distinct(), ["seed"], "left_semi"
        )
        matches = matches.union(
            found.select("doc_id", "doc_place", "seed", F.lit(0), "length", "wrong")
        )
        targets = targets.union(item_windows.select("seed", "item_id", "item_place"))
    return materialize_table(matches, "matches"), targets


def _build_seeds(
    texts: DataFrame, side: str, masks: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """Every ``seed`` with the number of its ``mask``, and the side's id, place and words around it.

    ``before`` and ``left`` count the words before the place and from it on, as far as a window can reach.
    """
    hashed = F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    before, after = (
        F.array_repeat(F.lit(0).cast("bigint"), size)
        for size in (rule.lead, rule.window)
    )
    words, place = F.col("words"), F.col("place")
    n_words = F.size(words) - rule.lead - rule.window
    seeds = [
        F.xxhash64(
            F.lit(number),
            *(
                F.get(words, place + (rule.lead + step))
                for step in _get_mask_positions(mask)
            ),
        )
        for number, mask in enumerate(masks)
    ]
    own = {
        "place": place,
        "before": F.least(place, F.lit(rule.lead)),
        "left": F.least(n_words - place, F.lit(rule.window)),
        "around": F.slice(words, place + 1, rule.lead + rule.window),
    }
    return (
        texts.select(f"{side}_id", F.concat(before, hashed, after).alias("words"))
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(n_words - min(map(len, masks)), F.lit(0))
                )
            ),
        )
        .select("*", F.posexplode(F.array(*seeds)).alias("mask", "seed"))
        .select(
            f"{side}_id",
            "mask",
            "seed",
            *(value.alias(f"{side}_{name}") for name, value in own.items()),
        )
    )


def _build_item_seeds(
    items: DataFrame, masks: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """The spaced seeds that fit an item, or else its one solid seed, with the ``length`` of its windows.

    Equal seeds with equal words around them have the same ``target``.
    """
    length = F.least(F.col("item_place") + F.col("item_left"), F.lit(rule.window))
    span = F.lit(list(map(len, masks)))[F.col("mask")]
    fits = (span <= F.col("item_left")) & (
        (F.col("mask") < len(rule.masks)) | (span == length)
    )
    seeds = _build_seeds(items, "item", masks, rule).filter(fits).drop("mask")
    return seeds.withColumns(
        {"length": length, "target": F.xxhash64("seed", "item_around")}
    )


def _build_window_seeds(seeds: DataFrame, side: str, rule: OverlapRule) -> DataFrame:
    """For each window of ``length`` words around the seeds: a ``seed`` for each tolerated choice of ``wrong`` ones."""
    back = F.col("back")
    length = F.col("length")
    ignored = F.col("ignored")
    start = F.col(f"{side}_place") - back
    words = F.slice(f"{side}_around", rule.lead - back + 1, length)
    windows = (
        seeds.withColumn(
            "back", F.explode(F.sequence(F.lit(0), F.col(f"{side}_before")))
        )
        .filter(
            (F.col(f"{side}_left") + back >= length)
            & (back + rule.shortest_mask <= length)
        )
        .select(
            f"{side}_id", start.alias(f"{side}_place"), length, words.alias("words")
        )
        .distinct()
    )
    places = range(rule.window)
    counts = range(rule.substitutions + 1)
    choices = [
        sum(1 << place for place in wrong)
        for count in counts
        for wrong in combinations(places, count)
    ]
    within_window = F.call_function("shiftright", ignored, length) == 0
    tolerated = within_window & (F.bit_count(ignored) <= rule.tolerance_at(length))
    kept = (
        F.when(F.bit_get(ignored, F.lit(place)) == 0, F.get("words", place))
        for place in places
    )
    masked = windows.withColumn("ignored", F.explode(F.lit(choices))).filter(tolerated)
    return masked.withColumns(
        {"seed": F.xxhash64(length, ignored, *kept), "wrong": F.bit_count(ignored)}
    ).drop("words")


def _prefilter_seeds(seeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``seeds`` that are in the stored table ``wanted`` and very few others, without a shuffle."""
    n_lanes = (
        min(math.ceil(wanted.count() / (SEEDS_PER_LANE << FILTER_BITS)), MAX_LANES) or 1
    )
    cell = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    lane = F.pmod(F.shiftright("seed", 24), F.lit(n_lanes))
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    lanes = F.array(
        *(
            F.bit_or(F.when(lane == number, bits).otherwise(0))
            for number in range(n_lanes)
        )
    )
    bloom = wanted.groupBy(cell.alias("cell")).agg(lanes.alias("lanes"))
    passes = (cell == F.col("cell")) & (
        F.get("lanes", lane.cast("int")).bitwiseAND(bits) == bits
    )
    return seeds.join(F.broadcast(bloom), passes, "left_semi")


def _verified(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """The hits of a document's seed on a context that lie in a matching window, as matches."""
    length = F.col("length")

    def window(back: Column) -> Column:
        wrong = F.size(
            F.array_remove(F.slice("agreeing", rule.lead - back + 1, length), True)
        )
        inside = (F.least("doc_before", "item_before") >= back) & (
            F.least("doc_left", "item_left") + back >= length
        )
        return F.struct((-back).alias("begin"), F.when(inside, wrong).alias("wrong"))

    windows = F.transform(F.sequence(F.lit(0), F.lit(rule.lead)), window)
    matching = F.filter(
        windows, lambda found: found["wrong"] <= rule.tolerance_at(length)
    )
    compared = hits.withColumn(
        "agreeing",
        F.zip_with("doc_around", "item_around", lambda one, other: one == other),
    )
    # As a generator, the test for a matching window is not copied into the join, where it would run again.
    verified = compared.withColumn(
        "windows",
        F.explode(F.filter(F.array(matching), lambda found: F.size(found) > 0)),
    )
    return verified.select(
        "doc_id",
        F.col("doc_place").alias("place"),
        "target",
        F.array_min("windows.begin").alias("begin"),
        (F.array_max("windows.begin") + length).alias("end"),
        F.array_min("windows.wrong").alias("wrong"),
    )
