"""Tree aggregation of key counts across shards, returning to each shard the totals of its repeated keys.

The upper 32 bits of a key are its bucket. Counts are shuffled as packed rows, one per sender and bucket range. With
few shards, every shard sends directly to every bucket. With many, those rows would hold only a key or two each, and a
hot key would receive a row from every shard. Counts are therefore aggregated in levels: each node merges the counts
of a bounded number of senders for one range, and splits the result into the same number of narrower ranges. The
totals are propagated back along the same path.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderpulse.llm.texts import release_unused_memory

# Maximum fan-in and fan-out of an aggregation node, in rows.
MAX_FAN = 1024

PARTIAL_COUNTS_SCHEMA = "sender bigint, range bigint, keys binary, counts binary"


@dataclass(frozen=True)
class Level:
    """One level of the aggregation tree, with ``fan`` senders per node and ``span`` buckets per range."""

    fan: int
    span: int

    @classmethod
    def first(cls, n_shards: int) -> "Level":
        """Return the level that reads from the shards, in the shallowest tree that ``MAX_FAN`` allows."""
        n_levels = next(depth for depth in count(1) if MAX_FAN**depth >= n_shards)
        fan = math.ceil(n_shards ** (1 / n_levels))
        fan += fan**n_levels < n_shards
        return cls(fan, fan ** (n_levels - 1))

    @property
    def following(self) -> "Level":
        """The next level. The final level has one bucket per range."""
        return Level(self.fan, self.span // self.fan)

    def packed(
        self, senders: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Serialize the counts into one ``PARTIAL_COUNTS_SCHEMA`` row per run of the same sender and range.

        When a range is a single bucket, each key takes only four bytes.
        """
        ranges = (keys >> 32) // self.span
        starts = np.flatnonzero(
            np.diff(senders, prepend=-1) | np.diff(ranges, prepend=-1)
        )
        runs = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        arrays = {
            "keys": keys.astype(self._key_type),
            "counts": np.minimum(counts, 0xFFFFFFFF).astype("<u4"),
        }
        blobs = {
            name: pa.array([array[run].tobytes() for run in runs], pa.binary())
            for name, array in arrays.items()
        }
        return pa.table({"sender": senders[starts], "range": ranges[starts], **blobs})

    def unpacked(self, tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deserialize the output of :meth:`packed` into senders, keys and counts."""
        sizes = pc.binary_length(tallies["counts"]).to_numpy() // 4
        senders, ranges = (
            np.repeat(tallies[name].to_numpy(), sizes) for name in ("sender", "range")
        )
        keys = np.frombuffer(b"".join(tallies["keys"].to_pylist()), self._key_type)
        counts = np.frombuffer(b"".join(tallies["counts"].to_pylist()), "<u4")
        return (
            senders,
            ranges << 32 | keys if self.span == 1 else keys,
            counts.astype(np.int64),
        )

    @property
    def _key_type(self) -> str:
        return "<u4" if self.span == 1 else "<i8"


def repeated_totals(tallies: DataFrame, level: Level) -> DataFrame:
    """Replace each partial count in ``tallies`` with the key's total across senders, dropping keys that total 1."""

    def group_by_node() -> GroupedData:
        return tallies.withColumn("node", F.expr(f"sender div {level.fan}")).groupBy(
            "node", "range"
        )

    def compute_totals(partial_counts: pa.Table) -> pa.Table:
        senders, keys, counts = level.unpacked(partial_counts)
        codes, _ = pd.factorize(keys)
        return _pack_repeated_totals(
            level, senders, keys, np.bincount(codes, counts)[codes]
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        _, keys, counts = level.unpacked(partial_counts)
        keys, codes = np.unique(keys, return_inverse=True)
        return level.following.packed(
            np.full(len(keys), partial_counts["node"][0].as_py()),
            keys,
            np.bincount(codes, counts),
        )

    def propagate_totals(partial_counts: pa.Table, totals: pa.Table) -> pa.Table:
        senders, keys, _ = level.unpacked(partial_counts)
        return _pack_repeated_totals(
            level, senders, keys, lookup_totals(keys, totals, level.following)
        )

    if level.span == 1:
        return group_by_node().applyInArrow(
            lambda partial_counts: release_unused_memory(
                compute_totals(partial_counts)
            ),
            PARTIAL_COUNTS_SCHEMA,
        )
    totals = repeated_totals(
        group_by_node().applyInArrow(merge_counts, PARTIAL_COUNTS_SCHEMA),
        level.following,
    )
    totals_by_node = totals.withColumn(
        "wider_range", F.expr(f"range div {level.fan}")
    ).groupBy("sender", "wider_range")
    return (
        group_by_node()
        .cogroup(totals_by_node)
        .applyInArrow(propagate_totals, PARTIAL_COUNTS_SCHEMA)
    )


def lookup_totals(keys: np.ndarray, totals: pa.Table, level: Level) -> np.ndarray:
    """Look up each key's total in its sender's :func:`repeated_totals` rows, defaulting to 1."""
    _, repeated_keys, counts = level.unpacked(totals)
    return np.append(counts, 1)[pd.Index(repeated_keys).get_indexer(keys)]


def _pack_repeated_totals(
    level: Level, senders: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    return level.packed(senders[totals > 1], keys[totals > 1], totals[totals > 1])
