"""Helpers for per-key history in Spark's state store. Each micro-batch loads only the entries for its keys."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from orderpulse.functions.dates import SECONDS_PER_DAY

# Number of rows a task buffers before pre-aggregating them.
COMBINE_BUFFER_ROWS = 1_000_000

# Number of hash buckets for keys that share state entries. Changing it breaks existing checkpoints.
STATE_BUCKETS = 2**14

# Event-time column on which the watermark is defined.
EVENT_TIME = "_event_time"

_DAY_MS = 1000 * SECONDS_PER_DAY

Rows = list[tuple]
StateUpdateFn = Callable[[Rows, Iterator[tuple]], tuple[Rows, Iterable[Rows]]]


class StateExpiryPolicy(NamedTuple):
    """Controls which state rows are evicted as the watermark advances. Dates are epoch days.

    ``still_needed`` takes a key's state rows and the first day after the watermark, and returns the rows to retain.
    ``needed_until`` returns the last day they can affect the output, so that a key times out even if it gets no more
    input. Without it, some rows are retained indefinitely.
    """

    still_needed: Callable[[Rows, int], Rows]
    needed_until: Callable[[Rows], int] | None = None


def with_watermark(
    df: DataFrame, epoch_s: Column, max_lateness_days: int, slack_s: int
) -> DataFrame:
    """Add the ``EVENT_TIME`` column with a watermark delay of ``max_lateness_days`` plus ``slack_s``."""
    if max_lateness_days < 0:
        raise ValueError("max_lateness_days must not be negative")
    delay_s = max_lateness_days * SECONDS_PER_DAY + slack_s
    return df.withColumn(EVENT_TIME, F.timestamp_seconds(epoch_s)).withWatermark(
        EVENT_TIME, f"{delay_s} seconds"
    )


def pre_aggregate_partitions(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate each partition by ``keys`` so that a hot key sends only a few rows to the stateful operator.

    ``aggregates`` maps columns to ``sum``, ``min`` or ``max``; the column types must be wide enough for the results.
    A key may still appear more than once. Spark's built-in aggregation is unsuitable, as it is stateful on a stream.
    """
    df = df.select(*keys, *aggregates)
    return df.mapInArrow(
        partial(_aggregate_batches, list(keys), list(aggregates.items())), df.schema
    )


def _aggregate_batches(
    keys: list[str], aggregates: list[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        aggregated = (
            pa.Table.from_batches(chunk)
            .group_by(keys, use_threads=False)
            .aggregate(aggregates)
        )
        return (
            aggregated.rename_columns(chunk[0].schema.names)
            .cast(chunk[0].schema)
            .to_batches()
        )

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= COMBINE_BUFFER_ROWS:
            yield from aggregate_chunk(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield from aggregate_chunk(buffer)


def apply_with_state(
    df: DataFrame,
    key: str,
    advance: StateUpdateFn,
    kept: str,
    output_ddl: str,
    expiry: StateExpiryPolicy | None = None,
) -> DataFrame:
    """Apply a stateful update function per ``key``, storing state as a list of rows with the DDL schema ``kept``.

    ``advance`` takes a key's state rows and input rows, without the key column. It returns the new state rows and
    chunks of output rows. The result has the key column followed by the columns in ``output_ddl``.
    State per key must be bounded, for example by the number of calendar days or catalogue items.

    State is retained indefinitely unless the stream comes from :func:`with_watermark` and ``expiry`` is set.
    """
    expiry = expiry if EVENT_TIME in df.columns else None
    state_schema = StructType(
        [
            StructField(field.name, ArrayType(field.dataType))
            for field in StructType.fromDDL(kept)
        ]
    )
    output_schema = StructType([df.schema[key], *StructType.fromDDL(output_ddl)])
    input_columns = df.drop(key, EVENT_TIME).columns
    output_columns = output_schema.names

    def update_group(
        group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        input_rows = (
            row
            for pdf in pdf_iter
            for row in zip(*(pdf[name].tolist() for name in input_columns))
        )
        state_rows, output_chunks = advance(
            list(zip(*state.get)) if state.exists else [], input_rows
        )
        _save_state(state, state_rows, expiry)
        for chunk in filter(None, output_chunks):
            yield pd.DataFrame(
                [(*group_key, *row) for row in chunk],
                columns=output_columns,
                dtype=object,
            )

    timeout = (
        GroupStateTimeout.EventTimeTimeout if expiry else GroupStateTimeout.NoTimeout
    )
    return df.groupBy(key).applyInPandasWithState(
        update_group, output_schema, state_schema, "append", timeout
    )


def apply_with_bucketed_state(
    df: DataFrame,
    key: str,
    advance: StateUpdateFn,
    kept: str,
    output_ddl: str,
    expiry: StateExpiryPolicy | None = None,
) -> DataFrame:
    """Run :func:`apply_with_state` with keys hashed into shared entries, for high-cardinality keys with small state.

    Serializing a state entry to Python costs far more than updating a short history. Bucketing limits this to
    ``STATE_BUCKETS`` entries per micro-batch, at the cost of loading every key in an affected bucket. Expiring keys
    each need their own timeout, so they are not bucketed.
    """
    if expiry and EVENT_TIME in df.columns:
        return apply_with_state(df, key, advance, kept, output_ddl, expiry)
    bucket = F.pmod(F.xxhash64(key), F.lit(STATE_BUCKETS)).alias("_bucket")
    key_ddl = f"{key} {dict(df.dtypes)[key]}"
    bucketed_df = df.select(bucket, key, *df.drop(key).columns)
    update_bucket = partial(_update_bucket_state, advance)
    return apply_with_state(
        bucketed_df,
        "_bucket",
        update_bucket,
        f"{key_ddl}, {kept}",
        f"{key_ddl}, {output_ddl}",
    ).drop("_bucket")


def _update_bucket_state(
    advance: StateUpdateFn, history: Rows, arriving: Iterator[tuple]
) -> tuple[Rows, list[Rows]]:
    """Update the state of each key in a bucket that has input rows. The first field of every row is its key."""
    state_by_key = _group_by_key(history)
    output_rows = []
    for key, rows in _group_by_key(arriving).items():
        state_by_key[key], output_chunks = advance(state_by_key[key], iter(rows))
        output_rows += [(key, *row) for chunk in output_chunks for row in chunk]
    return [(key, *row) for key, rows in state_by_key.items() for row in rows], [
        output_rows
    ]


def _group_by_key(rows: Iterable[tuple]) -> defaultdict[object, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row[1:])
    return groups


def _save_state(
    state: GroupState, history: Rows, expiry: StateExpiryPolicy | None
) -> None:
    if expiry:
        history = expiry.still_needed(
            history, state.getCurrentWatermarkMs() // _DAY_MS + 1
        )
    if not history:
        state.remove()
        return
    state.update(tuple(map(list, zip(*history))))
    if expiry and expiry.needed_until:
        state.setTimeoutTimestamp(expiry.needed_until(history) * _DAY_MS - 1)


def diff_rows(earlier: Rows, later: Rows) -> Rows:
    """Return the deletes and upserts that turn ``earlier`` into ``later``, each with a trailing ``_removed`` flag.

    The first field of every row is its key.
    """
    earlier_rows = set(earlier)
    later_keys = {row[0] for row in later}
    deletes = [(*row, True) for row in earlier if row[0] not in later_keys]
    return deletes + [(*row, False) for row in later if row not in earlier_rows]
