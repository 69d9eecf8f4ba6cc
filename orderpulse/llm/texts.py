"""Flat-array utilities for operators that process text columns in Arrow batches."""

from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.operators.arrays import slice_by_cost

# Bytes of text that a task processes at a time. Intermediate arrays use roughly 20x this much memory.
SLICE_BYTES = 2 << 20

Result = TypeVar("Result")


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def sanitize_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace malformed UTF-8 sequences."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    kernel: Callable[..., pa.Array],
    text: Column | str,
    result_type: str,
    *extra_cols: Column
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to batch slices of ``text`` and any extra columns.

    Texts are cleaned with :func:`sanitize_text` and never split across slices. ``kernel`` must return one value per row.
    """

    def apply_in_slices(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        row_slices = slice_by_cost(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        results = [
            kernel(*(values[row_slice] for values in (texts, *columns)))
            for row_slice in row_slices
        ]
        return release_unused_memory(pa.concat_arrays(results))

    return F.arrow_udf(apply_in_slices, result_type)(sanitize_text(text), *extra_cols)


def release_unused_memory(result: Result) -> Result:
    """Release unused Arrow memory to the OS and return ``result`` unchanged.

    An idle worker would otherwise retain this memory, which counts against its executor.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return result


def to_byte_buffer(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry translation table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on runs of ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    sizes = word_lists.value_lengths().fill_null(0).to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        sizes.astype(np.int64),
    )


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values over consecutive segments of the given sizes. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(sizes)], prepend=0)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values
    )
