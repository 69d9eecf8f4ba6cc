"""Fill-in-the-middle (FIM): move a random span of each text to its end, so that a causal model learns to infill.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle". Units are never
materialized. Instead, each byte is classified, certain classes mark the start of a unit, and rank/select queries on
a wavelet matrix over the classes count the units and locate the two sampled split points. Python returns only the
offsets; Spark rearranges the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.rows import unpacked
from orderpulse.llm.texts import (
    to_byte_buffer,
    to_list_array,
    from_byte_buffer,
    map_texts,
    sanitize_text,
    translate_bytes,
)
from orderpulse.llm.wavelet_matrix import WaveletMatrix
from orderpulse.operators.arrays import concatenate_ranges

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Byte classes. Letters are A-Z and a-z, and a word is a run of anything other than ASCII whitespace.
BYTE_CLASSES = TRAILING_BYTE, INNER_LETTER, TOKEN_START, WORD_START, LINE_START = range(
    5
)

# The byte classes that start each type of unit. A token is a run of letters or any other single character.
# Words and lines include their trailing whitespace, up to the end of the line.
UNIT_STARTS = {
    "character": (INNER_LETTER, TOKEN_START, WORD_START, LINE_START),
    "token": (TOKEN_START, WORD_START, LINE_START),
    "word": (WORD_START, LINE_START),
    "line": (LINE_START,),
}

_BYTE_KINDS = _TRAILING, _LETTER, _SPACE, _NEWLINE, _OTHER = range(5)
_CUT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


def _get_byte_kind(byte: int) -> int:
    if 0x80 <= byte < 0xC0:
        return _TRAILING
    char = bytes([byte])
    return (
        _NEWLINE
        if char == b"\n"
        else _SPACE if char.isspace() else _LETTER if char.isalpha() else _OTHER
    )


def _get_byte_class(prev_kind: int, kind: int) -> int:
    if kind == _TRAILING:
        return TRAILING_BYTE
    if prev_kind == _NEWLINE:
        return LINE_START
    if prev_kind == _SPACE and kind not in (_SPACE, _NEWLINE):
        return WORD_START
    return INNER_LETTER if prev_kind == kind == _LETTER else TOKEN_START


_KIND_TABLE = bytes(map(_get_byte_kind, range(256)))
_CLASS_TABLE = bytes(
    _get_byte_class(*kinds) for kinds in product(_BYTE_KINDS, repeat=2)
).ljust(256, b"\0")


@dataclass(frozen=True)
class InfillConfig:
    """FIM settings: the unit to split on, the sampling rates, and the sentinel tokens that precede each segment.

    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use the suffix-first (SPM) format.
    """

    unit: str = "token"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNIT_STARTS:
            raise ValueError(f"the unit must be one of {', '.join(UNIT_STARTS)}")
        has_nested_sentinel = any(
            inner in outer for inner, outer in permutations(self.marks, 2)
        )
        suffixes = [
            sentinel[start:]
            for sentinel in self.marks
            for start in range(1, len(sentinel))
        ]
        if has_nested_sentinel or any(
            sentinel.startswith(suffix)
            for sentinel in self.marks
            for suffix in suffixes
        ):
            raise ValueError(
                "no mark may hold another or begin as one ends, or a text could not be restored"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens, in that order."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def with_infill(
    docs_df: DataFrame,
    config: InfillConfig = InfillConfig(),
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply FIM to ``text``, adding ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` columns.

    Both split points are sampled from the ``n_units + 1`` unit boundaries of the full text, regardless of length, and
    may coincide or fall at either end. ``prefix_chars`` and ``middle_chars`` count code points. A text stays plain,
    with nulls in those two columns, if it is not sampled, is empty, or contains a sentinel token. Null text is treated
    as empty, and malformed UTF-8 is replaced.

    Sampling depends only on the seed and ``key_cols``, so it is deterministic across reruns and duplicate rows. A null
    key is hashed as an empty string. All rows and columns are preserved, but the five output columns overwrite any
    existing columns with the same names.
    """
    text, splits = F.col("text"), F.col("cuts")
    key_strings = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in key_cols
    ]
    digest = F.sha2(F.concat_ws(":", F.lit(str(config.seed)), *key_strings), 256)
    draws = [
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]
    packed_df = docs_df.select(
        F.struct("*").alias("row"),
        sanitize_text("text").alias("text"),
        digest.alias("digest"),
    )

    is_plain = reduce(
        or_,
        map(text.contains, config.marks),
        (text == "") | (draws[2] % 100 >= config.percent),
    )
    form = F.when(is_plain, PLAIN).when(
        draws[3] % 100 < config.suffix_first_percent, SUFFIX_FIRST
    )
    locate_splits = partial(_locate_cuts, UNIT_STARTS[config.unit])
    splits_expr = map_texts(
        locate_splits,
        text,
        ", ".join(f"{name} bigint" for name in _CUT_FIELDS),
        *draws[:2],
    )
    packed_df = packed_df.select(
        "row",
        "text",
        form.otherwise(PREFIX_FIRST).alias("form"),
        splits_expr.alias("cuts"),
    )

    output_cols = {
        "n_units": splits["n_units"],
        "form": F.col("form"),
        "prefix_chars": F.when(F.col("form") != PLAIN, splits["prefix_chars"]),
        "middle_chars": F.when(F.col("form") != PLAIN, splits["middle_chars"]),
        "output": _build_infill_text(text, splits, F.col("form"), config),
    }
    return unpacked(packed_df, output_cols)


def with_context_infill(
    docs_df: DataFrame, max_units: int, config: InfillConfig = InfillConfig()
) -> DataFrame:
    """Split each ``text`` into contexts of up to ``max_units`` units and apply :func:`with_infill` to each one.

    Applying FIM before chunking a long text would produce contexts that have a middle but no prefix. Instead, each
    row is exploded into one row per ``context`` (0-based), with that chunk as its ``text``, and sampled independently.
    The chunks concatenate to the full text, so the last may be shorter. Null or empty text yields one empty chunk.
    """
    if max_units < 1:
        raise ValueError("a context must hold at least one unit")
    contexts = map_texts(
        partial(_split_into_contexts, UNIT_STARTS[config.unit], max_units),
        "text",
        "array<string>",
    )
    passthrough_struct = F.struct(
        *(docs_df[f"`{name}`"] for name in docs_df.columns if name != "text")
    )
    exploded_df = docs_df.select(
        passthrough_struct.alias("row"), F.posexplode(contexts).alias("context", "text")
    )
    contexts_df = unpacked(
        exploded_df, {name: F.col(name) for name in ("context", "text")}
    )
    return with_infill(contexts_df, config, ["doc_id", "context"])


def restore_text(
    output: Column, form: Column, config: InfillConfig = InfillConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` of :func:`with_infill`."""

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_sentinel, 1), start_sentinel, -1
        )

    prefix_sentinel, suffix_sentinel, middle_sentinel = config.marks
    middle = F.substring_index(output, middle_sentinel, -1)
    from_psm = F.concat(
        extract_between(prefix_sentinel, suffix_sentinel),
        middle,
        extract_between(suffix_sentinel, middle_sentinel),
    )
    from_spm = F.concat(
        extract_between(prefix_sentinel, middle_sentinel),
        middle,
        extract_between(suffix_sentinel, prefix_sentinel),
    )
    return (
        F.when(form == PREFIX_FIRST, from_psm)
        .when(form == SUFFIX_FIRST, from_spm)
        .otherwise(output)
    )


def _build_infill_text(
    text: Column, splits: Column, form: Column, config: InfillConfig
) -> Column:
    data = text.cast("binary")
    prefix_len = splits["prefix_bytes"].cast("int")
    middle_len = splits["middle_bytes"].cast("int")
    segments = (
        F.substr(data, F.lit(1), prefix_len),
        F.substr(data, prefix_len + middle_len + 1),
        F.substr(data, prefix_len + 1, middle_len),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(sentinel), segment.cast("string"))
        for sentinel, segment in zip(config.marks, segments)
    )
    infill_text = F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
    return infill_text.when(
        form == SUFFIX_FIRST, F.concat(suffix, prefix, middle)
    ).otherwise(text)


def _classify_bytes(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Classify each byte by its kind and the previous byte's kind. The start of a text counts as a line start."""
    kinds = translate_bytes(data, _KIND_TABLE)
    prev_kinds = np.insert(kinds, 0, _NEWLINE)
    prev_kinds[text_starts] = _NEWLINE
    return translate_bytes(prev_kinds[:-1] * len(_BYTE_KINDS) + kinds, _CLASS_TABLE)


def _locate_cuts(
    unit_starts: tuple[int, ...], texts: pa.Array, *draws: pa.Array
) -> pa.StructArray:
    data, offsets = to_byte_buffer(texts)
    matrix = WaveletMatrix(_classify_bytes(data, offsets), len(BYTE_CLASSES))
    starts, ends = offsets[:-1], offsets[1:]
    unit_offsets = matrix.rank(unit_starts, offsets)
    n_units = np.diff(unit_offsets)
    split_indices = np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
    split_offsets = matrix.select(
        unit_starts,
        unit_offsets[:-1] + split_indices,
        np.stack([starts, starts]),
        np.stack([ends, ends]),
    )
    byte_offsets = np.vstack([starts, split_offsets])
    char_offsets = matrix.rank(UNIT_STARTS["character"], byte_offsets)
    return pa.StructArray.from_arrays(
        [n_units, *np.diff(byte_offsets, axis=0), *np.diff(char_offsets, axis=0)],
        _CUT_FIELDS,
    )


def _split_into_contexts(
    unit_starts: tuple[int, ...], max_units: int, texts: pa.Array
) -> pa.ListArray:
    data, offsets = to_byte_buffer(texts)
    matrix = WaveletMatrix(_classify_bytes(data, offsets), len(BYTE_CLASSES))
    unit_offsets = matrix.rank(unit_starts, offsets)
    n_contexts = np.maximum((np.diff(unit_offsets) + max_units - 1) // max_units, 1)
    context_indices = concatenate_ranges(np.zeros_like(n_contexts), n_contexts)
    first_units, text_starts, text_ends = (
        np.repeat(values, n_contexts)
        for values in (unit_offsets[:-1], offsets[:-1], offsets[1:])
    )
    context_starts = matrix.select(
        unit_starts, first_units + context_indices * max_units, text_starts, text_ends
    )
    return to_list_array(
        from_byte_buffer(data, np.append(context_starts, len(data))).cast(pa.string()),
        n_contexts,
    )
