"""Token counting for SentencePiece byte-pair encoding (BPE) models, using vectorised merges over ragged arrays.

Each task splits its texts into pre-tokens, whose boundaries no piece can cross, and deduplicates them into one
flat symbol array. Each step merges the lowest-ranked pair of every pre-token at once. When no mergeable pair
remains, the number of symbols left is the token count. No shuffle is required.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.texts import (
    to_byte_buffer,
    from_byte_buffer,
    map_texts,
    segment_sums,
)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Sentinel symbol for an out-of-vocabulary character or a pair that does not merge into a piece.
NO_PIECE = 0

# The first code points that need two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)

# Vectorised merging takes up to one step per symbol, so longer segments use the equivalent heap-based algorithm.
MAX_SYNCHRONOUS_SYMBOLS = 256

# Token counts for these texts detect models that normalise, trim or split differently from this module.
PROBE_TEXTS = (
    "  Two  spaces\tand\na line ",
    "ﬁnal Ａ é \U0001fae8",
    "unbelievableness 12345 <s>",
)


@dataclass(frozen=True)
class PieceModel:
    """A BPE model stored as lookup arrays. Its size depends only on the vocabulary, so it is serialised with the tasks."""

    symbol_of_character: np.ndarray
    rank_of_piece: np.ndarray
    pairs: pd.Index
    piece_of_pair: np.ndarray
    neighbours: pd.Index

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE ``.model`` file. The model must use byte fallback, a dummy prefix and no normalisation."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        model = cls.from_scores(scores)
        if model.count(pa.array(PROBE_TEXTS, pa.large_string())).to_pylist() != [
            len(processor.encode(p)) for p in PROBE_TEXTS
        ]:
            raise ValueError(
                f"{path} is not a byte-pair model with byte fallback that leaves texts as they are"
            )
        return model

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> "PieceModel":
        """Build the lookup arrays from pieces and their scores. Higher-scoring pieces merge first."""
        if any(
            " " in piece.lstrip(" ") or not scores.keys() >= set(piece)
            for piece in scores
        ):
            raise ValueError(
                "pieces must consist of characters that are pieces, with spaces at their start only"
            )
        symbols = {piece: symbol for symbol, piece in enumerate(scores, NO_PIECE + 1)}
        char_symbols = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        symbol_of_character = np.full(max(char_symbols) + 2, NO_PIECE, np.int32)
        symbol_of_character[list(char_symbols)] = list(char_symbols.values())
        pairs = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: symbol
            for piece, symbol in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        neighbours = {
            symbols[left] << 32 | symbols[right]
            for piece in symbols
            for left, right in pairwise(piece)
        }
        _, ranks = np.unique(
            [np.inf, *(-score for score in scores.values())], return_inverse=True
        )
        pieces = np.array([*pairs.values(), NO_PIECE], np.int32)
        return cls(
            symbol_of_character,
            ranks,
            pd.Index(list(pairs)),
            pieces,
            pd.Index(sorted(neighbours)),
        )

    def count(self, texts: pa.LargeStringArray) -> pa.Array:
        """Return the number of tokens in each text."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = to_byte_buffer(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:] &= ~is_boundary[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = from_byte_buffer(data, boundaries).dictionary_encode()
        counts = self._count_pre_tokens(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return pa.array(
            segment_sums(counts, np.diff(np.searchsorted(boundaries, offsets)))
        )

    def _count_pre_tokens(self, pre_tokens: pa.LargeStringArray) -> np.ndarray:
        if not len(pre_tokens):
            return np.zeros(0, np.int64)
        code_points = np.frombuffer(
            to_byte_buffer(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self.symbol_of_character.take(code_points, mode="clip")
        lengths = pc.utf8_length(pre_tokens).to_numpy()

        # Characters that are not adjacent in any piece never merge, so split pre-tokens into shorter segments there.
        is_start = np.append(
            True,
            self.neighbours.get_indexer(_encode_pair_keys(symbols[:-1], symbols[1:]))
            < 0,
        )
        is_start[np.cumsum(lengths) - lengths] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(symbols))

        counts = np.zeros(len(symbols), np.int64)
        is_short = sizes <= MAX_SYNCHRONOUS_SYMBOLS
        counts[starts[is_short]] = self._merge_together(
            symbols[np.repeat(is_short, sizes)], sizes[is_short]
        )
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            counts[start] = self._merge_alone(symbols[start : start + size].tolist())
        is_unknown = symbols == NO_PIECE
        counts[is_unknown] += np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, code_points[is_unknown], side="right"
        )
        return segment_sums(counts, lengths)

    def _merge_together(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each segment's token count. Every step merges the leftmost lowest-ranked pair of each segment."""
        counts = sizes.copy()
        segment_ids = np.arange(len(sizes))
        pieces = self._piece_of(symbols, np.roll(symbols, -1))
        while len(segment_ids):
            ends = np.cumsum(sizes)
            pieces[ends - 1] = NO_PIECE
            rank_and_pos = self.rank_of_piece[pieces] << 32 | np.arange(len(pieces))
            best_pos = np.minimum.reduceat(rank_and_pos, ends - sizes) & 0xFFFFFFFF
            can_merge = pieces[best_pos] != NO_PIECE
            best_pos, relative_pos = (
                best_pos[can_merge],
                (best_pos - (ends - sizes))[can_merge],
            )

            symbols[best_pos] = pieces[best_pos]
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[best_pos + 1] = False
            symbols = symbols[keep_mask]
            pieces = pieces[keep_mask]
            segment_ids = segment_ids[can_merge]
            sizes = sizes[can_merge] - 1
            counts[segment_ids] = sizes

            merged_pos = np.cumsum(sizes) - sizes + relative_pos
            changed_pos = np.concatenate([merged_pos - 1, merged_pos])
            pieces[changed_pos] = self._piece_of(
                symbols[changed_pos], symbols.take(changed_pos + 1, mode="wrap")
            )
        return counts

    def _merge_alone(self, symbols: list[int]) -> int:
        """Return one long segment's token count. Equivalent to :meth:`_merge_together`, but heap-based and near-linear."""
        n_tokens, symbols, merges = len(symbols), [*symbols, NO_PIECE], self._merges
        prev_pos = list(range(-1, n_tokens))
        next_pos = list(range(1, n_tokens + 2))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if merge := merges.get(symbols[left] << 32 | symbols[right]):
                heapq.heappush(heap, merge[0] << 32 | left)

        for pos in range(n_tokens - 1):
            push_candidate(pos, pos + 1)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            right = next_pos[left]
            # Skip stale heap entries: the pair at this position must still have the queued rank.
            if (merge := merges.get(symbols[left] << 32 | symbols[right])) and merge[
                0
            ] == rank:
                symbols[left], symbols[right] = merge[1], NO_PIECE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                n_tokens -= 1
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return n_tokens

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        """A mapping from pair key to ``(rank, piece)``, for scalar lookups."""
        ranks = self.rank_of_piece[self.piece_of_pair]
        return dict(
            zip(self.pairs.tolist(), zip(ranks.tolist(), self.piece_of_pair.tolist()))
        )

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.piece_of_pair[
            self.pairs.get_indexer(_encode_pair_keys(left, right))
        ]


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS tokens. Strings like ``<s>`` are treated as plain text."""
    return map_texts(model.count, text, "bigint")


def with_token_counts(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (the text's UTF-8 byte length) and ``n_tokens`` columns.

    Rows are counted independently, without truncation or deduplication; empty input gives empty output. Null and
    empty texts count as 0. Existing columns with these names are overwritten; all others pass through, including nulls.
    """
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count(text, model)})
