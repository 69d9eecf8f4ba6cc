"""Match multiple phrases against a batch of texts in a single pass with an Aho-Corasick automaton."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from orderpulse.llm.texts import to_byte_buffer, translate_bytes

# Words consist of digits, letters and non-ASCII bytes. Lowercase A-Z and map every non-word byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class PhraseMatch(NamedTuple):
    """A matched phrase, with the index of its first ``word`` in the text and its byte range in the batch."""

    phrase: str
    word: int
    start: int
    end: int


def normalize_phrase(phrase: str) -> str:
    """Normalize a phrase for matching: lowercase A-Z and join its words with single spaces."""
    return b" ".join(phrase.encode().translate(_NORMALIZATION_TABLE).split()).decode()


class WordBatch:
    """A batch of newline-terminated texts concatenated into one ``data`` buffer, with the offsets of their words."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets, ord("\n"))
        normalized = translate_bytes(data, _NORMALIZATION_TABLE)
        in_word = normalized != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.data = data.tobytes()
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._first_words = np.searchsorted(
            self._starts, offsets + np.arange(len(offsets))
        )
        # Automaton input: words delimited by single spaces, decoded as Latin-1 so that each byte is one character.
        self._spaced = (
            normalized.compress(in_word | np.insert(in_word[:-1], 0, True))
            .tobytes()
            .decode("latin-1")
        )

    @property
    def n_words(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self._first_words)

    def find(self, phrases: Iterable[str]) -> Iterator[tuple[int, PhraseMatch]]:
        """Yield (text index, match) pairs, including overlaps, for phrases normalized by :func:`normalize_phrase`."""
        automaton = ahocorasick.Automaton()
        for phrase in phrases:
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        matches = list(automaton.iter(self._spaced))

        trailing_space_offsets = np.cumsum(self._ends - self._starts + 1)
        last_words = np.searchsorted(
            trailing_space_offsets, [end_offset for end_offset, _ in matches]
        )
        first_words = last_words - np.array(
            [phrase.count(" ") for _, phrase in matches], np.int64
        )
        text_indices = np.searchsorted(self._first_words, last_words, "right") - 1
        positions = (
            text_indices,
            first_words - self._first_words[text_indices],
            self._starts[first_words],
            self._ends[last_words],
        )
        for (_, phrase), (text_index, word_index, start, end) in zip(
            matches, np.column_stack(positions).tolist()
        ):
            if word_index >= 0:
                yield text_index, PhraseMatch(phrase, word_index, start, end)
