"""Word splitting and hashing of Arrow text columns, a whole batch at a time in NumPy.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes have 64 bits and depend on the words alone, so they are equal in
every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes hashed together; bounds the working arrays, while one text is never split.
SLICE_BYTES = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Places in a word that have byte codes of their own; later ones derive theirs from these.
_PLACES = 64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: One random-looking number for each byte at each place, so that no two short words add up alike by design.
_CODES = mix(np.arange(1, _PLACES * 256 + 1, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _word_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each word from the bytes of all words in a row."""
    ends = np.cumsum(lengths)
    places = np.arange(len(data)) - np.repeat(ends - lengths, lengths)
    codes = _CODES[(places % _PLACES) * 256 + data]
    late = np.flatnonzero(places >= _PLACES)
    codes[late] = mix(codes[late] + (places[late] // _PLACES).astype(np.uint64) * _BASE)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes, dtype=np.uint64)])
    return mix(sums[ends] - sums[ends - lengths] + lengths.astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text i, ``text_bounds`` its bytes in ``data``.
    """

    first_row: int
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        count = len(self.hashes)
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(count) >= size
        total = np.zeros(count, dtype=np.uint64)
        for step in range(min(size, count)):
            total[: count - step] = total[: count - step] * _BASE + self.hashes[step:]
        return mix(total), room


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and text offsets of runs of rows with about ``limit`` bytes. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(
    column: pa.Array, lower: bool = False, punctuation: bool = True, limit: int = SLICE_BYTES
) -> Iterator[Words]:
    """Words and word hashes of every text; ``lower`` hashes A-Z as a-z.

    Without ``punctuation``, ASCII punctuation and control characters separate words too.
    """
    gaps = _SPACE if punctuation else _NOT_ALPHANUMERIC
    for row, data, offsets in text_slices(column, limit):
        word = ~gaps[data]
        starts_here, ends_here = word.copy(), word.copy()
        starts_here[1:] &= ~word[:-1]
        ends_here[:-1] &= ~word[1:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        starts_here[inner] = word[inner]
        ends_here[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
        bytes_of_words = data[word]
        hashes = _word_hashes(_LOWER[bytes_of_words] if lower else bytes_of_words, ends - starts)
        yield Words(row, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))
