"""A range asymmetric numeral system over one static table of symbol frequencies.

Symbols are dealt over many lanes, each with a 64-bit state, that share one stream of 32-bit
words, so NumPy codes all lanes in one step. Every ``SEGMENT`` symbols a checkpoint keeps the
states and the place in the stream. Segments depend on nothing before them: any of them can be
decoded alone, and all of them are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Frequencies of a table add up to 2 ** BITS, which also bounds the number of symbols.
BITS = 20
LANES = 128
SEGMENT = 32_768

_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(BITS)
_SLOT = np.uint64((1 << BITS) - 1)
#: A state must leave this many bits above a symbol's frequency free before it takes the symbol.
_FULL = np.uint64(31 - BITS + 32)


def table(counts: Sequence[int]) -> np.ndarray:
    """Frequencies in proportion to ``counts``; every symbol that occurs has one, the others have 0."""
    total, present = sum(counts), sum(count > 0 for count in counts)
    if present > 1 << BITS:
        raise ValueError(f"{present} symbols do not fit a table of {1 << BITS}")
    # Python integers, since counts times the table's size can exceed 64 bits.
    shares = [1 + count * ((1 << BITS) - present) // total if count else 0 for count in counts]
    if present:
        shares[max(range(len(counts)), key=counts.__getitem__)] += (1 << BITS) - sum(shares)
    return np.array(shares, dtype=np.uint64)


class Coder:
    """Encodes and decodes symbols with a table from ``table``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
        self._filler = int(np.argmax(frequencies)) if len(frequencies) else 0

    def _shape(self, count: int) -> tuple[int, int, int]:
        """Segments, steps and lanes for ``count`` symbols; only the last lanes hold filler."""
        segments = -(-count // SEGMENT)
        return segments, -(-count // (segments * LANES)), LANES

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, and for each checkpoint its first word and its states; at least one symbol."""
        shape = self._shape(len(symbols))
        padded = np.full(np.prod(shape), self._filler, dtype=np.int64)
        padded[: len(symbols)] = symbols
        padded = padded.reshape(shape)
        states = np.full((shape[0], LANES), _LOWEST)
        words, owners = [], []
        for step in range(shape[1] - 1, -1, -1):
            frequency, start = self._frequencies[padded[:, step]], self._starts[padded[:, step]]
            full = np.flatnonzero(states >= frequency << _FULL)
            flat = states.reshape(-1)
            words.append(flat[full].astype(np.uint32))
            owners.append(full // LANES)
            flat[full] >>= _WORD
            times, rest = np.divmod(states, frequency)
            states = (times << _SHIFT) + rest + start
        owner = np.concatenate(owners[::-1])
        order = np.argsort(owner, kind="stable")
        return np.concatenate(words[::-1])[order], np.searchsorted(owner[order], np.arange(shape[0])), states

    def decode(self, count: int, words: np.ndarray, begins: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The ``count`` symbols that ``encode`` got."""
        shape = self._shape(count)
        states, places = states.reshape(shape[0], LANES).copy(), begins.astype(np.int64)[:, None] - 1
        symbols = np.empty(shape, dtype=np.uint32)
        for step in range(shape[1]):
            slot = states & _SLOT
            found = self._symbols[slot]
            symbols[:, step] = found
            states = self._frequencies[found] * (states >> _SHIFT) + slot - self._starts[found]
            low = states < _LOWEST
            taken = np.cumsum(low, axis=1)
            at, flat = np.flatnonzero(low), states.reshape(-1)
            flat[at] = (flat[at] << _WORD) | words[(places + taken).reshape(-1)[at]]
            places += taken[:, -1:]
        return symbols.reshape(-1)[:count]
