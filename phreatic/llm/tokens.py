"""Byte-level BPE token ids of texts, remembering the ids of words already seen."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by one process before it starts afresh.
CACHED_WORDS = 200_000

_UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_AFTER_BLANK = re.compile(r" [^ \n]")
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: Before a word that no blank precedes.
_BARE = "\t"


def _words(text: str) -> list[str] | None:
    """A text as words that stand for themselves and the blank before them.

    A word after a line feed starts with that, one without white space before it with a tab. A text
    with longer runs of white space is cut the slow way, and one with other white space not at all.
    """
    if _OTHER_SPACE.search(text):
        return None
    runs = "  " in text or " \n" in text or "\n " in text or "\n\n\n" in text
    if runs or text[:1] in ("", " ", "\n") or text.endswith((" ", "\n\n")):
        return [unit[1:] if _AFTER_BLANK.match(unit) else _BARE + unit for unit in _UNIT.findall(text)]
    words = text.replace("\n", " \n").split(" ")
    words[0] = _BARE + words[0]
    return words


class CachedEncoder:
    """Encodes texts with a rank file; special tokens in a text are ordinary text.

    No token spans the start of a white-space run, so a word with the white space before it
    has the same ids in every text and is encoded once. Texts with white space other than
    blanks and line feeds are encoded as a whole. The most recent words stay when the memory is full.
    """

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [_words(text) for text in texts]
        used = set().union(*filter(None, split))
        if len(self._known) > CACHED_WORDS:
            self._known = {word: self._known[word] for word in used if word in self._known}
        self._learn([word for word in used if word not in self._known])
        known = self._known.__getitem__
        return [
            self._plain(text) if words is None else b"".join(map(known, words))
            for text, words in zip(texts, split, strict=True)
        ]

    def _plain(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        for word in words:
            if word[0] in "\t\n":
                self._known[word] = self._plain(word.removeprefix(_BARE))
        after_blank = [word for word in words if word[0] not in "\t\n"]
        for first in range(0, len(after_blank), 10_000):
            some = after_blank[first : first + 10_000]
            ids = np.array(self._encoding.encode_ordinary(" " + " ".join(some)), dtype="<u4")
            ends = np.cumsum(list(map(len, map(str.encode, some)))) + np.arange(1, len(some) + 1)
            cuts = (4 * np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 4).tolist()
            self._known.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *cuts], cuts))))


@lru_cache(maxsize=1)
def shared_encoder(rank_file: str) -> CachedEncoder:
    """The encoder that the tasks of a process use in turn, so that they share its words."""
    return CachedEncoder(rank_file)
