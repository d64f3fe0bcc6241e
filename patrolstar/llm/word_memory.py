"""Remember the token ids of words by the hash of their bytes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from patrolstar.llm.words import span_hashes

REMEMBERED_WORDS = 1_500_000
ASCII_LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])


class WordMemory:
    """Looks up whole arrays of words; only new ones are encoded.

    About 40 bytes are kept per word, and everything is forgotten beyond
    `most` words, so memory stays bounded and nothing but time is lost.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], most: int = REMEMBERED_WORDS):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given by ascending hash."""
        ids = self.encode(words)
        sizes = np.array([*map(len, ids)], np.int64)
        places = len(self.tokens) + np.cumsum(sizes) - sizes
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places, self.sizes = (np.insert(old, at, new) for old, new in (
            (self.hashes, hashes), (self.places, places), (self.sizes, sizes)))

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all byte spans in a row, and where each span's ids begin,
        with the total at the end."""
        distinct, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most:
            self.forget()
        new = np.flatnonzero(np.searchsorted(self.hashes, distinct, "right") == np.searchsorted(self.hashes, distinct))
        raw, words = data.tobytes(), first[new]
        self.learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[words].tolist(), ends[words].tolist(), strict=True)])
        at = np.searchsorted(self.hashes, distinct)[which]
        size = self.sizes[at]
        stop = np.cumsum(size)
        ids = self.tokens[np.arange(size.sum()) + np.repeat(self.places[at] - (stop - size), size)]
        return ids, np.concatenate([[0], stop])
