"""Byte-level byte-pair encoding and decoding.

A piece of text starts as a doubly linked list of single-byte symbols.  A
priority queue holds the merge rank of every neighbouring pair; the best pair
is merged, its new neighbours are queued, and queue entries whose symbols have
changed since are skipped.  Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolstar.llm.word_memory import ASCII_LETTERS, WordMemory
from patrolstar.llm.words import text_slices

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# First bytes of characters that are surely not white space.
SOLID = np.array([b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
REMEMBERED_PIECES = 200_000
SLICE_BYTES = 2 << 20
MERGED_AWAY = 0xFFFFFFFF


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 bytes stand for themselves, the others follow at U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(other)}


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places inside texts where a piece always ends, whatever surrounds them:
    before a space that no white space follows, around a line break between
    other characters, and between an ASCII letter and a comma or full stop."""
    after, before = np.append(data[1:], np.uint8(0)), np.append(np.uint8(0), data[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = SOLID[after] & ~edge[1:]
    alone = (data == 0x0A) & solid & (before > 0x20) & (before < 0x80) & ~edge[:-1]
    stop = ((data == 0x2C) | (data == 0x2E)) & ASCII_LETTERS[before]
    return np.concatenate([np.flatnonzero((data == 0x20) & solid | alone | stop), np.flatnonzero(alone) + 1])


class BytePairTokenizer:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        vocabulary, characters = loaded["model"]["vocab"], byte_characters()
        strings = {i: bytes(characters[c] for c in token) for token, i in vocabulary.items()}
        self.single = [0] * 256
        for character, byte in characters.items():
            self.single[byte] = vocabulary[character]
        self.ranks, self.merged = {}, []
        for merge in loaded["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = len(self.merged)
            self.merged.append(vocabulary[left + right])
        self.special = {token["content"]: token["id"] for token in loaded["added_tokens"]}
        strings |= {i: content.encode() for content, i in self.special.items()}
        ordered = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.letters = np.frombuffer(b"".join(ordered), np.uint8)
        self.sizes = np.array([*map(len, ordered)])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.numbers = [*map(str, range(len(ordered)))]
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.memory = WordMemory(lambda words: [*map(self.encode_plain, words)])

    def merge(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece."""
        single, find, merged = self.single, self.ranks.get, self.merged
        symbols = [single[b] for b in piece.encode()]
        size = len(symbols)
        # A queue entry holds the merge's rank and the place of its left symbol.
        queue = [rank << 32 | i for i in range(size - 1)
                 if (rank := find(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapify(queue)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = following[i]
            if j >= size or find(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = new, _ = merged[rank], MERGED_AWAY
            following[i] = after = following[j]
            if after < size:
                previous[after] = i
                rank = find(new << 32 | symbols[after])
                if rank is not None:
                    heappush(queue, rank << 32 | i)
            before = previous[i]
            if before >= 0:
                rank = find(symbols[before] << 32 | new)
                if rank is not None:
                    heappush(queue, rank << 32 | before)
        return tuple([s for s in symbols if s != MERGED_AWAY])

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text without special tokens; recent pieces are remembered."""
        ids, known = [], self.pieces
        for piece in PIECES.findall(text):
            found = known.get(piece)
            if found is None:
                if len(known) >= REMEMBERED_PIECES:
                    known.clear()
                known[piece] = found = self.merge(piece)
            ids += found
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; a special token written in it becomes its id."""
        parts = self.split.split(text) if self.split else [text]
        return [i for part in parts for i in ([self.special[part]] if part in self.special else self.encode_plain(part))]

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; the same as `encode`, for many texts at once."""
        for part in text_slices(texts, SLICE_BYTES):
            data = part.data
            starts = np.union1d(part.offsets[:-1], cuts(data, part.offsets))
            starts = starts[starts < len(data)]
            ids, begins = self.memory.look_up(data, starts, np.append(starts[1:], len(data))[:len(starts)])
            bounds = begins[np.searchsorted(starts, part.offsets)]
            raw = data.tobytes()
            special = any(token.encode() in raw for token in self.special)
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                text = raw[part.offsets[i]:part.offsets[i + 1]] if special else b""
                if special and any(token.encode() in text for token in self.special):
                    yield np.array(self.encode(text.decode()), np.uint32)
                else:
                    yield ids[a:b]

    def decode(self, ids: np.ndarray) -> bytes:
        """The vocabulary's strings of ids, joined."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.places[ids] - (ends - sizes), sizes)
        return self.letters[at + np.arange(len(at))].tobytes()


@cache
def tokenizer(definition: str) -> BytePairTokenizer:
    return BytePairTokenizer(definition)


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's content; the folder defaults to $TOKENIZER_DIR.

    It is read once by the session's own process and sent to the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_text(text: Column, definition: str) -> Column:
    """Token ids of each whole text; none for an empty or null text."""
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(tokenizer(definition).encode_all(texts), texts)
    return F.arrow_udf(encode, "array<int>")(text.cast("string"))


def _id_lists(ids: Iterable[np.ndarray], texts: pa.Array) -> pa.ListArray:
    """One list per text.  Each text's ids are copied and let go as they come, so
    that the ids of a batch are held once.  A text has no more ids than bytes;
    what stays unused of the space reserved for them takes no memory."""
    joined = np.empty(pc.sum(pc.binary_length(texts)).as_py() or 0, np.uint32)
    offsets = np.zeros(len(texts) + 1, np.int32)
    for i, found in enumerate(ids):
        offsets[i + 1] = offsets[i] + len(found)
        joined[offsets[i]:offsets[i + 1]] = found
    return pa.ListArray.from_arrays(offsets, pa.array(joined[:offsets[-1]].view(np.int32)))


def encode_and_check(text: Column, definition: str) -> Column:
    """A struct of `token_ids`, as by `encode_text`, and `decodes_exactly`:
    whether decoding them gives the text again."""
    def encode(texts: pa.Array) -> pa.Array:
        coder, exact = tokenizer(definition), []

        def checked() -> Iterator[np.ndarray]:
            for found, written in zip(coder.encode_all(texts), texts, strict=True):
                exact.append(coder.decode(found) == (written.as_buffer().to_pybytes() if written.is_valid else b""))
                yield found
        return pa.StructArray.from_arrays([_id_lists(checked(), texts), pa.array(exact, pa.bool_())], names=["token_ids", "decodes_exactly"])
    return F.arrow_udf(encode, "token_ids array<int>, decodes_exactly boolean")(text.cast("string"))


def decode_ids(ids: Column, definition: str) -> Column:
    """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
    def decode(lists: pa.Array) -> pa.Array:
        coder = tokenizer(definition)
        return pa.array([coder.decode(x.values.to_numpy()).decode(errors="replace") if x.is_valid else None
                         for x in lists], pa.string())
    return F.arrow_udf(decode, "string")(ids.cast("array<int>"))


def token_digests(text: Column, definition: str) -> Column:
    """Encode each whole text, decode the ids again, and return a struct of
    n_tokens and the SHA-256 of the ids, comma-joined, and of the decoded text."""
    def digest(texts: pa.Array) -> pa.Array:
        coder, rows = tokenizer(definition), []
        for ids in coder.encode_all(texts):
            decoded = coder.decode(ids).decode(errors="replace").encode()
            rows.append((len(ids), hashlib.sha256(",".join(map(coder.numbers.__getitem__, ids.tolist())).encode()).hexdigest(),
                         hashlib.sha256(decoded).hexdigest()))
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])
    return F.arrow_udf(digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(text.cast("string"))
