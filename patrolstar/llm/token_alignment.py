"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes.  All tokens of both, as byte intervals,
are sorted by start; where a start reaches the greatest end so far, a new
group begins, so a group is the shortest stretch that both cut out whole.  The
tokens that end a group are linked.  How often a pair of ids is linked in the
whole corpus tells which ids mean the same.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstar.llm.byte_pairs import byte_characters, cuts
from patrolstar.llm.storage import stored
from patrolstar.llm.word_memory import WordMemory
from patrolstar.llm.words import TextSlice, release_memory, text_slices

SLICE_BYTES = 1 << 20
CHUNK_BYTES = 8 << 20
# The libraries' results take some hundred bytes a word, so few are held at once.
WORDS_AT_ONCE = 2048
REMEMBERED_WORDS = 500_000
LINK_BITS = 32
ALIGNED = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("n_groups", pa.int64()), ("groups", pa.string()), ("links", pa.binary())])
SCORED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, n_links bigint, n_best bigint, count_sum bigint"


class Vocabulary:
    """The bytes and the number that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.letters, self.sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([*map(len, tokens)])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.names = np.array([*map(str, range(len(tokens)))], object)

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The joined bytes of `ids`, whose ends in them are known."""
        places = np.repeat(self.places[ids] - (ends - self.sizes[ids]), self.sizes[ids])
        return self.letters[np.arange(len(places)) + places].tobytes()


class Aligner:
    """Tokenizes with both tokenizers and aligns what they make of a text.

    The first is a byte-level byte-pair tokenizer, the second a sentence-piece
    model that puts a space before the text; the first gets that space too.
    Special tokens written in a text are plain text.  Either is asked only for
    stretches that it has not met before: no token of the first goes past the
    places that `cuts` finds, and none of the second past the start of a run
    of spaces.
    """

    def __init__(self, definition: str, model: bytes):
        first, second = tokenizers.Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        first.no_truncation()
        first.no_padding()
        first.encode_special_tokens = True
        characters = byte_characters()
        special = {i: token.content.encode() for i, token in first.get_added_tokens_decoder().items()}
        self.a = Vocabulary([special.get(i) or bytes(characters[c] for c in first.id_to_token(i)) for i in range(first.get_vocab_size())])
        self.b = Vocabulary([bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else
                             b"" if second.is_control(i) or second.is_unknown(i) else second.id_to_piece(i).replace("▁", " ").encode()
                             for i in range(len(second))])
        self.memory_a = WordMemory(lambda words: [
            x.ids for some in batched(words, WORDS_AT_ONCE) for x in first.encode_batch_fast(list(some), add_special_tokens=False)], REMEMBERED_WORDS)
        # The model adds a space to all but the empty text.
        space = [second.piece_to_id("▁")]
        self.memory_b = WordMemory(lambda words: [
            ids or space for some in batched(words, WORDS_AT_ONCE) for ids in second.encode([w[1:] for w in some], num_threads=1)], REMEMBERED_WORDS)

    def tokens(self, texts: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text by both tokenizers; every text begins with a space."""
        data, offsets, found = texts.data, texts.offsets, []
        spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] != 0x20)) + 1
        for memory, places in ((self.memory_a, cuts(data, offsets)), (self.memory_b, spaces)):
            starts = np.union1d(offsets[:-1], places)
            ids, begins = memory.look_up(data, starts, np.append(starts[1:], len(data)))
            found.append(np.split(ids.astype(np.int64), begins[np.searchsorted(starts, offsets[1:-1])]))
        return zip(*found, strict=True)

    def align(self, part: TextSlice) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Per text, each with a space before it: numbers of tokens and groups,
        the groups written out as `a1,a2|b1;a3|b2,b3`, and the linked pairs,
        packed in 64 bits each."""
        raw, bounds = part.data.tobytes(), part.offsets.tolist()
        for x, y, (a, b) in zip(bounds, bounds[1:], self.tokens(part)):
            yield self.align_one(raw[x:y], a, b)

    def align_one(self, whole: bytes, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, str, np.ndarray]:
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        if len(whole) < 2 or not all(len(ends) and ends[-1] == len(whole) and vocabulary.spell(ids, ends) == whole
                                     for vocabulary, ids, ends in ((self.a, a, ends_a), (self.b, b, ends_b))):
            return 0, 0, 0, "", np.zeros(0, np.int64)
        ends, side = np.concatenate([ends_a, ends_b]), np.repeat([0, 1], [len(a), len(b)])
        starts = ends - np.concatenate([self.a.sizes[a], self.b.sizes[b]])
        order = np.lexsort((side, starts))
        reach = np.maximum.accumulate(ends[order])
        breaks = np.concatenate([[True], starts[order][1:] >= reach[:-1]])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(breaks) - 1
        group_a, group_b = group[:len(a)], group[len(a):]
        last_a, last_b = np.append(group_a[1:] != group_a[:-1], True), np.append(group_b[1:] != group_b[:-1], True)
        # Within a group the tokens of the first side stand before those of the second.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        names = np.full(2 * len(order), ",", object)
        names[2 * place_a], names[2 * place_b] = self.a.names[a], self.b.names[b]
        names[2 * place_a[last_a] + 1], names[2 * place_b[last_b] + 1] = "|", ";"
        return len(a), len(b), int(group[-1]) + 1, "".join(names)[:-1], a[last_a] << LINK_BITS | b[last_b]


@cache
def aligner(definition: str, model: bytes) -> Aligner:
    """One per process, since loading takes a second."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; threads would only hold memory
    return Aligner(definition, model)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A sentence-piece model's content; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in each run of rows of one chunk."""
    for batch in batches:
        chunks = batch["chunk"].to_numpy()
        for chunk in np.unique(chunks):
            links = [np.frombuffer(batch["links"][int(i)].as_buffer(), np.int64) for i in np.flatnonzero(chunks == chunk)]
            pairs, n = np.unique(np.concatenate(links), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk)), pa.array(pairs), pa.array(n)], names=["chunk", "pair", "n"])
        release_memory()


def _score(table: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the counts of a chunk's links and add them up per document."""
    order = np.argsort(counts["pair"].to_numpy())
    pairs, n, best = (counts[c].to_numpy()[order] for c in ("pair", "n", "best"))
    n_links, n_best, total = [], [], []
    for links in table["links"]:
        at = np.searchsorted(pairs, np.frombuffer(links.as_buffer(), np.int64))
        n_links.append(len(at))
        n_best.append(int(np.count_nonzero(best[at])))
        total.append(int(n[at].sum()))
    found = table.select(["doc_id", "n_a", "n_b", "n_groups", "groups"])
    for name, values in (("n_links", n_links), ("n_best", n_best), ("count_sum", total)):
        found = found.append_column(name, pa.array(values, pa.int64()))
    return found


def align_tokens(docs: DataFrame, definition: str, model: bytes, digest: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align the tokens of each whole text by two tokenizers (see `Aligner`).

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per
    input row: doc_id; n_a, n_b and n_groups, the numbers of tokens and groups;
    `groups`, token ids as `a1,a2|b1;a3|b2,b3`, or with `digest` their SHA-256
    in lowercase hex; n_links, the pairs of tokens that end together; n_best,
    those whose pair of ids no other pair with the same second id exceeds in
    the corpus; and count_sum, over the links, how often the corpus links that
    pair.  A text that is null or empty, or that a tokenizer changes, has
    no tokens: its numbers are 0 and `groups` is empty.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, seen = aligner(definition, model), 0
        for batch in batches:
            first_chunk = batch["part"][0].as_py() << LINK_BITS if len(batch) else 0
            for part in text_slices(batch["text"], SLICE_BYTES):
                columns = [[] for _ in ALIGNED.names[2:]]
                for n_a, n_b, n_groups, groups, links in both.align(part):
                    if digest and groups:
                        groups = hashlib.sha256(groups.encode()).hexdigest()
                    for column, value in zip(columns, (n_a, n_b, n_groups, groups, links.tobytes()), strict=True):
                        column.append(value)
                chunks = first_chunk + (seen + part.offsets[:-1]) // chunk_bytes
                seen += len(part.data)
                yield pa.RecordBatch.from_arrays([pa.array(chunks), batch["doc_id"].slice(part.first, part.n), *[
                    pa.array(x, t) for x, t in zip(columns, ALIGNED.types[2:], strict=True)]], schema=ALIGNED)

    spaced = F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit("")))
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), spaced.alias("text"),
                        F.spark_partition_id().cast("bigint").alias("part"))
    aligned = stored(plain.mapInArrow(align, "chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"), "aligned")
    # A chunk cut between tasks has some pairs twice, which changes neither sums nor look-ups.
    in_chunks = stored(aligned.select("chunk", "links").mapInArrow(_counted, "chunk bigint, pair bigint, n bigint"), "linked")
    counts = in_chunks.groupBy("pair").agg(F.sum("n").alias("n"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << LINK_BITS) - 1))
    counts = stored(counts.select("pair", "n", (F.col("n") == F.max("n").over(same_b)).alias("best")), "pair-counts")
    answers = in_chunks.select("chunk", "pair").join(counts, "pair")
    return aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_score, SCORED)
