"""Write a corpus as compact token ids and read it back.

The file format: a folder of Parquet files whose names ascend with doc_id,
one row per document, with its file's number and its place among the file's
ids.  Ids are first replaced by their frequency rank in the
corpus, so that common tokens have small numbers.  Each rank then takes one to
four bytes in `data`; the two bits that tell how many stand apart in
`control`, four to a byte, first token lowest.  `vocabulary` beside the
documents lists the ids by rank.  A reader finds the places of four numbers at
a time by looking up their control byte in a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstar.llm.byte_pairs import byte_characters
from patrolstar.llm.gram_exchange import text_bytes
from patrolstar.llm.word_memory import ASCII_LETTERS, WordMemory
from patrolstar.llm.words import text_slices
from patrolstar.operators.joins import broadcast_if_small

SLICE_BYTES = 4 << 20
FILE_TEXT_BYTES = 64 << 20
SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks below 2**32."""
    size = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    marks = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    marks[:len(ranks)] = size - 1
    control = (marks.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` ranks that `pack_ranks` packed."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    wide = np.zeros((n, 4), np.uint8)
    wide[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return wide.view("<u4").ravel()


class WordEncoder:
    """Encodes whole texts, but each recent word only once.

    A-Z are lower-cased, and words end at white space and before a comma or
    full stop that follows an ASCII letter.  For a tokenizer that ignores case
    and white space and never joins letters with punctuation, the ids equal
    those of the text encoded at once.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.characters = {byte: character for character, byte in byte_characters().items()}
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = WordMemory(self.encode_words)

    def encode_words(self, words: list[str]) -> list[Sequence[int]]:
        """Ids of each word.

        Words of small Latin letters are never changed or split before the
        merges, so they go straight to the tokenizer's model, which takes a
        quarter of the time.
        """
        tokenize, letters = self.tokenizer.model.tokenize, SMALL_LETTERS.fullmatch
        ids: list[Sequence[int]] = []
        others = []
        for i, word in enumerate(words):
            if letters(word):
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.characters)
                ids.append([token.id for token in tokenize(word)])
            else:
                others.append(i)
                ids.append(())
        found = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, found, strict=True):
            ids[i] = encoding.ids
        return ids

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for part in text_slices(texts, SLICE_BYTES):
            written = part.data
            part.lower_case()
            part.split()
            data = part.data
            stops = np.flatnonzero(((data[1:] == 0x2C) | (data[1:] == 0x2E)) & ASCII_LETTERS[data[:-1]]) + 1
            stops = stops[~np.isin(stops, part.offsets)]
            starts, ends = np.sort(np.concatenate([part.starts, stops])), np.sort(np.concatenate([part.ends, stops]))
            ids, begins = self.memory.look_up(data, starts, ends)
            bounds = begins[np.searchsorted(starts, part.offsets)]
            raw = data.tobytes()
            special = any(token in raw for token in self.special)
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                low, high = part.offsets[i], part.offsets[i + 1]
                if special and any(raw.find(token, low, high) >= 0 for token in self.special):
                    # Special tokens count as written, before letters are lower-cased.
                    text = written[low:high].tobytes().decode()
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[a:b]


@cache
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per process, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode `text` of every document, append `end_id`, and write the ids to
    the new folder `path` in ascending doc_id order.

    Other columns are ignored.  A null text is empty, so only its end id is
    written.  Documents without id come first; rows that repeat an id keep
    every copy.
    """
    n_files = max(1, text_bytes(docs) // FILE_TEXT_BYTES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            ids = [np.append(x, np.uint32(end_id)).astype("<u4") for x in encoder(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_packed(ids)], names=["doc_id", "n_tokens", "control", "data"])

    coded = "doc_id bigint, n_tokens bigint, control binary, data binary"
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    plain.mapInArrow(encode, coded).write.option("compression", "zstd").parquet(f"{path}/unordered")
    unordered = docs.sparkSession.read.schema(coded).parquet(f"{path}/unordered")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _unpacked(batch):
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])

    order = Window.orderBy(F.desc("n"), "id")
    ranked = (unordered.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(order) - 1))
    ranked.coalesce(1).write.parquet(f"{path}/vocabulary")
    by_rank = _vocabulary(docs.sparkSession, path)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            places = done + np.cumsum(sizes) - sizes
            done += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["file"], pa.array(places, pa.int64()), batch["doc_id"], *_packed([ranks[x] for x in _unpacked(batch)])],
                names=["file", "place", "doc_id", "n_tokens", "control", "data"])

    (unordered.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", "n_tokens", "data")
     .withColumn("file", F.spark_partition_id()).mapInArrow(recode, f"file int, place bigint, {coded}")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def _packed(ids: list[np.ndarray]) -> list[pa.Array]:
    packed = [pack_ranks(x) for x in ids]
    return [pa.array([*map(len, ids)], pa.int64()), pa.array([c for c, _ in packed], pa.binary()),
            pa.array([d for _, d in packed], pa.binary())]


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for n, control, data in zip(batch["n_tokens"].to_pylist(), batch["control"], batch["data"], strict=True):
        yield unpack_ranks(control.as_buffer(), data.as_buffer(), n)


def _vocabulary(spark: SparkSession, path: str) -> np.ndarray:
    """Ids by rank: no more rows than the tokenizer has tokens."""
    return np.array([row.id for row in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()], np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before
    it), n_tokens and ids as little-endian unsigned 32-bit numbers."""
    by_rank = _vocabulary(spark, path).astype("<u4")
    rows = spark.read.parquet(f"{path}/documents")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    placed = (rows.join(broadcast_if_small(files), "file")
              .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "control", "data"))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"],
                 pa.array([by_rank[ranks].tobytes() for ranks in _unpacked(batch)], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(restore, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
