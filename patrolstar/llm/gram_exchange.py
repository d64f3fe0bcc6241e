"""Find out, for every word n-gram of a corpus, where else it occurs.

Documents are dealt into chunks.  A chunk sends each of its distinct n-gram
hashes once to the bucket of the hash's leading bits, packed into one binary
value per (chunk, bucket); the bucket compares what all chunks sent and
answers every hash with one byte.  The answers come back to the chunk, which
hashes its texts again (far cheaper than moving n-gram rows) and finds the
answers in the same sorted order.  A frequent n-gram is thus one entry per
chunk however many documents hold it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.llm.words import gram_hashes, text_slices

CHUNK_BYTES = 8 << 20
BUCKET_TEXT_BYTES = 16 << 20

SENT = "chunk int, bucket int, packed binary, repeated binary"
ANSWERED = "chunk int, bucket int, answers binary"


def text_bytes(docs: DataFrame) -> int:
    """Total UTF-8 size of the texts, which sets the number of chunks."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_bits(total_bytes: int) -> int:
    return max(0, math.ceil(math.log2(max(1, total_bytes / BUCKET_TEXT_BYTES))))


def pack(hashes: np.ndarray, bits: int, width: int) -> bytes:
    """`width` bytes of each hash, those that follow the bucket's bits."""
    rest = (hashes << np.uint64(bits)) >> np.uint64(64 - 8 * width)
    return rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8).reshape(-1, width)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :width] = raw
    return wide.view("<u8").ravel()


def ask(chunked: DataFrame, grams: Callable[[pa.Table], np.ndarray],
        answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
        bits: int, width: int) -> DataFrame:
    """Answers to the distinct n-gram hashes of each chunk.

    `grams` returns a chunk's hashes, repeats included.  `answer` gets, for
    one bucket and sorted by hash then chunk, the index of the hash's first
    entry, the chunk and the number of occurrences in it, and returns a byte
    per entry.
    """
    schema = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()),
                        ("packed", pa.binary()), ("repeated", pa.binary())])

    def send(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(grams(table), return_counts=True)
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = []
        for low, high in zip(at, [*at[1:], len(hashes)], strict=True):
            more = np.flatnonzero(counts[low:high] > 1)
            repeated = np.stack([more, counts[low:high][more]]).astype(np.uint32)
            rows.append((table["chunk"][0].as_py(), int(bucket[low]),
                         pack(hashes[low:high], bits, width), repeated.tobytes()))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4,
                                                                    schema.types, strict=True)], schema=schema)

    def reply(table: pa.Table) -> pa.Table:
        chunks = table["chunk"].to_numpy()
        parts = [unpack(x.as_buffer(), width) for x in table["packed"]]
        sizes = np.array([len(x) for x in parts])
        counts = np.ones(sizes.sum(), np.uint32)
        for start, x in zip(np.cumsum(sizes) - sizes, table["repeated"], strict=True):
            more = np.frombuffer(x.as_buffer(), np.uint32).reshape(2, -1)
            counts[start + more[0]] = more[1]
        hashes, owner = np.concatenate(parts), np.repeat(chunks, sizes)
        del parts
        order = np.lexsort((owner, hashes)) if len(sizes) > 1 else np.arange(len(hashes))
        hashes = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        run = np.repeat(first, np.diff(np.append(first, len(hashes))))
        del hashes
        answers = np.empty(len(order), np.uint8)
        answers[order] = answer(run, owner[order], counts[order])
        ends = np.cumsum(sizes)
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                         "answers": pa.array([answers[b - n:b].tobytes() for b, n in zip(ends, sizes, strict=True)],
                                             pa.binary())})

    sent = chunked.groupBy("chunk").applyInArrow(send, SENT)
    return sent.groupBy("bucket").applyInArrow(reply, ANSWERED)


def in_order(answers: pa.Table) -> np.ndarray:
    """A chunk's answers in the order of its sorted distinct hashes."""
    order = np.argsort(answers["bucket"].to_numpy())
    column = answers["answers"].combine_chunks() if answers.num_rows else []
    return np.concatenate([np.zeros(0, np.uint8), *(np.frombuffer(column[int(i)].as_buffer(), np.uint8) for i in order)])


def windows(texts: pa.ChunkedArray, n: int) -> np.ndarray:
    """Hashes of all runs of `n` words within each text."""
    parts = [np.zeros(0, np.uint64)]
    for part in text_slices(texts):
        part.split()
        parts.append(gram_hashes(part.word_hashes(), part.word_offsets, n)[0])
    return np.concatenate(parts)
