"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from patrolstar.llm.gram_exchange import CHUNK_BYTES, ask, bucket_bits, in_order, text_bytes, windows
from patrolstar.llm.words import gram_hashes, text_slices

LAST = int(np.iinfo(np.int64).max)
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept string"


def by_id_range(docs: DataFrame, total_bytes: int, chunk_bytes: int) -> DataFrame:
    """Deal documents into chunks of consecutive ids and about equal size."""
    n = max(1, total_bytes // chunk_bytes)
    cuts = [i / n for i in range(1, n)]
    found = docs.agg(F.percentile_approx("doc_id", cuts, max(10_000, 20 * n))).first()[0] if cuts else None
    bounds = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def chunk(ids):
        return ids.__class__(np.searchsorted(bounds, ids.to_numpy(np.int64), "right").astype(np.int32))

    doc_id = F.col("doc_id").cast(LongType())
    return docs.select(chunk(F.coalesce(doc_id, F.lit(LAST))).alias("chunk"), doc_id.alias("doc_id"),
                        F.col("text").cast("string").alias("text"))


def earlier(run: np.ndarray, chunk: np.ndarray, _counts: np.ndarray) -> np.ndarray:
    """1 where a chunk of smaller ids holds the same words."""
    return (chunk != chunk[run]).astype(np.uint8)


def kept_texts(part, keep: np.ndarray) -> list[bytes]:
    """Each document's kept words joined by one space."""
    starts, size = part.starts[keep], (part.ends - part.starts)[keep] + 1
    stop = np.cumsum(size)
    at = np.arange(stop[-1] if len(stop) else 0) + np.repeat(starts - (stop - size), size)
    out = np.append(part.data, np.uint8(0x20))[at]
    out[stop - 1] = 0x20
    out = out.tobytes()
    bounds = np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum(keep)])[part.word_offsets]]
    return [out[a:max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def remove_repeated_passages(docs: DataFrame, n: int = 13, digest: bool = False,
                             chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove every word covered by a run of `n` words that also starts in a
    document with a smaller `doc_id`.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per
    input row: doc_id, n_words, n_removed and `kept`, the remaining words
    joined by one space, or with `digest` their SHA-256 in lowercase hex.
    Runs are judged on the input, not on what is left.  A null text has no
    words.  Rows with a null id come after all others, and rows with equal
    ids never remove each other's words.
    """
    total = text_bytes(docs)
    chunked = by_id_range(docs, total, chunk_bytes)
    answers = ask(chunked, lambda t: windows(t["text"], n), earlier, bucket_bits(total), 8)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        ids = table["doc_id"].fill_null(LAST).to_numpy()
        hashes = windows(table["text"], n)
        distinct, inverse = np.unique(hashes, return_inverse=True)
        del hashes
        known = in_order(answered).astype(bool)
        first = np.full(len(distinct), LAST)
        del distinct
        slices = []
        done = 0
        for part in text_slices(table["text"]):
            part.split()
            at = gram_hashes(np.zeros(len(part.starts), np.uint64), part.word_offsets, n)[1]
            doc = np.repeat(np.arange(part.n) + part.first, part.counts)[at]
            which = inverse[done:done + len(at)]
            np.minimum.at(first, which, ids[doc])
            slices.append((at, ids[doc], which))
            done += len(at)
        columns = [[], [], []]
        for part, (at, owner, which) in zip(text_slices(table["text"]), slices, strict=True):
            part.split()
            at = at[known[which] | (first[which] < owner)]
            cover = np.zeros(len(part.starts) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + n, -1)
            keep = np.cumsum(cover)[:-1] == 0
            left = np.add.reduceat(np.append(keep, 0), part.word_offsets[:-1]) * (part.counts > 0)
            columns[0].append(part.counts)
            columns[1].append(part.counts - left)
            texts = kept_texts(part, keep)
            columns[2] += [hashlib.sha256(x).hexdigest() for x in texts] if digest else [x.decode() for x in texts]
        return pa.Table.from_arrays([table["doc_id"].combine_chunks(), *(pa.array(np.concatenate(x), pa.int64()) for x in columns[:2]),
                                     pa.array(columns[2], pa.string())], schema=schema)

    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, RESULT)
