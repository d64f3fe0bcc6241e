"""Group documents whose word shingles are similar, exactly.

1. Every document learns how common each of its shingles is in the corpus.
   Ordered from rare to common, two similar documents share one of their
   first few shingles; a document whose first shingles occur nowhere else
   is linked with nothing and takes no further part.
2. Documents that share such a shingle, directly or through others, form a
   candidate group.  Identical sets count once.
3. Each group is joined under the Jaccard distance by pivots, Voronoi regions
   and triangle-inequality windows (see `metric_join`).  A group too large
   for one task is cut into blocks, and each pair of blocks is joined.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.llm.components import components
from patrolstar.llm.gram_exchange import CHUNK_BYTES, ask, bucket_bits, in_order, text_bytes
from patrolstar.llm.metric_join import MetricJoin
from patrolstar.llm.storage import stored
from patrolstar.llm.words import gram_hashes, mix, text_slices

PROFILE = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, shared binary"
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's `n`-word runs, A-Z in lower case;
    the whole sequence is one run when a text has fewer words."""
    sets = []
    for part in text_slices(texts):
        part.lower_case()
        part.split()
        words, offsets = part.word_hashes(), part.word_offsets
        hashes, at = gram_hashes(words, offsets, n)
        bounds = np.searchsorted(at, offsets)
        for i, (low, high, count) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(),
                                                   part.counts.tolist(), strict=True)):
            if 0 < count < n:
                whole = gram_hashes(words[offsets[i]:offsets[i + 1]], np.array([0, count]), count)[0]
                sets.append(mix(whole + np.uint64(count)))
            else:
                sets.append(np.unique(hashes[low:high]))
    return sets


def rarity(run: np.ndarray, _chunk: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """0 for a shingle of one document; more on a log scale for common ones."""
    first = np.flatnonzero(np.diff(run, prepend=-1))
    total = np.add.reduceat(counts.astype(np.int64), first) if len(first) else counts
    level = np.minimum(255, np.ceil(8 * np.log2(total))).astype(np.uint8)
    return np.repeat(level, np.diff(np.append(first, len(run))))


def profiles(docs: DataFrame, n: int, percent: int, chunk_bytes: int) -> DataFrame:
    """Per document: set size, and for those that may have a partner the
    digest of the set, the shingles to meet partners by, and those shared."""
    total = text_bytes(docs)
    n_chunks = max(1, total // chunk_bytes)
    chunked = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int").alias("chunk"),
                          F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def all_shingles(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(table["text"], n)])

    answers = ask(chunked, all_shingles, rarity, bucket_bits(total), 5)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("keys", pa.list_(pa.int64())), ("shared", pa.binary())])

    def profile(table: pa.Table, answered: pa.Table) -> pa.Table:
        sets = shingle_sets(table["text"], n)
        distinct, level = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets])), in_order(answered)
        columns = [[], [], []]
        for doc_id, shingles in zip(table["doc_id"].to_pylist(), sets, strict=True):
            size = len(shingles)
            first = size - -(-percent * size // 100) + 1
            common = level[np.searchsorted(distinct, shingles)]
            unique = size - np.count_nonzero(common)
            if not size or unique >= first or doc_id is None:
                row = (None, None, None)
            else:
                order = np.lexsort((shingles, common))[unique:first]
                row = (hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                       shingles[order].view(np.int64), shingles[common > 0].tobytes())
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        return pa.Table.from_arrays(
            [table["doc_id"].combine_chunks(), pa.array([len(x) for x in sets], pa.int64()),
             *(pa.array(x, t) for x, t in zip(columns, schema.types[2:], strict=True))], schema=schema)

    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(profile, PROFILE)


def links_within(groups: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links a, b between the members of each candidate group that join all
    its similar members; `groups` has root, doc_id, n_shingles and shared."""
    sizes = groups.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    paired = (groups.join(sizes, "root").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("root", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"),
                      "doc_id", "n_shingles", "shared")
              .repartition("root", "p", "q"))  # else all blocks of a group stay where the group was joined

    def join(table: pa.Table) -> pa.Table:
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shared"]]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        metric = MetricJoin(np.concatenate(parts), offsets, sizes, percent)
        metric.join(np.arange(len(ids)))
        found = np.array(metric.links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return paired.groupBy("root", "p", "q").applyInArrow(join, "a bigint, b bigint")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75, chunk_bytes: int = CHUNK_BYTES,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least
    `percent` / 100 between their sets of `n`-word shingles.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id that
    links reach.  A text that is null or has no words has no shingles and is
    linked with nothing; so is a row without id, whose component is null.
    Rows that repeat an id are one node.  Sets are compared by 64-bit hashes.
    """
    profile = stored(profiles(docs, n, percent, chunk_bytes), "profiles")
    alone = profile.where("keys is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    copies = profile.where("keys is not null")
    firsts = copies.groupBy("digest").agg(F.min("doc_id").alias("first"))
    keyed = copies.select("doc_id", "digest", "keys").join(
        firsts.select(F.col("digest"), F.col("first").alias("doc_id")), ["digest", "doc_id"])
    keyed = keyed.select("doc_id", F.explode("keys").alias("key"))
    smallest = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    candidates = components(keyed.join(smallest, "key").select(F.col("doc_id").alias("a"), "b").distinct())
    groups = copies.select("doc_id", "n_shingles", "shared").join(
        candidates.select(F.col("node").alias("doc_id"), "root"), "doc_id")
    found = components(stored(links_within(groups, percent, block_shingles), "similar"))
    roots = firsts.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("root", "first").alias("component_id"))
    return copies.select("doc_id", "n_shingles", "digest").join(roots, "digest").select(
        "doc_id", "n_shingles", "component_id").union(alone)


def keep_first_of_group(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """The rows of `docs` without near copies: of each group only the smallest
    doc_id stays, with its columns unchanged.  Rows that repeat an id are one
    document and stay or go together.  Rows without id or words are linked
    with nothing and stay."""
    groups = similar_documents(docs.select("doc_id", "text"), n, percent)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
