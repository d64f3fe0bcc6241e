"""Prefix trie of conversations: what many conversations begin with.

A node is a distinct sequence of first turns.  Its identity is the exclusive
or of one hash per turn that covers the turn's depth, so a running aggregate
gives every prefix, and removing the last turn gives the parent.  Two 64-bit
hashes together keep different prefixes apart.  Subtree totals come from tree
contraction over the nodes that several conversations share; below them each
conversation is alone, and its totals are known beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstar.llm.storage import stored
from patrolstar.llm.tree_totals import subtree_totals
from patrolstar.operators.joins import skew_split_join

# How much of a turn decides which partition it is sorted into.
SORT_PREFIX = 64
IDS = "a bigint, b bigint, first bigint, ids binary"


def _carried(turns: DataFrame, total: Column, combine: Callable[[str], Column]) -> DataFrame:
    """For conversations that began in an earlier partition, what those
    partitions add up to.  Each partition goes on with at most one such
    conversation, so there are no more rows than partitions."""
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv_id", "part").agg(total.alias("total"))
    return F.broadcast(totals.select("conv_id", "part", combine("total").over(before).alias("carried")).where("carried is not null"))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its `depth` in its conversation, from 1.

    Turns are ordered by `turn`, null first; equal ones by role and text, of
    which null is empty.  Conversations are cut over several partitions where
    they are long, so none has to fit one task.  Returns conv_id, part (the
    partition), depth, role and text.
    """
    said = F.concat_ws("\0", "role", "text")
    turns = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    sorted_turns = turns.repartitionByRange(*order, F.substring(said, 1, SORT_PREFIX)).sortWithinPartitions(*order, said)
    placed = stored(sorted_turns.withColumn("part", F.spark_partition_id()), "turns")
    within = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), said)
    ranked = placed.withColumn("n", F.row_number().over(within))
    earlier = _carried(placed, F.count("*"), F.sum)
    return ranked.join(earlier, ["conv_id", "part"], "left").select(
        "conv_id", "part", (F.col("n") + F.coalesce("carried", F.lit(0))).alias("depth"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn the node that it leads to, that node's parent, and its bytes."""
    hashes = {"a": F.xxhash64("depth", "role", "text"), "b": F.xxhash64("text", "role", "depth")}
    steps = stored(turns.select("conv_id", "part", "depth", F.octet_length("text").cast("bigint").alias("bytes"),
                                *(h.alias(f"step_{k}") for k, h in hashes.items())), "steps")
    within = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    found = steps
    for k in hashes:
        earlier = _carried(steps, F.bit_xor(f"step_{k}"), F.bit_xor).withColumnRenamed("carried", f"carried_{k}")
        found = found.withColumn(k, F.bit_xor(f"step_{k}").over(within)).join(earlier, ["conv_id", "part"], "left").withColumn(
            k, F.col(k).bitwiseXOR(F.coalesce(f"carried_{k}", F.lit(0))))
    return found.select("conv_id", F.col("depth").cast("bigint").alias("depth"), "bytes", F.struct("a", "b").alias("node"),
                        F.struct(*(F.col(k).bitwiseXOR(F.col(f"step_{k}")).alias(k) for k in hashes)).alias("parent"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring rows of one node, in their order."""
    for batch in batches:
        a, b, ids = batch["a"].to_numpy(), batch["b"].to_numpy(), batch["conv_id"]
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else np.zeros(0, int)
        groups = pa.ListArray.from_arrays(pa.array(np.append(starts, len(a)), pa.int32()), ids.cast(pa.string()))
        yield pa.RecordBatch.from_arrays([batch["a"].take(starts), batch["b"].take(starts), ids.take(starts),
                                          pc.binary_join(groups, ",").cast(pa.binary())], names=["a", "b", "first", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; its rows follow each other, also from one
    batch to the next, and only one row is held at a time."""
    names, last, digest = ["a", "b", "ends_sha256"], None, hashlib.sha256()
    for batch in batches:
        found = []
        for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"], strict=True):
            if (a, b) == last:
                digest.update(b",")
            else:
                if last is not None:
                    found.append((*last, digest.hexdigest()))
                last, digest = (a, b), hashlib.sha256()
            digest.update(ids.as_buffer())
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in found], schema=pa.schema(
            [("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
    if last is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*last, digest.hexdigest()), strict=True))])


def _ends_digests(ends: DataFrame) -> DataFrame:
    """Per node in which conversations end: the digest of their ids, ascending
    and comma-joined.  The ids are joined where they were sorted, so that a
    node in which very many end reaches its task as few rows."""
    flat = ends.select("node.a", "node.b", "conv_id")
    joined = flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_join_ids, IDS)
    digests = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        _digest_ids, "a bigint, b bigint, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of conversations.

    `turns` has conv_id, turn, role and text, in any order (see
    `numbered_turns`); other columns are ignored.  `members`, if given, names
    all conversations by `conv_id`: those without turns belong to the root
    only.  Rows without conv_id are ignored.  Returns per node:

    conv_id        smallest conversation that begins so
    depth          number of turns; the root has none
    parent_conv_id the parent's conv_id; null for the root
    n_convs        conversations that begin so
    n_children     distinct next turns
    n_leaves       nodes without children in the subtree
    saved_tokens   over the subtree, bytes of each node's last turn times the
                   conversations beyond the first: what sharing prefixes saves
    ends_sha256    SHA-256 of the ids of conversations that end here,
                   ascending and comma-joined

    Without conversations there is no node, not even a root.
    """
    top = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("bigint"))
    everyone = turns.select("conv_id") if members is None else turns.select("conv_id").union(members.select(F.col("conv_id").cast("bigint")))
    everyone = stored(everyone.where("conv_id is not null").distinct(), "conversations")
    prefixes = stored(_prefixes(numbered_turns(turns)), "prefixes")
    inner = prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
                                         F.first("parent").alias("parent"), F.first("bytes").alias("bytes"))
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        top.alias("node"), "conv_id", F.lit(0).cast("bigint").alias("depth"), "n_convs", F.lit(None).cast(inner.schema["parent"].dataType).alias("parent"),
        F.lit(0).cast("bigint").alias("bytes"))
    nodes = stored(inner.union(root), "nodes")

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("last.node", top).alias("node"))
    ends = _ends_digests(ends)

    # A node of one conversation has one child, or none where the conversation ends.
    shared = nodes.where("n_convs > 1 or depth = 0")
    below = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    tree = stored(shared.join(below, "node", "left").select(
        "node", "parent", "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(F.col("alone")).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "shared")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"]).join(tree.select("node", "conv_id", "n_children"), "node")
    totals = stored(totals, "totals")

    above = totals.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    own = stored(nodes.join(totals.drop("conv_id"), "node", "left").join(ends, "node", "left"), "described")
    ended = F.col("ends_sha256").isNotNull()
    return skew_split_join(own, above, ["parent"]).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.when(ended, 0).otherwise(1)).cast("bigint").alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
