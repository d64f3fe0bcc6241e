"""Totals over every subtree of a forest, by parallel tree contraction.

Walking a tree level by level takes as many steps as it is deep.  Here each
round rakes all leaves into their parents and takes nodes with one child out
of their chains, so the number of rounds grows with the logarithm of the size
whatever the shape.  A node taken from a chain gets its total afterwards, from
the child that took its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.llm.storage import stored


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of `values` over each node's subtree, itself included.

    `tree` has a row per node: `node` (unique, of any type), `parent` (another
    row's node, null for roots) and the columns `values`, none of them null.
    Returns node and the same columns.
    """
    counts = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    # `over_` holds what nodes taken from the chain above a node had of their own.
    alive = stored(tree.select("node", "parent", *values, *(F.lit(0).cast("bigint").alias(f"over_{v}") for v in values))
                   .join(counts, "node", "left").fillna(0, ["children"]), "tree")
    done, step = [], 0
    while not alive.isEmpty():
        leaf = F.col("children") == 0
        below = alive.groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("leaves"), F.max("node").alias("child"),
            *(F.sum(F.when(leaf, F.col(v) + F.col(f"over_{v}")).otherwise(0)).alias(f"raked_{v}") for v in values),
            *(F.sum(f"over_{v}").alias(f"between_{v}") for v in values))
        order = [F.xxhash64(F.col(c), F.lit(step)) for c in ("node", "parent", "child")]
        # Of neighbours in a chain only the greatest by this round's order goes.
        taken = ((F.col("children") == 1) & (F.col("leaves") == 0) & F.col("parent").isNotNull()
                 & (order[0] > order[1]) & (order[0] > order[2]))
        seen = stored(alive.join(below, "node", "left").withColumn("taken", F.coalesce(taken, F.lit(False))), f"round-{step}")
        done += [seen.where(leaf).select("node", F.lit(None).cast(tree.schema["node"].dataType).alias("child"), *values),
                 seen.where("taken").select("node", "child", *((F.col(v) + F.col(f"between_{v}")).alias(v) for v in values))]
        gaps = seen.where("taken").select(F.col("child").alias("node"), F.col("parent").alias("above"),
                                          *((F.col(v) + F.col(f"over_{v}")).alias(f"gap_{v}") for v in values))
        alive = stored(seen.where(~leaf & ~F.col("taken")).join(gaps, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), (F.col("children") - F.col("leaves")).alias("children"),
            *((F.col(v) + F.col(f"raked_{v}")).alias(v) for v in values),
            *((F.col(f"over_{v}") + F.coalesce(f"gap_{v}", F.lit(0))).alias(f"over_{v}") for v in values)), f"tree-{step + 1}")
        step += 1
    if not done:
        return tree.select("node", *values)
    return _expand(stored(reduce(DataFrame.union, done), "contracted"), values)


def _expand(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Add to each node the total of its `child`, which may itself wait for
    another one: every pass doubles how far a node has looked."""
    finished, waiting = [nodes.where("child is null")], nodes.where("child is not null")
    while not waiting.isEmpty():
        known = reduce(DataFrame.union, [*finished, waiting])
        known = known.select(F.col("node").alias("child"), F.col("child").alias("next"), *(F.col(v).alias(f"more_{v}") for v in values))
        nodes = stored(waiting.join(known, "child").select(
            "node", F.col("next").alias("child"), *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values)), "expanded")
        finished.append(nodes.where("child is null"))
        waiting = nodes.where("child is not null")
    return reduce(DataFrame.union, finished).select("node", *values)
