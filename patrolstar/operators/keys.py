"""Surrogate keys for dimension members.

New members are numbered after the dimension's current maximum key, in
natural-key order (columns in dimension order, binary text order, NULL
first); existing members keep their keys.  Numbering is distributed: the
members are range-partitioned and sorted, each partition numbers its own
rows, and a per-partition offset (one row per partition) makes the keys
dense and global.  No task ever sees the whole dimension.

The partitioned rows are checkpointed to the session's checkpoint folder
before offsets are counted, so the counts and the rows come from the same
materialised partitioning even if a stage is recomputed.  Member sets of
at most `SINGLE_TASK_ROWS` rows (counted or estimated first), and sessions without a
checkpoint folder, are numbered with one ordered window instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstar.session import checkpoint_dir


# Largest member set numbered by a single ordered window (one task).
SINGLE_TASK_ROWS = 200_000


def _order(cols: list[str]):
    return [F.col(c).asc_nulls_first() for c in cols]


def dense_number(df: DataFrame, order_cols: list[str], key_name: str,
                 start: int | None = 0, rows: int | None = None) -> DataFrame:
    """Add `key_name` = start + 1, start + 2, ... in `order_cols` order.

    `order_cols` must be unique per row (distinct members) for the keys to
    be repeatable.  `rows` is their number, at least roughly, when known.
    """
    if checkpoint_dir(df.sparkSession) is None or (df.count() if rows is None else rows) <= SINGLE_TASK_ROWS:
        w = Window.orderBy(*_order(order_cols))
        return df.withColumn(key_name, (F.lit(start or 0) + F.row_number().over(w)).cast("int"))
    ordered = df.repartitionByRange(*_order(order_cols)).sortWithinPartitions(*_order(order_cols))
    tagged = (ordered.withColumn("__pid", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id())).checkpoint(eager=True)
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    within = F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), 33)
    key = (F.lit(start or 0) + F.col("__off") + within + 1).cast("int")
    return (tagged.join(F.broadcast(offsets), "__pid", "inner")
            .withColumn(key_name, key)
            .drop("__pid", "__pos", "__off"))


def assign_keys(members: DataFrame, key_cols: list[str], key_name: str,
                existing: DataFrame | None = None) -> DataFrame:
    """Members with integer surrogate keys.

    With `existing` (a dimension with keys), only members it lacks get new
    keys, after its maximum; the result is the union of old and new.
    """
    distinct = members.select(*key_cols).distinct()
    if existing is None:
        # An estimate needs no shuffle, where counting would gather all members once more.
        rows = members.agg(F.approx_count_distinct(F.xxhash64(*key_cols))).first()[0]
        return dense_number(distinct, key_cols, key_name, 0, rows).select(key_name, *key_cols)
    cond = None
    for c in key_cols:
        part = distinct[c].eqNullSafe(existing[c])
        cond = part if cond is None else cond & part
    new = distinct.join(existing, cond, "left_anti")
    top = existing.agg(F.max(key_name)).first()[0] or 0
    numbered = dense_number(new, key_cols, key_name, int(top)).select(key_name, *key_cols)
    return existing.select(key_name, *key_cols).unionByName(numbered)
