"""Numbering of identical rows.

Rows without an identifier get `h-n`: `h` is the fingerprint of their
values and `n` numbers the rows that share it, 1, 2, ...  Identical rows
are normal (people searched together, files sent twice), and one group of
copies may hold a large share of all rows, so the rows are never gathered
per fingerprint.  Rows that are alone with their fingerprint are numbered 1
where they are.  For the others:

1. rows are counted per (h, delivery, salt), where the salt is the input
   partition the row was read from; partial aggregation collapses copies
   on the map side, and no grouped row stands for more than one input
   partition's rows;
2. the offsets of those groups within each fingerprint are a running sum
   over a narrow projection (a handful of rows per fingerprint);
3. each group is expanded back into its rows with `sequence`, in place,
   spread over as many tasks as there were salts.

The grouped rows feed both the offsets and the expansion, so they are
checkpointed to the session's checkpoint folder first: the salts (input
partition numbers) are then fixed data, even if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstar.operators.repeats import split_repeated


def number_copies(df: DataFrame, hash_col: str, id_col: str, order_col: str,
                  keep: list[str]) -> DataFrame:
    """Return `keep` columns plus `id_col` = `<hash>-<n>`, one row per input row.

    `order_col` (for instance the delivery id) orders groups of the same
    fingerprint, so numbering is repeatable; every column in `keep` must be
    determined by (`hash_col`, `order_col`).
    """
    alone, shared = split_repeated(df, hash_col)
    alone = alone.select(*keep, F.concat(F.col(hash_col), F.lit("-1")).alias(id_col))
    salted = shared.withColumn("__salt", F.spark_partition_id())
    group_keys = [hash_col, order_col, "__salt"]
    others = [c for c in keep if c not in group_keys]
    # Grouping on every kept column (all determined by the group keys) keeps
    # the aggregate a plain hash aggregate, and lets the offsets branch below
    # reuse the same shuffle.
    groups = salted.groupBy(*group_keys, *others).agg(F.count(F.lit(1)).alias("__n"))
    groups = groups.checkpoint(eager=True)
    w = (Window.partitionBy(hash_col).orderBy(order_col, "__salt")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (groups.select(*group_keys, "__n")
               .withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
               .drop("__n"))
    expanded = groups.join(offsets, group_keys, "inner").withColumn(
        "__k", F.explode(F.sequence(F.col("__offset") + 1, F.col("__offset") + F.col("__n"))))
    ident = F.concat(F.col(hash_col), F.lit("-"), F.col("__k").cast("string"))
    return alone.unionByName(expanded.select(*keep, ident.alias(id_col)))
