"""Telling records that are alone with their key from those that may share it.

Most records are unlike all others, yet finding the few that share a key
would move every record to the others of its key.  Here only 64-bit hashes of
the keys are moved and counted.  Hashes that occur more than once are marked
in a bitmap of fixed size, which every task gets.  A record whose bit is clear
is alone with its key.  One whose bit is set may be alone too, so the records
set apart still have to be compared by their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.session import checkpoint_dir

# Bits of the bitmap.  At most a 64th as many rows are broadcast.
BITMAP_BITS = 1 << 26


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those alone with their value of `key`, and the
    rest, with every row that shares its value and perhaps some that do not."""
    hashes = rows.select(F.xxhash64(key).alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("__n"))
    position = f"pmod(__hash, {BITMAP_BITS}L)"
    word, bit = F.expr(f"shiftright({position}, 6)"), F.expr(f"cast({position} % 64 as int)")
    bitmap = (hashes.where("__n > 1").select(word.alias("__word"), bit.alias("__bit"))
              .groupBy("__word").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__bits")))
    if checkpoint_dir(rows.sparkSession) is not None:  # both parts, and every job over them, use it
        bitmap = bitmap.checkpoint(eager=True)
    marked = (rows.withColumn("__hash", F.xxhash64(key)).withColumn("__word", word)
              .join(F.broadcast(bitmap), "__word", "left")
              .withColumn("__shared", F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))))
    return tuple(marked.where(part).select(*rows.columns) for part in (~F.col("__shared"), F.col("__shared")))
