"""Remove lines that many documents repeat, such as menus and notices.

Lines are compared by the hash of their key: the line without white space at
its ends, A-Z in lower case.  First the keys that enough documents hold are
counted.  Their lines then arrive in batches, from the largest doc_id to the
smallest, and a store of sorted runs tells which keys a batch is the first to
bring; those lines stay, all others go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstar.llm.storage import new_folder, stored
from patrolstar.operators.joins import broadcast_if_small

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BEFORE_ALL = -(1 << 63)
RUNS_PER_LEVEL = 3


def line_key(line: Column) -> Column:
    """The line as it is compared; `lower` is much faster but right for ASCII only."""
    line = F.btrim(line, F.lit(WHITE))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


class SeenKeys:
    """Keys seen so far, as levels of sorted runs.

    Each batch is merge-anti-joined with all runs, and what it has of its own
    becomes a run of the lowest level.  When a level is full, its runs are
    merged into one of the next level, so there are few runs at any time and
    a key is seldom rewritten.  No key is in two runs.
    """

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def rows(self) -> DataFrame | None:
        """All first rows of keys; None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Take in `batch`, which has one row per `key`; rows whose key an
        earlier batch had are left out."""
        known = self.rows()
        if known is not None:
            batch = batch.join(known.select("key").hint("merge"), "key", "left_anti")
        self._place(batch, 0)

    def _place(self, rows: DataFrame, level: int) -> None:
        run = stored(rows.sortWithinPartitions("key"), f"run-{level}")
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._place(merged.repartition("key"), level + 1)


def _repeated_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """Lines whose key at least `min_docs` documents hold: id, copy, place, key, batch."""
    lines = docs.select("id", "copy", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("place", "line"))
    lines = lines.select("id", "copy", "place", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= min_chars)
    lines = stored(lines.select("id", "copy", "place", F.xxhash64("line").alias("key")), "lines")
    common = lines.groupBy("key").agg(F.count_distinct("id").alias("n")).where(F.col("n") >= min_docs).select("key")
    repeated = lines.join(broadcast_if_small(stored(common, "common-keys")), "key", "left_semi")
    cuts = docs.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = reduce(lambda found, cut: found + (F.col("id") > cut).cast("int"), cuts, F.lit(0))
    path = new_folder(docs.sparkSession, "repeated-lines")
    repeated = repeated.select("id", "copy", "place", "key", batch.alias("batch"))
    repeated.write.partitionBy("batch").parquet(path)
    return docs.sparkSession.read.schema(repeated.schema).parquet(path)


def remove_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 6) -> DataFrame:
    """Remove lines whose key has at least `min_chars` characters and stands in
    at least `min_docs` documents, except from the largest doc_id that has it.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per
    input row: doc_id, n_lines (before removal), n_dropped and `kept`, the
    other lines joined by line breaks.  A null or empty text is one empty
    line.  The document that keeps a key keeps all its lines of that key.
    Rows that repeat an id are one document; so are rows without id, which
    come before all others.  `batches` only sets how the work is cut up.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(BEFORE_ALL)).alias("id"),
                       F.xxhash64("text").alias("copy"), F.col("text").cast("string").alias("text"))
    repeated, seen = _repeated_lines(docs, min_chars, min_docs, batches), SeenKeys()
    for batch in reversed(range(batches)):
        seen.add(repeated.where(F.col("batch") == batch).groupBy("key").agg(F.max("id").alias("id")))
    dropped = repeated.join(seen.rows(), ["key", "id"], "left_anti")
    places = dropped.groupBy("id", "copy").agg(F.collect_set("place").alias("dropped"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    others = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped")), lambda i: F.get(all_lines, i)), "\n"))[0]
    return docs.join(places, ["id", "copy"], "left").select(
        "doc_id", F.size(lines).cast("bigint").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(others).alias("kept"))
