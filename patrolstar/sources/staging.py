"""Staging of CSV deliveries: match columns by header name, attach the
delivery's force, month and release, and report header drift.

Rows are kept exactly as stored; nothing is trimmed, parsed or rejected
here.  A dictionary column that the file's header does not name is NULL,
and header columns the dictionary does not know are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstar.schemas import FEED_COLUMNS, HEADER_ALIASES

DELIVERY_COLUMNS = ["delivery_force", "delivery_month", "release", "arrived_at"]


def normalise_header(header: Column) -> Column:
    """Trim, lower-case and join words with one underscore; apply aliases."""
    def one(h: Column) -> Column:
        name = F.regexp_replace(F.lower(F.trim(h)), r"[ \-]+", "_")
        out = name
        for alias, target in HEADER_ALIASES.items():
            out = F.when(name == alias, F.lit(target)).otherwise(out)
        return out
    return F.transform(header, one)


def delivery_layout(deliveries: DataFrame, feed: str, file_format: str = "csv") -> DataFrame:
    """One row per delivery of `feed`: its columns plus, for each dictionary
    column, whether the file's header names it (`__has_<column>`).

    A delivery without a recorded header keeps every stored column.
    """
    norm = normalise_header(F.col("header"))
    present = [
        F.coalesce(F.array_contains(norm, c), F.lit(True)).alias(f"__has_{c}")
        for c in FEED_COLUMNS[feed]
    ]
    return (deliveries
            .where((F.col("feed") == feed) & (F.col("file_format") == file_format))
            .select("delivery_id",
                    F.col("force_name").alias("delivery_force"),
                    F.col("month").alias("delivery_month"),
                    "release", "arrived_at", *present))


def _stage(records: DataFrame, deliveries: DataFrame, feed: str) -> DataFrame:
    layout = delivery_layout(deliveries, feed)
    # The manifest has one row per file, a few hundred bytes each; it is
    # broadcast by the planner's size estimate when small, else shuffled.
    joined = records.join(layout, "delivery_id", "inner")
    cols = [F.when(F.col(f"__has_{c}"), F.col(c)).alias(c) for c in FEED_COLUMNS[feed]]
    return joined.select("delivery_id", *cols, *DELIVERY_COLUMNS)


def stage_crime_feed(crime_records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Crime CSV rows with their delivery's force, month, release and arrival."""
    return _stage(crime_records, deliveries, "crime")


def stage_stop_feed(stop_records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stop CSV rows with the delivery's force, the only source of the force."""
    return _stage(stop_records, deliveries, "stops")


def header_drift_report(deliveries: DataFrame) -> DataFrame:
    """Per CSV delivery: dictionary columns missing from the header, in
    dictionary order, and header columns the dictionary does not know, in
    header order."""
    norm = normalise_header(F.col("header"))
    out = None
    for feed, columns in FEED_COLUMNS.items():
        known = F.array(*[F.lit(c) for c in columns])
        part = (deliveries
                .where((F.col("feed") == feed) & (F.col("file_format") == "csv"))
                .select(
                    "delivery_id", "feed",
                    F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("n_header"),
                    F.filter(known, lambda c: ~F.coalesce(F.array_contains(norm, c), F.lit(False)))
                    .alias("missing_columns"),
                    F.coalesce(F.filter(norm, lambda h: ~F.array_contains(known, h)),
                               F.array().cast("array<string>")).alias("extra_columns")))
        out = part if out is None else out.unionByName(part)
    return out
