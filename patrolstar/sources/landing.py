"""The landing zone as it is delivered.

Five tables describe what arrived:

* `deliveries`: one row per received file (feed, force, month, release,
  file name and format, header as written, arrival time);
* `crime_records` / `stop_records`: one row per line of a CSV delivery,
  already split into the dictionary's columns as raw text;
* `feed_payloads`: saved API pages, one JSON array of records per page;
* `outcome_rules`: which outcome labels count as resolved or successful.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ["deliveries", "crime_records", "stop_records", "feed_payloads", "outcome_rules"]


@dataclass(frozen=True)
class Landing:
    """DataFrames of one landing zone."""

    deliveries: DataFrame
    crime_records: DataFrame
    stop_records: DataFrame
    feed_payloads: DataFrame
    outcome_rules: DataFrame
    source: str = ""

    def restrict(self, deliveries: DataFrame) -> "Landing":
        """The same landing zone seen through a subset of the manifest."""
        ids = deliveries.select("delivery_id")
        return Landing(
            deliveries=deliveries,
            crime_records=self.crime_records.join(ids, "delivery_id", "left_semi"),
            stop_records=self.stop_records.join(ids, "delivery_id", "left_semi"),
            feed_payloads=self.feed_payloads.join(ids, "delivery_id", "left_semi"),
            outcome_rules=self.outcome_rules,
            source=self.source,
        )


# Tables whose rows carry the per-record work (cleaning, parsing, hashing).
RECORD_TABLES = ["crime_records", "stop_records", "feed_payloads"]


def spread(df: DataFrame, parallelism: int) -> DataFrame:
    """Spread a table whose splits would leave half of the cores idle or more.

    A file written as one row group is scanned by one task; the per-record
    work downstream would then run on one core.  Large inputs are already
    split finely by the scan and pass through unchanged, also when the scan
    packs them into somewhat fewer splits than there are cores: moving every
    row would cost more than the idle cores.
    """
    parts = df.rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * parts <= parallelism else df


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Read the five landing tables stored as Parquet under `folder`."""
    folder = folder.rstrip("/")
    frames = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in LANDING_TABLES}
    parallelism = spark.sparkContext.defaultParallelism
    for name in RECORD_TABLES:
        frames[name] = spread(frames[name], parallelism)
    return Landing(**frames, source=folder)
