"""Release selection over the delivery manifest.

A delivery is a snapshot of one (feed, force, month) at a publication month,
the release; the latest release wins whatever order files arrive in, and a
file sent twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIPLE = ["feed", "force_name", "month"]


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per (feed, force_name, month) naming its current delivery:
    the greatest release and, among copies of it, the smallest delivery_id."""
    best = F.max(F.struct(F.col("release"), (-F.col("delivery_id")).alias("neg_id")))
    return (deliveries.groupBy(*TRIPLE)
            .agg(best.alias("best"),
                 F.count(F.lit(1)).alias("n_received"),
                 F.count_distinct("release").alias("n_releases"),
                 F.min("arrived_at").alias("first_arrival"))
            .select(*TRIPLE, F.col("best.release").alias("release"),
                    (-F.col("best.neg_id")).alias("delivery_id"),
                    "n_received", "n_releases", "first_arrival"))


def delivery_status(deliveries: DataFrame) -> DataFrame:
    """Each delivery with `status`: 'current' if it is the current delivery
    of its triple, 'copy' if an earlier delivery_id has the same file_name,
    otherwise 'superseded'."""
    current = current_deliveries(deliveries).select(
        "delivery_id", F.lit(True).alias("is_current"))
    first_of_file = deliveries.groupBy("file_name").agg(F.min("delivery_id").alias("first_id"))
    return (deliveries.join(current, "delivery_id", "left")
            .join(first_of_file, "file_name", "left")
            .withColumn("status",
                        F.when(F.col("is_current"), F.lit("current"))
                        .when(F.col("delivery_id") > F.col("first_id"), F.lit("copy"))
                        .otherwise(F.lit("superseded")))
            .drop("is_current", "first_id"))


def late_delivery_report(deliveries: DataFrame) -> DataFrame:
    """Deliveries that arrived after a newer release of the same triple.

    `newer_release` is the greatest release among deliveries of the triple
    that arrived strictly earlier, kept only when it exceeds this release.
    """
    # Greatest release among strictly earlier arrivals: collapse deliveries
    # that arrived at the same instant, then take the running max before it.
    per_time = (deliveries.groupBy(*TRIPLE, "arrived_at")
                .agg(F.max("release").alias("max_at_time")))
    w = Window.partitionBy(*TRIPLE).orderBy("arrived_at").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per_time.withColumn("newer_release", F.max("max_at_time").over(w)).select(
        *TRIPLE, "arrived_at", "newer_release")
    return (deliveries.join(prior, [*TRIPLE, "arrived_at"], "inner")
            .where(F.col("newer_release") > F.col("release"))
            .select("delivery_id", "feed", "force_name", "month", "release", "arrived_at",
                    "newer_release"))


def publication_lag(deliveries: DataFrame) -> DataFrame:
    """Timeliness per (feed, force): months published, and the lag in months
    from a month to its first release (least, mean, greatest), with how
    many months were revised by a later release."""
    def month_index(text):
        return (F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int"))
    per = (deliveries.groupBy(*TRIPLE)
           .agg(F.min("release").alias("first_release"),
                F.count_distinct("release").alias("n_releases"))
           .withColumn("lag", month_index(F.col("first_release")) - month_index(F.col("month"))))
    return per.groupBy("feed", "force_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.min("lag").cast("int").alias("min_lag_months"),
        F.avg(F.col("lag").cast("double")).alias("mean_lag_months"),
        F.max("lag").cast("int").alias("max_lag_months"),
        F.count_if(F.col("n_releases") > 1).cast("bigint").alias("revised_months"))
