"""The monthly cycle: refresh the stored warehouse, then republish from it.

Each calendar month's arrivals are applied to the store, the dashboard marts
are replaced with results of the refreshed tables, and the month's headline
figures are kept, so that it stays known what was published when.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstar.plans.marts import publish_marts
from patrolstar.plans.refresh import RefreshStore, refresh
from patrolstar.sources.landing import Landing

FIGURES = ("as_of string, crimes bigint, stops bigint, successful_stops bigint, "
           "overall_successful_outcome_rate double")


def headline_figures(star: dict[str, DataFrame]) -> DataFrame:
    """Crimes, stops and successful stops of a warehouse, in one row."""
    successful = star["dim_search_outcome"].where("is_successful").select("search_outcome_key", F.lit(1).alias("successful"))
    by_outcome = star["fact_stop_search"].groupBy("search_outcome_key").agg(F.count(F.lit(1)).alias("stops"))
    totals = by_outcome.join(successful, "search_outcome_key", "left").agg(
        F.coalesce(F.sum("stops"), F.lit(0)).alias("stops"),
        F.coalesce(F.sum(F.when(F.col("successful") == 1, F.col("stops"))), F.lit(0)).alias("successful_stops"))
    rate = F.try_divide(F.col("successful_stops") * F.lit(100.0), F.col("stops"))
    return totals.select(F.lit(star["fact_crime_incident"].count()).cast("bigint").alias("crimes"), "stops",
                         "successful_stops", rate.alias("overall_successful_outcome_rate"))


def monthly_update_cycle(spark: SparkSession, landing: Landing, store: RefreshStore) -> DataFrame:
    """Run the cycle for every calendar month (UTC) in which deliveries arrived,
    and return the figures published in each.

    A month is published when its arrivals change the store, or when a run was
    stopped before publishing it.  Repeating a month therefore changes nothing,
    also after later months were applied.
    """
    arrived = F.date_format(F.to_utc_timestamp("arrived_at", F.current_timezone()), "yyyy-MM")
    months = sorted(row[0] for row in landing.deliveries.select(arrived).distinct().collect())
    published = {row.as_of for row in store.read_as(FIGURES, "published").select("as_of").distinct().collect()}
    for month in months:
        changed = refresh(spark, landing, landing.deliveries.where(arrived == month), store)
        if changed or month not in published:
            star = store.star()
            publish_marts(spark, star, store.path("marts"))
            headline_figures(star).write.mode("overwrite").parquet(store.path("published", f"as_of={month}"))
    return store.read_as(FIGURES, "published").select("as_of", "crimes", "stops", "successful_stops",
                                                      "overall_successful_outcome_rate")
