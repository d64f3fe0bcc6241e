"""The six business queries of the warehouse, plus true monthly counts.

Each takes the star (a mapping of table name to DataFrame).  Facts are
aggregated on their keys before any dimension is joined, so the joins see
one row per key rather than one row per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.functions.rates import count_true, percent, round_half_up_2

Star = dict[str, DataFrame]
NO_SUSPECT = "Investigation complete; no suspect identified"


def _by_key(fact: DataFrame, *keys: str) -> DataFrame:
    """Fact rows counted per combination of keys (partial aggregation)."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def stops_by_ethnicity(star: Star) -> DataFrame:
    """Stops per officer-defined ethnicity, largest first.  Stops without a
    demographics key drop out; a NULL ethnicity is its own group."""
    per_key = _by_key(star["fact_stop_search"], "demographics_key")
    demo = star["dim_demographics"].select("demographics_key", "ethnicity_officer_defined")
    return (per_key.join(demo, "demographics_key", "inner")
            .groupBy("ethnicity_officer_defined")
            .agg(F.sum("n").cast("bigint").alias("total_stops"))
            .orderBy(F.desc("total_stops"), F.asc_nulls_last("ethnicity_officer_defined")))


def justified_rate_by_ethnicity(star: Star) -> DataFrame:
    """Percent of searches per ethnicity whose outcome is successful, over
    distinct stops, rounded half up to two places."""
    stops = star["fact_stop_search"].where(F.col("demographics_key").isNotNull())
    demo = star["dim_demographics"].select("demographics_key", "ethnicity_officer_defined")
    outcome = star["dim_search_outcome"].select("search_outcome_key", "is_successful")
    joined = (stops.select("stop_id", "demographics_key", "search_outcome_key")
              .join(demo, "demographics_key", "inner")
              .join(outcome, "search_outcome_key", "left"))
    agg = joined.groupBy("ethnicity_officer_defined").agg(
        count_true(F.col("is_successful") == F.lit(True)).alias("k"),
        F.count_distinct("stop_id").alias("n"))
    return (agg.select("ethnicity_officer_defined",
                       round_half_up_2(F.col("k"), F.col("n")).alias("justified_search_rate_percent"))
            .orderBy(F.desc("justified_search_rate_percent"),
                     F.asc_nulls_last("ethnicity_officer_defined")))


def _success_per_outcome(star: Star, *keys: str) -> DataFrame:
    """Stops per key combination with their successful count."""
    outcome = star["dim_search_outcome"].select("search_outcome_key", "is_successful")
    per = _by_key(star["fact_stop_search"], "search_outcome_key", *keys)
    return (per.join(outcome, "search_outcome_key", "inner")
            .withColumn("ok", F.when(F.col("is_successful") == F.lit(True), F.col("n"))
                        .otherwise(F.lit(0))))


def overall_success_rate(star: Star) -> DataFrame:
    """One row: successful stops * 100 / all stops, unrounded; NULL when
    there are no stops."""
    per = _success_per_outcome(star)
    return per.agg(percent(F.coalesce(F.sum("ok"), F.lit(0)), F.sum("n"))
                   .alias("overall_successful_outcome_rate"))


def success_rate_by_area(star: Star) -> DataFrame:
    """Stops and success percent per small-area name, highest rate first."""
    per = _success_per_outcome(star, "location_key")
    loc = star["dim_location"].select("location_key", "lsoa_name").where(
        F.col("lsoa_name").isNotNull())
    agg = (per.join(loc, "location_key", "inner").groupBy("lsoa_name")
           .agg(F.sum("n").cast("bigint").alias("total_stops"),
                F.sum("ok").cast("bigint").alias("ok")))
    return (agg.select("lsoa_name", "total_stops",
                       percent(F.col("ok"), F.col("total_stops")).alias("successful_outcome_rate"))
            .orderBy(F.desc("successful_outcome_rate"), F.asc("lsoa_name")))


def _per_day(star: Star) -> DataFrame:
    """dim_date with the day's crime count c and stop count s (0 if none)."""
    c = _by_key(star["fact_crime_incident"], "date_key").withColumnRenamed("n", "c")
    s = _by_key(star["fact_stop_search"], "date_key").withColumnRenamed("n", "s")
    return (star["dim_date"].join(c, "date_key", "left").join(s, "date_key", "left")
            .fillna(0, ["c", "s"]))


def monthly_activity_as_written(star: Star) -> DataFrame:
    """Totals per year and month name as a join of both facts on the date
    computes them: a day with c crimes and s stops reports c*max(s,1)
    crimes and s*max(c,1) stops.  Months sort alphabetically by name."""
    days = _per_day(star)
    return (days.groupBy("year", "month_name")
            .agg(F.sum(F.col("c") * F.greatest(F.col("s"), F.lit(1))).cast("bigint")
                 .alias("total_crime_incidents"),
                 F.sum(F.col("s") * F.greatest(F.col("c"), F.lit(1))).cast("bigint")
                 .alias("total_stop_events"))
            .orderBy("year", "month_name"))


def monthly_activity(star: Star) -> DataFrame:
    """True crime and stop counts per calendar month, in calendar order."""
    days = _per_day(star)
    return (days.groupBy("year", "month", "month_name")
            .agg(F.sum("c").cast("bigint").alias("total_crime_incidents"),
                 F.sum("s").cast("bigint").alias("total_stop_events"))
            .orderBy("year", "month"))


def no_suspect_by_crime_type(star: Star) -> DataFrame:
    """Crimes closed with no suspect identified, per crime type."""
    outcome = star["dim_crime_outcome"].where(F.col("outcome_name") == NO_SUSPECT).select(
        "crime_outcome_key")
    per = _by_key(star["fact_crime_incident"], "crime_outcome_key", "crime_type_key")
    types = star["dim_crime_type"].select("crime_type_key", "crime_type_name")
    return (per.join(outcome, "crime_outcome_key", "inner")
            .join(types, "crime_type_key", "inner")
            .groupBy("crime_type_name").agg(F.sum("n").cast("bigint").alias("total_unresolved_cases"))
            .orderBy(F.desc("total_unresolved_cases"), F.asc("crime_type_name")))
