"""From cleaned rows to the records that enter the warehouse.

* crimes: rows of each (force, month)'s current delivery, one row per
  crime ID; crimes without an ID are all kept and get a repeatable one;
* stops: rows of current deliveries, each with a repeatable ID so that
  identical rows (people searched together) stay separate stops;
* stop areas: the small area of the nearest labelled crime point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.functions.hashing import record_hash
from patrolstar.operators.nearest import nearest_within
from patrolstar.operators.numbering import number_copies
from patrolstar.operators.repeats import split_repeated
from patrolstar.plans.clean import CLEAN_CRIME_COLUMNS, CLEAN_STOP_COLUMNS
from patrolstar.schemas import CRIME_COLUMNS, STOP_COLUMNS

LATEST_CRIME_COLUMNS = [c for c in CLEAN_CRIME_COLUMNS if c != "reject_reason"]
CURRENT_STOP_COLUMNS = [
    "stop_id", "delivery_id", "date", "force_name", "type", "latitude", "longitude",
    "gender", "age_range", "self_defined_ethnicity", "officer_defined_ethnicity",
    "legislation", "object_of_search", "outcome", "outcome_linked_to_object_of_search",
    "removal_of_more_than_outer_clothing", "part_of_a_policing_operation",
    "policing_operation", "delivery_month", "release",
]


def current_rows(clean: DataFrame, current: DataFrame, feed: str) -> DataFrame:
    """Accepted rows (no reject_reason) of the feed's current deliveries."""
    ids = current.where(F.col("feed") == feed).select("delivery_id")
    # One row per (feed, force, month): small, but still bounded by the
    # planner's size estimate rather than forced.
    return clean.where(F.col("reject_reason").isNull()).join(ids, "delivery_id", "left_semi")


def latest_crime_release(clean_crime: DataFrame, current: DataFrame) -> DataFrame:
    """Crimes of the current releases, one row per crime_id.

    Rows sharing an ID keep the one with the smallest fingerprint, which is
    repeatable.  Rows without an ID get `md5(values)-n` from their crime
    columns in dictionary order followed by force_name.
    """
    rows = current_rows(clean_crime, current, "crime").select(*LATEST_CRIME_COLUMNS)
    fp = record_hash(rows.schema, CRIME_COLUMNS + ["force_name"])
    with_id = rows.where(F.col("crime_id").isNotNull()).withColumn("__fp", fp)
    kept = keep_one_per_id(with_id, "__fp")
    without = rows.where(F.col("crime_id").isNull()).withColumn("__fp", fp)
    keep = [c for c in LATEST_CRIME_COLUMNS if c != "crime_id"]
    numbered = number_copies(without, "__fp", "crime_id", "delivery_id", keep)
    return kept.select(*LATEST_CRIME_COLUMNS).unionByName(numbered.select(*LATEST_CRIME_COLUMNS))


def keep_one_per_id(rows: DataFrame, fp_col: str) -> DataFrame:
    """One row per crime_id: the one with the smallest (fingerprint,
    delivery_id).  Rows alone with their ID stay where they are.  The others
    are aggregated rather than put through a window, so a crime ID with very
    many rows is combined on the map side instead of sorted in one task."""
    others = [c for c in LATEST_CRIME_COLUMNS if c != "crime_id"]
    extra = [c for c in rows.columns if c not in LATEST_CRIME_COLUMNS and c != fp_col]
    alone, shared = split_repeated(rows, "crime_id")
    best = F.min(F.struct(F.col(fp_col).alias("__k1"), F.col("delivery_id").alias("__k2"),
                          *[F.col(c) for c in others + extra])).alias("__b")
    kept = shared.groupBy("crime_id").agg(best).select(
        "crime_id", *[F.col(f"__b.{c}").alias(c) for c in others + extra],
        F.col("__b.__k1").alias(fp_col))
    return alone.select(*kept.columns).unionByName(kept)


def duplicate_crime_rows(clean_crime: DataFrame, current: DataFrame) -> DataFrame:
    """Accepted rows of current crime deliveries dropped as a repeated ID."""
    rows = current_rows(clean_crime, current, "crime").where(F.col("crime_id").isNotNull())
    return (rows.groupBy("crime_id").agg(F.count(F.lit(1)).alias("n"))
            .select((F.col("n") - 1).alias("dropped")))


def assign_stop_ids(clean_stops: DataFrame, current: DataFrame) -> DataFrame:
    """Current stops, each with `stop_id` = md5(feed columns, force) - n."""
    rows = current_rows(clean_stops, current, "stops").select(
        *[c for c in CLEAN_STOP_COLUMNS if c != "reject_reason"])
    rows = rows.withColumn("__fp", record_hash(rows.schema, STOP_COLUMNS + ["force_name"]))
    keep = [c for c in CURRENT_STOP_COLUMNS if c != "stop_id"]
    return number_copies(rows, "__fp", "stop_id", "delivery_id", keep).select(
        *CURRENT_STOP_COLUMNS)


def crime_points(latest_crimes: DataFrame) -> DataFrame:
    """Distinct labelled points: (lsoa_code, lsoa_name, latitude, longitude)."""
    cols = ["lsoa_code", "lsoa_name", "latitude", "longitude"]
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return latest_crimes.select(*cols).where(cond).distinct()


def stop_areas(stops: DataFrame, points: DataFrame, max_m: float = 250.0) -> DataFrame:
    """Area of the nearest labelled point per distinct stop coordinate.

    One row per distinct stop coordinate with a point within `max_m`:
    (latitude, longitude, lsoa_code, lsoa_name, distance_m).
    """
    return nearest_within(stops.select("latitude", "longitude"), points, max_m)


def assign_stop_lsoa(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """(stop_id, lsoa_code, lsoa_name, distance_m) for every stop; NULLs when
    the stop has no coordinates or no point within range."""
    return (stops.select("stop_id", "latitude", "longitude")
            .join(areas, ["latitude", "longitude"], "left")
            .select("stop_id", "lsoa_code", "lsoa_name", "distance_m"))
