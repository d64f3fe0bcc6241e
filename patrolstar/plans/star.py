"""The star schema: eight dimensions and two facts.

Dimensions are distinct members with integer surrogate keys; facts look the
members up null-safely (NULL equals NULL), so an all-NULL location,
outcome or search detail is an ordinary member.  Demographics is the
exception: four NULL person fields give a NULL key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.functions.hashing import pack_hex, unpack_hex
from patrolstar.operators.joins import (
    broadcast_if_small, lookup_key, lookup_key_at_any_size,
)
from patrolstar.operators.keys import assign_keys

LOCATION_MEMBER = ["lsoa_code", "lsoa_name", "location_description", "latitude", "longitude"]
DEMOGRAPHIC_MEMBER = ["gender", "age_range", "ethnicity_self_defined", "ethnicity_officer_defined"]
DETAIL_MEMBER = ["search_type", "legislation_used", "object_of_search"]


def _existing(existing: dict[str, DataFrame] | None, name: str) -> DataFrame | None:
    return None if existing is None else existing.get(name)


def stop_month_start(stops: DataFrame) -> DataFrame:
    return stops.select(F.trunc(F.to_date("date"), "month").alias("m"))


def dim_date(latest_crimes: DataFrame, stops: DataFrame) -> DataFrame:
    """Every day of every whole month from the earliest to the latest month
    that current crimes or stops touch."""
    months = latest_crimes.select(F.col("month").alias("m")).unionByName(stop_month_start(stops))
    span = months.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", F.last_day("hi"), F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(
        (F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).cast("int").alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").cast("int").alias("year"),
        F.month("d").cast("int").alias("month"),
        F.date_format("d", "MMMM").alias("month_name"))


def stop_location_members(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Location members of the stops: one per distinct stop coordinate, with
    the borrowed area and no description."""
    coords = stops.select("latitude", "longitude").distinct()
    return (coords.join(areas, ["latitude", "longitude"], "left")
            .select("lsoa_code", "lsoa_name",
                    F.lit(None).cast("string").alias("location_description"),
                    "latitude", "longitude"))


def dim_location(latest_crimes: DataFrame, stops: DataFrame, areas: DataFrame,
                 existing: DataFrame | None = None, stop_members: DataFrame | None = None) -> DataFrame:
    """`stop_members` may hold the stored `stop_location_members`."""
    crime_members = latest_crimes.select(
        "lsoa_code", "lsoa_name", F.col("location").alias("location_description"),
        "latitude", "longitude")
    if stop_members is None:
        stop_members = stop_location_members(stops, areas)
    members = crime_members.unionByName(stop_members)
    return assign_keys(members, LOCATION_MEMBER, "location_key", existing)


def dim_police_force(latest_crimes: DataFrame, stops: DataFrame,
                     existing: DataFrame | None = None) -> DataFrame:
    members = latest_crimes.select("force_name").unionByName(stops.select("force_name"))
    return assign_keys(members, ["force_name"], "police_force_key", existing)


def dim_crime_type(latest_crimes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    members = latest_crimes.select(F.col("crime_type").alias("crime_type_name"))
    return assign_keys(members, ["crime_type_name"], "crime_type_key", existing)


def _rules(outcome_rules: DataFrame, feed: str, flag_name: str) -> DataFrame:
    # A fixed-size lookup (one row per known label); copies collapse here.
    return F.broadcast(outcome_rules.where(F.col("feed") == feed)
                       .select("outcome_name", F.col("flag").alias(flag_name)).distinct())


def dim_crime_outcome(latest_crimes: DataFrame, outcome_rules: DataFrame,
                      existing: DataFrame | None = None) -> DataFrame:
    members = latest_crimes.select(F.col("last_outcome_category").alias("outcome_name"))
    keyed = assign_keys(members, ["outcome_name"], "crime_outcome_key", existing)
    return (keyed.join(_rules(outcome_rules, "crime", "is_resolved"), "outcome_name", "left")
            .select("crime_outcome_key", "outcome_name", "is_resolved"))


def dim_search_outcome(stops: DataFrame, outcome_rules: DataFrame,
                       existing: DataFrame | None = None) -> DataFrame:
    members = stops.select(F.col("outcome").alias("outcome_name"))
    keyed = assign_keys(members, ["outcome_name"], "search_outcome_key", existing)
    return (keyed.join(_rules(outcome_rules, "stops", "is_successful"), "outcome_name", "left")
            .select("search_outcome_key", "outcome_name", "is_successful"))


def demographic_members(stops: DataFrame) -> DataFrame:
    return (stops.select(
        "gender", "age_range",
        F.col("self_defined_ethnicity").alias("ethnicity_self_defined"),
        F.col("officer_defined_ethnicity").alias("ethnicity_officer_defined"))
        .dropna(how="all"))


def dim_demographics(stops: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return assign_keys(demographic_members(stops), DEMOGRAPHIC_MEMBER, "demographics_key", existing)


def detail_members(stops: DataFrame) -> DataFrame:
    return stops.select(F.col("type").alias("search_type"),
                        F.col("legislation").alias("legislation_used"), "object_of_search")


def dim_search_detail(stops: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return assign_keys(detail_members(stops), DETAIL_MEMBER, "search_detail_key", existing)


# Count columns whose declared default is 1.
COUNT_DEFAULTS = {"fact_crime_incident": "incident_count", "fact_stop_search": "stop_count"}


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add a fact's count column as 1 when the input omits it; an explicit
    NULL in a present column stays NULL, as a column default would."""
    col = COUNT_DEFAULTS.get(table)
    if col is None or col in df.columns:
        return df
    return df.withColumn(col, F.lit(1).cast("int"))


def date_key_of(date_col) -> F.Column:
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


def fact_crime_incident(latest_crimes: DataFrame, dims: dict[str, DataFrame],
                        sizes: dict[str, int] | None = None) -> DataFrame:
    """One row per current crime with its five dimension keys."""
    sizes = sizes or {}
    f = latest_crimes.select(
        "crime_id", date_key_of(F.col("month")).alias("date_key"), "lsoa_code", "lsoa_name",
        "location", "latitude", "longitude", "force_name", "crime_type", "last_outcome_category")
    f = lookup_key_at_any_size(f, dims["dim_location"], "location_key",
                               [("lsoa_code", "lsoa_code"), ("lsoa_name", "lsoa_name"),
                                ("location", "location_description"), ("latitude", "latitude"),
                                ("longitude", "longitude")], sizes.get("dim_location"))
    for name, key, pairs in [
        ("dim_police_force", "police_force_key", [("force_name", "force_name")]),
        ("dim_crime_type", "crime_type_key", [("crime_type", "crime_type_name")]),
        ("dim_crime_outcome", "crime_outcome_key", [("last_outcome_category", "outcome_name")]),
    ]:
        dim = broadcast_if_small(dims[name], known_rows=sizes.get(name))
        f = lookup_key(f, dim, key, pairs)
    f = f.select("crime_id", "date_key", "location_key", "police_force_key",
                 "crime_type_key", "crime_outcome_key")
    return apply_defaults(f, "fact_crime_incident")


def stop_location_keys(members: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """(latitude, longitude, location_key) for every distinct stop coordinate,
    from the `stop_location_members`."""
    return lookup_key(members, dim_loc, "location_key",
                      [(c, c) for c in LOCATION_MEMBER]).select(
        "latitude", "longitude", "location_key")


def fact_stop_search(stops: DataFrame, areas: DataFrame, dims: dict[str, DataFrame],
                     sizes: dict[str, int] | None = None,
                     loc_map: DataFrame | None = None) -> DataFrame:
    """One row per current stop with six dimension keys and the linked flag.

    `loc_map` may hold a stored (latitude, longitude, location_key) map from
    `stop_location_keys`; it is derived when absent.
    """
    sizes = sizes or {}
    f = stops.select(
        "stop_id", date_key_of(F.col("date")).alias("date_key"), "latitude", "longitude",
        "force_name", "gender", "age_range", "self_defined_ethnicity",
        "officer_defined_ethnicity", "outcome", "type", "legislation", "object_of_search",
        F.col("outcome_linked_to_object_of_search").alias("is_linked_to_object"))
    for name, key, pairs in [
        ("dim_police_force", "police_force_key", [("force_name", "force_name")]),
        ("dim_demographics", "demographics_key",
         [("gender", "gender"), ("age_range", "age_range"),
          ("self_defined_ethnicity", "ethnicity_self_defined"),
          ("officer_defined_ethnicity", "ethnicity_officer_defined")]),
        ("dim_search_outcome", "search_outcome_key", [("outcome", "outcome_name")]),
        ("dim_search_detail", "search_detail_key",
         [("type", "search_type"), ("legislation", "legislation_used"),
          ("object_of_search", "object_of_search")]),
    ]:
        dim = broadcast_if_small(dims[name], known_rows=sizes.get(name))
        f = lookup_key(f, dim, key, pairs)
    # The texts have done their work, so the location lookup moves keys only.
    f = f.select("stop_id", "date_key", "latitude", "longitude", "police_force_key", "demographics_key",
                 "search_outcome_key", "search_detail_key", "is_linked_to_object")
    # Coordinates resolve through a map with one row per distinct stop
    # coordinate, so a busy point is one map row however many stops it has.
    if loc_map is None:
        loc_map = stop_location_keys(stop_location_members(stops, areas), dims["dim_location"])
    f = unpack_hex(lookup_key_at_any_size(pack_hex(f, "stop_id"), loc_map, "location_key",
                                          [("latitude", "latitude"), ("longitude", "longitude")]), "stop_id")
    f = f.select("stop_id", "date_key", "location_key", "police_force_key",
                 "demographics_key", "search_outcome_key", "search_detail_key",
                 "is_linked_to_object")
    return apply_defaults(f, "fact_stop_search").select(
        "stop_id", "date_key", "location_key", "police_force_key", "demographics_key",
        "search_outcome_key", "search_detail_key", "stop_count", "is_linked_to_object")


def dimension_builders(latest_crimes: DataFrame, stops: DataFrame, areas: DataFrame,
                       outcome_rules: DataFrame, existing: dict[str, DataFrame] | None = None,
                       stop_members: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """What builds each of the eight dimensions, independently of the others;
    with `existing`, old members keep their keys."""
    def ex(name: str) -> DataFrame | None:
        return _existing(existing, name)

    return {
        "dim_date": lambda: dim_date(latest_crimes, stops),
        "dim_location": lambda: dim_location(latest_crimes, stops, areas, ex("dim_location"), stop_members),
        "dim_police_force": lambda: dim_police_force(latest_crimes, stops, ex("dim_police_force")),
        "dim_crime_type": lambda: dim_crime_type(latest_crimes, ex("dim_crime_type")),
        "dim_crime_outcome": lambda: dim_crime_outcome(latest_crimes, outcome_rules,
                                                       ex("dim_crime_outcome")),
        "dim_search_outcome": lambda: dim_search_outcome(stops, outcome_rules, ex("dim_search_outcome")),
        "dim_demographics": lambda: dim_demographics(stops, ex("dim_demographics")),
        "dim_search_detail": lambda: dim_search_detail(stops, ex("dim_search_detail")),
    }


def build_dimensions(latest_crimes: DataFrame, stops: DataFrame, areas: DataFrame,
                     outcome_rules: DataFrame, existing: dict[str, DataFrame] | None = None,
                     stop_members: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight dimensions, one after the other."""
    builders = dimension_builders(latest_crimes, stops, areas, outcome_rules, existing, stop_members)
    return {name: build() for name, build in builders.items()}
