"""Column dictionaries of the two feeds and the schema of the star.

The feed columns are the data dictionary's names in lower snake case, in
dictionary order.  The star tables follow the warehouse DDL: eight
dimensions with integer surrogate keys and two facts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Street-crime feed columns, in dictionary order.
CRIME_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude",
    "latitude", "location", "lsoa_code", "lsoa_name", "crime_type",
    "last_outcome_category", "context",
]

# Stop-and-search feed columns, in dictionary order.
STOP_COLUMNS = [
    "type", "date", "part_of_a_policing_operation", "policing_operation",
    "latitude", "longitude", "gender", "age_range", "self_defined_ethnicity",
    "officer_defined_ethnicity", "legislation", "object_of_search", "outcome",
    "outcome_linked_to_object_of_search", "removal_of_more_than_outer_clothing",
]

FEED_COLUMNS = {"crime": CRIME_COLUMNS, "stops": STOP_COLUMNS}

# Header spellings that name a dictionary column under other words
# (after trimming, lower-casing and joining words with underscores).
HEADER_ALIASES = {
    "removal_of_more_than_just_outer_clothing": "removal_of_more_than_outer_clothing",
}

STOP_FLAG_COLUMNS = [
    "part_of_a_policing_operation", "outcome_linked_to_object_of_search",
    "removal_of_more_than_outer_clothing",
]

CRIME_FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CRIME_COLUMNS])
STOP_FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STOP_COLUMNS])

COORD = T.DecimalType(9, 6)

# Saved API pages: a JSON array of records.  Every leaf is read as text so
# that values stay as written; flags are JSON booleans and read back as
# 'true'/'false' text.
CRIME_PAGE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("persistent_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("position", T.StructType([
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
        T.StructField("place", T.StringType()),
    ])),
    T.StructField("area", T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("outcome", T.StructType([T.StructField("category", T.StringType())])),
    T.StructField("context", T.StringType()),
]))

STOP_PAGE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("when", T.StringType()),
    T.StructField("operation", T.StructType([
        T.StructField("involved", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("position", T.StructType([
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
    ])),
    T.StructField("person", T.StructType([
        T.StructField("gender", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("ethnicity_self", T.StringType()),
        T.StructField("ethnicity_officer", T.StringType()),
    ])),
    T.StructField("legislation", T.StringType()),
    T.StructField("object_of_search", T.StringType()),
    T.StructField("outcome", T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("linked_to_object", T.StringType()),
    ])),
    T.StructField("outer_clothing_removed", T.StringType()),
]))


def _fields(*spec: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


S, I, B, D = T.StringType(), T.IntegerType(), T.BooleanType(), T.DateType()

# The ten warehouse tables; the first column is the primary key.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _fields(("date_key", I, False), ("full_date", D, False), ("year", I, False),
                        ("month", I, False), ("month_name", S, False)),
    "dim_location": _fields(("location_key", I, False), ("lsoa_code", S, True),
                            ("lsoa_name", S, True), ("location_description", S, True),
                            ("latitude", COORD, True), ("longitude", COORD, True)),
    "dim_police_force": _fields(("police_force_key", I, False), ("force_name", S, False)),
    "dim_crime_type": _fields(("crime_type_key", I, False), ("crime_type_name", S, False)),
    "dim_crime_outcome": _fields(("crime_outcome_key", I, False), ("outcome_name", S, True),
                                 ("is_resolved", B, True)),
    "dim_search_outcome": _fields(("search_outcome_key", I, False), ("outcome_name", S, True),
                                  ("is_successful", B, True)),
    "dim_demographics": _fields(("demographics_key", I, False), ("gender", S, True),
                                ("age_range", S, True), ("ethnicity_self_defined", S, True),
                                ("ethnicity_officer_defined", S, True)),
    "dim_search_detail": _fields(("search_detail_key", I, False), ("search_type", S, True),
                                 ("legislation_used", S, True), ("object_of_search", S, True)),
    "fact_crime_incident": _fields(("crime_id", S, False), ("date_key", I, False),
                                   ("location_key", I, False), ("police_force_key", I, False),
                                   ("crime_type_key", I, False), ("crime_outcome_key", I, False),
                                   ("incident_count", I, True)),
    "fact_stop_search": _fields(("stop_id", S, False), ("date_key", I, False),
                                ("location_key", I, False), ("police_force_key", I, False),
                                ("demographics_key", I, True), ("search_outcome_key", I, False),
                                ("search_detail_key", I, False), ("stop_count", I, True),
                                ("is_linked_to_object", B, True)),
}

DIMENSIONS = [n for n in STAR_SCHEMAS if n.startswith("dim_")]
FACTS = ["fact_crime_incident", "fact_stop_search"]
STAR_TABLES = DIMENSIONS + FACTS

# Natural key of each dimension (the columns after its surrogate key).
DIMENSION_MEMBERS = {name: [f.name for f in STAR_SCHEMAS[name].fields[1:]]
                     for name in DIMENSIONS}
DIMENSION_MEMBERS["dim_crime_outcome"] = ["outcome_name"]
DIMENSION_MEMBERS["dim_search_outcome"] = ["outcome_name"]
DIMENSION_MEMBERS["dim_date"] = ["full_date"]


def key_column(table: str) -> str:
    """Primary key column of a star table."""
    return STAR_SCHEMAS[table].fields[0].name
