"""Cleaning and validation of staged feed rows (CSV and API alike).

Every text value is trimmed at both ends and empty text becomes NULL; case
is kept.  Months, timestamps, flags and coordinates are typed with `try_`
functions so that bad text gives NULL instead of failing the job.  Rows
that cannot enter the warehouse keep a `reject_reason`; they are never
dropped here, so the quarantine and the audits can account for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.functions.text import (
    clean_text, parse_coordinates, parse_flag, parse_local_timestamp, parse_month,
)
from patrolstar.schemas import CRIME_COLUMNS, STOP_COLUMNS, STOP_FLAG_COLUMNS

CLEAN_CRIME_COLUMNS = [
    "delivery_id", "crime_id", "month", "reported_by", "falls_within", "force_name",
    "longitude", "latitude", "location", "lsoa_code", "lsoa_name", "crime_type",
    "last_outcome_category", "context", "delivery_force", "delivery_month", "release",
    "reject_reason",
]

CLEAN_STOP_COLUMNS = [
    "delivery_id", "type", "date", "part_of_a_policing_operation", "policing_operation",
    "latitude", "longitude", "gender", "age_range", "self_defined_ethnicity",
    "officer_defined_ethnicity", "legislation", "object_of_search", "outcome",
    "outcome_linked_to_object_of_search", "removal_of_more_than_outer_clothing",
    "force_name", "delivery_month", "release", "reject_reason",
]

# Columns carried alongside the cleaned ones for quarantine and audits.
TRACE_COLUMNS = ["payload_id", "raw"]


def _with_source(staged_csv: DataFrame, parsed_api: DataFrame, columns: list[str]) -> DataFrame:
    """Stack CSV and API rows; `payload_id` is NULL for CSV rows and `raw`
    keeps the input text as JSON for the quarantine."""
    raw = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    csv = staged_csv.select("*", F.lit(None).cast("bigint").alias("payload_id"), raw.alias("raw"))
    api = parsed_api.drop("record_no").select("*", raw.alias("raw"))
    return csv.unionByName(api)


def _trimmed(src: DataFrame, columns: list[str]) -> DataFrame:
    """First projection: every text column trimmed, blanks to NULL.  Typing
    reads these columns, so each value is trimmed once."""
    cols = columns + ["delivery_force"]
    return src.select(*[clean_text(c).alias(c) if c in cols else F.col(c)
                        for c in src.columns])


def _keep_raw_of_rejects(df: DataFrame) -> DataFrame:
    """Keep the raw input text only where the quarantine needs it."""
    return df.withColumn("raw", F.when(F.col("reject_reason").isNotNull(), F.col("raw")))


def clean_crime(staged_csv: DataFrame, parsed_api: DataFrame) -> DataFrame:
    """Typed crime rows with `reject_reason` ('bad_month', 'no_force',
    'no_crime_type' or NULL), plus `payload_id` and `raw` for tracing."""
    src = _trimmed(_with_source(staged_csv, parsed_api, CRIME_COLUMNS), CRIME_COLUMNS)
    text = {c: F.col(c) for c in CRIME_COLUMNS + ["delivery_force"]}
    lat, lon = parse_coordinates(text["latitude"], text["longitude"])
    month = parse_month(text["month"])
    force = F.coalesce(text["falls_within"], text["reported_by"], text["delivery_force"])
    typed = src.select(
        "delivery_id",
        text["crime_id"].alias("crime_id"), month.alias("month"),
        text["reported_by"].alias("reported_by"), text["falls_within"].alias("falls_within"),
        force.alias("force_name"), lon.alias("longitude"), lat.alias("latitude"),
        *[text[c].alias(c) for c in ["location", "lsoa_code", "lsoa_name", "crime_type",
                                     "last_outcome_category", "context"]],
        text["delivery_force"].alias("delivery_force"), "delivery_month", "release",
        "payload_id", "raw")
    reason = (F.when(F.col("month").isNull(), F.lit("bad_month"))
              .when(F.col("force_name").isNull(), F.lit("no_force"))
              .when(F.col("crime_type").isNull(), F.lit("no_crime_type")))
    return _keep_raw_of_rejects(typed.withColumn("reject_reason", reason)).select(
        *CLEAN_CRIME_COLUMNS, *TRACE_COLUMNS)


def clean_stops(staged_csv: DataFrame, parsed_api: DataFrame) -> DataFrame:
    """Typed stop rows keeping the written local time, with `reject_reason`
    ('bad_date', 'no_force' or NULL), plus `payload_id` and `raw`."""
    src = _trimmed(_with_source(staged_csv, parsed_api, STOP_COLUMNS), STOP_COLUMNS)
    text = {c: F.col(c) for c in STOP_COLUMNS + ["delivery_force"]}
    lat, lon = parse_coordinates(text["latitude"], text["longitude"])
    out = {c: text[c] for c in STOP_COLUMNS}
    out["date"] = parse_local_timestamp(text["date"])
    out["latitude"], out["longitude"] = lat, lon
    for flag in STOP_FLAG_COLUMNS:
        out[flag] = parse_flag(text[flag])
    typed = src.select(
        "delivery_id", *[out[c].alias(c) for c in STOP_COLUMNS],
        text["delivery_force"].alias("force_name"), "delivery_month", "release",
        "payload_id", "raw")
    reason = (F.when(F.col("date").isNull(), F.lit("bad_date"))
              .when(F.col("force_name").isNull(), F.lit("no_force")))
    return _keep_raw_of_rejects(typed.withColumn("reject_reason", reason)).select(
        *CLEAN_STOP_COLUMNS, *TRACE_COLUMNS)


def quarantine_rejects(crime: DataFrame, stops: DataFrame, bad_pages: DataFrame) -> DataFrame:
    """Every rejected row of either feed and every unreadable API page.

    Identical rejected rows appear as often as they occur; copies and
    superseded deliveries are included.
    """
    cols = ["feed", "delivery_id", "payload_id", "reason", "raw"]
    rejected_crime = (crime.where(F.col("reject_reason").isNotNull())
                      .select(F.lit("crime").alias("feed"), "delivery_id", "payload_id",
                              F.col("reject_reason").alias("reason"), "raw"))
    rejected_stops = (stops.where(F.col("reject_reason").isNotNull())
                      .select(F.lit("stops").alias("feed"), "delivery_id", "payload_id",
                              F.col("reject_reason").alias("reason"), "raw"))
    pages = bad_pages.select("feed", "delivery_id", "payload_id",
                             F.lit("bad_payload").alias("reason"), F.col("body").alias("raw"))
    return rejected_crime.unionByName(rejected_stops).unionByName(pages).select(*cols)
