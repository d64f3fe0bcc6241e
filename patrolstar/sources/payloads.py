"""Saved API pages: each page is a JSON array of records.

Pages are parsed on the executors with `from_json` and an explicit nested
schema, so unknown fields such as `ref` are ignored and missing ones come
back NULL.  A page that is not a valid JSON array of objects yields no records and is
set aside for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstar.functions.text import WHITE_SPACE
from patrolstar.schemas import CRIME_PAGE_SCHEMA, STOP_PAGE_SCHEMA


def is_valid_page(body: Column) -> Column:
    """True when the whole body is one JSON array of objects.

    The body is parsed inside an object, so that text after the array makes it
    invalid; white space around it does not matter.
    """
    elements = F.from_json(F.concat(F.lit('{"page":'), body, F.lit("}")), "page array<string>")["page"]
    return F.coalesce(F.trim(body, F.lit(WHITE_SPACE)).startswith("[")
                      & F.forall(elements, lambda e: F.coalesce(e.startswith("{"), F.lit(False))), F.lit(False))


def _pages_of(feed_payloads: DataFrame, deliveries: DataFrame, feed: str) -> DataFrame:
    manifest = deliveries.where(F.col("feed") == feed).select(
        "delivery_id", F.col("force_name").alias("delivery_force"),
        F.col("month").alias("delivery_month"), "release", "arrived_at")
    return feed_payloads.join(manifest, "delivery_id", "inner")


def bad_pages(feed_payloads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON array, with their feed."""
    return (feed_payloads.where(~is_valid_page(F.col("body")))
            .join(deliveries.select("delivery_id", "feed"), "delivery_id", "inner")
            .select("feed", "delivery_id", "payload_id", "body"))


def _records(pages: DataFrame, schema) -> DataFrame:
    parsed = pages.where(is_valid_page(F.col("body"))).select(
        "payload_id", "delivery_id", "delivery_force", "delivery_month", "release",
        "arrived_at", F.from_json("body", schema).alias("records"))
    return parsed.select(
        "payload_id", "delivery_id", "delivery_force", "delivery_month", "release",
        "arrived_at", F.posexplode("records").alias("pos", "r"))


def _flag_text(c: Column) -> Column:
    low = F.lower(c)
    return (F.when(low == "true", F.lit("True")).when(low == "false", F.lit("False"))
            .otherwise(c))


def parse_crime_payloads(feed_payloads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Crime records from valid pages, shaped like the staged crime feed."""
    r = F.col("r")
    rec = _records(_pages_of(feed_payloads, deliveries, "crime"), CRIME_PAGE_SCHEMA)
    null = F.lit(None).cast("string")
    return rec.select(
        "payload_id", (F.col("pos") + 1).cast("int").alias("record_no"), "delivery_id",
        r["persistent_id"].alias("crime_id"), r["month"].alias("month"),
        null.alias("reported_by"), null.alias("falls_within"),
        r["position"]["lng"].alias("longitude"), r["position"]["lat"].alias("latitude"),
        r["position"]["place"].alias("location"),
        r["area"]["code"].alias("lsoa_code"), r["area"]["name"].alias("lsoa_name"),
        r["category"].alias("crime_type"),
        r["outcome"]["category"].alias("last_outcome_category"),
        r["context"].alias("context"),
        "delivery_force", "delivery_month", "release", "arrived_at")


def parse_stop_payloads(feed_payloads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stop records from valid pages, shaped like the staged stop feed.

    JSON true and false become the text 'True' and 'False', as in the CSV.
    """
    r = F.col("r")
    rec = _records(_pages_of(feed_payloads, deliveries, "stops"), STOP_PAGE_SCHEMA)
    return rec.select(
        "payload_id", (F.col("pos") + 1).cast("int").alias("record_no"), "delivery_id",
        r["kind"].alias("type"), r["when"].alias("date"),
        _flag_text(r["operation"]["involved"]).alias("part_of_a_policing_operation"),
        r["operation"]["name"].alias("policing_operation"),
        r["position"]["lat"].alias("latitude"), r["position"]["lng"].alias("longitude"),
        r["person"]["gender"].alias("gender"), r["person"]["age_range"].alias("age_range"),
        r["person"]["ethnicity_self"].alias("self_defined_ethnicity"),
        r["person"]["ethnicity_officer"].alias("officer_defined_ethnicity"),
        r["legislation"].alias("legislation"), r["object_of_search"].alias("object_of_search"),
        r["outcome"]["label"].alias("outcome"),
        _flag_text(r["outcome"]["linked_to_object"]).alias("outcome_linked_to_object_of_search"),
        _flag_text(r["outer_clothing_removed"]).alias("removal_of_more_than_outer_clothing"),
        "delivery_force", "delivery_month", "release", "arrived_at")
