"""A session that is already open sees changed landing files."""

from __future__ import annotations

from pyspark.sql import functions as F

from patrolstar import jobs
from patrolstar.functions.hashing import record_hash
from patrolstar.sources.payloads import is_valid_page


def test_new_files_and_rules_are_seen(spark, scratch, landing):
    assert jobs.overall_success_rate(spark, scratch).first()[0] == 50.0
    spark.createDataFrame([("stops", "Arrest", False)], "feed string, outcome_name string, flag boolean") \
        .write.mode("overwrite").parquet(f"{scratch}/outcome_rules.parquet")
    assert jobs.overall_success_rate(spark, scratch).first()[0] == 0.0


def test_ids_do_not_depend_on_the_session_zone(spark):
    # 01:30 on this day does not exist in London.
    row = spark.sql("select timestamp_ntz'2024-03-31 01:30:00' as t")
    before, found = spark.conf.get("spark.sql.session.timeZone"), set()
    for zone in ("UTC", "Europe/London"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.add(row.select(record_hash(row.schema, ["t"])).first()[0])
    spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == 1


def test_pages_are_whole_arrays_of_objects(spark):
    # Made-up pages.
    pages = {'[{"a": 1}]': True, '\n [{"a": "}"}, {}] \n': True, "[]": True, '[{"a": 1}] tail': False, '[{"a": 1}] ]': False,
             '[{"a": 1}, 2]': False, '[{"a": 1}, null]': False, '[{"a": 1}, {"a"': False, '{"a": 1}': False, "": False,
             "[" + ",".join(['{"a": "' + "x" * 1000 + '"}'] * 20_000) + "]": True}
    table = spark.createDataFrame([(k,) for k in pages], "body string")
    assert {r.body: r.ok for r in table.select("body", is_valid_page(F.col("body")).alias("ok")).collect()} == pages
