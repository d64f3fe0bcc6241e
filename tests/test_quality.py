"""Constraint checks: a clean build reports zeros, and each planted fault
is reported by its own rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from patrolstar.plans import quality
from patrolstar.plans.warehouse import open_warehouse


def counts(df):
    return {(r.table_name, r.rule): r.violations for r in df.collect()}


def test_clean_build_passes(spark, data_root):
    wh = open_warehouse(spark, f"{data_root}/sf0.001")
    for check in (quality.check_primary_keys, quality.check_foreign_keys,
                  quality.check_not_null, quality.check_domains):
        got = counts(check(wh.tables))
        blocking = {k: v for k, v in got.items() if v and k not in quality.OVERRIDDEN_RULES}
        assert not blocking, blocking
    assert len(counts(quality.check_primary_keys(wh.tables))) == 10
    assert len(counts(quality.check_foreign_keys(wh.tables))) == 11
    assert len(counts(quality.check_not_null(wh.tables))) == 16
    assert len(counts(quality.check_domains(wh.tables))) == 19


def test_planted_faults_are_reported(spark, data_root):
    wh = open_warehouse(spark, f"{data_root}/sf0.001")
    t = dict(wh.tables)
    force = t["dim_police_force"]
    # A duplicate key, a NULL key and a NULL force name.
    t["dim_police_force"] = force.unionByName(force.limit(1)).unionByName(
        spark.createDataFrame([(None, None)], force.schema))
    # An orphan key in the stop fact and a 21-character gender.
    stop = t["fact_stop_search"]
    t["fact_stop_search"] = stop.unionByName(stop.limit(1).withColumn("stop_id", F.lit("orphan-1"))
                                             .withColumn("search_detail_key", F.lit(999999)))
    demo = t["dim_demographics"]
    t["dim_demographics"] = demo.unionByName(demo.limit(1).withColumn("demographics_key", F.lit(999999))
                                             .withColumn("gender", F.lit("x" * 21)))
    pk = counts(quality.check_primary_keys(t))
    assert pk[("dim_police_force", "primary_key")] == 2
    fk = counts(quality.check_foreign_keys(t))
    assert fk[("fact_stop_search", "fk:search_detail_key")] == 1
    nn = counts(quality.check_not_null(t))
    assert nn[("dim_police_force", "not_null:force_name")] == 1
    dom = counts(quality.check_domains(t))
    assert dom[("dim_demographics", "max_length:gender:20")] == 1
    blocking = quality.blocking_violations(quality.check_domains(t)).collect()
    assert [(r.table_name, r.rule) for r in blocking] == [("dim_demographics", "max_length:gender:20")]
