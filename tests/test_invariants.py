"""Laws that hold for any landing zone: every received row is accounted
for, and report totals reconcile with the facts."""

from __future__ import annotations

import pytest

from patrolstar import jobs


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_rows_reconcile(spark, data_root, sample):
    src = f"{data_root}/{sample}"
    for r in jobs.reconcile_counts(spark, src).collect():
        assert r.balanced, r
    audit = jobs.delivery_audit(spark, src).collect()
    loaded = {"crime": 0, "stops": 0}
    for r in audit:
        loaded[r.feed] += r.loaded_rows
    facts = {r.table_name: r.row_count for r in jobs.build_star(spark, src).collect()}
    assert loaded["stops"] == facts["fact_stop_search"]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_totals_reconcile(spark, data_root, sample):
    src = f"{data_root}/{sample}"
    facts = {r.table_name: r.row_count for r in jobs.build_star(spark, src).collect()}
    monthly = jobs.monthly_activity(spark, src).collect()
    assert sum(r.total_crime_incidents for r in monthly) == facts["fact_crime_incident"]
    assert sum(r.total_stop_events for r in monthly) == facts["fact_stop_search"]
    combined = jobs.combined_activity(spark, src).collect()
    assert sum(r.crimes for r in combined) == facts["fact_crime_incident"]
    assert sum(r.stops for r in combined) == facts["fact_stop_search"]
    groups = jobs.duplicate_stop_groups(spark, src).collect()
    assert sum(r.stops for r in groups) == facts["fact_stop_search"]
    mix = jobs.outcome_mix_by_object(spark, src).collect()
    per_object = {}
    for r in mix:
        per_object[r.object_of_search] = per_object.get(r.object_of_search, 0) + r.share_pct
    assert all(abs(v - 100) < 1e-9 for v in per_object.values())


def test_approximations_within_bounds(spark, data_root):
    src = f"{data_root}/sf0.01"
    wh_tables = jobs._wh(spark, src).tables
    from pyspark.sql import functions as F
    exact = {}
    loc = wh_tables["dim_location"].select("location_key", "lsoa_code")
    for fact in ("fact_crime_incident", "fact_stop_search"):
        for r in (wh_tables[fact].join(loc, "location_key").join(wh_tables["dim_police_force"],
                                                                  "police_force_key")
                  .where(F.col("lsoa_code").isNotNull())
                  .select("force_name", "lsoa_code").distinct().collect()):
            exact.setdefault(r.force_name, set()).add(r.lsoa_code)
    for r in jobs.approx_distinct_areas_by_force(spark, src).collect():
        true = len(exact.get(r.force_name, ()))
        assert abs(r.approx_areas - true) <= 0.05 * true
    stops = jobs.assign_stop_ids(spark, src)
    located = stops.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    n = located.count()
    true_counts = {(r.latitude, r.longitude): r["count"]
                   for r in located.groupBy("latitude", "longitude").count().collect()}
    top = jobs.approx_top_points(spark, src).collect()
    assert len(top) <= 20
    ranked = sorted(true_counts.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    got = {(r.latitude, r.longitude): r.approx_stops for r in top}
    for point, c in true_counts.items():
        if c > twentieth + 0.002 * n:
            assert point in got
    for point, a in got.items():
        assert abs(a - true_counts[point]) <= 0.001 * n
    quant = jobs.approx_area_stop_quantiles(spark, src).collect()
    assert quant and all(r.n > 0 for r in quant)
