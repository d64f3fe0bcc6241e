"""Operators checked against brute force: copy numbering under skew,
nearest labelled point, surrogate keys, release selection."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from patrolstar.operators.keys import assign_keys, dense_number
from patrolstar.operators.nearest import (
    EARTH_RADIUS_M, _column_counts, _columns_of, _halvings, _points_by_cell, _row, grid_for, nearest_within,
)
from patrolstar.operators.numbering import number_copies
from patrolstar.operators.releases import current_deliveries, late_delivery_report


def test_number_copies_hot_group(spark):
    # One fingerprint holds a third of all rows, spread over many partitions.
    rows = [("hot", 1, "x")] * 3000 + [(f"h{i}", 1 + i % 3, "y") for i in range(6000)]
    rows += [("hot", 2, "x")] * 5 + [("pair", 1, "z"), ("pair", 1, "z")]
    df = spark.createDataFrame(rows, "fp string, d long, v string").repartition(16)
    out = number_copies(df, "fp", "rid", "d", ["fp", "d", "v"]).collect()
    assert len(out) == len(rows)
    ids = [r.rid for r in out]
    assert len(set(ids)) == len(ids)
    hot = sorted(int(r.rid.split("-")[1]) for r in out if r.fp == "hot")
    assert hot == list(range(1, 3006))
    # Numbering follows the order column: delivery 1 gets 1..3000.
    assert sorted(int(r.rid.split("-")[1]) for r in out if r.fp == "hot" and r.d == 2) == list(
        range(3001, 3006))
    assert Counter((r.fp, r.d, r.v) for r in out) == Counter(rows)


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi = p2 - p1
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def d6(x: float) -> Decimal:
    return Decimal(f"{x:.6f}")


def brute_nearest(queries, points, max_m):
    out = {}
    for q in queries:
        best = None
        for code, name, lat, lon in points:
            d = haversine((float(q[0]), float(q[1])), (float(lat), float(lon)))
            mm = round(d * 1000)
            if mm <= max_m * 1000:
                key = (mm, code, name)
                if best is None or key < best[0]:
                    best = (key, d)
        if best:
            out[q] = (best[0][1], best[0][2])
    return out


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(7)
    points = [(f"X{rnd.randint(0, 40):03d}", f"Area {i % 7}", d6(51.5 + rnd.uniform(-0.02, 0.02)),
               d6(-0.1 + rnd.uniform(-0.03, 0.03))) for i in range(300)]
    # Two points equally near one query, in different areas: lower code wins.
    points += [("B2", "Tie B", d6(60.0), d6(10.0)), ("A1", "Tie A", d6(60.0), d6(10.0))]
    # Points across the antimeridian.
    points += [("E1", "East", d6(-16.5), d6(179.9995)), ("W1", "West", d6(-16.5), d6(-179.9995))]
    # At the pole every longitude is near; around whole degrees the grid changes.
    points += [("P1", "Pole", d6(90.0), d6(0.0))]
    points += [(f"D{i}", "Degree", d6(52.0 + rnd.uniform(-0.004, 0.004)), d6(rnd.uniform(-0.02, 0.02)))
               for i in range(100)]
    queries = [(d6(51.5 + rnd.uniform(-0.025, 0.025)), d6(-0.1 + rnd.uniform(-0.035, 0.035)))
               for _ in range(400)]
    queries += [(d6(89.999), d6(120.0)), (d6(-90.0), d6(5.0))]
    queries += [(d6(52.0 + rnd.uniform(-0.004, 0.004)), d6(rnd.uniform(-0.02, 0.02))) for _ in range(200)]
    queries += [(d6(60.001), d6(10.0)), (d6(-16.5), d6(-179.9999)), (d6(10.0), d6(10.0))]
    pdf = spark.createDataFrame(points, "lsoa_code string, lsoa_name string, "
                                        "latitude decimal(9,6), longitude decimal(9,6)")
    qdf = spark.createDataFrame(queries, "latitude decimal(9,6), longitude decimal(9,6)")
    got = {(r.latitude, r.longitude): (r.lsoa_code, r.lsoa_name)
           for r in nearest_within(qdf, pdf, 250.0).collect()}
    assert got == brute_nearest(set(queries), points, 250.0)
    assert got[(d6(60.001), d6(10.0))] == ("A1", "Tie A")
    assert got[(d6(-16.5), d6(-179.9999))] == ("W1", "West")


def test_queries_meet_few_points_in_crowded_places(spark):
    rnd = random.Random(11)
    # 3,000 points within some 250 metres, and one area listed twice at a place.
    points = [(f"X{i % 90:02d}", "Area", d6(51.5 + rnd.uniform(0, 0.002)), d6(rnd.uniform(0, 0.003))) for i in range(3000)]
    points += [("A0", "First", *points[0][2:]), ("X99", "Last", *points[0][2:])]
    queries = [(d6(51.5 + rnd.uniform(-0.003, 0.005)), d6(rnd.uniform(-0.004, 0.007))) for _ in range(200)] + [points[0][2:]]
    pdf = spark.createDataFrame(points, "lsoa_code string, lsoa_name string, "
                                        "latitude decimal(9,6), longitude decimal(9,6)")
    qdf = spark.createDataFrame(queries, "latitude decimal(9,6), longitude decimal(9,6)")
    got = {(r.latitude, r.longitude): (r.lsoa_code, r.lsoa_name) for r in nearest_within(qdf, pdf, 250.0).collect()}
    assert got == brute_nearest(set(queries), points, 250.0)
    places = pdf.withColumnsRenamed({"latitude": "p_lat", "longitude": "p_lon"})
    halvings, _ = _halvings(places, 250.0)
    near = _points_by_cell(places, 250.0 / 2 ** halvings)
    assert near.agg(F.max(F.size("near"))).first()[0] < 60


def test_grid_cells_are_wide_enough():
    for lat in [0.0, 51.5, 70.0, 89.9]:
        height, cols = grid_for(250.0, lat)
        assert math.degrees(250.0 / EARTH_RADIUS_M) <= height + 1e-15
        width = 360.0 / cols
        # Two points this far apart in longitude at the top latitude are
        # farther than the radius.
        top = min(90.0, lat + height)
        if cols > 2:
            assert haversine((top, 0.0), (top, width)) >= 250.0 - 1e-6


def test_stray_points_leave_other_cells_narrow(spark):
    height, counts = _column_counts(250.0)
    row = _row(F.lit(51.5), height)
    columns = spark.range(1).select(_columns_of(row, height, counts)).first()[0]
    assert 0.95 * grid_for(250.0, 51.5)[1] < columns <= grid_for(250.0, 51.5)[1]


def test_dense_number_global_order(spark):
    rnd = random.Random(3)
    vals = list({rnd.randint(0, 10**6) for _ in range(5000)}) + [None]
    df = spark.createDataFrame([(v, f"{v}") for v in vals], "a long, b string").repartition(7)
    got = dense_number(df, ["a", "b"], "k", 10).collect()
    expect = sorted(vals, key=lambda v: (v is not None, v or 0))
    assert [r.a for r in sorted(got, key=lambda r: r.k)] == expect
    assert sorted(r.k for r in got) == list(range(11, 11 + len(vals)))


def test_assign_keys_incremental(spark):
    existing = spark.createDataFrame([(1, "b"), (2, None), (5, "a")], "k int, name string")
    members = spark.createDataFrame([("a",), ("c",), (None,), ("d",), ("c",)], "name string")
    got = {r.name: r.k for r in assign_keys(members, ["name"], "k", existing).collect()}
    assert got == {"b": 1, None: 2, "a": 5, "c": 6, "d": 7}


def test_release_selection(spark):
    import datetime as dt

    def t(day: int) -> dt.datetime:
        return dt.datetime(2024, 1, day)
    rows = [(1, "crime", "F", "2024-01", "2024-02", "a", t(1)),
            (2, "crime", "F", "2024-01", "2024-03", "b", t(2)),
            (3, "crime", "F", "2024-01", "2024-03", "b", t(3)),
            (4, "crime", "F", "2024-01", "2024-02", "a2", t(4))]
    d = spark.createDataFrame(rows, "delivery_id long, feed string, force_name string, month string, "
                                    "release string, file_name string, arrived_at timestamp")
    (cur,) = current_deliveries(d).collect()
    assert (cur.release, cur.delivery_id, cur.n_received, cur.n_releases) == ("2024-03", 2, 4, 2)
    late = late_delivery_report(d).collect()
    assert [(r.delivery_id, r.newer_release) for r in late] == [(4, "2024-03")]


def test_skew_split_join_matches_plain_join(spark):
    from patrolstar.operators.joins import skew_split_join
    facts = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 60)]
                                  + [(None, 0)], "k int, v int")
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(1, 40)], "k int, name string")
    got = Counter(tuple(r) for r in skew_split_join(facts, lookup, ["k"], hot_rows=100)
                  .select("k", "v", "name").collect())
    expect = Counter(tuple(r) for r in facts.join(lookup, ["k"], "left")
                     .select("k", "v", "name").collect())
    assert got == expect


def test_dense_number_distributed_path(spark, monkeypatch):
    monkeypatch.setattr("patrolstar.operators.keys.SINGLE_TASK_ROWS", 10)
    df = spark.createDataFrame([(i, None if i % 7 == 0 else f"s{i % 13}") for i in range(3000)],
                               "a long, b string").repartition(9)
    got = dense_number(df, ["b", "a"], "k", 0).collect()
    expect = sorted(((r[1] is not None, r[1] or "", r[0]) for r in df.collect()))
    assert [(r.b is not None, r.b or "", r.a) for r in sorted(got, key=lambda r: r.k)] == expect
    assert sorted(r.k for r in got) == list(range(1, 3001))


def test_rows_alone_with_their_key_stay_in_place(spark):
    """Rows without a copy are numbered and kept without being moved; those with a copy are all set apart."""
    from patrolstar.operators.repeats import split_repeated
    rows = [(f"k{i}", i) for i in range(2000)] + [("k7", -1), (None, -2), (None, -3)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    alone, shared = split_repeated(df, "k")
    assert Counter(tuple(r) for r in alone.unionByName(shared).collect()) == Counter(rows)
    assert {("k7", 7), ("k7", -1), (None, -2), (None, -3)} <= {tuple(r) for r in shared.collect()}
    assert shared.count() < 20
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()


def test_packed_text_is_restored(spark):
    from patrolstar.functions.hashing import pack_hex, unpack_hex
    texts = ["0af3-12", "0AF3-1", "abc", "", None, "zz", "00" * 32, "é0a"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.t for r in unpack_hex(pack_hex(df, "t"), "t").orderBy("i").collect()] == texts
