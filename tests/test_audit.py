"""Audits on small rows built by the test."""

from __future__ import annotations

from patrolstar.plans.audit import area_name_changes


def test_area_name_changes(spark):
    # Made-up cleaned crime rows: X02 is renamed in a later release.
    rows = [("X01", "Area One", "2024-02", None), ("X01", "Area One", "2024-03", None),
            ("X02", "Old Name", "2024-02", None), ("X02", "New Name", "2024-03", None),
            ("X02", "Bad", "2024-04", "no_force"), ("X03", None, "2024-02", None)]
    df = spark.createDataFrame(rows, "lsoa_code string, lsoa_name string, release string, "
                                     "reject_reason string")
    got = [tuple(r) for r in area_name_changes(df).collect()]
    assert got == [("X02", 2, ["New Name", "Old Name"], "2024-02", "2024-03")]
