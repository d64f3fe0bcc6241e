"""The business queries on a small hand-built star with worked answers,
row order included."""

from __future__ import annotations

import datetime as dt

import pytest

from patrolstar.plans import reports

NO_SUSPECT = "Investigation complete; no suspect identified"


@pytest.fixture(scope="module")
def star(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)
    dates = [20240101, 20240115, 20240201, 20240301, 20240401]
    names = {1: "January", 2: "February", 3: "March", 4: "April"}
    dim_date = df([(k, dt.date(k // 10000, k // 100 % 100, k % 100), k // 10000, k // 100 % 100,
                    names[k // 100 % 100]) for k in dates],
                  "date_key int, full_date date, year int, month int, month_name string")
    dim_location = df([(0, None, None, None, None, None), (1, None, "Area A", None, None, None),
                       (2, None, "Area A", None, None, None), (3, None, "Area B", None, None, None)],
                      "location_key int, lsoa_code string, lsoa_name string, "
                      "location_description string, latitude decimal(9,6), longitude decimal(9,6)")
    dim_force = df([(1, "Force A")], "police_force_key int, force_name string")
    dim_type = df([(1, "Burglary"), (2, "Robbery"), (3, "Anti-social behaviour")],
                  "crime_type_key int, crime_type_name string")
    dim_crime_outcome = df([(0, None, None), (1, NO_SUSPECT, False), (2, "Offender cautioned", True)],
                           "crime_outcome_key int, outcome_name string, is_resolved boolean")
    dim_search_outcome = df([(0, None, None), (1, "Arrest", True), (2, "No further action", False)],
                            "search_outcome_key int, outcome_name string, is_successful boolean")
    dim_demo = df([(1, "Male", None, None, "Group X"), (2, "Female", None, None, "Group X"),
                   (3, "Male", None, None, "Group Y"), (4, "Male", None, None, None)],
                  "demographics_key int, gender string, age_range string, "
                  "ethnicity_self_defined string, ethnicity_officer_defined string")
    dim_detail = df([(1, "Person search", None, None)],
                    "search_detail_key int, search_type string, legislation_used string, "
                    "object_of_search string")
    crimes = df([("c1", 20240101, 1, 1, 1, 1, 1), ("c2", 20240101, 2, 1, 1, 1, 1),
                 ("c3", 20240101, 3, 1, 2, 2, 1), ("c4", 20240201, 3, 1, 2, 1, 1),
                 ("c5", 20240201, 0, 1, 3, 0, 1)],
                "crime_id string, date_key int, location_key int, police_force_key int, "
                "crime_type_key int, crime_outcome_key int, incident_count int")
    stops = df([("s1", 20240101, 1, 1, 1, 1, 1, 1, None), ("s2", 20240101, 2, 1, 2, 2, 1, 1, None),
                ("s3", 20240115, 1, 1, 1, 0, 1, 1, None), ("s4", 20240115, 3, 1, 3, 1, 1, 1, None),
                ("s5", 20240301, 3, 1, 3, 2, 1, 1, None), ("s6", 20240301, 0, 1, 4, 2, 1, 1, None),
                ("s7", 20240301, 3, 1, None, 1, 1, 1, None)],
               "stop_id string, date_key int, location_key int, police_force_key int, "
               "demographics_key int, search_outcome_key int, search_detail_key int, "
               "stop_count int, is_linked_to_object boolean")
    return {"dim_date": dim_date, "dim_location": dim_location, "dim_police_force": dim_force,
            "dim_crime_type": dim_type, "dim_crime_outcome": dim_crime_outcome,
            "dim_search_outcome": dim_search_outcome, "dim_demographics": dim_demo,
            "dim_search_detail": dim_detail, "fact_crime_incident": crimes,
            "fact_stop_search": stops}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stops_by_ethnicity(star):
    assert rows(reports.stops_by_ethnicity(star)) == [("Group X", 3), ("Group Y", 2), (None, 1)]


def test_justified_rate(star):
    assert rows(reports.justified_rate_by_ethnicity(star)) == [
        ("Group Y", 50.0), ("Group X", 33.33), (None, 0.0)]


def test_overall_rate(star):
    (value,), = rows(reports.overall_success_rate(star))
    assert value == pytest.approx(300 / 7)


def test_rate_by_area(star):
    got = rows(reports.success_rate_by_area(star))
    assert [g[:2] for g in got] == [("Area B", 3), ("Area A", 3)]
    assert got[0][2] == pytest.approx(200 / 3) and got[1][2] == pytest.approx(100 / 3)


def test_monthly_as_written(star):
    assert rows(reports.monthly_activity_as_written(star)) == [
        (2024, "April", 0, 0), (2024, "February", 2, 0), (2024, "January", 6, 8),
        (2024, "March", 0, 3)]


def test_monthly_true_counts(star):
    assert rows(reports.monthly_activity(star)) == [
        (2024, 1, "January", 3, 4), (2024, 2, "February", 2, 0), (2024, 3, "March", 0, 3),
        (2024, 4, "April", 0, 0)]


def test_no_suspect(star):
    assert rows(reports.no_suspect_by_crime_type(star)) == [("Burglary", 2), ("Robbery", 1)]


def test_empty_facts(star):
    empty = dict(star)
    empty["fact_crime_incident"] = star["fact_crime_incident"].limit(0)
    empty["fact_stop_search"] = star["fact_stop_search"].limit(0)
    assert rows(reports.overall_success_rate(empty)) == [(None,)]
    assert all(r[2] == 0 and r[3] == 0 for r in rows(reports.monthly_activity_as_written(empty)))
    for q in (reports.stops_by_ethnicity, reports.justified_rate_by_ethnicity,
              reports.success_rate_by_area, reports.no_suspect_by_crime_type):
        assert rows(q(empty)) == []


def test_rounding_tie(spark):
    from pyspark.sql import functions as F
    from patrolstar.functions.rates import round_half_up_2
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 5)], "k long, n long")
    got = [r[0] for r in df.select(round_half_up_2(F.col("k"), F.col("n"))).collect()]
    assert got == [1.01, 33.33, 66.67, 0.0]


def test_count_defaults(spark):
    from patrolstar.plans.star import apply_defaults
    absent = spark.createDataFrame([("c1",)], "crime_id string")
    assert [r.incident_count for r in apply_defaults(absent, "fact_crime_incident").collect()] == [1]
    present = spark.createDataFrame([("c1", None)], "crime_id string, incident_count int")
    assert [r.incident_count for r in apply_defaults(present, "fact_crime_incident").collect()] == [None]
