"""Shared fixtures: one local Spark session and the landing-zone folders.

The folder holding the sample landing zones comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from patrolstar.schemas import CRIME_COLUMNS, STOP_COLUMNS
from patrolstar.session import ensure_checkpoint_dir, get_session
from patrolstar.sources.landing import read_landing


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = get_session("patrolstar-tests", master="local[*]",
                          conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


FORCE = "Test Force"


def stop(date, outcome="Arrest", lat="51.500000", lon="-0.100000"):
    # Made-up stop for the test.
    return ("Person search", date, "False", None, lat, lon, "Male", "18-24", "A", "A",
            "Act 1", "Drugs", outcome, "True", "False")


@pytest.fixture()
def landing(spark, scratch):
    t = dt.datetime
    deliveries = [
        (1, "stops", FORCE, "2024-01", "2024-02", "s-2024-01-a", "csv", None, t(2024, 2, 5)),
        (2, "crime", FORCE, "2024-01", "2024-02", "c-2024-01-a", "csv", None, t(2024, 2, 6)),
        (3, "stops", FORCE, "2024-01", "2024-03", "s-2024-01-b", "csv", None, t(2024, 3, 5)),
        (4, "stops", FORCE, "2024-01", "2024-02", "s-2024-01-a", "csv", None, t(2024, 3, 9)),
    ]
    spark.createDataFrame(deliveries, "delivery_id long, feed string, force_name string, month string, "
                          "release string, file_name string, file_format string, "
                          "header array<string>, arrived_at timestamp") \
        .write.parquet(f"{scratch}/deliveries.parquet")
    first = [stop("2024-01-03T10:00:00+00:00"), stop("2024-01-03T10:00:00+00:00"),
             stop("2023-12-31T23:00:00+00:00", "No further action")]
    revised = [stop("2024-01-03T10:00:00+00:00"), stop("2024-01-04T11:00:00+00:00", "Summons")]
    stops = ([(1,) + r for r in first] + [(3,) + r for r in revised] + [(4,) + r for r in first])
    spark.createDataFrame(stops, "delivery_id long, " + ", ".join(f"{c} string" for c in STOP_COLUMNS)) \
        .write.parquet(f"{scratch}/stop_records.parquet")
    crimes = [(2, "c" * 64, "2024-01", FORCE, FORCE, "-0.100000", "51.500000", "On or near X",
               "X01", "Area X", "Burglary", "Under investigation", None)]
    spark.createDataFrame(crimes, "delivery_id long, " + ", ".join(f"{c} string" for c in CRIME_COLUMNS)) \
        .write.parquet(f"{scratch}/crime_records.parquet")
    spark.createDataFrame([], "payload_id long, delivery_id long, page int, fetched_at timestamp, "
                              "body string").write.parquet(f"{scratch}/feed_payloads.parquet")
    spark.createDataFrame([("stops", "Arrest", True), ("stops", "No further action", False)],
                          "feed string, outcome_name string, flag boolean") \
        .write.parquet(f"{scratch}/outcome_rules.parquet")
    return read_landing(spark, scratch)
