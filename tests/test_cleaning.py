"""Cleaning of raw feed text: trimming, months, local timestamps, flags and
coordinates, including malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from patrolstar.functions.text import (
    clean_text, parse_coordinates, parse_flag, parse_local_timestamp, parse_month,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    assert one_col(spark, ["  Force A ", "", "   ", None, "\tx\n", "Mixed Case"], clean_text) == [
        "Force A", None, None, None, "x", "Mixed Case"]


def test_parse_month(spark):
    got = one_col(spark, ["2024-01", "2024-12", "2024-13", "2023/07", "", "July 2023", None,
                          "2024-00"], parse_month)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 12, 1), None, None, None, None, None, None]


def test_parse_local_timestamp_keeps_written_time(spark):
    values = ["2024-07-01T00:30:00+01:00", "2024-07-01T00:30:00Z", "2024-07-01T23:59:59-05:00",
              "2024-07-01T10:00:00", "2023-02-29T10:00:00+00:00", "31/01/2024 14:05", "n/a", "",
              "2024-07-01 10:00:00"]
    for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = one_col(spark, values, parse_local_timestamp)
        assert got == [dt.datetime(2024, 7, 1, 0, 30), dt.datetime(2024, 7, 1, 0, 30),
                       dt.datetime(2024, 7, 1, 23, 59, 59), dt.datetime(2024, 7, 1, 10, 0),
                       None, None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_flag(spark):
    assert one_col(spark, ["True", "False", "false", "TRUE", "yes", None], parse_flag) == [
        True, False, False, True, None, None]


def test_parse_coordinates(spark):
    rows = [("51.4987315", "-0.1045625"), ("abc", "-3.8"), ("95.000000", "-3.8"),
            ("51,512345", "-4.0"), ("50.5", "181"), ("-90", "180"), (None, "1.0"),
            ("50.1234564", "-4.0000005")]
    df = spark.createDataFrame(rows, "lat string, lon string")
    lat, lon = parse_coordinates(F.col("lat"), F.col("lon"))
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(Decimal("51.498732"), Decimal("-0.104563")), (None, None), (None, None),
                   (None, None), (None, None), (Decimal("-90.000000"), Decimal("180.000000")),
                   (None, None), (Decimal("50.123456"), Decimal("-4.000001"))]
