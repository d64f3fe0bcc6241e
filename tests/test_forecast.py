"""Forecasts use earlier months only and beat repeating the last month."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from patrolstar import jobs
from patrolstar.plans.forecast import forecast_force_activity

SCHEMA = "force_name string, year int, month int, crimes bigint, stops bigint"


def history(months, forces=("A", "B", "C")):
    """Made-up counts with a season, a trend and a force that never searches."""
    return [(force, 2020 + m // 12, m % 12 + 1,
             int(100 * (i + 1) * (1 + 0.3 * math.sin(m * math.pi / 6)) + 2 * m + (m * 7919 + i * 31) % 23),
             0 if force == "C" else 40 + (m * 104729 + i) % 17)
            for m in range(months) for i, force in enumerate(forces)]


def forecasts(spark, rows):
    found = forecast_force_activity(spark.createDataFrame(rows, SCHEMA)).collect()
    return {(r.force_name, r.month.year, r.month.month): r for r in found}


def test_later_months_change_no_forecast(spark):
    rows = history(40)
    full = forecasts(spark, rows)
    assert len(full) == 3 * (40 - 24 + 1)
    cut = forecasts(spark, rows[:3 * 30])
    assert len(cut) == 3 * 7
    for key, row in cut.items():
        assert row.predicted_crimes == pytest.approx(full[key].predicted_crimes)
        assert row.predicted_stops == pytest.approx(full[key].predicted_stops)
    assert [k for k, r in cut.items() if r.crimes is None] == [k for k in cut if k[1:] == (2022, 7)]
    assert all(r.predicted_stops == 0 for k, r in full.items() if k[0] == "C")


def test_short_histories(spark):
    assert forecasts(spark, history(23)) == {}
    assert len(forecasts(spark, history(24))) == 3
    assert forecasts(spark, []) == {}


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_beats_the_last_month(spark, data_root, sample):
    source = f"{data_root}/{sample}"
    found = jobs.forecast_force_activity(spark, source)
    changes = jobs.force_month_over_month(spark, source).select(
        "force_name", F.make_date("year", "month", F.lit(1)).alias("month"), "crime_change", "stop_change")
    both = found.join(changes, ["force_name", "month"]).agg(
        *[F.sum(F.abs(F.col(a) - F.col(b))).alias(a) for a, b in
          (("crimes", "predicted_crimes"), ("stops", "predicted_stops"))],
        F.sum(F.abs("crime_change")).alias("crime_change"), F.sum(F.abs("stop_change")).alias("stop_change"),
        F.avg("crimes").alias("mean_crimes"), F.avg("stops").alias("mean_stops")).first()
    assert both.mean_crimes < 50 or both.crimes < both.crime_change
    assert both.mean_stops < 50 or both.stops < both.stop_change
