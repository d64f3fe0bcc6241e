"""One-month-ahead forecasts of each force's crimes and stops.

The forecast is a weighted sum of what earlier months say about the next one:
the last month, the means of the last three and twelve months, and the latter
scaled by the season that all forces together showed a year before.  The
weights are fitted by least squares over all forces and anew for every month,
from earlier months only, so each past forecast is a fair test of the method.

Only sums of products per month enter the fit.  They are running totals, so
a longer history or more forces make no fit larger.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGNALS = ["last_month", "last_quarter", "last_year", "season"]
# Weights before anything is learnt, and how many force-months they count for.
START = [0.0, 0.2, 0.4, 0.4]
START_COUNT = 12.0
YEAR = 12


def _signals(counts: DataFrame) -> DataFrame:
    """What the months before say about each (series, force, month)."""
    own = Window.partitionBy("series", "force_name").orderBy("month")

    def mean(column: str, months: int):
        return F.avg(column).over(own.rowsBetween(-months, -1))

    overall = counts.groupBy("series", "month").agg(F.sum("n").alias("overall"))
    season = F.lag("overall", YEAR).over(own) / F.nullif(mean("overall", YEAR), F.lit(0))
    return counts.join(overall, ["series", "month"]).select(
        "*", F.row_number().over(own).alias("position"), F.lag("n").over(own).cast("double").alias("last_month"),
        mean("n", 3).alias("last_quarter"), mean("n", YEAR).alias("last_year"),
        (mean("n", YEAR) * F.coalesce(season, F.lit(1.0))).alias("season")).where(F.col("position") > YEAR)


def _fit(signals: DataFrame) -> DataFrame:
    """Weights per (series, month), fitted to all months before."""
    # Counts vary about as much as their mean, so large forces do not rule the fit.
    trust = 1 / (F.col("last_year") + 1)
    products = [F.sum(F.col(a) * F.col(b) * trust) for a in SIGNALS for b in [*SIGNALS, "n"]]
    scale = F.sum(F.col("last_year") ** 2 * trust)
    known = F.count("n").cast("double")
    names = [f"sum_{i}" for i in range(len(products) + 2)]
    monthly = signals.groupBy("series", "month").agg(
        *[p.alias(n) for p, n in zip([*products, scale, known], names, strict=True)])
    before = Window.partitionBy("series").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        return pd.Series([_weights(np.asarray(s)) for s in sums])

    return monthly.select("series", "month", solve(F.array(
        *[F.coalesce(F.sum(n).over(before), F.lit(0.0)) for n in names])).alias("weights"))


def _weights(sums: np.ndarray) -> np.ndarray:
    """Least squares from sums of products, drawn towards the starting weights."""
    products = sums[:-2].reshape(len(SIGNALS), len(SIGNALS) + 1)
    scale, known = sums[-2:]
    if not scale:
        return np.array(START)
    pull = START_COUNT * scale / known * np.eye(len(SIGNALS))
    return np.linalg.solve(products[:, :-1] + pull, products[:, -1] + pull @ START)


def forecast_force_activity(counts: DataFrame) -> DataFrame:
    """Forecasts from the 25th month on to the month after the last.

    `counts` has force_name, year, month, crimes and stops, one row for every
    force and month.  True counts stand beside the forecasts; they are null
    for the month to come.
    """
    known = counts.select("force_name", F.make_date("year", "month", F.lit(1)).alias("month"), "crimes", "stops")
    following = known.groupBy("force_name").agg(F.add_months(F.max("month"), 1).alias("month"))
    known = known.unionByName(following, allowMissingColumns=True)
    series = ["crimes", "stops"]
    signals = _signals(known.unpivot(["force_name", "month"], series, "series", "n"))
    weighted = reduce(lambda a, b: a + b, (F.col("weights")[i] * F.col(s) for i, s in enumerate(SIGNALS)))
    forecasts = (signals.where(F.col("position") > 2 * YEAR).join(_fit(signals), ["series", "month"])
                 .select("force_name", "month", "series", "n", F.greatest(weighted, F.lit(0.0)).alias("predicted")))

    def of(name: str, column: str):
        return F.max(F.when(F.col("series") == name, F.col(column)))

    return forecasts.groupBy("force_name", "month").agg(
        *[of(s, "n").alias(s) for s in series], *[of(s, "predicted").alias(f"predicted_{s}") for s in series])
