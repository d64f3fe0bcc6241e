"""Dashboard marts: small precomputed report tables.

Each mart is the result of one report over the star, written to its own
folder (replaced whole on every run) and registered as a view, so charts
read a few hundred rows instead of scanning the facts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patrolstar.plans import analytics, reports
from patrolstar.session import run_together

MARTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "stops_by_ethnicity": reports.stops_by_ethnicity,
    "justified_rate_by_ethnicity": reports.justified_rate_by_ethnicity,
    "overall_success_rate": reports.overall_success_rate,
    "success_rate_by_area": reports.success_rate_by_area,
    "monthly_activity": reports.monthly_activity,
    "no_suspect_by_crime_type": reports.no_suspect_by_crime_type,
    "combined_activity": analytics.combined_activity,
    "search_effectiveness_by_force": analytics.search_effectiveness_by_force,
    "crime_profile_by_type": analytics.crime_profile_by_type,
    "kpi_rollup": analytics.kpi_rollup,
}


def publish_marts(spark: SparkSession, star: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every mart under `folder`, register each as a view, and return
    (mart_name, row_count) per mart."""
    def write(name: str) -> DataFrame:
        path = f"{folder}/{name}"
        plan = MARTS[name](star)
        plan.write.mode("overwrite").parquet(path)
        return spark.read.schema(plan.schema).parquet(path)

    marts = run_together({name: partial(write, name) for name in MARTS})
    for name, stored in marts.items():
        stored.createOrReplaceTempView(name)
    counts = run_together({name: stored.count for name, stored in marts.items()})
    return spark.createDataFrame(list(counts.items()), "mart_name string, row_count bigint")
