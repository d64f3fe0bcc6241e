"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings the library relies on: local wall-clock text is parsed without
# conversion, so the session zone only matters for `arrived_at`; UTC keeps
# the manifest timestamps as delivered.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "patrolstar", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit `conf` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    The session's `spark.checkpoint.dir` is also made the context's
    checkpoint folder, so `DataFrame.checkpoint` writes there.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    jdir = spark.sparkContext.getCheckpointDir()
    return jdir.rstrip("/") if jdir else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set `fallback` only when unset."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str | None:
    """A path under the shared checkpoint folder, or None when none is set."""
    base = checkpoint_dir(spark)
    if not base:
        return None
    return "/".join([base, "patrolstar", *parts])


def run_together(jobs: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Submit independent Spark jobs at the same time and return their results.

    Small jobs wait mostly for scheduling, so together they take about as long
    as the slowest.  All have ended when this returns or raises.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: job.result() for name, job in running.items()}


def digest(*values: object) -> str:
    """Short stable digest used to name derived stores."""
    text = "\x1f".join("" if v is None else str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
