"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from patrolstar.session import scratch_path


def new_folder(spark, name: str) -> str:
    """A path under `spark.checkpoint.dir` that no other run uses."""
    path = scratch_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    if path is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and continue from the files, so that lost executors
    repeat no earlier work and the plan stays short."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
