"""Intermediate tables kept in the session's shared folder, so that lost executors cost no earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.sources.storage import new_run_dir


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write rows once to a new shared folder and return them read back."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
