"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickcast.session import work_dir


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored table.

    Later steps read it instead of computing it again, and a lost executor costs no more than its running tasks.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
