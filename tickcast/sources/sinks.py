"""Table sinks: Parquet, CSV and text outputs, each read back after writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table, with the column types of ``df``.

    With ``partition_by`` only the partitions that ``df`` holds are replaced; others, such as earlier runs, stay.
    Without it the path must be new.
    """
    writer = df.write
    if partition_by:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def finished_attempt(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where a table written by an earlier run lies whole, and True; else a free place for a new attempt, and False.

    An attempt that was stopped half-way stays where it is, beside the next one.
    """
    attempt = 0
    while True:
        place = f"{path}_{attempt}"
        folder = spark._jvm.org.apache.hadoop.fs.Path(place)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return place, False
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{place}/_SUCCESS")):
            return place, True
        attempt += 1


def read_csv(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read delimited text that has a header line, with an explicit schema."""
    return spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)


def check_round_trip(written: DataFrame, expected: DataFrame, what: str) -> None:
    """Fail when a table read back differs from the one written: in its number of rows or in a checksum over them."""
    state = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*expected.columns))).first())
    back, sent = state(written), state(expected)
    if back != sent:
        raise RuntimeError(f"{what}: wrote {sent[0]} rows but read back {back[0]}, or their values differ")
