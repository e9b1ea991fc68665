"""Readers for the input tables, each with an explicit schema.

A reader of the input tables never infers types: a vendor file whose column
types drift fails the read instead of silently changing downstream arithmetic.
Tables are stored as ``<data_dir>/<name>.parquet``. Only ``read_metrics`` can
infer types, on request, for metric files written by other tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("remarks", T.StringType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("issuer_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

CORPORATE_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("announced_at", T.TimestampType()),
    ]
)

EXCHANGE_HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("holiday_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("holiday", T.DateType()),
        T.StructField("label", T.StringType()),
    ]
)

FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_label", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SHEET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "quotes": QUOTES_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "corporate_actions": CORPORATE_ACTIONS_SCHEMA,
    "exchange_holidays": EXCHANGE_HOLIDAYS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "sheet_lines": SHEET_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corporate_actions")


def read_exchange_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_holidays")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def read_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_lines")


# Layout of a saved metrics file: one row per ticker and model, with the run
# taken from the ``run_label=<run>`` folder the file sits in.
SAVED_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("run_label", T.StringType()),
    ]
)


def read_metrics(spark: SparkSession, path: str, schema: T.StructType | None = SAVED_METRICS_SCHEMA) -> DataFrame:
    """Read saved metrics files (CSV with a header line) below ``path``, every run folder at once.

    The declared schema is the default; ``schema=None`` infers the types instead,
    which costs one extra pass over the files and is meant for foreign layouts.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
