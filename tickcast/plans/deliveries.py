"""Batch-by-batch merges of the quote feed and of forecast submissions into stored tables.

Deliveries are cut from the input by time (``published_at`` or ``created_at``)
into batches; each batch is merged with :class:`tickcast.operators.upsert.StoredTable`,
which rewrites only the partitions a batch touches and records every merged
batch, so a stopped job is simply run again and skips what it already merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.functions import nan_to_null
from tickcast.operators.forecasts import SUBMISSION_KEY, SUBMISSION_ORDER, canonical_submissions
from tickcast.operators.quotes import MESSAGE_ORDER, valid_quotes
from tickcast.operators.upsert import StoredTable
from tickcast.plans.sql_common import WINNING_BARS, WINNING_FORECASTS
from tickcast.session import work_dir
from tickcast.sources import read_forecasts, read_quotes

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("quote_id", T.LongType()),
        T.StructField("month", T.StringType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("run_label", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("forecast_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BATCH_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


def bar_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored daily bar table, one row per ``(ticker, trade_date)``, split by trade month."""
    return StoredTable(spark, root, BAR_SCHEMA, ["ticker", "trade_date"], MESSAGE_ORDER, "month")


def forecast_table(spark: SparkSession, root: str) -> StoredTable:
    """The stored forecast table, one row per submission key, split by run."""
    return StoredTable(spark, root, FORECAST_SCHEMA, SUBMISSION_KEY, SUBMISSION_ORDER, "run_label")


def batch_ids(df: DataFrame, ts: str, unit: str) -> list[str]:
    """The delivery batches present in ``df``: distinct ``ts`` values cut to ``unit``, in time order."""
    label = F.date_format(F.col(ts), BATCH_FORMATS[unit])
    return [r[0] for r in df.select(label.alias("b")).where(F.col("b").isNotNull()).distinct().orderBy("b").collect()]


def batch_span(unit: str, batch_id: str) -> tuple[dt.date, dt.date]:
    """First day of batch ``batch_id`` and first day of the next batch."""
    if unit == "year":
        first = dt.date(int(batch_id), 1, 1)
        return first, first.replace(year=first.year + 1)
    if unit == "month":
        y, m = (int(p) for p in batch_id.split("-"))
        return dt.date(y, m, 1), dt.date(y + m // 12, m % 12 + 1, 1)
    if unit == "day":
        first = dt.date.fromisoformat(batch_id)
        return first, first + dt.timedelta(days=1)
    raise ValueError(f"unit must be one of {sorted(BATCH_FORMATS)}, not {unit!r}")


def in_batch(ts: str, unit: str, batch_id: str):
    """Rows whose ``ts`` falls in the batch, in the session time zone.

    A range on the raw column rather than a comparison of formatted text, so
    Parquet row groups outside the batch are skipped by their min/max statistics.
    """
    first, after = batch_span(unit, batch_id)
    start = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp")
    end = F.lit(f"{after.isoformat()} 00:00:00").cast("timestamp")
    return (F.col(ts) >= start) & (F.col(ts) < end)


def quote_batch_rows(quotes: DataFrame) -> DataFrame:
    """Valid quote rows shaped like the stored bar table."""
    cols = ["close", "adj_close", "volume"]
    valid = valid_quotes(quotes, cols)
    return valid.select(
        "ticker",
        "trade_date",
        nan_to_null(F.col("close")).alias("close"),
        nan_to_null(F.col("adj_close")).alias("adj_close"),
        "volume",
        "revision",
        "published_at",
        "quote_id",
        F.date_format("trade_date", "yyyy-MM").alias("month"),
    )


def merge_quote_batches(spark: SparkSession, quotes: DataFrame, root: str, batches: list[str], unit: str = "year") -> StoredTable:
    """Merge the given ``published_at`` batches of ``quotes`` into the bar table at ``root``, in the order given."""
    table = bar_table(spark, root)
    # The ticker spellings are folded once for the whole feed; each batch then only filters.
    rows = quote_batch_rows(quotes)
    for b in batches:
        table.merge(b, rows.where(in_batch("published_at", unit, b)))
    return table


def merge_quote_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None, unit: str = "year") -> DataFrame:
    """Merge the quote feed into a stored bar table one ``published_at`` batch at a time; returns the final table."""
    root = out_dir or work_dir(spark, "merge_quote_deliveries")
    quotes = read_quotes(spark, data_dir)
    table = merge_quote_batches(spark, quotes, root, batch_ids(quotes, "published_at", unit), unit)
    return table.read().drop("month")


def forecast_batch_rows(forecasts: DataFrame) -> DataFrame:
    """Submissions with a known model, shaped like the stored forecast table."""
    subs = canonical_submissions(forecasts)
    return subs.select(*SUBMISSION_KEY, nan_to_null(F.col("yhat")).alias("yhat"), "forecast_id", "created_at")


def merge_forecast_batches(spark: SparkSession, forecasts: DataFrame, root: str, batches: list[str], unit: str = "month") -> StoredTable:
    """Merge the given ``created_at`` batches of ``forecasts`` into the forecast table at ``root``."""
    table = forecast_table(spark, root)
    for b in batches:
        table.merge(b, forecast_batch_rows(forecasts.where(in_batch("created_at", unit, b))))
    return table


def merge_forecast_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None, unit: str = "month") -> DataFrame:
    """Merge forecast submissions into a stored table one ``created_at`` batch at a time; returns the final table."""
    root = out_dir or work_dir(spark, "merge_forecast_submissions")
    forecasts = read_forecasts(spark, data_dir)
    table = merge_forecast_batches(spark, forecasts, root, batch_ids(forecasts, "created_at", unit), unit)
    return table.read()


MERGE_QUOTE_DELIVERIES_SQL = f"""WITH {WINNING_BARS[1:]}
SELECT ticker, trade_date, close, adj_close, volume, revision, published_at, quote_id FROM bars"""

MERGE_FORECAST_SUBMISSIONS_SQL = f"WITH {WINNING_FORECASTS[1:]}\nSELECT * FROM subs"
