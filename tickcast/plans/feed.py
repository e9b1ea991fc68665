"""Jobs over the raw quote feed: clean daily bars, rejects, revision history, daily counts, the price panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import quotes as q
from tickcast.operators.panel import PANEL_END, PANEL_START, price_panel
from tickcast.session import work_dir
from tickcast.sources import read_quotes, table_path
from tickcast.sources.sinks import write_parquet
from tickcast.plans.sql_common import FOLD_TICKER, VALID_QUOTES, WINNING_BARS, nan_null

BAR_COLUMNS = [
    "open", "high", "low", "close", "adj_close", "volume", "currency", "venue", "revision", "published_at", "quote_id",
]


def ingest_quote_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the quote feed and store one clean bar per ticker and trading day.

    Rows without a ticker or date, weekend rows and winners with an unusable
    close are written with their reason to ``<out>/quarantine``; the bar table
    (bad closes included, flagged by ``close_ok = false``) goes to ``<out>/bars``.
    Returns the stored bar table.
    """
    out_dir = out_dir or work_dir(spark, "ingest_quote_feed")
    classified = q.classify_messages(read_quotes(spark, data_dir), BAR_COLUMNS).persist()
    try:
        rejected = classified.where(F.col("reason").isin("null_ticker", "null_date", "weekend", "bad_close"))
        write_parquet(rejected.drop("is_winner"), f"{out_dir}/quarantine", partition_by=["reason"])
        bars = write_parquet(q.clean_bars(classified, BAR_COLUMNS), f"{out_dir}/bars")
    finally:
        classified.unpersist()
    return bars


INGEST_QUOTE_FEED_SQL = f"""
WITH {WINNING_BARS[1:]}
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, currency, venue, revision, published_at,
       quote_id, coalesce(close > 0, false) AS close_ok
FROM bars
"""


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per validation outcome (null_ticker, null_date, weekend, superseded, bad_close, accepted)."""
    return q.reject_counts(q.classify_messages(read_quotes(spark, data_dir), []))


QUOTE_REJECTS_SQL = f"""
WITH labelled AS (
  SELECT quote_id, {FOLD_TICKER} AS ft, trade_date, published_at, revision, {nan_null('close')} AS close
  FROM quotes
),
judged AS (
  SELECT *, CASE
    WHEN ft IS NULL THEN 'null_ticker'
    WHEN trade_date IS NULL THEN 'null_date'
    WHEN isodow(trade_date) > 5 THEN 'weekend'
    WHEN (published_at, revision, quote_id) <> max((published_at, revision, quote_id))
         OVER (PARTITION BY ft, trade_date) THEN 'superseded'
    WHEN close IS NULL OR close <= 0 THEN 'bad_close'
    ELSE 'accepted' END AS reason
  FROM labelled
)
SELECT reason, count(DISTINCT quote_id) AS n_rows FROM judged GROUP BY reason
"""


def sort_quotes_by_ticker(spark: SparkSession, data_dir: str, out_dir: str, files: int = 200) -> DataFrame:
    """Write the quote feed sorted by ticker and date to ``<out_dir>/quotes.parquet`` and return the stored table.

    Every job also runs on this copy. Jobs for chosen tickers or dates then skip the files that hold none of them; a
    ticker with many rows spans several files, each with a range of its dates.
    """
    quotes = read_quotes(spark, data_dir).repartitionByRange(files, "ticker", "trade_date")
    return write_parquet(quotes.sortWithinPartitions("ticker", "trade_date"), table_path(out_dir, "quotes"))


def build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long panel of the winning adjusted close per ticker and weekday of 2010-01-01 to 2019-12-31 (exclusive)."""
    panel = price_panel(read_quotes(spark, data_dir), "adj_close", PANEL_START, PANEL_END)
    return panel.select("ticker", "ds", "value")


BUILD_PRICE_PANEL_SQL = f"""
WITH {WINNING_BARS[1:]}
SELECT ticker, trade_date AS ds, CASE WHEN adj_close > 0 THEN adj_close END AS value
FROM bars WHERE trade_date >= DATE '2010-01-01' AND trade_date < DATE '2019-12-31'
"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of each bar that received more than one distinct message, numbered in arrival order."""
    return q.revision_history(read_quotes(spark, data_dir))


BAR_REVISION_HISTORY_SQL = f"""
WITH {VALID_QUOTES[1:]},
msgs AS (SELECT DISTINCT ON (quote_id) * FROM valid),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY published_at, revision, quote_id) AS version,
         count(*) OVER (PARTITION BY ticker, trade_date) AS n
  FROM msgs
)
SELECT ticker, trade_date, CAST(version AS INTEGER) AS version, version = n AS is_current,
       {nan_null('close')} AS close, {nan_null('adj_close')} AS adj_close, revision, published_at, quote_id
FROM numbered WHERE n >= 2
"""


def approx_daily_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers and exact distinct messages per trading day."""
    return q.daily_ticker_counts(read_quotes(spark, data_dir))
