"""Corporate action jobs: effective actions, adjusted closes and the check of the vendor's adjusted close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import corporate_actions as ca
from tickcast.operators.quotes import daily_bars
from tickcast.plans.sql_common import WINNING_BARS, nan_null
from tickcast.session import work_dir
from tickcast.sources import read_corporate_actions, read_quotes
from tickcast.sources.sinks import write_parquet

ACTION_COLUMNS = ["ticker", "kind", "ex_date", "value", "action_id", "announced_at"]
VENDOR_TOLERANCE = 0.01


def ingest_corporate_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the effective splits and dividends; unusable effective announcements go to ``<out>/quarantine``."""
    out_dir = out_dir or work_dir(spark, "ingest_corporate_actions")
    resolved = ca.resolve_announcements(read_corporate_actions(spark, data_dir)).persist()
    try:
        write_parquet(ca.unusable_actions(resolved), f"{out_dir}/quarantine")
        stored = write_parquet(ca.effective_actions(resolved).select(*ACTION_COLUMNS), f"{out_dir}/actions")
    finally:
        resolved.unpersist()
    return stored


_EFFECTIVE_CTE = f"""
acts AS (SELECT DISTINCT * FROM corporate_actions),
latest AS (
  SELECT *, CASE WHEN kind = 'split' THEN {nan_null('ratio')} WHEN kind = 'cash_dividend' THEN {nan_null('amount')} END AS value,
         row_number() OVER (PARTITION BY ticker, kind, ex_date ORDER BY announced_at DESC, action_id DESC) AS rn
  FROM acts
),
effective AS (
  SELECT ticker, kind, ex_date, value, action_id, announced_at FROM latest
  WHERE rn = 1 AND status = 'active' AND value > 0 AND kind IN ('split', 'cash_dividend')
)"""

INGEST_CORPORATE_ACTIONS_SQL = f"WITH {_EFFECTIVE_CTE[1:]}\nSELECT * FROM effective"


def _adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = daily_bars(read_quotes(spark, data_dir), ["close", "adj_close"]).where(F.col("close") > 0)
    bars = bars.select("ticker", "trade_date", "close", "adj_close")
    effective = ca.effective_actions(ca.resolve_announcements(read_corporate_actions(spark, data_dir)))
    return ca.adjust_closes(bars, ca.adjustment_terms(effective, bars))


def adjust_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split- and dividend-adjusted close of every bar with a positive close."""
    return _adjusted_bars(spark, data_dir).select("ticker", "trade_date", "close", "factor", "adjusted")


_ADJUSTED_CTE = f"""{WINNING_BARS[1:]},
b AS (SELECT ticker, trade_date, close, adj_close FROM bars WHERE close > 0),
{_EFFECTIVE_CTE[1:]},
terms AS (
  SELECT e.ticker, e.ex_date,
         CASE WHEN e.kind = 'split' THEN 1 / e.value
              WHEN c.close IS NOT NULL AND 1 - e.value / c.close > 0 THEN 1 - e.value / c.close
              ELSE 1.0 END AS term
  FROM effective e
  LEFT JOIN LATERAL (
    SELECT close FROM b WHERE b.ticker = e.ticker AND b.trade_date < e.ex_date ORDER BY trade_date DESC LIMIT 1
  ) c ON true
),
adjusted AS (
  SELECT b.ticker, b.trade_date, b.close, b.adj_close, coalesce(product(t.term), 1.0) AS factor
  FROM b LEFT JOIN terms t ON t.ticker = b.ticker AND t.ex_date > b.trade_date
  GROUP BY b.ticker, b.trade_date, b.close, b.adj_close
)"""

ADJUST_CLOSE_PRICES_SQL = f"""WITH {_ADJUSTED_CTE}
SELECT ticker, trade_date, close, factor, close * factor AS adjusted FROM adjusted"""


def vendor_adjustment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose vendor adjusted close is more than 1% away from the recomputed one."""
    adjusted = _adjusted_bars(spark, data_dir)
    off = F.abs(F.col("adj_close") - F.col("adjusted")) > F.lit(VENDOR_TOLERANCE) * F.col("adjusted")
    return adjusted.where(F.col("adj_close").isNotNull() & off).select(
        "ticker",
        "trade_date",
        "adj_close",
        "adjusted",
        ((F.col("adj_close") - F.col("adjusted")) / F.col("adjusted")).alias("rel_diff"),
    )


VENDOR_ADJUSTMENT_CHECK_SQL = f"""WITH {_ADJUSTED_CTE}
SELECT ticker, trade_date, adj_close, close * factor AS adjusted, (adj_close - close * factor) / (close * factor) AS rel_diff
FROM adjusted WHERE adj_close IS NOT NULL AND abs(adj_close - close * factor) > {VENDOR_TOLERANCE} * close * factor"""
