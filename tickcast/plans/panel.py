"""Panel preparation jobs: the aligned, filled, split and scaled price panel and its derived tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions import run_stamp
from tickcast.operators import panel as P
from tickcast.operators.calendar import exchange_business_days as business_days
from tickcast.operators.calendar import future_weekdays
from tickcast.operators.sheets import panel_sheet_lines, wide_blocks
from tickcast.operators.windows import inference_windows as cut_inference_windows
from tickcast.operators.windows import lookback_windows as cut_lookback_windows
from tickcast.plans.sql_common import PREPARED_PANEL
from tickcast.session import cut_lineage, work_dir
from tickcast.sources import read_exchange_holidays, read_listings, read_quotes
from tickcast.sources.sinks import check_round_trip, read_csv

LOOKBACK = 60
HORIZON = 260
TAIL_ROWS = 320
CALENDAR_START = dt.date(2010, 1, 4)
CALENDAR_END = dt.date(2019, 12, 31)


def prepared_panel(spark: SparkSession, data_dir: str, fit_on: str = "all") -> DataFrame:
    return P.prepare_panel(read_quotes(spark, data_dir), fit_on=fit_on)


def stored_panel(spark: SparkSession, data_dir: str, fit_on: str = "all") -> DataFrame:
    """The prepared panel written once to the shared checkpoint folder and read back.

    Jobs that use the panel in several branches (model fits, test rows,
    forecast days) read this copy, so the feed is de-duplicated and the
    calendar filled once per job rather than once per branch, and a lost
    executor recomputes from the stored panel instead of from the raw feed.
    """
    return cut_lineage(prepared_panel(spark, data_dir, fit_on))


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel as the original study prepares it, scaled on all rows (the test year leaks into the scale)."""
    return prepared_panel(spark, data_dir, "all")


PREPARE_PANEL_SQL = f"WITH {PREPARED_PANEL[1:]}\nSELECT ticker, ds, value, z, split, t FROM prepared"


def prepare_panel_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same panel scaled on training rows only, so the test year stays unseen."""
    return prepared_panel(spark, data_dir, "train")


PREPARE_PANEL_TRAIN_FIT_SQL = f"""WITH {PREPARED_PANEL[1:]},
rng AS (SELECT ticker, min(value) AS lo, max(value) AS hi FROM prepared WHERE split = 'train' GROUP BY ticker)
SELECT ticker, ds, value, 2 * (value - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1 AS z, split, t
FROM prepared JOIN rng USING (ticker)"""


def panel_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per split before and after filling; the job fails if any remain after filling."""
    filled = P.filled_panel(read_quotes(spark, data_dir))
    return P.null_audit(filled).select("split", "n_rows", "n_missing_before", "n_missing_after", "n_tickers")


PANEL_NULL_AUDIT_SQL = f"""WITH {PREPARED_PANEL[1:]}
SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE raw IS NULL) AS n_missing_before,
       count(*) FILTER (WHERE value IS NULL) AS n_missing_after, count(DISTINCT ticker) AS n_tickers
FROM prepared GROUP BY split"""


def fit_minmax_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's value range over all, training and test rows of the prepared panel."""
    return P.minmax_scopes(prepared_panel(spark, data_dir))


FIT_MINMAX_SCALES_SQL = f"""WITH {PREPARED_PANEL[1:]}
SELECT ticker, 'all' AS scope, min(value) AS lo, max(value) AS hi, count(*) AS n FROM prepared GROUP BY ticker
UNION ALL
SELECT ticker, 'train', min(value) FILTER (WHERE split = 'train'), max(value) FILTER (WHERE split = 'train'),
       count(*) FILTER (WHERE split = 'train') FROM prepared GROUP BY ticker
UNION ALL
SELECT ticker, 'test', min(value) FILTER (WHERE split = 'test'), max(value) FILTER (WHERE split = 'test'),
       count(*) FILTER (WHERE split = 'test') FROM prepared GROUP BY ticker"""


def split_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test row counts per ticker, which set the forecast origin and horizon."""
    return P.split_lengths(prepared_panel(spark, data_dir))


SPLIT_LENGTHS_SQL = f"""WITH {PREPARED_PANEL[1:]}
SELECT ticker, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       max(ds) FILTER (WHERE split = 'train') AS last_train_ds
FROM prepared GROUP BY ticker"""


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 320 training rows of every ticker."""
    return P.series_tail(prepared_panel(spark, data_dir), TAIL_ROWS)


SERIES_TAIL_SQL = f"""WITH {PREPARED_PANEL[1:]},
n AS (SELECT ticker, count(*) AS n_train FROM prepared WHERE split = 'train' GROUP BY ticker)
SELECT ticker, t, ds, z FROM prepared JOIN n USING (ticker)
WHERE split = 'train' AND t >= n_train - {TAIL_ROWS}"""


def rescale_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled panel scaled again on its training rows, as done before sequence-model training."""
    return P.rescale_on_train(prepared_panel(spark, data_dir))


RESCALE_ON_TRAIN_SQL = f"""WITH {PREPARED_PANEL[1:]},
rng AS (SELECT ticker, min(z) AS a, max(z) AS b FROM prepared WHERE split = 'train' GROUP BY ticker)
SELECT ticker, ds, z, 2 * (z - a) / CASE WHEN b = a THEN 1 ELSE b - a END - 1 AS z2
FROM prepared JOIN rng USING (ticker)"""


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 260 weekdays after each ticker's last training day."""
    lengths = P.split_lengths(prepared_panel(spark, data_dir))
    return future_weekdays(lengths.where(F.col("last_train_ds").isNotNull()), "ticker", "last_train_ds", HORIZON)


FUTURE_CALENDAR_SQL = f"""WITH {PREPARED_PANEL[1:]},
last AS (SELECT ticker, max(ds) AS d FROM prepared WHERE split = 'train' GROUP BY ticker),
fdays AS (
  SELECT ticker, CAST(x AS DATE) AS ds FROM last, range(d + INTERVAL 1 DAY, d + INTERVAL 400 DAY, INTERVAL 1 DAY) r(x)
  WHERE isodow(x) <= 5
)
SELECT ticker, CAST(step AS INTEGER) AS step, ds FROM (
  SELECT ticker, ds, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS step FROM fdays
) WHERE step <= {HORIZON}"""


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-day training windows with the next value as label."""
    return cut_lookback_windows(prepared_panel(spark, data_dir), LOOKBACK)


LOOKBACK_WINDOWS_SQL = f"""WITH {PREPARED_PANEL[1:]},
w AS (SELECT *, list(z) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN {LOOKBACK} PRECEDING AND 1 PRECEDING) AS x
      FROM prepared)
SELECT ticker, t, ds, x, z AS label FROM w WHERE split = 'train' AND t >= {LOOKBACK}"""


def inference_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 60-value window from the training tail per test step."""
    return cut_inference_windows(prepared_panel(spark, data_dir), LOOKBACK)


INFERENCE_WINDOWS_SQL = f"""WITH {PREPARED_PANEL[1:]},
w AS (SELECT *, list(z) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN {LOOKBACK} PRECEDING AND 1 PRECEDING) AS x,
             count(*) FILTER (WHERE split = 'train') OVER (PARTITION BY ticker) AS n,
             count(*) FILTER (WHERE split = 'test') OVER (PARTITION BY ticker) AS h
      FROM prepared)
SELECT ticker, CAST(t - (n - h) + 1 AS INTEGER) AS step, x FROM w
WHERE n >= h + {LOOKBACK} AND t >= n - h AND t < n"""


def exchange_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days of each listing exchange from 2010-01-04 to 2019-12-31: weekdays that are not holidays."""
    return business_days(read_listings(spark, data_dir), read_exchange_holidays(spark, data_dir), CALENDAR_START, CALENDAR_END)


EXCHANGE_BUSINESS_DAYS_SQL = """
WITH ex AS (SELECT DISTINCT exchange FROM listings WHERE exchange IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2010-01-04', DATE '2020-01-01', INTERVAL 1 DAY) r(d)
         WHERE isodow(d) <= 5),
open AS (
  SELECT exchange, ds FROM ex CROSS JOIN days
  WHERE NOT EXISTS (SELECT 1 FROM exchange_holidays h WHERE h.exchange = ex.exchange AND h.holiday = days.ds)
)
SELECT exchange, ds, CAST(row_number() OVER (PARTITION BY exchange ORDER BY ds) - 1 AS INTEGER) AS day_index FROM open
"""


def complete_days_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday panel before filling, cut to the days on which every ticker has a price."""
    aligned = P.aligned_panel(read_quotes(spark, data_dir))
    return P.drop_incomplete_days(aligned).select("ticker", "ds", "value")


COMPLETE_DAYS_PANEL_SQL = f"""WITH {PREPARED_PANEL[1:]}
SELECT ticker, ds, raw AS value FROM grid
WHERE ds NOT IN (SELECT ds FROM grid WHERE raw IS NULL)"""


def prepare_panel_exchange_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel on each listed ticker's own exchange trading days, scaled on training rows."""
    return P.exchange_calendar_panel(
        read_quotes(spark, data_dir), read_listings(spark, data_dir), read_exchange_holidays(spark, data_dir)
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: observed span and how many prepared rows were observed, filled or on exchange holidays."""
    filled = P.filled_panel(read_quotes(spark, data_dir))
    return P.coverage(filled, read_listings(spark, data_dir), read_exchange_holidays(spark, data_dir))


PANEL_COVERAGE_SQL = f"""WITH {PREPARED_PANEL[1:]},
hol AS (SELECT DISTINCT l.ticker, h.holiday AS ds FROM listings l JOIN exchange_holidays h ON h.exchange = l.exchange)
SELECT p.ticker, min(p.ds) FILTER (WHERE raw IS NOT NULL) AS first_ds, max(p.ds) FILTER (WHERE raw IS NOT NULL) AS last_ds,
       count(*) AS n_rows, count(*) FILTER (WHERE fill = 'observed') AS n_observed,
       count(*) FILTER (WHERE fill = 'ffill') AS n_ffill, count(*) FILTER (WHERE fill = 'bfill') AS n_bfill,
       count(hol.ds) AS n_holiday, count(hol.ds) FILTER (WHERE p.ds > DATE '2018-12-31') AS n_holiday_test
FROM prepared p LEFT JOIN hol ON hol.ticker = p.ticker AND hol.ds = p.ds
GROUP BY p.ticker"""


RUN_TIME = dt.datetime(2025, 1, 15, 10, 30)


def split_rows(prepared: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Long rows of the four splits: raw (``value``) and scaled (``z``) for train and test, stamped with the run."""
    scales = F.array(
        F.struct(F.lit("raw").alias("scale"), F.col("value").alias("v")),
        F.struct(F.lit("scaled").alias("scale"), F.col("z").alias("v")),
    )
    return prepared.select(
        run_stamp(F.lit(run_at)).alias("run_id"), "split", "ticker", "ds", F.inline(scales)
    ).select("run_id", "split", "scale", "ticker", "ds", "v")


def write_prepared_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_at=RUN_TIME) -> DataFrame:
    """Write train and test, raw and scaled splits as CSV with header under ``run_id=<stamp>/split=/scale=``.

    Earlier runs in the folder stay. The run is read back, compared with what was written, and returned.
    """
    out_dir = out_dir or work_dir(spark, "write_prepared_splits")
    rows = split_rows(prepared_panel(spark, data_dir), run_at)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy("run_id", "split", "scale").csv(out_dir)
    schema = "ticker string, ds date, v double, run_id string, split string, scale string"
    back = read_csv(spark, out_dir, schema).select("run_id", "split", "scale", "ticker", "ds", "v")
    back = back.where(F.col("run_id") == run_stamp(F.lit(run_at)))  # the folder may hold earlier runs
    check_round_trip(back, rows, "prepared splits")
    return back


WRITE_PREPARED_SPLITS_SQL = f"""WITH {PREPARED_PANEL[1:]}
SELECT '2025_01_15__10_30' AS run_id, split, 'raw' AS scale, ticker, ds, value AS v FROM prepared
UNION ALL
SELECT '2025_01_15__10_30', split, 'scaled', ticker, ds, z FROM prepared"""


def wide_price_panel(spark: SparkSession, data_dir: str, column: str = "value", max_tickers: int = 50) -> DataFrame:
    """The prepared panel with one row per day and block of tickers, and the block's prices side by side.

    ``tickers`` names the places of ``prices``; blocks hold ``max_tickers`` tickers in alphabetical order, so the
    layout is the same for ten tickers and for a million.
    """
    return wide_blocks(stored_panel(spark, data_dir), column, max_tickers)


def export_panel_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared panel as wide ';'-separated sheets (decimal comma, ``d.MM.yyyy`` dates).

    Each sheet is written as one text file under ``<out>/sheet=<name>/``, lines
    in order. Returns the written lines ``(sheet, line_no, line)``, the layout
    that ``ingest_panel_sheets`` reads.
    """
    out_dir = out_dir or work_dir(spark, "export_panel_sheets")
    lines = panel_sheet_lines(stored_panel(spark, data_dir))
    (
        lines.sortWithinPartitions("sheet", "line_no")  # all lines of a sheet are in one partition
        .select("sheet", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sheet")
        .text(out_dir)
    )
    return lines
