"""The long price panel and its preparation for backtesting.

A panel is a long table ``(ticker, ds, value)``, unique on ``(ticker, ds)``.
Preparation puts every ticker on one Monday-to-Friday calendar, fills gaps
(last earlier value, else next later one), splits by date, numbers rows and
scales each ticker to [-1, 1]. All per-ticker work runs in windows partitioned
by ticker, so after the daily de-duplication one ticker's history (a few
thousand rows per decade, however many raw messages) is the largest unit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions import minmax_scale, positive_or_null
from tickcast.operators.calendar import distinct_holidays, weekdays_between
from tickcast.operators.quotes import daily_bars, quoted_days, quotes_of
from tickcast.session import cut_lineage

PANEL_START = dt.date(2010, 1, 1)
PANEL_END = dt.date(2019, 12, 31)  # exclusive, like the download it replaces
TRAIN_END = dt.date(2018, 12, 31)  # inclusive
TICKERS_A_TASK = 200
MESSAGES_A_TASK = 500_000

def _by_ticker():
    return Window.partitionBy("ticker")


def _by_date():
    return Window.partitionBy("ticker").orderBy("ds")


def price_panel(quotes: DataFrame, field: str = "adj_close", start=PANEL_START, end=PANEL_END, tasks: int | None = None) -> DataFrame:
    """Winning valid quote's ``field`` per ticker and weekday in ``[start, end)``.

    ``value`` is null where the price is NaN, zero or negative. No gap is filled. ``tasks`` is that of :func:`daily_bars`.
    """
    bars = daily_bars(quotes, [field], start, end, tasks)
    return bars.select("ticker", F.col("trade_date").alias("ds"), positive_or_null(F.col(field)).alias("value"))


def align_to_weekdays(panel: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Give every ticker every weekday from ``first`` to ``last``, the panel's own bounds; missing days get null.

    Every row also fills the days up to the ticker's next one, and a ticker's first row those before it, so no calendar
    is built and joined, and the panel is worked out once.
    """
    start = F.when(F.lag("ds").over(_by_date()).isNull(), F.lit(first)).otherwise(F.col("ds"))
    end = F.coalesce(F.date_sub(F.lead("ds").over(_by_date()), 1), F.lit(last))
    rows = panel.select("ticker", F.col("ds").alias("seen"), "value", start.alias("start"), end.alias("end"))
    days = rows.select("ticker", "seen", "value", F.explode(weekdays_between(F.col("start"), F.col("end"))).alias("ds"))
    value = F.when(F.col("ds") == F.col("seen"), F.col("value"))
    return days.select("ticker", "ds", value.alias("value"), value.isNotNull().alias("observed"))


def _tasks(spark: SparkSession, n_tickers: int, n_messages: int) -> int:
    """Number of tasks for a panel: the more tickers and messages there are, the more.

    The calendar and the sorts of its steps take about a megabyte for each ticker, far more than the bars that are
    shuffled, by whose size Spark would choose the number of tasks.
    """
    return max(spark.sparkContext.defaultParallelism, n_tickers // TICKERS_A_TASK, n_messages // MESSAGES_A_TASK)


def aligned_panel(quotes: DataFrame, field: str = "adj_close", start=PANEL_START, end=PANEL_END) -> DataFrame:
    """Prices of every quoted ticker on every weekday between the first and the last quoted one, gaps as null."""
    days = quoted_days(quotes, start, end)
    if days is None:
        return price_panel(quotes, field, start, end).withColumn("observed", F.lit(False))
    first, last, spellings, messages = days
    panel = price_panel(quotes, field, start, end, _tasks(quotes.sparkSession, spellings, messages))
    return align_to_weekdays(panel, first, last)


def drop_incomplete_days(aligned: DataFrame) -> DataFrame:
    """Keep only the days on which every ticker has a value, the alternative to filling gaps.

    The days with any missing value are found by one aggregate per day and
    removed with an anti join, so no per-day list is gathered anywhere.
    """
    gaps = aligned.where(F.col("value").isNull()).select("ds").distinct()
    return aligned.join(gaps, "ds", "left_anti")


def fill_gaps(aligned: DataFrame, backward: bool = True) -> DataFrame:
    """Forward fill ``value`` per ticker, then backward fill the leading gap.

    Adds ``fill``: 'observed', 'ffill', 'bfill' or null when nothing could fill it.
    Both passes use ``last(ignorenulls)`` over a running frame; the backward pass
    runs it over descending dates, which stays linear in the series length.
    """
    fwd = F.last("value", ignorenulls=True).over(_by_date().rowsBetween(Window.unboundedPreceding, 0))
    df = aligned.withColumn("_ffill", fwd)
    if backward:
        bwd_w = Window.partitionBy("ticker").orderBy(F.col("ds").desc()).rowsBetween(Window.unboundedPreceding, 0)
        df = df.withColumn("_bfill", F.last("value", ignorenulls=True).over(bwd_w))
    else:
        df = df.withColumn("_bfill", F.lit(None).cast("double"))
    fill = (
        F.when(F.col("value").isNotNull(), F.lit("observed"))
        .when(F.col("_ffill").isNotNull(), F.lit("ffill"))
        .when(F.col("_bfill").isNotNull(), F.lit("bfill"))
    )
    return (
        df.withColumn("fill", fill)
        .withColumn("value", F.coalesce("value", "_ffill", "_bfill"))
        .drop("_ffill", "_bfill")
    )


def split_and_index(df: DataFrame, train_end=TRAIN_END) -> DataFrame:
    """Add ``split`` ('train' up to ``train_end`` inclusive, else 'test') and ``t``, the 0-based row number."""
    return df.withColumn(
        "split", F.when(F.col("ds") <= F.lit(train_end), F.lit("train")).otherwise(F.lit("test"))
    ).withColumn("t", (F.row_number().over(_by_date()) - 1).cast("int"))


def scale_panel(df: DataFrame, fit_on: str = "all", source: str = "value", target: str = "z") -> DataFrame:
    """Min-max scale ``source`` per ticker to [-1, 1] into ``target``.

    ``fit_on='all'`` fits the range on every row, as the original study did (the
    test year leaks into the scale); ``'train'`` fits on training rows only and
    leaves test values unclipped. A zero range divides by 1; a ticker without
    training rows gets null under ``'train'``.
    """
    if fit_on == "all":
        v = F.col(source)
    elif fit_on == "train":
        v = F.when(F.col("split") == "train", F.col(source))
    else:
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
    lo = F.min(v).over(_by_ticker())
    hi = F.max(v).over(_by_ticker())
    return df.withColumn(target, minmax_scale(F.col(source), lo, hi))


def require_values(df: DataFrame) -> DataFrame:
    """Fail the job, naming the ticker, when a ticker has no value on any day."""
    msg = F.concat(F.lit("ticker has no value at all: "), F.col("ticker"))
    counted = df.withColumn("_n_values", F.count("value").over(_by_ticker()))
    return counted.where(F.when(F.col("_n_values") == 0, F.raise_error(msg)).otherwise(F.lit(True))).drop("_n_values")


def require_no_nulls(df: DataFrame, column: str = "value") -> DataFrame:
    """Fail the job when ``column`` is null on any row, naming the ticker, split and day."""
    msg = F.concat_ws(" ", F.lit("missing value after filling:"), "ticker", "split", F.col("ds").cast("string"))
    return df.where(F.when(F.col(column).isNull(), F.raise_error(msg)).otherwise(F.lit(True)))


def filled_panel(quotes: DataFrame, field: str = "adj_close", start=PANEL_START, end=PANEL_END) -> DataFrame:
    """Aligned and filled panel before splitting: ``ticker, ds, value, observed, fill``."""
    return fill_gaps(aligned_panel(quotes, field, start, end))


def prepare_panel(
    quotes: DataFrame,
    fit_on: str = "all",
    field: str = "adj_close",
    start=PANEL_START,
    end=PANEL_END,
    train_end=TRAIN_END,
    strict: bool = True,
    tickers: list[str] | None = None,
) -> DataFrame:
    """Aligned, filled, split, indexed and scaled panel: ``ticker, ds, value, z, split, t``.

    With ``tickers`` the panel, its calendar included, is built from those alone, and only their quotes are read.

    ``strict`` fails the job on a ticker without any value and audits that no
    value is left null in either split.
    """
    if tickers is not None:
        quotes = quotes_of(quotes, tickers)
    panel = aligned_panel(quotes, field, start, end)
    if strict:
        panel = require_values(panel)
    df = split_and_index(fill_gaps(panel), train_end)
    if strict:
        df = require_no_nulls(df)
    return scale_panel(df, fit_on).select("ticker", "ds", "value", "z", "split", "t")


def null_audit(aligned_filled: DataFrame, train_end=TRAIN_END, strict: bool = True) -> DataFrame:
    """Missing values per split before and after filling; ``strict`` fails the job if any remain."""
    df = aligned_filled.withColumn(
        "split", F.when(F.col("ds") <= F.lit(train_end), F.lit("train")).otherwise(F.lit("test"))
    )
    out = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("observed")).alias("n_missing_before"),
        F.count_if(F.col("value").isNull()).alias("n_missing_after"),
        F.countDistinct("ticker").alias("n_tickers"),
    )
    if strict:
        msg = F.concat(F.lit("split has missing values after filling: "), F.col("split"))
        out = out.where(F.when(F.col("n_missing_after") > 0, F.raise_error(msg)).otherwise(F.lit(True)))
    return out


def minmax_scopes(prepared: DataFrame) -> DataFrame:
    """Each ticker's value range and row count over all rows, training rows and test rows."""
    aggs = []
    for scope, cond in (("all", F.lit(True)), ("train", F.col("split") == "train"), ("test", F.col("split") == "test")):
        v = F.when(cond, F.col("value"))
        aggs += [F.min(v).alias(f"{scope}_lo"), F.max(v).alias(f"{scope}_hi"), F.count_if(cond).alias(f"{scope}_n")]
    wide = prepared.groupBy("ticker").agg(*aggs)
    scopes = F.array(
        *[
            F.struct(F.lit(s).alias("scope"), F.col(f"{s}_lo").alias("lo"), F.col(f"{s}_hi").alias("hi"), F.col(f"{s}_n").alias("n"))
            for s in ("all", "train", "test")
        ]
    )
    return wide.select("ticker", F.inline(scopes))


def split_lengths(prepared: DataFrame) -> DataFrame:
    """Training and test row counts per ticker and its last training day."""
    train = F.col("split") == "train"
    return prepared.groupBy("ticker").agg(
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_test"),
        F.max(F.when(train, F.col("ds"))).alias("last_train_ds"),
    )


def series_tail(prepared: DataFrame, k: int) -> DataFrame:
    """The ``k`` latest training rows of every ticker (all of them when fewer)."""
    df = prepared.withColumn("_n_train", F.count_if(F.col("split") == "train").over(_by_ticker()))
    return df.where((F.col("split") == "train") & (F.col("t") >= F.col("_n_train") - k)).select("ticker", "t", "ds", "z")


def rescale_on_train(prepared: DataFrame) -> DataFrame:
    """Scale ``z`` a second time into ``z2``, with the range of ``z`` over training rows."""
    return scale_panel(prepared, "train", source="z", target="z2").select("ticker", "ds", "z", "z2")


def exchange_calendar_panel(
    quotes: DataFrame,
    listings: DataFrame,
    holidays: DataFrame,
    field: str = "adj_close",
    start=PANEL_START,
    end=PANEL_END,
    train_end=TRAIN_END,
) -> DataFrame:
    """Panel on each listed ticker's own exchange trading days.

    A ticker's calendar runs from its first to its last day with a value and
    skips its exchange's holidays, so quotes on holidays are dropped and
    holidays are neither filled nor scored. Gaps take the last earlier value.
    Scaling is fitted on training rows.
    """
    panel = cut_lineage(price_panel(quotes, field, start, end))
    listed = listings.select("ticker", "exchange").where(F.col("ticker").isNotNull()).dropDuplicates(["ticker"])
    spans = (
        panel.where(F.col("value").isNotNull())
        .groupBy("ticker")
        .agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
        .join(listed, "ticker")
    )
    grid = spans.select("ticker", "exchange", F.explode(weekdays_between(F.col("first_ds"), F.col("last_ds"))).alias("ds"))
    grid = grid.join(distinct_holidays(holidays), ["exchange", "ds"], "left_anti")
    df = grid.join(panel, ["ticker", "ds"], "left").withColumn("observed", F.col("value").isNotNull())
    df = split_and_index(fill_gaps(df, backward=False), train_end)
    return scale_panel(df, "train").select("ticker", "ds", "value", "z", "split", "t")


def coverage(filled: DataFrame, listings: DataFrame, holidays: DataFrame, train_end=TRAIN_END) -> DataFrame:
    """Per ticker: observed span, calendar rows, and how many were observed, filled or exchange holidays."""
    listed = listings.select("ticker", "exchange").where(F.col("ticker").isNotNull()).dropDuplicates(["ticker"])
    hol = distinct_holidays(holidays).withColumn("is_holiday", F.lit(True))
    df = filled.join(listed, "ticker", "left").join(hol, ["exchange", "ds"], "left")
    is_hol = F.coalesce(F.col("is_holiday"), F.lit(False))
    return df.groupBy("ticker").agg(
        F.min(F.when(F.col("observed"), F.col("ds"))).alias("first_ds"),
        F.max(F.when(F.col("observed"), F.col("ds"))).alias("last_ds"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("fill") == "observed").alias("n_observed"),
        F.count_if(F.col("fill") == "ffill").alias("n_ffill"),
        F.count_if(F.col("fill") == "bfill").alias("n_bfill"),
        F.count_if(is_hol).alias("n_holiday"),
        F.count_if(is_hol & (F.col("ds") > F.lit(train_end))).alias("n_holiday_test"),
    )
