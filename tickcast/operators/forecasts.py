"""Submitted forecasts: cleaning, de-duplication, actual prices and audits.

A submission is keyed by ``(run_label, ticker, model, target_date)``. Model
names are matched to their canonical spelling; a resubmission (later
``created_at``, then higher ``forecast_id``) replaces an earlier one, and
repeated messages with one ``forecast_id`` count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions import (
    MODEL_ORDER,
    canonical_model,
    is_weekday,
    model_rank,
    nan_to_null,
    positive_or_null,
    weekday_position,
    weekdays_between,
)
from tickcast.operators.asof import asof_backward
from tickcast.operators.quotes import daily_bars

SUBMISSION_KEY = ["run_label", "ticker", "model", "target_date"]
SUBMISSION_ORDER = ["created_at", "forecast_id"]


def canonical_submissions(forecasts: DataFrame) -> DataFrame:
    """Rows with a known model, renamed to its canonical spelling; ``model_text`` keeps the submitted text."""
    return (
        forecasts.withColumn("model_text", F.col("model"))
        .withColumn("model", canonical_model(F.col("model")))
        .where(F.col("model").isNotNull())
    )


def winning_submissions(forecasts: DataFrame) -> DataFrame:
    """The winning submission per key: ``run_label, ticker, model, target_date, yhat, forecast_id, created_at``.

    NaN forecasts become null. The winner is a ``max`` over an ordering struct,
    aggregated partially before the shuffle.
    """
    subs = canonical_submissions(forecasts)
    best = F.max(F.struct(*SUBMISSION_ORDER, "yhat")).alias("w")
    return subs.groupBy(*SUBMISSION_KEY).agg(best).select(
        *SUBMISSION_KEY,
        nan_to_null(F.col("w.yhat")).alias("yhat"),
        F.col("w.forecast_id").alias("forecast_id"),
        F.col("w.created_at").alias("created_at"),
    )


def missing_days(submissions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per run, ticker and model: on how many weekdays from ``start`` to ``end`` there is no submission.

    Every run and ticker with any submission has a row for each of the known models.
    """
    days = F.size(weekdays_between(F.lit(start), F.lit(end)))
    in_range = F.col("target_date").between(start, end) & is_weekday(F.col("target_date"))
    found = submissions.groupBy("run_label", "ticker").pivot("model", MODEL_ORDER).agg(F.count(F.when(in_range, F.lit(1))))
    long = found.unpivot(["run_label", "ticker"], MODEL_ORDER, "model", "n")
    return long.select("run_label", "ticker", "model", (days - F.coalesce("n", F.lit(0))).cast("int").alias("missing_days"))


def paired_by_step(forecasts: DataFrame, actuals: DataFrame, tasks: int | None = None) -> DataFrame:
    """Join forecasts to actual rows by ``ticker`` and ``step``; unequal numbers of the two stop the job.

    The error names the ticker. A ticker without any forecast, because no model could be fitted, has no pairs.
    With ``tasks`` the join runs in that many, whatever the session's number of shuffle partitions.
    """
    per_ticker = Window.partitionBy("ticker")
    forecasts = forecasts.withColumn("_forecasts", F.count(F.lit(1)).over(per_ticker))
    actuals = actuals.withColumn("_actuals", F.count(F.lit(1)).over(per_ticker))
    if tasks is not None:
        actuals = actuals.repartition(tasks, "ticker", "step")
    unequal = F.concat_ws(" ", F.lit("forecasts and test rows differ in number:"), "ticker", "_forecasts", "_actuals")
    fits = F.when(F.col("_forecasts") != F.col("_actuals"), F.raise_error(unequal)).otherwise(F.lit(True))
    return forecasts.join(actuals, ["ticker", "step"]).where(fits).drop("_forecasts", "_actuals")


def priced_bars(quotes: DataFrame, field: str = "adj_close") -> DataFrame:
    """Daily bars whose winning message has a positive, non-NaN ``field``: ``ticker, trade_date, price``."""
    bars = daily_bars(quotes, [field])
    return bars.select("ticker", "trade_date", positive_or_null(F.col(field)).alias("price")).where(
        F.col("price").isNotNull()
    )


def with_actuals(subs: DataFrame, bars: DataFrame, date_col: str = "target_date") -> DataFrame:
    """Add ``actual``: the price of the ticker's latest priced bar on or before ``date_col``."""
    actual = asof_backward(subs, bars, "ticker", date_col, "trade_date", "price", "actual")
    return subs.join(actual, ["ticker", date_col], "left")


def forecast_pairs(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Winning submissions with their actual price."""
    return with_actuals(winning_submissions(forecasts), priced_bars(quotes))


def counted_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs where both the forecast and the actual are known."""
    return pairs.where(F.col("yhat").isNotNull() & F.col("actual").isNotNull())


def horizon_step(col, first: dt.date = dt.date(2019, 1, 1)):
    """Position of a forecast day among the weekdays from ``first`` on, from 1."""
    return weekday_position(col, first)


def price_ranges(bars: DataFrame, test_start=dt.date(2019, 1, 1), test_end=dt.date(2019, 12, 31)) -> DataFrame:
    """Per ticker: ``lo, hi`` over all priced bars and ``tlo, thi`` over bars of the test year."""
    in_test = F.col("trade_date").between(F.lit(test_start), F.lit(test_end))
    return bars.groupBy("ticker").agg(
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.min(F.when(in_test, F.col("price"))).alias("tlo"),
        F.max(F.when(in_test, F.col("price"))).alias("thi"),
    )


def submission_audit(forecasts: DataFrame) -> DataFrame:
    """Per run and canonical model: messages, repeats, superseded, winning keys, tickers, null and misspelled."""
    subs = canonical_submissions(forecasts)
    per_id = subs.groupBy(*SUBMISSION_KEY, "forecast_id", "created_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(nan_to_null(F.col("yhat")).isNull()).alias("is_null"),
        F.max(F.col("model_text") != F.col("model")).alias("misspelled"),
    )
    key = Window.partitionBy(*SUBMISSION_KEY)
    best = F.max(F.struct(*SUBMISSION_ORDER)).over(key)
    ranked = per_id.withColumn("is_winner", F.struct(*SUBMISSION_ORDER) == best)
    return ranked.groupBy("run_label", "model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if(~F.col("is_winner")).alias("n_superseded"),
        F.count_if(F.col("is_winner")).alias("n_keys"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.count_if(F.col("is_winner") & F.col("is_null")).alias("n_null"),
        F.count_if(F.col("misspelled")).alias("n_misspelled"),
    )


def model_manifest(forecasts: DataFrame) -> DataFrame:
    """Models present in each run, numbered in the fixed run order."""
    present = canonical_submissions(forecasts).select("run_label", "model").distinct()
    w = Window.partitionBy("run_label").orderBy(model_rank(F.col("model")))
    return present.select("run_label", F.row_number().over(w).cast("int").alias("position"), "model")
