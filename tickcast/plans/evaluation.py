"""Jobs that ask whether submitted forecasts are worth following: significance of differences and trading returns."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions import MODEL_ORDER
from tickcast.operators import forecasts as fc
from tickcast.operators import metrics as m
from tickcast.plans.sql_common import FORECAST_PAIRS
from tickcast.sources import read_forecasts, read_quotes

LAST_KNOWN_DAY = dt.date(2018, 12, 31)
CRITICAL_VALUE = 1.96  # two-sided, 5 percent


def long_run_variance(off: Column, n: Column) -> Column:
    """Variance of a series' mean times ``n``, with autocovariances up to the cube root of ``n``, linearly weighted.

    ``off`` holds the series' deviations from its mean. It should be a column of its own, not an expression, which would
    be worked out again for every lag.
    """
    lags = F.floor(F.cbrt(n) + 1e-9).cast("int")

    def weighted(k: Column) -> Column:
        products = F.zip_with(F.slice(off, k + 1, n - k), F.slice(off, 1, n - k), lambda a, b: a * b)
        weight = F.when(k == 0, 1.0).otherwise(2 * (1 - k / (lags + 1)))
        return weight * F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / n

    return F.aggregate(F.transform(F.sequence(F.lit(0), lags), weighted), F.lit(0.0), lambda total, x: total + x)


def difference_tests(pairs: DataFrame) -> DataFrame:
    """Compare every two forecasters of a run and ticker by their squared errors on common days.

    ``pairs`` holds counted pairs and ``naive``, the last known price. A group has one value for each forecast day.
    """
    days = pairs.groupBy("run_label", "ticker", "target_date").agg(
        F.max("actual").alias("actual"), F.max("naive").alias("naive"), *m.model_columns(pairs, "yhat", MODEL_ORDER)
    )
    loss = lambda c: F.pow(F.col("actual") - F.col(c), 2)
    duels = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), (loss(a) - loss(b)).alias("d")) for a, b in combinations(["naive", *MODEL_ORDER], 2)]
    series = (
        days.select("run_label", "ticker", "target_date", F.inline(F.array(*duels)))
        .where(F.col("d").isNotNull())
        .groupBy("run_label", "ticker", "a", "b")
        .agg(F.count("*").alias("n"), F.avg("d").alias("mean_d"), F.array_sort(F.collect_list(F.struct("target_date", "d")))["d"].alias("d"))
        .where("n >= 2")
    )
    series = series.withColumn("mean", F.aggregate("d", F.lit(0.0), lambda total, x: total + x) / F.col("n"))
    series = series.withColumn("off", F.transform("d", lambda x: x - F.col("mean")))
    error = F.sqrt(long_run_variance(F.col("off"), F.col("n").cast("int")) / F.col("n"))
    statistic = F.when(F.array_min("d") < F.array_max("d"), F.try_divide("mean_d", error))
    better = F.when(F.col("statistic") > CRITICAL_VALUE, F.col("b")).when(F.col("statistic") < -CRITICAL_VALUE, F.col("a"))
    return series.withColumn("statistic", statistic).select("run_label", "ticker", "a", "b", "n", "mean_d", "statistic", better.alias("better"))


def model_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model's forecasts are significantly more accurate than another's, or than the last known price."""
    bars = fc.priced_bars(read_quotes(spark, data_dir))
    pairs = fc.counted_pairs(fc.with_actuals(fc.winning_submissions(read_forecasts(spark, data_dir)), bars))
    known = bars.where(F.col("trade_date") <= F.lit(LAST_KNOWN_DAY)).groupBy("ticker").agg(F.max_by("price", "trade_date").alias("naive"))
    return difference_tests(pairs.join(known, "ticker", "left"))


def trading_returns(pairs: DataFrame) -> DataFrame:
    """Returns of holding a ticker only on days for which its forecast rises, against holding it throughout."""
    keys = ["run_label", "ticker", "model"]
    by_day = Window.partitionBy(*keys).orderBy("target_date")
    moves = pairs.select(
        *keys, "target_date", "actual",
        (F.col("actual") / F.lag("actual").over(by_day)).alias("growth"),
        F.signum(F.col("actual") - F.lag("actual").over(by_day)).alias("move"),
        F.signum(F.col("yhat") - F.lag("yhat").over(by_day)).alias("call"),
    )
    out = moves.groupBy(*keys).agg(
        F.count("move").alias("n"),
        F.count_if(F.expr("move != 0")).alias("n_moves"),
        F.count_if(F.expr("move != 0 and move = call")).alias("hits"),
        (F.coalesce(F.product(F.when(F.col("call") > 0, F.col("growth"))), F.lit(1.0)) - 1).alias("strategy_return"),
        (F.max_by("actual", "target_date") / F.min_by("actual", "target_date") - 1).alias("hold_return"),
    )
    hit_rate = F.try_divide("hits", "n_moves").alias("hit_rate")
    return out.where("n > 0").select(*keys, "n", "n_moves", hit_rate, "strategy_return", "hold_return")


def trade_on_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following each model's forecasts would have earned, and how often their direction was right."""
    return trading_returns(fc.counted_pairs(fc.forecast_pairs(read_forecasts(spark, data_dir), read_quotes(spark, data_dir))))


TRADE_ON_FORECASTS_SQL = f"""WITH {FORECAST_PAIRS[1:]},
moves AS (
  SELECT run_label, ticker, model, actual / lag(actual) OVER w AS growth, sign(yhat - lag(yhat) OVER w) AS call
  FROM pairs WHERE actual IS NOT NULL AND yhat IS NOT NULL
  WINDOW w AS (PARTITION BY run_label, ticker, model ORDER BY target_date)
)
SELECT run_label, ticker, model, count(*) AS n, count(*) FILTER (WHERE growth <> 1) AS n_moves,
       count(*) FILTER (WHERE growth <> 1 AND sign(growth - 1) = call) / nullif(count(*) FILTER (WHERE growth <> 1), 0) AS hit_rate,
       coalesce(product(growth) FILTER (WHERE call > 0), 1) - 1 AS strategy_return, product(growth) - 1 AS hold_return
FROM moves WHERE growth IS NOT NULL GROUP BY run_label, ticker, model"""
