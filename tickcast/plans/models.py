"""Model jobs on the prepared panel: boosted trees, the additive model, the LSTM and the four-model comparison.

Every job fits all tickers at once: features and scoring are Spark
expressions, and each per-ticker fit runs as one ``applyInPandas`` group, a
ticker's training rows (one per weekday). Forecasts are in scaled units and are
paired with the test rows by position, as in the holdout backtest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions import MODEL_ORDER, minmax_inverse, point_accuracy
from tickcast.models import additive, arima, lstm, trees
from tickcast.operators import metrics as m
from tickcast.operators.calendar import future_weekdays
from tickcast.operators.forecasts import paired_by_step
from tickcast.operators.panel import PANEL_END, prepare_panel
from tickcast.operators.reports import MODEL_COLUMNS
from tickcast.plans.autoregressive import ORDER, holdout_forecast, holdout_models
from tickcast.plans.panel import prepare_panel_exchange_calendar, stored_panel
from tickcast.plans.sql_common import PREPARED_PANEL
from tickcast.session import cut_lineage, work_dir
from tickcast.sources import read_quotes


def _train(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("split") == "train")


def _test_steps(prepared: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("ds")
    return prepared.where(F.col("split") == "test").select(
        "ticker", F.row_number().over(w).cast("int").alias("step"), "ds", "t", "z"
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted trees of depth 6 on the time index of each ticker's scaled training series."""
    return trees.fit(_train(stored_panel(spark, data_dir)))


def _tree_forecast(prepared: DataFrame) -> DataFrame:
    models = trees.fit(_train(prepared))
    return _test_steps(prepared).join(models, "ticker").select(
        "ticker", "step", "ds", "z", trees.predict(F.col("breaks"), F.col("levels"), F.col("t")).alias("yhat")
    )


def forecast_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's tree prediction for its test days; past the training rows it is one flat value."""
    return _tree_forecast(stored_panel(spark, data_dir)).select("ticker", "step", "ds", "yhat")


ADDITIVE_HORIZON = 260  # forecast days in the published feature table


def additive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend changepoint hinges and Fourier terms over each ticker's training rows and next 260 weekdays."""
    feats = additive.features(stored_panel(spark, data_dir), ADDITIVE_HORIZON)
    return feats.select("ticker", "ds", "t_scaled", "yearly", "weekly", "hinges")


ADDITIVE_FEATURES_SQL = f"""WITH {PREPARED_PANEL[1:]},
train AS (SELECT ticker, ds, t FROM prepared WHERE split = 'train'),
info AS (SELECT ticker, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n FROM train GROUP BY ticker),
pos AS (
  SELECT ticker, j, CAST(round_even(j * (floor(n * 0.8) - 1) / 25.0, 0) AS BIGINT) AS p
  FROM info, range(1, 26) r(j)
),
cps AS (
  SELECT i.ticker, list(datediff('day', i.first_ds, tr.ds) / datediff('day', i.first_ds, i.last_ds) ORDER BY pos.j) AS s
  FROM pos JOIN info i USING (ticker)
  JOIN (SELECT ticker, ds, row_number() OVER (PARTITION BY ticker ORDER BY ds) - 1 AS p FROM train) tr
    ON tr.ticker = pos.ticker AND tr.p = pos.p
  GROUP BY i.ticker
),
fdays AS (
  SELECT ticker, CAST(x AS DATE) AS ds FROM info, range(last_ds + INTERVAL 1 DAY, last_ds + INTERVAL 400 DAY, INTERVAL 1 DAY) r(x)
  WHERE isodow(x) <= 5
),
fut AS (SELECT ticker, ds FROM (
  SELECT ticker, ds, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS step FROM fdays) WHERE step <= {ADDITIVE_HORIZON}),
rows_ AS (SELECT ticker, ds FROM train UNION ALL SELECT ticker, ds FROM fut),
base AS (
  SELECT r.ticker, r.ds, CAST(datediff('day', i.first_ds, r.ds) AS DOUBLE) / datediff('day', i.first_ds, i.last_ds) AS t_scaled,
         CAST(datediff('day', DATE '1970-01-01', r.ds) AS DOUBLE) AS u, c.s
  FROM rows_ r JOIN info i USING (ticker) JOIN cps c USING (ticker)
)
SELECT ticker, ds, t_scaled,
       flatten(list_transform(range(1, {additive.YEARLY_ORDER + 1}), lambda k: [sin(2 * pi() * k * u / {additive.YEAR_DAYS}), cos(2 * pi() * k * u / {additive.YEAR_DAYS})])) AS yearly,
       flatten(list_transform(range(1, {additive.WEEKLY_ORDER + 1}), lambda k: [sin(2 * pi() * k * u / {additive.WEEK_DAYS}), cos(2 * pi() * k * u / {additive.WEEK_DAYS})])) AS weekly,
       list_transform(s, lambda c: greatest(0.0, t_scaled - c)) AS hinges
FROM base"""


def fit_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-plus-seasonality coefficients per ticker, fitted on its scaled training series."""
    prepared = stored_panel(spark, data_dir)
    return additive.fit(additive.features(prepared, ADDITIVE_HORIZON), prepared)


def _additive_forecast(prepared: DataFrame) -> DataFrame:
    """The model needs two training days, so shorter series get no forecast."""
    is_test = F.col("split") == "test"
    spans = prepared.groupBy("ticker").agg(
        F.datediff(F.max(F.when(is_test, F.col("ds"))), F.max(F.when(~is_test, F.col("ds")))).alias("days"), F.count_if(~is_test).alias("n")
    ).where("n >= 2")
    days = spans.agg(F.max("days")).first()[0] or 0
    feats = additive.features(prepared.join(spans, "ticker", "left_semi"), days // 7 * 5 + min(days % 7, 5))
    models = additive.fit(feats, prepared)
    future = feats.where(F.col("step") > 0).join(models, "ticker").select("ticker", "ds", additive.predict().alias("yhat"))
    return _test_steps(prepared).join(future, ["ticker", "ds"]).select("ticker", "step", "ds", "z", "yhat")


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's additive-model forecast of its test days (the weekdays after its training end)."""
    return _additive_forecast(stored_panel(spark, data_dir)).select("ticker", "step", "ds", "yhat")


def fit_lstm(spark: SparkSession, data_dir: str, epochs: int = lstm.EPOCHS) -> DataFrame:
    """A two-layer LSTM per ticker trained on 60-day windows of its training series: losses and weights."""
    return lstm.fit(stored_panel(spark, data_dir), epochs)


def _lstm_forecast(prepared: DataFrame, source: str, epochs: int) -> DataFrame:
    steps = lstm.forecast(lstm.fit(prepared, epochs), prepared, source)
    return paired_by_step(steps, _test_steps(prepared)).select("ticker", "step", "ds", "z", "yhat")


def forecast_lstm(spark: SparkSession, data_dir: str, source: str = "recursive", epochs: int = lstm.EPOCHS) -> DataFrame:
    """Each ticker's LSTM forecast of its test days, recursive from the training end by default."""
    return _lstm_forecast(stored_panel(spark, data_dir), source, epochs).select("ticker", "step", "ds", "yhat")


def lstm_train_tail_backtest(spark: SparkSession, data_dir: str, epochs: int = lstm.EPOCHS) -> DataFrame:
    """The original study's LSTM score: one-step predictions over the training tail against the test year.

    Step ``h`` predicts training row ``n - H + h - 1`` from the 60 rows before
    it and is compared with test row ``h``, so it measures how far the last
    training year is from the test year rather than forecast skill.
    """
    pairs = _lstm_forecast(stored_panel(spark, data_dir), "train_tail", epochs)
    return m.error_metrics(pairs, ["ticker"], F.col("z") - F.col("yhat")).select("ticker", "n", "mse", "rmse", "mae")


def holdout_forecasts(prepared: DataFrame, epochs: int = lstm.EPOCHS) -> DataFrame:
    """Test rows with the forecasts of all four models: ``ticker, ds, model, z, yhat``, stored once.

    ``prepared`` should be a stored panel, since every model reads it. Series without training or test rows, and
    models that cannot be fitted, add no rows or rows with a null forecast.
    """
    usable = _with_both_splits(prepared)
    return cut_lineage(_named_forecasts(_models_without_weights(usable) | {"LSTM": _lstm_forecast(usable, "recursive", epochs)}))


def _with_both_splits(prepared: DataFrame) -> DataFrame:
    """The tickers that have both training and test rows."""
    lengths = prepared.groupBy("ticker").agg(F.count_if(F.expr("split = 'train'")).alias("n_train"), F.count_if(F.expr("split = 'test'")).alias("n_test"))
    return prepared.join(lengths.where("n_train > 0 and n_test > 0"), "ticker", "left_semi")


def _models_without_weights(usable: DataFrame) -> dict[str, DataFrame]:
    """Forecasts of the three models that are fitted anew each time."""
    return {"ARIMA": holdout_forecast(usable, ORDER), "XGBoost": _tree_forecast(usable), "Prophet": _additive_forecast(usable)}


def _named_forecasts(branches: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [df.select("ticker", "ds", F.lit(name).alias("model"), "z", "yhat") for name, df in branches.items()])


def score_holdout(prepared: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Errors per ticker of the panel and model over its ``n`` test rows; null where a model gave no forecast."""
    scored = m.error_metrics(forecasts.where(F.col("yhat").isNotNull()), ["ticker", "model"], F.col("z") - F.col("yhat"))
    lengths = prepared.groupBy("ticker").agg(F.count_if(F.expr("split = 'test'")).alias("n"))
    every = lengths.withColumn("model", F.explode(F.array(*map(F.lit, MODEL_ORDER))))
    return every.join(scored.drop("n"), ["ticker", "model"], "left").select("ticker", "model", "n", "mse", "rmse", "mae")


def compare_models(spark: SparkSession, data_dir: str, epochs: int = lstm.EPOCHS, fit_on: str = "all") -> DataFrame:
    """One holdout backtest of the four models on every ticker: MSE, RMSE and MAE per ticker and model.

    ``fit_on='all'`` scales each ticker on all of its rows, as the original study did, so its errors are in the
    study's units; ``'train'`` scales on training rows only.
    """
    prepared = stored_panel(spark, data_dir, fit_on)
    return score_holdout(prepared, holdout_forecasts(prepared, epochs))


def exchange_calendar_backtest(spark: SparkSession, data_dir: str, epochs: int = lstm.EPOCHS) -> DataFrame:
    """The four-model backtest on each ticker's own exchange trading days, so holidays are neither filled nor scored."""
    prepared = cut_lineage(prepare_panel_exchange_calendar(spark, data_dir))
    return score_holdout(prepared, holdout_forecasts(prepared, epochs))


WATCHLIST = ["QVX", "XRAQL", "EHRUU", "LWHZD", "SLYDN"]


def watchlist_backtest(
    spark: SparkSession,
    data_dir: str,
    tickers: list[str] = WATCHLIST,
    start: dt.date = dt.date(2014, 1, 1),
    end: dt.date = dt.date(2019, 1, 1),
    train_end: dt.date = dt.date(2017, 12, 31),
    epochs: int = lstm.EPOCHS,
) -> DataFrame:
    """The four-model backtest of chosen tickers over days in ``[start, end)``, trained through ``train_end``.

    Calendar, filling and scaling know no other ticker or day. A ticker without any price keeps its rows, with
    ``n`` 0 and null errors.
    """
    panel = prepare_panel(read_quotes(spark, data_dir), start=start, end=end, train_end=train_end, strict=False, tickers=tickers)
    prepared = cut_lineage(panel.where(F.col("value").isNotNull()))
    asked = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    asked = asked.withColumn("model", F.explode(F.array(*map(F.lit, MODEL_ORDER))))
    scored = asked.join(score_holdout(prepared, holdout_forecasts(prepared, epochs)), ["ticker", "model"], "left")
    return scored.fillna(0, ["n"])


def lstm_epochs_sensitivity(
    spark: SparkSession,
    data_dir: str,
    epochs: tuple[int, ...] = (1, 100),
    slice_epochs: int = 10,
    models_dir: str | None = None,
) -> DataFrame:
    """The four-model backtest with the LSTM trained for each number of ``epochs``, all else equal.

    A longer training goes on from the shorter one before it. Training is stored in ``models_dir`` every
    ``slice_epochs`` epochs; called again with the same folder, a stopped run goes on from there.
    """
    models_dir = models_dir or work_dir(spark, "lstm_epochs")
    prepared = stored_panel(spark, data_dir)
    usable = _with_both_splits(prepared)
    others = cut_lineage(_named_forecasts(_models_without_weights(usable)))
    results = []
    for n in sorted(epochs):
        steps = lstm.forecast(lstm.fit_in_slices(usable, n, models_dir, slice_epochs), usable)
        own = paired_by_step(steps, _test_steps(usable))
        scored = score_holdout(prepared, others.union(_named_forecasts({"LSTM": own})))
        results.append(scored.select(F.lit(n).alias("epochs"), *scored.columns))
    return reduce(DataFrame.union, results)


def run_forecast_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_at: dt.datetime | None = None, epochs: int = lstm.EPOCHS
) -> DataFrame:
    """Prepare prices, fit and score four models per ticker, and report their test-year forecasts in price units.

    Everything lies in one new folder ``<out_dir>/<yyyy_MM_dd__HH_mm_ss>``: ``splits`` (raw and scaled values),
    ``metrics``, ``algorithms`` (model names in run order) and ``report``, which is returned. A missing value in
    either split fails the job before anything is written.
    """
    run = f"{out_dir or work_dir(spark, 'forecast_study')}/{(run_at or dt.datetime.now()):%Y_%m_%d__%H_%M_%S}"
    prepared = stored_panel(spark, data_dir)
    forecasts = holdout_forecasts(prepared, epochs)
    prepared.write.partitionBy("split").parquet(f"{run}/splits")
    score_holdout(prepared, forecasts).write.parquet(f"{run}/metrics")
    spark.createDataFrame([(name,) for name in MODEL_ORDER], "model string").coalesce(1).write.text(f"{run}/algorithms")
    report = price_report(prepared, forecasts)
    report.write.parquet(f"{run}/report")
    return spark.read.schema(report.schema).parquet(f"{run}/report")


def price_report(prepared: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per ticker and test day: the actual price, each model's forecast as a price and its point accuracy."""
    ranges = prepared.groupBy("ticker").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    wide = forecasts.groupBy("ticker", "ds").agg(*m.model_columns(forecasts, "yhat"))
    days = prepared.where(F.col("split") == "test").select("ticker", "ds", F.col("value").alias("actual"))
    prices = days.join(wide, ["ticker", "ds"], "left").join(ranges, "ticker").select(
        "ticker", "ds", "actual", *[minmax_inverse(F.col(c), F.col("lo"), F.col("hi")).alias(c) for c in MODEL_COLUMNS]
    )
    return prices.select("*", *[point_accuracy(F.col("actual"), F.col(c)).alias(f"acc_{c}") for c in MODEL_COLUMNS])


def store_models(prepared: DataFrame, models_dir: str, epochs: int = lstm.EPOCHS) -> None:
    """Fit the four models on every ticker's training rows and write each kind to its own folder in ``models_dir``.

    ARIMA is fitted on prices, the others on scaled values.
    """
    long_enough = _train(prepared).groupBy("ticker").count().where("count >= 2")  # the additive trend needs two days
    models = {
        "arima": holdout_models(prepared.withColumn("z", F.col("value")), ORDER),
        "xgboost": trees.fit(_train(prepared)),
        "prophet": additive.fit(additive.features(prepared.join(long_enough, "ticker", "left_semi"), 0), prepared),
        "lstm": lstm.fit(prepared, epochs),
    }
    for name, model in models.items():
        model.write.parquet(f"{models_dir}/{name}")


def forecast_from_stored(prepared: DataFrame, models_dir: str, horizon: int) -> DataFrame:
    """Prices of the ``horizon`` weekdays after the training rows from models that :func:`store_models` wrote.

    One row per ticker and step; a model that could not be fitted gives null.
    """
    stored = {name: prepared.sparkSession.read.parquet(f"{models_dir}/{name}") for name in MODEL_COLUMNS}
    ends = _train(prepared).groupBy("ticker").agg(F.max("ds").alias("last_ds"), F.max("t").alias("last_t"))
    ranges = prepared.groupBy("ticker").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    days = future_weekdays(ends, "ticker", "last_ds", horizon).join(ends.join(ranges, "ticker"), "ticker")

    path = arima.recursive_forecast(F.col("phi"), F.col("history"), F.col("level"), F.lit(horizon))
    prices = arima.explode_forecast(stored["arima"], ["ticker"], path).withColumnRenamed("yhat", "arima")
    level = trees.predict(F.col("breaks"), F.col("levels"), F.col("last_t") + F.col("step"))
    feats = additive.features(prepared.join(stored["prophet"], "ticker", "left_semi"), horizon).where("step > 0")
    waves = feats.join(stored["prophet"], "ticker").select("ticker", "step", additive.predict().alias("prophet"))
    recurrent = lstm.forecast(stored["lstm"], prepared, horizon=horizon).withColumnRenamed("yhat", "lstm")

    scaled = days.join(stored["xgboost"].select("ticker", "breaks", "levels"), "ticker", "left").withColumn("xgboost", level)
    for steps in (prices, waves, recurrent):
        scaled = scaled.join(steps, ["ticker", "step"], "left")
    inverse = [minmax_inverse(F.col(c), F.col("lo"), F.col("hi")).alias(c) for c in MODEL_COLUMNS if c != "arima"]
    return scaled.select("ticker", "step", "ds", "arima", *inverse)


def forecast_next_year(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = lstm.EPOCHS) -> DataFrame:
    """Prices for the 260 weekdays after the data ends, from models trained once on all history and stored in ``out_dir``."""
    out_dir = out_dir or work_dir(spark, "forecast_next_year")
    prepared = cut_lineage(prepare_panel(read_quotes(spark, data_dir), train_end=PANEL_END))
    store_models(prepared, out_dir, epochs)
    return forecast_from_stored(prepared, out_dir, horizon=260)


def compare_models_train_fit(spark: SparkSession, data_dir: str, epochs: int = lstm.EPOCHS) -> DataFrame:
    """The four-model backtest with every ticker scaled on its training rows only.

    The test year then shapes neither the scale nor the fits, so the errors
    measure forecasts made without any knowledge of the holdout year (test
    values may fall outside [-1, 1]).
    """
    return compare_models(spark, data_dir, epochs, fit_on="train")
