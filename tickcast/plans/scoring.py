"""Jobs that score submitted forecasts against actual prices and build the per-day reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions import is_weekday, minmax_scale, point_accuracy, unit_range_inverse
from tickcast.operators import forecasts as fc
from tickcast.operators import metrics as m
from tickcast.operators import reports as r
from tickcast.operators.quotes import quotes_of
from tickcast.plans.sql_common import FORECAST_PAIRS, WINNING_FORECASTS
from tickcast.session import cut_lineage, work_dir
from tickcast.sources import read_forecasts, read_quotes
from tickcast.sources.sinks import check_round_trip, read_csv, write_parquet

RUN_KEY = ["run_label", "ticker", "model"]


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_pairs(read_forecasts(spark, data_dir), read_quotes(spark, data_dir))


def _price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = fc.counted_pairs(_pairs(spark, data_dir))
    return m.error_metrics(pairs, RUN_KEY, F.col("actual") - F.col("yhat"))


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and MAE in price units per run, ticker and model."""
    return _price_metrics(spark, data_dir).select(*RUN_KEY, "n", "mse", "rmse", "mae")


SCORE_FORECASTS_SQL = f"WITH {FORECAST_PAIRS[1:]}\nSELECT run_label, ticker, model, n, mse, rmse, mae FROM scored"


def score_forecasts_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics after scaling actual and forecast by the ticker's full price range to [-1, 1]."""
    bars = fc.priced_bars(read_quotes(spark, data_dir))
    pairs = fc.counted_pairs(fc.with_actuals(fc.winning_submissions(read_forecasts(spark, data_dir)), bars))
    pairs = pairs.join(fc.price_ranges(bars), "ticker")
    err = minmax_scale(F.col("actual"), F.col("lo"), F.col("hi")) - minmax_scale(F.col("yhat"), F.col("lo"), F.col("hi"))
    return m.error_metrics(pairs, RUN_KEY, err).select(*RUN_KEY, "n", "mse", "rmse", "mae")


SCORE_FORECASTS_SCALED_SQL = f"""WITH {FORECAST_PAIRS[1:]},
rng AS (SELECT ticker, min(adj_close) AS lo, max(adj_close) AS hi FROM pos_bars GROUP BY ticker),
sc AS (
  SELECT run_label, ticker, model,
         (2 * (actual - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1)
       - (2 * (yhat - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1) AS e
  FROM pairs JOIN rng USING (ticker) WHERE actual IS NOT NULL AND yhat IS NOT NULL
)
SELECT run_label, ticker, model, count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM sc GROUP BY run_label, ticker, model"""


def metrics_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative error per run, model and forecast step (weekday position in 2019) across all tickers."""
    pairs = fc.counted_pairs(_pairs(spark, data_dir)).withColumn("step", fc.horizon_step(F.col("target_date")))
    rel = (F.col("actual") - F.col("yhat")) / F.col("actual")
    out = pairs.groupBy("run_label", "model", "step").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.avg(F.abs(rel)).alias("mae"),
        F.sqrt(F.avg(rel * rel)).alias("rmse"),
    )
    return out.select("run_label", "model", "step", "n", "n_tickers", "mae", "rmse")


METRICS_BY_HORIZON_SQL = f"""WITH {FORECAST_PAIRS[1:]},
rel AS (
  SELECT run_label, model, ticker, (actual - yhat) / actual AS e,
         CAST((SELECT count(*) FROM range(DATE '2019-01-01', target_date + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
               WHERE isodow(d) <= 5) AS INTEGER) AS step
  FROM pairs WHERE actual IS NOT NULL AND yhat IS NOT NULL
)
SELECT run_label, model, step, count(*) AS n, count(DISTINCT ticker) AS n_tickers, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse
FROM rel GROUP BY run_label, model, step"""


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the lowest price RMSE per run and ticker; ties go to the earlier model in run order."""
    return m.best_model(_price_metrics(spark, data_dir), ["run_label", "ticker"])


BEST_MODEL_PER_SERIES_SQL = f"""WITH {FORECAST_PAIRS[1:]},
by_rmse AS (
  SELECT *, row_number() OVER (PARTITION BY run_label, ticker ORDER BY rmse,
           CASE model WHEN 'ARIMA' THEN 1 WHEN 'XGBoost' THEN 2 WHEN 'Prophet' THEN 3 ELSE 4 END) AS rn,
         count(*) OVER (PARTITION BY run_label, ticker) AS n_models
  FROM scored
)
SELECT run_label, ticker, model, rmse, n_models FROM by_rmse WHERE rn = 1"""


def mean_metrics_over_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker and model's metrics averaged over the runs that scored it."""
    out = m.mean_over(_price_metrics(spark, data_dir), ["model", "ticker"], "n_runs")
    return out.select("model", "ticker", "n_runs", "mse", "rmse", "mae")


MEAN_METRICS_OVER_RUNS_SQL = f"""WITH {FORECAST_PAIRS[1:]}
SELECT model, ticker, count(*) AS n_runs, avg(mse) AS mse, avg(rmse) AS rmse, avg(mae) AS mae
FROM scored GROUP BY model, ticker"""


def blended_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of MSE, RMSE and MAE per run, model and ticker, with the smallest and largest of the three."""
    return m.blended_error(_price_metrics(spark, data_dir), ["run_label", "model", "ticker"])


BLENDED_ERROR_SQL = f"""WITH {FORECAST_PAIRS[1:]}
SELECT run_label, model, ticker, (mse + rmse + mae) / 3 AS blended, least(mse, rmse, mae) AS low,
       greatest(mse, rmse, mae) AS high
FROM scored"""


def long_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics unpivoted to one row per run, model, ticker and metric name."""
    return m.long_metrics(_price_metrics(spark, data_dir), ["run_label", "model", "ticker"])


LONG_METRICS_SQL = f"""WITH {FORECAST_PAIRS[1:]}
SELECT run_label, model, ticker, 'MSE' AS metric, mse AS value FROM scored
UNION ALL SELECT run_label, model, ticker, 'RMSE', rmse FROM scored
UNION ALL SELECT run_label, model, ticker, 'MAE', mae FROM scored"""


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of absolute percentage error per run and model."""
    pairs = fc.counted_pairs(_pairs(spark, data_dir))
    ape = F.abs((F.col("actual") - F.col("yhat")) / F.col("actual"))
    return m.error_quantiles(pairs, ["run_label", "model"], ape)


def forecast_submission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and model: submissions, repeats, superseded resubmissions, winning keys, tickers, nulls, misspellings."""
    return fc.submission_audit(read_forecasts(spark, data_dir))


FORECAST_SUBMISSION_AUDIT_SQL = f"""WITH {WINNING_FORECASTS[1:]},
ids AS (
  SELECT run_label, canon AS model, ticker, target_date, forecast_id, created_at, count(*) AS copies,
         bool_or(yhat IS NULL OR isnan(yhat)) AS is_null, bool_or(model <> canon) AS misspelled
  FROM fc WHERE canon IS NOT NULL
  GROUP BY run_label, canon, ticker, target_date, forecast_id, created_at
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_label, model, ticker, target_date
                               ORDER BY created_at DESC, forecast_id DESC) = 1 AS is_winner
  FROM ids
)
SELECT run_label, model, count(*) AS n_rows, sum(copies - 1) AS n_repeats,
       count(*) FILTER (WHERE NOT is_winner) AS n_superseded, count(*) FILTER (WHERE is_winner) AS n_keys,
       count(DISTINCT ticker) AS n_tickers, count(*) FILTER (WHERE is_winner AND is_null) AS n_null,
       count(*) FILTER (WHERE misspelled) AS n_misspelled
FROM ranked GROUP BY run_label, model"""


def model_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models present in each run, numbered in the fixed order ARIMA, XGBoost, Prophet, LSTM."""
    return fc.model_manifest(read_forecasts(spark, data_dir))


MODEL_MANIFEST_SQL = f"""WITH {WINNING_FORECASTS[1:]},
present AS (SELECT DISTINCT run_label, canon AS model FROM fc WHERE canon IS NOT NULL)
SELECT run_label, CAST(row_number() OVER (PARTITION BY run_label ORDER BY
         CASE model WHEN 'ARIMA' THEN 1 WHEN 'XGBoost' THEN 2 WHEN 'Prophet' THEN 3 ELSE 4 END) AS INTEGER) AS position,
       model
FROM present"""


def _these_runs(saved: DataFrame, written: DataFrame) -> DataFrame:
    """Rows of saved files that belong to the runs just written; the folder may hold earlier ones."""
    return saved.join(written.select("run_label").distinct(), "run_label", "left_semi")


def _write_output(runs: DataFrame, out_dir: str, output: str, file_format: str, **options) -> None:
    """Write rows into the subfolder ``output=<output>`` of their run's folder; nothing else in ``out_dir`` is touched."""
    writer = runs.withColumn("output", F.lit(output)).write.format(file_format).options(**options)
    writer.partitionBy("run_label", "output").mode("overwrite").option("partitionOverwriteMode", "dynamic").save(out_dir)


def _read_output(spark: SparkSession, out_dir: str, output: str, file_format: str, schema: str, **options) -> DataFrame:
    """One kind of output of all runs in ``out_dir``; the filter on its subfolder leaves other files unread."""
    reader = spark.read.format(file_format).schema(f"{schema}, run_label string, output string").options(**options)
    return reader.load(out_dir).where(F.col("output") == output).drop("output")


SAVED_METRICS = "ticker string, model string, mse double, rmse double, mae double"


def write_run_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each run in one folder ``<out_dir>/run_label=<run>`` and return the metrics read back from Parquet.

    The folder holds ``output=metrics_csv`` (with header), ``output=metrics_parquet`` and ``output=algorithms``, the
    run's model names in run order. Earlier runs in ``out_dir`` stay.
    """
    out_dir = out_dir or work_dir(spark, "write_run_outputs")
    metrics = cut_lineage(_price_metrics(spark, data_dir).select(*RUN_KEY, "mse", "rmse", "mae"))
    _write_output(metrics, out_dir, "metrics_csv", "csv", header=True)
    _write_output(metrics, out_dir, "metrics_parquet", "parquet")
    names = F.transform(F.array_sort(F.collect_list(F.struct("position", "model"))), lambda m: m["model"])
    manifest = fc.model_manifest(read_forecasts(spark, data_dir)).groupBy("run_label").agg(F.array_join(names, "\n").alias("names"))
    _write_output(manifest, out_dir, "algorithms", "text")
    csv = _read_output(spark, out_dir, "metrics_csv", "csv", SAVED_METRICS, header=True)
    check_round_trip(_these_runs(csv, metrics), metrics, "metrics csv")
    return _these_runs(_read_output(spark, out_dir, "metrics_parquet", "parquet", SAVED_METRICS), metrics).select(*metrics.columns)


WRITE_RUN_OUTPUTS_SQL = f"WITH {FORECAST_PAIRS[1:]}\nSELECT run_label, ticker, model, mse, rmse, mae FROM scored"


def summarize_saved_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every run's metrics, read the saved files of all runs back and average them per model and ticker.

    The summary is long: one row per model, ticker and metric name, with the
    number of runs averaged. It reads whatever run folders sit below ``out_dir``, so runs published earlier into the same folder
    are summarised together with this one.
    """
    out_dir = out_dir or work_dir(spark, "summarize_saved_metrics")
    write_run_outputs(spark, data_dir, out_dir)
    saved = _read_output(spark, out_dir, "metrics_csv", "csv", SAVED_METRICS, header=True)
    return m.summarize_saved(saved, ["model", "ticker"])


SUMMARIZE_SAVED_METRICS_SQL = f"""WITH {FORECAST_PAIRS[1:]},
means AS (
  SELECT model, ticker, count(*) AS n_runs, avg(mse) AS mse, avg(rmse) AS rmse, avg(mae) AS mae
  FROM scored WHERE NOT (mse IS NULL AND rmse IS NULL AND mae IS NULL) GROUP BY model, ticker
)
SELECT model, ticker, n_runs, 'MSE' AS metric, mse AS value FROM means
UNION ALL SELECT model, ticker, n_runs, 'RMSE', rmse FROM means
UNION ALL SELECT model, ticker, n_runs, 'MAE', mae FROM means"""


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.detail_report(_pairs(spark, data_dir))


DETAIL_REPORT_CTE = f"""{FORECAST_PAIRS[1:]},
report AS (
  SELECT run_label, ticker, target_date AS ds, max(actual) AS actual,
         max(yhat) FILTER (WHERE model = 'ARIMA') AS arima, max(yhat) FILTER (WHERE model = 'XGBoost') AS xgboost,
         max(yhat) FILTER (WHERE model = 'Prophet') AS prophet, max(yhat) FILTER (WHERE model = 'LSTM') AS lstm
  FROM pairs GROUP BY run_label, ticker, target_date
),
acc AS (
  SELECT *, CASE WHEN actual <> 0 THEN 1 - abs((actual - arima) / actual) END AS acc_arima,
         CASE WHEN actual <> 0 THEN 1 - abs((actual - xgboost) / actual) END AS acc_xgboost,
         CASE WHEN actual <> 0 THEN 1 - abs((actual - prophet) / actual) END AS acc_prophet,
         CASE WHEN actual <> 0 THEN 1 - abs((actual - lstm) / actual) END AS acc_lstm
  FROM report
)"""


def detail_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run, ticker and forecast day: actual price, each model's forecast and point accuracy.

    The report is written as Parquet partitioned by ``run_label``; the stored table is returned.
    """
    out_dir = out_dir or work_dir(spark, "detail_report")
    report = _report(spark, data_dir)
    return write_parquet(report, out_dir, partition_by=["run_label"])


DETAIL_REPORT_SQL = f"""WITH {DETAIL_REPORT_CTE}
SELECT run_label, ticker, ds, actual, arima, xgboost, prophet, lstm, acc_arima, acc_xgboost, acc_prophet, acc_lstm
FROM acc"""


TEXT_REPORT_SCHEMA = (
    "pos int, ticker string, date string, actual double, arima double, xgboost double, prophet double, "
    "lstm double, acc_arima string, acc_xgboost string, acc_prophet string, acc_lstm string, run_label string"
)


def detail_report_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report in spreadsheet form, written as one ';'-separated file with header per run and read back."""
    out_dir = out_dir or work_dir(spark, "detail_report_text")
    text = r.detail_report_text(_report(spark, data_dir)).persist()
    try:
        (
            text.repartition("run_label")
            .sortWithinPartitions("run_label", "pos")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("header", True)
            .option("sep", ";")
            .partitionBy("run_label")
            .csv(out_dir)
        )
        back = _these_runs(read_csv(spark, out_dir, TEXT_REPORT_SCHEMA, sep=";"), text).select(*text.columns)
        check_round_trip(back, text, "text report")
    finally:
        text.unpersist()
    return back


DETAIL_REPORT_TEXT_SQL = f"""WITH {DETAIL_REPORT_CTE},
txt AS (SELECT *, strftime(ds, '%d/%m/%Y') AS date FROM acc)
SELECT run_label, CAST(row_number() OVER (PARTITION BY run_label ORDER BY ticker, date) AS INTEGER) AS pos,
       ticker, date, actual, arima, xgboost, prophet, lstm,
       replace(printf('%.2f', acc_arima * 100), '.', ',') AS acc_arima,
       replace(printf('%.2f', acc_xgboost * 100), '.', ',') AS acc_xgboost,
       replace(printf('%.2f', acc_prophet * 100), '.', ',') AS acc_prophet,
       replace(printf('%.2f', acc_lstm * 100), '.', ',') AS acc_lstm
FROM txt"""


REPORT_TICKERS = ["NFWRO", "QVX", "LWHZD", "IZTFQ", "BKDBH"]


def watchlist_report(
    spark: SparkSession,
    data_dir: str,
    tickers: list[str] = REPORT_TICKERS,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2019, 12, 30),
    out_dir: str | None = None,
) -> DataFrame:
    """The detail report for a list of tickers in the list's order, without incomplete forecasts.

    A run's forecasts for a ticker are held back, all four models of them, if any model misses a weekday from ``start``
    to ``end``; a null forecast is not a missing one. The report is stored in ``<out_dir>/report`` and returned;
    ``<out_dir>/held_back`` names the run, ticker, model and number of missing days of what was held back. Only the
    listed tickers' prices are read.
    """
    out_dir = out_dir or work_dir(spark, "watchlist_report")
    wanted = F.col("ticker").isin(tickers)
    submissions = fc.winning_submissions(read_forecasts(spark, data_dir).where(wanted))
    held_back = write_parquet(fc.missing_days(submissions, start, end).where("missing_days > 0"), f"{out_dir}/held_back")
    days = F.col("target_date").between(start, end) & is_weekday(F.col("target_date"))
    complete = submissions.where(days).join(held_back, ["run_label", "ticker"], "left_anti")
    pairs = fc.with_actuals(complete, fc.priced_bars(quotes_of(read_quotes(spark, data_dir), tickers)))
    report = r.with_positions(r.detail_report(pairs), F.col("ds"), tickers)
    return write_parquet(report.select("run_label", "pos", *report.columns[1:-1]), f"{out_dir}/report")


WATCHLIST_REPORT_SQL = f"""WITH {DETAIL_REPORT_CTE},
listed AS (SELECT unnest({REPORT_TICKERS}) AS ticker, unnest(range({len(REPORT_TICKERS)})) AS place),
days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2019-01-01', DATE '2019-12-31', INTERVAL 1 DAY) r(d) WHERE isodow(d) <= 5),
complete AS (
  SELECT run_label, ticker FROM pairs JOIN days ON ds = target_date
  GROUP BY run_label, ticker HAVING count(DISTINCT (model, ds)) = 4 * (SELECT count(*) FROM days)
)
SELECT run_label, CAST(row_number() OVER (PARTITION BY run_label ORDER BY place, ds) AS INTEGER) AS pos, ticker, ds, actual,
       arima, xgboost, prophet, lstm, acc_arima, acc_xgboost, acc_prophet, acc_lstm
FROM acc JOIN days USING (ds) JOIN listed USING (ticker) JOIN complete USING (run_label, ticker)"""


def read_saved_report(spark: SparkSession, out_dir: str, run_label: str | None = None, ticker: str | None = None) -> DataFrame:
    """Reports saved by :func:`detail_report_text`: all of them, or those of one run, one ticker or both."""
    saved = read_csv(spark, out_dir, TEXT_REPORT_SCHEMA, sep=";")
    for column, wanted in (("run_label", run_label), ("ticker", ticker)):
        if wanted is not None:
            saved = saved.where(F.col(column) == wanted)
    return saved


def chart_saved_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_label: str | None = None, ticker: str | None = None
) -> DataFrame:
    """Save every run's report as text, then draw the price and accuracy curves from the saved files alone."""
    out_dir = out_dir or work_dir(spark, "chart_saved_report")
    detail_report_text(spark, data_dir, out_dir)
    return r.saved_report_curves(read_saved_report(spark, out_dir, run_label, ticker))


CHART_SAVED_REPORT_SQL = f"""WITH saved AS ({DETAIL_REPORT_TEXT_SQL}),
curves AS (
  SELECT run_label, ticker, date, unnest([
    {{'chart': 'price', 'curve': 'actual', 'value': actual}}, {{'chart': 'price', 'curve': 'ARIMA', 'value': arima}},
    {{'chart': 'price', 'curve': 'XGBoost', 'value': xgboost}}, {{'chart': 'price', 'curve': 'Prophet', 'value': prophet}},
    {{'chart': 'price', 'curve': 'LSTM', 'value': lstm}},
    {{'chart': 'accuracy', 'curve': 'ARIMA', 'value': CAST(replace(acc_arima, ',', '.') AS DOUBLE)}},
    {{'chart': 'accuracy', 'curve': 'XGBoost', 'value': CAST(replace(acc_xgboost, ',', '.') AS DOUBLE)}},
    {{'chart': 'accuracy', 'curve': 'Prophet', 'value': CAST(replace(acc_prophet, ',', '.') AS DOUBLE)}},
    {{'chart': 'accuracy', 'curve': 'LSTM', 'value': CAST(replace(acc_lstm, ',', '.') AS DOUBLE)}}]) AS c
  FROM saved
)
SELECT run_label, ticker, CAST(strptime(date, '%d/%m/%Y') AS DATE) AS ds, c.chart AS chart, c.curve AS curve, c.value AS value
FROM curves"""


def detail_report_test_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original report's price conversion: forecasts scaled over all history, mapped back with the test-year range.

    This is not the inverse of the scaling (it applies a [0, 1] inverse to
    [-1, 1] values); it reproduces how the published report computed prices.
    """
    bars = fc.priced_bars(read_quotes(spark, data_dir))
    subs = fc.winning_submissions(read_forecasts(spark, data_dir)).where(F.col("yhat").isNotNull())
    ranges = fc.price_ranges(bars).where(F.col("tlo").isNotNull())
    df = fc.with_actuals(subs.join(ranges, "ticker"), bars)
    p = unit_range_inverse(minmax_scale(F.col("yhat"), F.col("lo"), F.col("hi")), F.col("tlo"), F.col("thi"))
    return df.withColumn("p", p).select(
        *RUN_KEY, "target_date", "p", "actual", point_accuracy(F.col("actual"), F.col("p")).alias("accuracy")
    )


DETAIL_REPORT_TEST_RANGE_SQL = f"""WITH {FORECAST_PAIRS[1:]},
rng AS (
  SELECT ticker, min(adj_close) AS lo, max(adj_close) AS hi,
         min(adj_close) FILTER (WHERE trade_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31') AS tlo,
         max(adj_close) FILTER (WHERE trade_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31') AS thi
  FROM pos_bars GROUP BY ticker
),
conv AS (
  SELECT run_label, ticker, model, target_date, actual,
         (2 * (yhat - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1) * (thi - tlo) + tlo AS p
  FROM pairs JOIN rng USING (ticker) WHERE yhat IS NOT NULL AND tlo IS NOT NULL
)
SELECT run_label, ticker, model, target_date, p, actual,
       CASE WHEN actual <> 0 THEN 1 - abs((actual - p) / actual) END AS accuracy
FROM conv"""


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and the four forecasts per day in scaled units (ticker's full price range)."""
    bars = fc.priced_bars(read_quotes(spark, data_dir))
    report = r.detail_report(fc.with_actuals(fc.winning_submissions(read_forecasts(spark, data_dir)), bars))
    return r.overlay(report, fc.price_ranges(bars))


FORECAST_OVERLAY_SQL = f"""WITH {DETAIL_REPORT_CTE},
rng AS (SELECT ticker, min(adj_close) AS lo, max(adj_close) AS hi FROM pos_bars GROUP BY ticker)
SELECT run_label, ticker, ds,
       2 * (actual - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1 AS actual,
       2 * (arima - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1 AS arima,
       2 * (xgboost - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1 AS xgboost,
       2 * (prophet - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1 AS prophet,
       2 * (lstm - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END - 1 AS lstm
FROM acc LEFT JOIN rng USING (ticker)"""


def price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report unpivoted to one value per run, ticker, day and curve (actual and the four models)."""
    return r.price_curves(_report(spark, data_dir))


PRICE_CURVES_SQL = f"""WITH {DETAIL_REPORT_CTE}
SELECT run_label, ticker, ds, 'actual' AS curve, actual AS value FROM acc
UNION ALL SELECT run_label, ticker, ds, 'ARIMA', arima FROM acc
UNION ALL SELECT run_label, ticker, ds, 'XGBoost', xgboost FROM acc
UNION ALL SELECT run_label, ticker, ds, 'Prophet', prophet FROM acc
UNION ALL SELECT run_label, ticker, ds, 'LSTM', lstm FROM acc"""


def accuracy_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's accuracies as numbers, one row per run, ticker, day and model."""
    return r.accuracy_curves(_report(spark, data_dir))


ACCURACY_CURVES_SQL = f"""WITH {DETAIL_REPORT_CTE}
SELECT run_label, ticker, ds, 'ARIMA' AS model, acc_arima AS accuracy FROM acc
UNION ALL SELECT run_label, ticker, ds, 'XGBoost', acc_xgboost FROM acc
UNION ALL SELECT run_label, ticker, ds, 'Prophet', acc_prophet FROM acc
UNION ALL SELECT run_label, ticker, ds, 'LSTM', acc_lstm FROM acc"""

