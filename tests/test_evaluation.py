"""Forecast evaluation and the price-unit study on small made-up series."""

import datetime as dt
import time

import numpy as np
import pytest

from tickcast.plans import evaluation, models

PAIRS = "run_label string, ticker string, model string, target_date date, actual double, yhat double, naive double"


def pairs(spark, forecasts, actual, naive):
    days = [dt.date(2019, 1, 1) + dt.timedelta(i) for i in range(len(actual))]
    rows = [("r", "ABC", name, *row, naive) for name, yhat in forecasts.items() for row in zip(days, actual, yhat)]
    return spark.createDataFrame(rows, PAIRS)


def test_difference_statistic_equals_numpy(spark):
    rng = np.random.default_rng(3)
    actual = (100 + rng.standard_normal(27).cumsum()).tolist()
    good, bad = [x + 0.1 * (-1) ** i for i, x in enumerate(actual)], (np.array(actual) + rng.normal(3, 1, 27)).tolist()
    found = {(r["a"], r["b"]): r for r in evaluation.difference_tests(pairs(spark, {"ARIMA": bad, "LSTM": good}, actual, 100.0)).collect()}
    assert set(found) == {("naive", "ARIMA"), ("naive", "LSTM"), ("ARIMA", "LSTM")}
    d = (np.array(actual) - bad) ** 2 - (np.array(actual) - good) ** 2
    e, n = d - d.mean(), 27
    v = e @ e / n + 2 * sum((1 - k / 4) * (e[k:] @ e[:-k]) / n for k in (1, 2, 3))
    row = found["ARIMA", "LSTM"]
    assert (row["n"], row["better"]) == (27, "LSTM")
    assert row["statistic"] == pytest.approx(d.mean() / np.sqrt(v / n))


def test_difference_statistic_takes_linear_time(spark):
    actual = (100 + np.random.default_rng(4).standard_normal(8000).cumsum()).tolist()
    table = pairs(spark, {"ARIMA": [x + i % 3 for i, x in enumerate(actual)]}, actual, 100.0).localCheckpoint()
    start = time.monotonic()
    (row,) = evaluation.difference_tests(table).collect()
    assert row["n"] == 8000 and time.monotonic() - start < 20


def test_trading_returns_by_hand(spark):
    row = evaluation.trading_returns(pairs(spark, {"ARIMA": [1.0, 2.0, 1.0, 1.0]}, [10.0, 11.0, 22.0, 22.0], None)).first()
    assert (row["n"], row["n_moves"], row["hit_rate"]) == (3, 2, 0.5)
    assert (row["strategy_return"], row["hold_return"]) == (pytest.approx(0.1), pytest.approx(1.2))


def test_short_series_do_not_stop_a_backtest(spark):
    day = lambda i: dt.date(2018, 12, 3) + dt.timedelta(i)
    rows = [("LONG", day(i), float(i), i / 30, "train" if i < 25 else "test", i) for i in range(30)]
    rows += [("NEW", day(26), 5.0, None, "test", 0), ("ONE", day(0), 5.0, -1.0, "train", 0), ("ONE", day(26), 6.0, 0.0, "test", 1)]
    panel = spark.createDataFrame(rows, "ticker string, ds date, value double, z double, split string, t int")
    scored = {(r["ticker"], r["model"]): (r["n"], r["mse"]) for r in models.score_holdout(panel, models.holdout_forecasts(panel)).collect()}
    assert len(scored) == 12
    assert all(scored["NEW", name] == (1, None) for name in models.MODEL_ORDER)
    assert scored["LONG", "LSTM"] == (5, None) and scored["LONG", "XGBoost"][1] > 0 and scored["ONE", "XGBoost"] == (1, 1.0)


def test_study_reports_prices_and_keeps_earlier_runs(spark, sf0001, tmp_path):
    first, second = (models.run_forecast_study(spark, sf0001, str(tmp_path), dt.datetime(2025, 1, d)) for d in (1, 2))
    assert first.count() == second.count() > 0
    flat = first.groupBy("ticker").agg({"xgboost": "stddev"}).toDF("ticker", "spread")
    assert flat.where("spread > 1e-6").count() == 0
    assert first.where("abs(acc_lstm - (1 - abs((actual - lstm) / actual))) > 1e-9 or arima is null").count() == 0
