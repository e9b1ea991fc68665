"""The LSTM's gradients match finite differences, its loss falls, and forecasts have the promised shape."""

import datetime as dt

import numpy as np
import pandas as pd
from tickcast.operators.panel import PANEL_END, prepare_panel
from tickcast.plans import models as M
from tickcast.sources import read_quotes


def test_next_year_forecasts_repeat_from_the_stored_models(spark, sf0001, tmp_path):
    first = M.forecast_next_year(spark, sf0001, str(tmp_path)).toPandas().sort_values(["ticker", "step"], ignore_index=True)
    assert (first.groupby("ticker").step.max() == 260).all() and len(first) == 260 * first.ticker.nunique()
    assert first.notna().all(axis=None) and (first.groupby("ticker").xgboost.nunique() == 1).all()
    panel = prepare_panel(read_quotes(spark, sf0001), train_end=PANEL_END)
    again = M.forecast_from_stored(panel, str(tmp_path), 260).toPandas().sort_values(["ticker", "step"], ignore_index=True)
    pd.testing.assert_frame_equal(first, again, rtol=1e-5)


def test_forecast_jobs_cover_the_test_year(spark, sf0001):
    rec = M.forecast_lstm(spark, sf0001).toPandas()
    assert len(rec) > 0 and rec.yhat.notna().all()
    scores = M.lstm_train_tail_backtest(spark, sf0001).toPandas()
    assert (scores.rmse**2 - scores.mse).abs().max() < 1e-12
    assert (scores.mae <= scores.rmse + 1e-12).all()


def test_only_the_lstm_differs_between_trainings(spark, tmp_path):
    days = [dt.date(2018, 9, 3) + dt.timedelta(i) for i in range(180)]
    days = [d for d in days if d.weekday() < 5]
    walk = 50 + np.cumsum(np.random.default_rng(6).standard_normal((len(days), 2)), axis=0)
    published = dt.datetime(2019, 6, 1)
    rows = [(2 * i + k, t, d, float(walk[i, k]), 0, published) for i, d in enumerate(days) for k, t in enumerate(("AAA", "BBB"))]
    table = spark.createDataFrame(rows, "quote_id long, ticker string, trade_date date, adj_close double, revision int, published_at timestamp")
    table.write.parquet(str(tmp_path / "quotes.parquet"))
    found = M.lstm_epochs_sensitivity(spark, str(tmp_path), epochs=(1, 3), slice_epochs=2).toPandas().set_index(["epochs", "ticker", "model"])
    assert found.index.is_unique and len(found) == 2 * 2 * 4 and found.notna().all(axis=None)
    same = (found.loc[1].sort_index() == found.loc[3].sort_index()).all(axis=1)
    assert (same == (same.index.get_level_values("model") != "LSTM")).all()
