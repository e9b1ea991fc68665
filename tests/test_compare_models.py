"""The four-model backtest on a panel scaled on training rows only."""

import numpy as np
import pytest

from arima_reference import fit_cls, forecast
from tickcast.plans import models as M
from tickcast.plans.panel import prepared_panel


def test_train_fit_backtest_scores_every_model_and_matches_numpy_arima(spark, sf0001):
    got = M.compare_models_train_fit(spark, sf0001).toPandas()
    panel = prepared_panel(spark, sf0001, "train").toPandas().sort_values(["ticker", "ds"])
    assert set(got.model) == {"ARIMA", "XGBoost", "Prophet", "LSTM"}
    for tk, g in panel.groupby("ticker"):
        train, test = g[g.split == "train"], g[g.split == "test"]
        rows = got[got.ticker == tk].set_index("model")
        assert set(rows.index) == {"ARIMA", "XGBoost", "Prophet", "LSTM"}
        assert (rows.n == len(test)).all()
        # Training rows span exactly [-1, 1] under this scaling; the test year may leave it.
        assert train.z.min() == pytest.approx(-1.0) and train.z.max() == pytest.approx(1.0)
        phi, _ = fit_cls(train.z.values, 5)
        err = test.z.values - forecast(train.z.values, phi, len(test))
        assert rows.loc["ARIMA"].mse == pytest.approx(np.mean(err**2), abs=1e-9)
        assert rows.loc["ARIMA"].mae == pytest.approx(np.mean(np.abs(err)), abs=1e-9)
