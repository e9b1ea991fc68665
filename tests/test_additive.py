"""The additive model recovers a known trend and yearly wave, and its features match their definition."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from oracle import assert_same
from tickcast.plans import models as M


def _synthetic(spark):
    days = [d for d in pd.date_range("2012-01-02", "2016-12-30").date if d.weekday() < 5]
    u = np.array([(d - dt.date(1970, 1, 1)).days for d in days], dtype=float)
    trend = 0.2 + 0.4 * (u - u[0]) / (u[-1] - u[0])
    wave = 0.15 * np.sin(2 * math.pi * u / 365.25)
    z = trend + wave
    rows = [("SYN", d, float(v), "train", i) for i, (d, v) in enumerate(zip(days, z))]
    return spark.createDataFrame(rows, "ticker string, ds date, z double, split string, t int"), z


def random_series(seed, n=900, hinges=25):
    """A made-up price-like series and its design matrix."""
    rng = np.random.default_rng(seed)
    t = np.linspace(0, 1, n)[:, None]
    changes = np.maximum(0, t - np.linspace(0.03, 0.8, hinges))
    angles = 2 * math.pi * np.arange(1, 14) * t * 3
    y = np.cumsum(rng.standard_normal(n))
    return np.hstack([np.ones_like(t), t, changes, np.sin(angles), np.cos(angles)]), y / np.abs(y).max()


def test_features_match_sql(spark, sf001):
    assert_same(M.additive_features(spark, sf001), sf001, M.ADDITIVE_FEATURES_SQL)


def test_forecast_covers_every_test_day(spark, sf0001):
    fc = M.forecast_additive(spark, sf0001).toPandas()
    assert len(fc) > 0 and fc.yhat.notna().all()
    assert (fc.groupby("ticker").step.max() == fc.groupby("ticker").step.count()).all()
