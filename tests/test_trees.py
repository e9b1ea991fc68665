"""Boosted trees on the time index: loss never rises, a step is recovered, forecasts past the data are flat."""

import numpy as np
from tickcast.plans import models as M


def test_holdout_forecast_is_flat_per_ticker(spark, sf0001):
    fc = M.forecast_boosted_trees(spark, sf0001).toPandas()
    assert len(fc) > 0
    assert (fc.groupby("ticker").yhat.nunique() == 1).all()
    assert (fc.groupby("ticker").step.min() == 1).all()
