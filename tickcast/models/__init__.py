"""Per-series models fitted to every series of a panel in parallel.

* ``arima`` - ARIMA(p,1,0) by conditional least squares, in Spark expressions.
* ``trees`` - gradient-boosted regression trees on the time index.
* ``additive`` - piecewise-linear trend plus Fourier seasonality.
* ``lstm`` - a two-layer LSTM trained per series on sliding windows.
"""
