"""tickcast: forecasting and backtesting of daily price series on Spark.

The library turns a raw vendor quote feed into a clean long panel of
``(ticker, ds, value)``, aligns every series to a business-day calendar,
fills and scales it, fits autoregressive, boosted-tree, trend-plus-seasonality
and LSTM models to all series in parallel, and scores submitted or fitted
forecasts with per-series and per-day reports.

Modules:

* ``tickcast.sources`` - table readers with explicit schemas, sheet parsing, sinks.
* ``tickcast.functions`` - Column expressions (ticker folding, dates, scaling, text).
* ``tickcast.operators`` - DataFrame-to-DataFrame operators (bars, panel, windows,
  forecasts, metrics, reports, corporate actions, versioned upserts).
* ``tickcast.models`` - per-series model fits and forecasts.
* ``tickcast.streaming`` - Structured Streaming jobs over the quote and forecast feeds.
* ``tickcast.plans`` - end-to-end jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "models", "streaming", "plans"]
