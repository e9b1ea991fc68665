"""Shared fragments of the DuckDB statements that restate jobs as plain SQL.

Each job module keeps, next to its Spark code, a SQL statement that computes
the same table over views named like the input tables. The tests run those
statements in DuckDB and compare the results with the Spark jobs.
"""

# NFKC folds the full-width forms U+FF01..U+FF5E onto ASCII U+0021..U+007E and the
# ideographic space U+3000 onto a space; DuckDB has no NFKC function, so the
# statements fold these characters with ``translate``.
FULLWIDTH_CHARS = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
ASCII_CHARS = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


FOLD_TICKER = (
    f"nullif(upper(trim(translate(ticker, {_sql_str(FULLWIDTH_CHARS)}, {_sql_str(ASCII_CHARS)}))), '')"
)


def nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# Valid quote rows with a folded ticker.
VALID_QUOTES = f"""
valid AS (
  SELECT * REPLACE ({FOLD_TICKER} AS ticker)
  FROM quotes
  WHERE {FOLD_TICKER} IS NOT NULL AND trade_date IS NOT NULL AND isodow(trade_date) <= 5
)"""

# The winning message of each (ticker, trade_date), NaN prices as null.
WINNING_BARS = f"""
{VALID_QUOTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                               ORDER BY published_at DESC, revision DESC, quote_id DESC) AS rn
  FROM valid
),
bars AS (
  SELECT ticker, trade_date, {nan_null('open')} AS open, {nan_null('high')} AS high, {nan_null('low')} AS low,
         {nan_null('close')} AS close, {nan_null('adj_close')} AS adj_close, volume, currency, venue,
         revision, published_at, quote_id
  FROM ranked WHERE rn = 1
)"""

# The prepared panel: weekday grid over the global span, filled, split, indexed and scaled on all rows.
PREPARED_PANEL = f"""
{WINNING_BARS},
daily AS (
  SELECT ticker, trade_date AS ds, CASE WHEN adj_close > 0 THEN adj_close END AS value
  FROM bars WHERE trade_date >= DATE '2010-01-01' AND trade_date < DATE '2019-12-31'
),
span AS (SELECT min(ds) AS lo, max(ds) AS hi FROM daily),
days AS (
  SELECT CAST(d AS DATE) AS ds FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
  WHERE isodow(d) <= 5
),
grid AS (
  SELECT k.ticker, days.ds, daily.value AS raw
  FROM (SELECT DISTINCT ticker FROM daily) k CROSS JOIN days
  LEFT JOIN daily ON daily.ticker = k.ticker AND daily.ds = days.ds
),
filled AS (
  SELECT ticker, ds, raw,
         coalesce(raw,
                  last_value(raw IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(raw IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds
                                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value,
         CASE WHEN raw IS NOT NULL THEN 'observed'
              WHEN last_value(raw IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NOT NULL THEN 'ffill'
              WHEN first_value(raw IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds
                       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NOT NULL THEN 'bfill' END AS fill
  FROM grid
),
prepared AS (
  SELECT ticker, ds, value, raw, fill,
         CASE WHEN ds <= DATE '2018-12-31' THEN 'train' ELSE 'test' END AS split,
         CAST(row_number() OVER (PARTITION BY ticker ORDER BY ds) - 1 AS INTEGER) AS t,
         2 * (value - min(value) OVER (PARTITION BY ticker))
           / CASE WHEN max(value) OVER (PARTITION BY ticker) = min(value) OVER (PARTITION BY ticker) THEN 1
                  ELSE max(value) OVER (PARTITION BY ticker) - min(value) OVER (PARTITION BY ticker) END - 1 AS z
  FROM filled
)"""

# Cleaned forecast submissions: canonical model, winning submission per key, NaN as null.
WINNING_FORECASTS = f"""
fc AS (
  SELECT *, CASE lower(trim(model)) WHEN 'arima' THEN 'ARIMA' WHEN 'xgboost' THEN 'XGBoost'
                                    WHEN 'prophet' THEN 'Prophet' WHEN 'lstm' THEN 'LSTM' END AS canon
  FROM forecasts
),
fc_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_label, ticker, canon, target_date
                               ORDER BY created_at DESC, forecast_id DESC) AS rn
  FROM fc WHERE canon IS NOT NULL
),
subs AS (
  SELECT run_label, ticker, canon AS model, target_date, {nan_null('yhat')} AS yhat, forecast_id, created_at
  FROM fc_ranked WHERE rn = 1
)"""

# Forecasts paired with the as-of actual price (latest bar on or before the day with a positive close).
FORECAST_PAIRS = f"""
{WINNING_BARS},
{WINNING_FORECASTS},
pos_bars AS (SELECT ticker, trade_date, adj_close FROM bars WHERE adj_close > 0),
latest_price AS (
  SELECT k.ticker, k.target_date, (
    SELECT b.adj_close FROM pos_bars b WHERE b.ticker = k.ticker AND b.trade_date <= k.target_date
    ORDER BY b.trade_date DESC LIMIT 1) AS actual
  FROM (SELECT DISTINCT ticker, target_date FROM subs) k
),
pairs AS (
  SELECT s.*, a.actual FROM subs s JOIN latest_price a USING (ticker, target_date)
),
scored AS (
  SELECT run_label, ticker, model, count(*) AS n,
         avg((actual - yhat) * (actual - yhat)) AS mse,
         sqrt(avg((actual - yhat) * (actual - yhat))) AS rmse,
         avg(abs(actual - yhat)) AS mae
  FROM pairs WHERE actual IS NOT NULL AND yhat IS NOT NULL
  GROUP BY run_label, ticker, model
)"""
