"""Reading, reporting and pairing for chosen tickers."""

import datetime as dt

import pytest

from tickcast.operators.forecasts import missing_days, paired_by_step
from tickcast.operators.panel import prepare_panel
from tickcast.operators.quotes import quotes_of
from tickcast.operators.sheets import ticker_blocks
from tickcast.plans import feed, scoring
from tickcast.sources import read_quotes

TICKERS = ["QVX", "NFWRO"]


def plan(df):
    return df._jdf.queryExecution().toString()


def test_chosen_tickers_are_filtered_in_the_scan(spark, sf0001):
    quotes = read_quotes(spark, sf0001)
    chosen = quotes_of(quotes, TICKERS)
    scan = next(line for line in plan(chosen).splitlines() if "PushedFilters" in line)
    assert "In(ticker" in scan.split("PushedFilters")[1]
    panel = prepare_panel(quotes, tickers=TICKERS, strict=False)
    assert "In(ticker" in plan(panel)
    first, last = dt.date(2015, 1, 1), dt.date(2019, 12, 31)
    values = lambda df: {tuple(r) for r in df.where("ticker in ('QVX', 'NFWRO')").select("ticker", "ds", "value").collect()}
    days = values(prepare_panel(quotes, start=first, end=last, tickers=TICKERS, strict=False))
    assert days and days <= values(prepare_panel(quotes, start=first, end=last, strict=False))


def test_sorted_quotes_keep_all_rows_and_put_a_ticker_into_few_files(spark, sf0001, tmp_path):
    stored = feed.sort_quotes_by_ticker(spark, sf0001, str(tmp_path), files=16)
    assert stored.count() == read_quotes(spark, sf0001).count()
    again = read_quotes(spark, str(tmp_path))
    assert again.exceptAll(read_quotes(spark, sf0001)).count() == 0
    files = lambda df: df.selectExpr("input_file_name() as f").distinct().count()
    assert files(again) > 8 and files(again.where("ticker = 'NFWRO'")) <= 2


def test_a_missing_forecast_step_stops_the_job_and_names_the_ticker(spark):
    actuals = spark.createDataFrame([(t, s, 1.0) for t in ("AAA", "BBB", "CCC") for s in (1, 2, 3)], "ticker string, step int, z double")
    steps = [("AAA", 1), ("AAA", 2), ("AAA", 3), ("BBB", 1), ("BBB", 2), ("BBB", 3)]
    forecasts = spark.createDataFrame([(*s, 0.5) for s in steps], "ticker string, step int, yhat double")
    assert paired_by_step(forecasts, actuals).count() == 6  # CCC has no model
    with pytest.raises(Exception, match="BBB 2 3"):
        paired_by_step(forecasts.where("not (ticker = 'BBB' and step = 3)"), actuals).collect()


def test_incomplete_forecasts_are_held_back_and_named(spark, sf0001, tmp_path):
    # Made-up submissions: one model lacks a day, the last two have none.
    day = dt.date(2019, 1, 1)
    rows = [("r", "T", "ARIMA", day), ("r", "T", "ARIMA", day + dt.timedelta(1)), ("r", "T", "XGBoost", day), ("r", "T", "LSTM", dt.date(2019, 1, 5))]
    found = missing_days(spark.createDataFrame(rows, "run_label string, ticker string, model string, target_date date"), day, dt.date(2019, 1, 6))
    assert {r["model"]: r["missing_days"] for r in found.collect()} == {"ARIMA": 2, "XGBoost": 3, "Prophet": 4, "LSTM": 4}
    report = scoring.watchlist_report(spark, sf0001, out_dir=str(tmp_path))
    held_back = spark.read.parquet(str(tmp_path / "held_back"))
    assert held_back.columns == ["run_label", "ticker", "model", "missing_days"]
    assert report.join(held_back, ["run_label", "ticker"]).count() == 0


def test_places_follow_the_alphabet_over_all_parts(spark):
    names = [f"T{(i * 7919) % 1200:04d}" for i in range(1200)]
    places = ticker_blocks(spark.createDataFrame([(n,) for n in names * 2], "ticker string").repartition(7), 50)
    assert [tuple(r) for r in places.orderBy("ticker").collect()] == [(n, i // 50, i) for i, n in enumerate(sorted(names))]
    assert "SinglePartition" not in plan(places)
