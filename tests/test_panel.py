"""The price panel is spread over tasks by its number of tickers."""

import datetime as dt

from tickcast.operators import panel
from tickcast.plans.panel import write_prepared_splits
from tickcast.sources import read_quotes


def test_more_tickers_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(panel, "TICKERS_A_TASK", 2)
    published = dt.datetime(2019, 1, 1)
    rows = [(i, f"T{i}", dt.date(2018, 12, 3 + i % 2), 1.0 + i, 0, published) for i in range(60)]
    quotes = spark.createDataFrame(rows, "quote_id long, ticker string, trade_date date, adj_close double, revision int, published_at timestamp")
    prepared = panel.prepare_panel(quotes)
    assert prepared.count() == 120
    assert prepared.rdd.getNumPartitions() == 30


def test_more_messages_take_more_tasks_in_every_step(spark, monkeypatch):
    monkeypatch.setattr(panel, "MESSAGES_A_TASK", 10)
    published = dt.datetime(2019, 1, 1)
    rows = [(i, (" abc", "ABC", "xyz")[i % 3], dt.date(2018, 12, 3 + i % 2), 1.0 + i, 0, published) for i in range(300)]
    quotes = spark.createDataFrame(rows, "quote_id long, ticker string, trade_date date, adj_close double, revision int, published_at timestamp")
    aligned = panel.aligned_panel(quotes)
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count(", 30), REPARTITION_BY_NUM") == 2
    found = {(r["ticker"], r["ds"].day): r["value"] for r in aligned.collect()}
    assert found == {("ABC", 3): 299.0, ("ABC", 4): 298.0, ("XYZ", 3): 297.0, ("XYZ", 4): 300.0}


def test_written_splits_are_read_from_their_files_alone(spark, sf0001, tmp_path):
    back = write_prepared_splits(spark, sf0001, str(tmp_path))
    assert back.inputFiles() and all(str(tmp_path) in name for name in back.inputFiles())
    assert back.count() == 2 * panel.prepare_panel(read_quotes(spark, sf0001)).count()
