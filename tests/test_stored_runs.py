"""Stored outputs keep what earlier runs and other streams wrote. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tickcast.functions import MODEL_ORDER
from tickcast.operators.sheets import parse_sheet_lines, wide_blocks
from tickcast.operators.upsert import StoredTable
from tickcast.plans import panel, scoring
from tickcast.sources.tables import QUOTES_SCHEMA
from tickcast.sources.sinks import write_parquet
from tickcast.streaming import daily_bars


def test_partitioned_writes_keep_other_runs_and_text_labels(spark, tmp_path):
    out = str(tmp_path / "reports")
    for label, value in (("007", 1.5), ("2025_01_15__10:30", 2.5), ("007", 3.5)):
        stored = write_parquet(spark.createDataFrame([(label, value)], "run_label string, value double"), out, ["run_label"])
    assert sorted(map(tuple, stored.collect())) == [("007", 3.5), ("2025_01_15__10:30", 2.5)]


def test_two_runs_of_prepared_splits_share_a_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "splits")
    first = panel.write_prepared_splits(spark, sf0001, out, dt.datetime(2025, 1, 1, 9, 0)).count()
    second = panel.write_prepared_splits(spark, sf0001, out, dt.datetime(2025, 1, 2, 9, 0)).count()
    runs = spark.read.option("header", True).csv(out).groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in runs} == {"2025_01_01__09_00": first, "2025_01_02__09_00": second}


def test_merged_rows_of_a_label_with_a_colon_read_back(spark, tmp_path):
    schema = spark.createDataFrame([], "run string, id long, at long").schema
    table = StoredTable(spark, str(tmp_path / "table"), schema, ["id"], ["at"], "run")
    table.merge("a", spark.createDataFrame([("10:30", 1, 1), ("plain", 2, 1)], schema))
    table.merge("b", spark.createDataFrame([("10:30", 1, 2)], schema))
    assert sorted(map(tuple, table.read().collect())) == [("10:30", 1, 2), ("plain", 2, 1)]
    assert [tuple(r) for r in table.read(["10:30"]).collect()] == [("10:30", 1, 2)]


def test_merges_that_overlap_keep_the_rows_of_both(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "part string, id long, at long").schema
    first, second = (StoredTable(spark, str(tmp_path / "table"), schema, ["id"], ["at"], "part") for _ in range(2))
    spread = StoredTable._spread

    def overtaken(self, *args):
        monkeypatch.setattr(StoredTable, "_spread", spread)
        second.merge("b", spark.createDataFrame([("x", 2, 1)], schema))
        return spread(self, *args)

    monkeypatch.setattr(StoredTable, "_spread", overtaken)
    assert first.merge("a", spark.createDataFrame([("x", 1, 1)], schema))
    assert sorted(map(tuple, first.read().collect())) == [("x", 1, 1), ("x", 2, 1)]
    assert [r[:2] for r in sorted(first.log())] == [(0, "b"), (1, "a")]


def test_a_run_has_one_folder_with_its_metrics_and_model_names(spark, sf0001, tmp_path):
    written = scoring.write_run_outputs(spark, sf0001, str(tmp_path))
    runs = {r["run_label"] for r in written.select("run_label").distinct().collect()}
    assert runs and {p.name for p in tmp_path.iterdir() if p.is_dir()} >= {f"run_label={r}" for r in runs}
    for run in runs:
        folder = tmp_path / f"run_label={run}"
        assert {p.name for p in folder.iterdir()} == {"output=metrics_csv", "output=metrics_parquet", "output=algorithms"}
        names = "".join(p.read_text() for p in (folder / "output=algorithms").glob("part-*")).split()
        assert names and names == [m for m in MODEL_ORDER if m in names]


def test_wide_blocks_hold_every_value_of_a_large_panel(spark):
    rows = spark.range(1200).select(
        F.format_string("T%04d", "id").alias("ticker"), F.lit("train").alias("split"), F.col("id").cast("double").alias("value"),
        F.explode(F.array(F.lit("2019-01-01").cast("date"), F.lit("2019-01-02").cast("date"))).alias("ds"),
    )
    wide = wide_blocks(rows, "value", 50)
    assert wide.count() == 2 * 24
    long = wide.select("ds", F.explode(F.arrays_zip("tickers", "prices")).alias("p")).select("p.*")
    assert long.where("cast(substring(tickers, 2) as double) = prices").count() == 2400


def test_sheet_cells_after_the_first_column_are_all_read(spark):
    lines = [("a_raw.csv", 1, "Date;T1;T2\r"), ("a_raw.csv", 2, "2.01.2019;1.234,5;\r")]
    values, rejects = parse_sheet_lines(spark.createDataFrame(lines, "sheet string, line_no int, line string"))
    assert [(r["ticker"], r["value"]) for r in values.orderBy("ticker").collect()] == [("T1", 1234.5), ("T2", None)]
    assert rejects.count() == 0


def test_bar_stream_restarts_after_a_stop_between_merge_and_commit(spark, tmp_path, monkeypatch):
    bar = lambda i, day, close: (i, "ABC", "primary", day, 1.0, 1.0, 1.0, close, close, 1, "USD", 0, dt.datetime(2019, 1, i, 12), None)
    source, out = str(tmp_path / "deliveries"), str(tmp_path / "job")
    days = [dt.date(2019, 1, 2), dt.date(2019, 1, 3)]
    spark.createDataFrame([bar(4, days[0], 10.0)], QUOTES_SCHEMA).coalesce(1).write.parquet(source)
    merge = StoredTable.merge

    def stopped(self, *args):
        merge(self, *args)
        raise RuntimeError("stopped after the merge")

    monkeypatch.setattr(StoredTable, "merge", stopped)
    try:
        daily_bars.run_daily_bar_stream(spark, source, out)
    except Exception as e:
        assert "stopped after the merge" in str(e)
    monkeypatch.setattr(StoredTable, "merge", merge)
    spark.createDataFrame([bar(5, days[1], 11.0)], QUOTES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    table = daily_bars.run_daily_bar_stream(spark, source, out)
    closes = {r["trade_date"]: r["close"] for r in daily_bars.final_bars(table).collect()}
    assert closes == {days[0]: 10.0, days[1]: 11.0}
