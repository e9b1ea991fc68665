"""Batch merges give the whole-feed winners in any batch order, with restarts and repeated batches."""

from oracle import assert_same
from tickcast.plans import deliveries as D
from tickcast.sources import read_forecasts, read_quotes


def test_quote_batches_in_any_order_with_restart(spark, sf0001, tmp_path):
    root = str(tmp_path / "bars")
    quotes = read_quotes(spark, sf0001)
    batches = D.batch_ids(quotes, "published_at", "year")
    assert len(batches) > 2
    backwards = list(reversed(batches))
    half = len(backwards) // 2
    D.merge_quote_batches(spark, quotes, root, backwards[:half])
    # A second job on the same folder stands for a restart; it re-sends one merged batch.
    table = D.merge_quote_batches(spark, quotes, root, [backwards[0], *backwards[half:]])
    assert table.merged_batches() == set(batches)
    assert_same(table.read().drop("month"), sf0001, D.MERGE_QUOTE_DELIVERIES_SQL)


def test_reapplying_a_batch_changes_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "bars")
    quotes = read_quotes(spark, sf0001)
    first = D.batch_ids(quotes, "published_at", "year")[0]
    table = D.merge_quote_batches(spark, quotes, root, [first])
    before = sorted(table.read().collect())
    assert not table.merge(first, D.quote_batch_rows(quotes))
    assert sorted(table.read().collect()) == before


def test_forecast_batches_by_day_in_any_order(spark, sf0001, tmp_path):
    root = str(tmp_path / "forecasts")
    forecasts = read_forecasts(spark, sf0001)
    batches = D.batch_ids(forecasts, "created_at", "day")
    D.merge_forecast_batches(spark, forecasts, root, batches[1::2], "day")
    table = D.merge_forecast_batches(spark, forecasts, root, batches[::-1], "day")
    assert_same(table.read(), sf0001, D.MERGE_FORECAST_SUBMISSIONS_SQL)


def test_a_partition_holding_most_rows_is_written_by_several_tasks(spark, tmp_path):
    import glob

    from pyspark.sql import types as T

    from tickcast.operators.upsert import StoredTable

    schema = T.StructType(
        [T.StructField("k", T.LongType()), T.StructField("v", T.LongType()), T.StructField("part", T.StringType())]
    )
    # Made-up rows: one partition holds 400 keys, the other 3; key 7 arrives twice and the greater v wins.
    rows = [(i, i, "big") for i in range(400)] + [(i, i, "small") for i in range(1000, 1003)] + [(7, 99, "big")]
    root = str(tmp_path / "table")
    table = StoredTable(spark, root, schema, ["k"], ["v"], "part")
    # Adaptive execution would merge these few rows into one file; switch that off to see the spread itself.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert table.merge("b1", spark.createDataFrame(rows, schema))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    big_files = glob.glob(f"{root}/data/*/part=big/*.parquet")
    assert len(big_files) > 1
    got = {(r.k, r.v) for r in table.read().collect()}
    assert len(got) == 403 and (7, 99) in got
    # A fresh object on the same folder (a restarted job) sees the same commits as the writer's cache.
    assert sorted(StoredTable(spark, root, schema, ["k"], ["v"], "part").log()) == sorted(table.log())
    assert not table.merge("b1", spark.createDataFrame(rows, schema))


def test_batch_spans_cover_exactly_one_period():
    import datetime as dt

    assert D.batch_span("year", "2015") == (dt.date(2015, 1, 1), dt.date(2016, 1, 1))
    assert D.batch_span("month", "2015-12") == (dt.date(2015, 12, 1), dt.date(2016, 1, 1))
    assert D.batch_span("month", "2016-02") == (dt.date(2016, 2, 1), dt.date(2016, 3, 1))
    assert D.batch_span("day", "2016-02-29") == (dt.date(2016, 2, 29), dt.date(2016, 3, 1))
