"""Saved metric files are read back from their run folders and averaged per model and ticker."""

import math

from pyspark.sql import functions as F

from tickcast.operators import metrics as m
from tickcast.sources import read_metrics


def _saved_rows():
    # Two runs of made-up metrics, including a row with no values at all and a NaN.
    return [
        ("r1", "AAA", "ARIMA", 1.0, 1.0, 0.5),
        ("r2", "AAA", "ARIMA", 3.0, math.sqrt(3.0), 1.5),
        ("r1", "AAA", "LSTM", None, None, None),
        ("r2", "AAA", "LSTM", 4.0, 2.0, 1.0),
        ("r1", "BBB", "ARIMA", float("nan"), None, 0.25),
        ("r2", "BBB", "ARIMA", 0.5, None, 0.75),
    ]


def _brute_force(rows):
    out = {}
    for run, ticker, model, *vals in rows:
        if all(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            continue
        out.setdefault((model, ticker), []).append(vals)
    expected = {}
    for key, kept in out.items():
        for i, name in enumerate(["MSE", "RMSE", "MAE"]):
            present = [v[i] for v in kept if v[i] is not None]
            mean = sum(present) / len(present) if present else None
            expected[(*key, name)] = (len(kept), mean)
    return expected


def test_summary_matches_brute_force_after_a_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        _saved_rows(), "run_label string, ticker string, model string, mse double, rmse double, mae double"
    )
    path = str(tmp_path / "metrics_csv")
    df.write.option("header", True).partitionBy("run_label").csv(path)
    back = read_metrics(spark, path)
    assert back.count() == len(_saved_rows())
    got = {
        (r.model, r.ticker, r.metric): (r.n_runs, r.value)
        for r in m.summarize_saved(back, ["model", "ticker"]).collect()
    }
    expected = _brute_force(_saved_rows())
    assert got.keys() == expected.keys()
    for key, (n, mean) in expected.items():
        assert got[key][0] == n
        if mean is None:
            assert got[key][1] is None
        elif math.isnan(mean):
            assert math.isnan(got[key][1])
        else:
            assert math.isclose(got[key][1], mean, rel_tol=1e-12)


def test_select_numeric_keeps_keys_and_numbers_only(spark):
    df = spark.createDataFrame([("a", "x", 1, 2.0, "t")], "ticker string, model string, n int, v double, note string")
    df = df.withColumn("day", F.current_date())
    assert m.select_numeric(df, ["ticker", "model"]).columns == ["ticker", "model", "n", "v"]


def test_inferred_types_read_foreign_metric_files(spark, tmp_path):
    path = str(tmp_path / "foreign")
    spark.createDataFrame([("AAA", "ARIMA", 0.2, 0.4, 0.3)], "Ticker string, Algorithm string, MSE double, RMSE double, MAE double").write.option(
        "header", True
    ).csv(path)
    back = read_metrics(spark, path, schema=None)
    assert m.select_numeric(back, ["Algorithm", "Ticker"]).columns == ["Algorithm", "Ticker", "MSE", "RMSE", "MAE"]
