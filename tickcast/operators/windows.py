"""Sliding input windows for sequence models.

Windows are cut with ``collect_list`` over a bounded row frame of the
per-ticker window, so each ticker's history is sorted once and every window
is built inside the same task. ``collect_list`` skips nulls, so windows are cut
from filled series; a short window at the start of a series is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _by_ticker():
    return Window.partitionBy("ticker")


def _by_date():
    return Window.partitionBy("ticker").orderBy("ds")


def _history(length: int):
    return F.collect_list("z").over(_by_date().rowsBetween(-length, -1))


def lookback_windows(prepared: DataFrame, length: int = 60) -> DataFrame:
    """One row per training row with ``t >= length``: the previous ``length`` values of ``z``, oldest first, and ``z`` as label."""
    df = prepared.withColumn("x", _history(length))
    return df.where((F.col("split") == "train") & (F.col("t") >= length)).select(
        "ticker", "t", "ds", "x", F.col("z").alias("label")
    )


def inference_windows(prepared: DataFrame, length: int = 60) -> DataFrame:
    """Prediction windows cut from the training tail, one per test step.

    With ``n`` training and ``H`` test rows, step ``h`` takes the ``length``
    values before training row ``n - H + h - 1``. Tickers with
    ``n < H + length`` get no rows. These windows never contain the last
    training value, so each prediction is a one-step forecast of a training day
    that is then compared with a test day.
    """
    n = F.count_if(F.col("split") == "train").over(_by_ticker())
    h = F.count_if(F.col("split") == "test").over(_by_ticker())
    df = prepared.withColumn("x", _history(length)).withColumn("_n", n).withColumn("_h", h)
    keep = (F.col("_n") >= F.col("_h") + length) & (F.col("t") >= F.col("_n") - F.col("_h")) & (F.col("t") < F.col("_n"))
    return df.where(keep).select(
        "ticker", (F.col("t") - (F.col("_n") - F.col("_h")) + 1).cast("int").alias("step"), "x"
    )
