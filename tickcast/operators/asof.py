"""Backward as-of lookup: for each key row, the latest value at or before its date.

Spark has no as-of join, and a range join (``right.d <= left.d``) would pair
every key with every earlier row of its series. Instead the key rows and the
value rows of one series are put in one date-ordered stream and a running
``last(ignorenulls)`` carries the latest value forward, so the work is one sort
per series. Keys are de-duplicated first, so the window holds at most one row
per value date and one per distinct key date of the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(
    keys: DataFrame,
    values: DataFrame,
    by: str,
    key_date: str,
    value_date: str,
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """For each distinct ``(by, key_date)`` of ``keys``, the ``value`` of the latest ``values`` row
    with ``value_date <= key_date`` (``<`` when not ``inclusive``); null when there is none.

    ``values`` rows with a null ``value`` are skipped.
    """
    key_first, value_first = (1, 0) if inclusive else (0, 1)
    k = keys.select(by, key_date).distinct().select(
        F.col(by),
        F.col(key_date).alias("_d"),
        F.lit(key_first).alias("_o"),
        F.lit(None).cast("double").alias("_v"),
    )
    v = values.where(F.col(value).isNotNull()).select(
        F.col(by), F.col(value_date).alias("_d"), F.lit(value_first).alias("_o"), F.col(value).cast("double").alias("_v")
    )
    w = Window.partitionBy(by).orderBy("_d", "_o").rowsBetween(Window.unboundedPreceding, 0)
    stream = k.unionByName(v).withColumn("_last", F.last("_v", ignorenulls=True).over(w))
    return stream.where(F.col("_o") == key_first).select(by, F.col("_d").alias(key_date), F.col("_last").alias(out))
