"""Text normalisation and formatting expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Canonical model names in the fixed run order of a backtest.
MODEL_ORDER = ["ARIMA", "XGBoost", "Prophet", "LSTM"]


@F.pandas_udf(T.StringType())
def _nfkc_fold(s: pd.Series) -> pd.Series:
    def fold(v):
        if v is None:
            return None
        out = unicodedata.normalize("NFKC", v).strip().upper()
        return out or None

    return s.map({v: fold(v) for v in s.unique()})


def fold_ticker(df: DataFrame, column: str = "ticker") -> DataFrame:
    """Replace ``column`` by its folded form: Unicode NFKC, trimmed, upper case, null when empty.

    Spark has no NFKC function, so the fold runs in Python, but only over the
    distinct spellings (a few per listed symbol, however many rows there are).
    The small spelling map is joined back, broadcast when its size allows.
    """
    spellings = df.select(F.col(column).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    mapping = spellings.withColumn("_folded", _nfkc_fold("_spelling"))
    joined = df.join(mapping, df[column] == mapping["_spelling"], "left")
    return joined.withColumn(column, F.col("_folded")).drop("_spelling", "_folded")


def folded_ticker(col: Column) -> Column:
    """The folded form of a ticker column; each distinct spelling of an Arrow batch is folded once.

    For streams, where the distinct-spelling join of :func:`fold_ticker` is not
    available, and for tables already reduced to few rows.
    """
    return _nfkc_fold(col)


def canonical_model(col: Column) -> Column:
    """Map a submitted model name to its canonical spelling; null for unknown models.

    Names are trimmed and matched without regard to case.
    """
    key = F.lower(F.trim(col))
    out = F.lit(None).cast("string")
    for name in reversed(MODEL_ORDER):
        out = F.when(key == name.lower(), F.lit(name)).otherwise(out)
    return out


def model_rank(col: Column) -> Column:
    """1-based position of a canonical model name in ``MODEL_ORDER``."""
    return F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), col).cast("int")


def percent_text(col: Column) -> Column:
    """``x`` as a percentage: 100 x rounded half-even to two decimals, decimal comma, no grouping."""
    return F.translate(F.call_function("format_number", col * 100, F.lit("0.00")), ".", ",")


def day_month_year(col: Column) -> Column:
    """A date as ``dd/MM/yyyy`` text."""
    return F.date_format(col, "dd/MM/yyyy")


def run_stamp(col: Column) -> Column:
    """A timestamp as a run folder label ``yyyy_MM_dd__HH_mm``."""
    return F.date_format(col, "yyyy_MM_dd__HH_mm")
