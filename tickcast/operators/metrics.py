"""Error metrics and their summaries.

All metrics come from one hash aggregate per group (mean squared and absolute
error and a count), aggregated partially on the map side; RMSE is derived from
MSE rather than recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.functions import MODEL_ORDER, model_rank

METRICS = ["mse", "rmse", "mae"]


def error_metrics(pairs: DataFrame, keys: list[str], error: Column) -> DataFrame:
    """``n, mse, rmse, mae`` of ``error`` per ``keys`` over the rows of ``pairs``."""
    e = error.cast("double")
    return (
        pairs.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))
        .select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "mae")
    )


def blended_error(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """The mean of MSE, RMSE and MAE per group, with the smallest and largest of the three."""
    return metrics.select(
        *keys,
        ((F.col("mse") + F.col("rmse") + F.col("mae")) / 3).alias("blended"),
        F.least("mse", "rmse", "mae").alias("low"),
        F.greatest("mse", "rmse", "mae").alias("high"),
    )


def long_metrics(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and metric name ('MSE', 'RMSE', 'MAE'); nulls are kept."""
    renamed = metrics.select(*keys, *[F.col(m).alias(m.upper()) for m in METRICS])
    return renamed.unpivot(keys, [m.upper() for m in METRICS], "metric", "value")


def mean_over(metrics: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Plain mean of each metric per ``keys`` with the number of rows averaged."""
    return metrics.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), *[F.avg(m).alias(m) for m in METRICS]
    )


def select_numeric(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` followed by every numeric column of ``df``; text, date and other columns are left out."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    return df.select(*keys, *numeric)


def drop_empty_rows(df: DataFrame, values: list[str]) -> DataFrame:
    """Drop rows in which every one of ``values`` is null or NaN."""
    return df.dropna(how="all", subset=values)


def summarize_saved(saved: DataFrame, keys: list[str]) -> DataFrame:
    """Average every numeric column of saved metric rows per ``keys``, in long form.

    One row per group and metric name (upper-cased column name) with the number
    of saved rows averaged (``n_runs``). Rows without any value are ignored.
    """
    numeric = select_numeric(saved, keys)
    values = [c for c in numeric.columns if c not in keys]
    means = drop_empty_rows(numeric, values).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"), *[F.avg(c).alias(c.upper()) for c in values]
    )
    return means.unpivot([*keys, "n_runs"], [c.upper() for c in values], "metric", "value")


def best_model(metrics: DataFrame, keys: list[str], by: str = "rmse") -> DataFrame:
    """Per group of ``keys``: the model with the lowest ``by``, ties in model order, and how many were scored."""
    best = F.min(F.struct(F.col(by), model_rank(F.col("model")).alias("r"), F.col("model"))).alias("b")
    return metrics.where(F.col(by).isNotNull()).groupBy(*keys).agg(best, F.count(F.lit(1)).alias("n_models")).select(
        *keys, F.col("b.model").alias("model"), F.col(f"b.{by}").alias(by), "n_models"
    )


def error_quantiles(pairs: DataFrame, keys: list[str], error: Column, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000):
    """Exact count and approximate quantiles (rank error about ``1/accuracy`` of n) of ``error`` per group."""
    q = F.percentile_approx(error, list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def model_columns(df: DataFrame, value: str, names: list[str] | None = None) -> list[Column]:
    """Conditional aggregates that pivot ``value`` into one column per model, in model order."""
    names = names or [m.lower() for m in MODEL_ORDER]
    return [F.max(F.when(F.col("model") == m, F.col(value))).alias(n) for m, n in zip(MODEL_ORDER, names)]


def rank_within(df: DataFrame, partition: list[str], order: list[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
