"""Error metrics per run, ticker and model kept current over a stream of forecast submissions.

Each micro-batch is merged into the stored submission table (a resubmission
replaces the earlier value there), then the metrics of just the groups the
batch touched are recomputed from the stored submissions and merged into the
metrics table. Actual prices come from a static bar table that is computed once
when the job starts. Both merges are keyed by the micro-batch, so a replayed
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.operators import metrics as m
from tickcast.operators.forecasts import counted_pairs, priced_bars, with_actuals
from tickcast.operators.upsert import StoredTable, batch_name
from tickcast.plans.deliveries import forecast_batch_rows, forecast_table
from tickcast.session import cut_lineage
from tickcast.sources.tables import FORECASTS_SCHEMA

GROUP = ["run_label", "ticker", "model"]
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("run_label", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("as_of", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
    ]
)


def metric_table(spark: SparkSession, root: str) -> StoredTable:
    """Metrics per group; the row of the latest micro-batch replaces earlier ones."""
    return StoredTable(spark, root, METRIC_SCHEMA, GROUP, ["as_of"], "run_label")


def group_metrics(subs: DataFrame, bars: DataFrame, groups: DataFrame, as_of: int) -> DataFrame:
    """Metrics of ``groups`` from their stored submissions; a group without a scorable pair gets ``n = 0``."""
    pairs = counted_pairs(with_actuals(subs.join(groups, GROUP, "left_semi"), bars))
    scored = m.error_metrics(pairs, GROUP, F.col("actual") - F.col("yhat"))
    return groups.join(scored, GROUP, "left").select(
        *GROUP,
        F.lit(as_of).cast("long").alias("as_of"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mse",
        "rmse",
        "mae",
    )


def run_forecast_score_stream(
    spark: SparkSession, source_dir: str, quotes: DataFrame, out_dir: str, files_per_trigger: int = 1
) -> StoredTable:
    """Drain the submissions in ``source_dir``, keeping ``<out_dir>/metrics`` current, and stop."""
    bars = cut_lineage(priced_bars(quotes))
    subs_table = forecast_table(spark, f"{out_dir}/submissions")
    metrics = metric_table(spark, f"{out_dir}/metrics")
    stream = spark.readStream.schema(FORECASTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    checkpoint = f"{out_dir}/checkpoint"

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = forecast_batch_rows(batch).persist()
        try:
            name = batch_name(spark, checkpoint, epoch)
            subs_table.merge(name, rows)
            groups = rows.select(*GROUP).distinct()
            runs = [r[0] for r in groups.select("run_label").distinct().collect()]
            as_of = max((r[0] for r in metrics.log()), default=-1) + 1
            metrics.merge(name, group_metrics(subs_table.read(runs), bars, groups, as_of))
        finally:
            rows.unpersist()

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return metrics


def final_scores(table: StoredTable) -> DataFrame:
    return table.read().where(F.col("n") > 0).select(*GROUP, "n", "mse", "rmse", "mae")
