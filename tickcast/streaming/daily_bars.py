"""Daily bars maintained from a stream of quote deliveries.

State is keyed by ``(ticker, trade_date)``: the greatest message so far (by
``published_at``, ``revision``, ``quote_id``) and the set of message ids seen.
There is no watermark: a correction of any age still finds its bar, so no row
is dropped for lateness. In update mode each micro-batch emits the bars it
changed, and they are merged into the stored bar table; because a bar's
winner and message count only ever grow, the greater row always wins the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.functions import folded_ticker, is_weekday, nan_to_null
from tickcast.operators.upsert import StoredTable, batch_name
from tickcast.sources.tables import QUOTES_SCHEMA

STREAM_BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("quote_id", T.LongType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)
BAR_ORDER = ["published_at", "revision", "quote_id", "n_messages"]


def stream_bar_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, STREAM_BAR_SCHEMA, ["ticker", "trade_date"], BAR_ORDER, "month")


def bar_updates(quotes: DataFrame) -> DataFrame:
    """The running bar per ``(ticker, trade_date)`` of a quote stream (or table)."""
    valid = quotes.withColumn("ticker", folded_ticker(F.col("ticker"))).where(
        F.col("ticker").isNotNull() & F.col("trade_date").isNotNull() & is_weekday(F.col("trade_date"))
    )
    best = F.max(F.struct("published_at", "revision", "quote_id", "close", "adj_close")).alias("w")
    return valid.groupBy("ticker", "trade_date").agg(best, F.collect_set("quote_id").alias("ids")).select(
        "ticker",
        "trade_date",
        "w.published_at",
        "w.revision",
        "w.quote_id",
        F.size("ids").cast("long").alias("n_messages"),
        nan_to_null(F.col("w.close")).alias("close"),
        nan_to_null(F.col("w.adj_close")).alias("adj_close"),
        F.date_format("trade_date", "yyyy-MM").alias("month"),
    )


def run_daily_bar_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int = 1) -> StoredTable:
    """Drain the deliveries in ``source_dir`` into the bar table at ``<out_dir>/bars`` and stop.

    The checkpoint lives in ``<out_dir>/checkpoint``; running again with the
    same ``out_dir`` resumes with the deliveries not yet processed.
    """
    table = stream_bar_table(spark, f"{out_dir}/bars")
    stream = spark.readStream.schema(QUOTES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    checkpoint = f"{out_dir}/checkpoint"

    def merge(batch: DataFrame, epoch: int) -> None:
        if not table.merge(batch_name(spark, checkpoint, epoch), batch):
            batch.write.format("noop").mode("overwrite").save()  # the stream's own state must still see the batch

    query = (
        bar_updates(stream.select("quote_id", "ticker", "trade_date", "close", "adj_close", "revision", "published_at"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def final_bars(table: StoredTable) -> DataFrame:
    return table.read().select("ticker", "trade_date", "close", "adj_close", "published_at", "n_messages")
