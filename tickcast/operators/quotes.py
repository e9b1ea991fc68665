"""Validation and de-duplication of the raw quote feed.

The feed repeats messages, corrects bars with later revisions and, for busy
symbols, sends many snapshots per day. Every job that needs prices goes through
the same three steps:

1. fold the ticker (NFKC, trim, upper case) and reject rows with no ticker,
   no date or a weekend date;
2. pick one winning message per ``(ticker, trade_date)``: latest
   ``published_at``, then highest ``revision``, then highest ``quote_id``;
3. treat NaN prices as missing.

The winner is chosen with a ``max`` over a struct whose leading fields are the
ordering keys, which Spark aggregates partially before the shuffle, so a hot
symbol with many snapshots per day is collapsed on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions import fold_ticker, folded_ticker, is_weekday, nan_to_null

# Ordering of competing messages for one bar: the greatest wins.
MESSAGE_ORDER = ["published_at", "revision", "quote_id"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
SHARES_OF_A_BAR = 16

# Reasons a message does not become a clean bar, in the order they are judged.
REJECT_REASONS = ["null_ticker", "null_date", "weekend", "superseded", "bad_close", "accepted"]


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Fold tickers and add ``invalid_reason``: null_ticker, null_date, weekend, or null when valid."""
    q = fold_ticker(quotes)
    reason = (
        F.when(F.col("ticker").isNull(), F.lit("null_ticker"))
        .when(F.col("trade_date").isNull(), F.lit("null_date"))
        .when(~is_weekday(F.col("trade_date")), F.lit("weekend"))
    )
    return q.withColumn("invalid_reason", reason)


def valid_quotes(quotes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a folded, non-empty ticker and a Monday-to-Friday date.

    ``columns`` prunes the feed before the ticker fold so that wide free-text
    columns are never read unless asked for.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["ticker", "trade_date", *MESSAGE_ORDER, *columns]))
        quotes = quotes.select(*keep)
    return validate_quotes(quotes).where(F.col("invalid_reason").isNull()).drop("invalid_reason")


def _bars(winners: DataFrame, columns: list[str]) -> DataFrame:
    """Unpack the winning messages ``w``, with NaN prices as null."""
    values = [(nan_to_null(F.col(f"w.{c}")) if c in PRICE_COLUMNS else F.col(f"w.{c}")).alias(c) for c in columns]
    return winners.select("ticker", "trade_date", *values)


def daily_bars(quotes: DataFrame, columns: list[str], start=None, end=None, tasks: int | None = None) -> DataFrame:
    """Winning valid message per ticker and weekday, optionally for days in ``[start, end)``.

    The feed is read once: winners are picked per raw spelling and day first, and only those few rows are folded and
    compared again, since the best of the spellings' winners is the best message of the ticker.

    With ``tasks`` every step runs in that many tasks, whatever the session's number of shuffle partitions, and the bars
    come partitioned by ticker. A bar's messages are then dealt into shares, so that a busy bar does not meet in one task.
    """
    raw = quotes.where(is_weekday(F.col("trade_date")))
    if start is not None:
        raw = raw.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        raw = raw.where(F.col("trade_date") < F.lit(end))
    fields = list(dict.fromkeys([*MESSAGE_ORDER, *[c for c in columns if c not in ("ticker", "trade_date")]]))
    bar = ["ticker", "trade_date"]
    if tasks is not None:
        raw = raw.select(*bar, *fields, (F.monotonically_increasing_id() % SHARES_OF_A_BAR).alias("share"))
        bar.append("share")
        raw = raw.repartition(tasks, *bar)
    by_spelling = raw.groupBy(*bar).agg(F.max(F.struct(*fields)).alias("w"))
    folded = by_spelling.withColumn("ticker", folded_ticker(F.col("ticker"))).where(F.col("ticker").isNotNull())
    if tasks is not None:
        folded = folded.repartition(tasks, "ticker")
    return _bars(folded.groupBy("ticker", "trade_date").agg(F.max("w").alias("w")), fields)


def quotes_of(quotes: DataFrame, tickers: list[str]) -> DataFrame:
    """Messages of the chosen tickers only, however they are spelt.

    A first pass over the ticker column finds the spellings in use; the result filters on those, so the filter reaches
    the storage scan and skips the parts of a table that hold none of them.
    """
    spellings = quotes.select("ticker").distinct().where(folded_ticker(F.col("ticker")).isin(tickers)).collect()
    return quotes.where(F.col("ticker").isin([r["ticker"] for r in spellings]))


def quoted_days(quotes: DataFrame, start=None, end=None) -> tuple | None:
    """First and last weekday in ``[start, end)`` with a valid message, the number of spellings of tickers and that of messages.

    None without any valid message.

    Reads tickers and dates alone; each spelling of a ticker is folded once.
    """
    raw = quotes.where(is_weekday(F.col("trade_date")))
    if start is not None:
        raw = raw.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        raw = raw.where(F.col("trade_date") < F.lit(end))
    spans = raw.groupBy("ticker").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"), F.count("*").alias("n"))
    days = spans.where(folded_ticker(F.col("ticker")).isNotNull()).agg(F.min("first"), F.max("last"), F.count("*"), F.sum("n")).first()
    return None if days[0] is None else tuple(days)


def distinct_messages(quotes: DataFrame) -> DataFrame:
    """One row per ``quote_id``.

    Rows with one ``quote_id`` are copies of one message. The de-duplication is
    a hash aggregate, so copies collapse on the map side before the shuffle and
    a message copied many times never reaches one task whole.
    """
    return quotes.dropDuplicates(["quote_id"])


def classify_messages(quotes: DataFrame, columns: list[str]) -> DataFrame:
    """Label every distinct message with the first reason in ``REJECT_REASONS`` that applies.

    A message is ``superseded`` when it is not the winner of its bar and
    ``bad_close`` when it is the winner but its close is null, NaN, zero or
    negative. Copies of one ``quote_id`` are kept once. Adds ``reason`` and
    ``is_winner``.

    Winners come from a partially aggregated ``max`` per bar and are matched
    back by ``quote_id``, which is unique on both sides, so neither a bar with
    many snapshots nor a ticker with a large share of the feed concentrates in
    one task (a window over the bar would hold all of its messages at once).
    """
    keep = list(dict.fromkeys(["quote_id", "ticker", "trade_date", *MESSAGE_ORDER, "close", *columns]))
    msgs = distinct_messages(validate_quotes(quotes.select(*keep)))
    best = F.max(F.struct(*[F.col(c) for c in MESSAGE_ORDER])).alias("w")
    winners = (
        msgs.where(F.col("invalid_reason").isNull())
        .groupBy("ticker", "trade_date")
        .agg(best)
        .select(F.col("w.quote_id").alias("quote_id"), F.lit(True).alias("is_winner"))
    )
    close = nan_to_null(F.col("close"))
    reason = F.coalesce(
        F.col("invalid_reason"),
        F.when(~F.col("is_winner"), F.lit("superseded"))
        .when(close.isNull() | (close <= 0), F.lit("bad_close"))
        .otherwise(F.lit("accepted")),
    )
    return (
        msgs.join(winners, "quote_id", "left")
        .withColumn("is_winner", F.coalesce(F.col("is_winner"), F.lit(False)))
        .withColumn("reason", reason)
        .drop("invalid_reason")
    )


def reject_counts(classified: DataFrame) -> DataFrame:
    """Number of distinct ``quote_id`` per reason."""
    return classified.groupBy("reason").agg(F.countDistinct("quote_id").alias("n_rows"))


def clean_bars(classified: DataFrame, columns: list[str]) -> DataFrame:
    """The winning message of every bar, NaN prices as null and ``close_ok`` for a usable close."""
    winners = classified.where(F.col("is_winner"))
    cols = [F.col("ticker"), F.col("trade_date")]
    for c in columns:
        cols.append((nan_to_null(F.col(c)) if c in PRICE_COLUMNS else F.col(c)).alias(c))
    close = nan_to_null(F.col("close"))
    cols.append(F.coalesce(close > 0, F.lit(False)).alias("close_ok"))
    return winners.select(*cols)


def revision_history(quotes: DataFrame) -> DataFrame:
    """Version history of every bar that received at least two distinct messages.

    Versions are numbered from 1 by ``published_at``, ``revision``, ``quote_id``;
    the last is current. Copies of one message count once: they are collapsed
    on the map side before the bar window, which then holds the distinct
    messages of one ticker and day, a number set by the vendor's publishing
    rate rather than by the size of the feed.
    """
    cols = ["close", "adj_close"]
    valid = distinct_messages(valid_quotes(quotes, ["quote_id", *cols]))
    bar = Window.partitionBy("ticker", "trade_date")
    msgs = (
        valid.withColumn("version", F.row_number().over(bar.orderBy(*MESSAGE_ORDER)))
        .withColumn("n_versions", F.count(F.lit(1)).over(bar))
        .where(F.col("n_versions") >= 2)
    )
    return msgs.select(
        "ticker",
        "trade_date",
        F.col("version").cast("int").alias("version"),
        (F.col("version") == F.col("n_versions")).alias("is_current"),
        nan_to_null(F.col("close")).alias("close"),
        nan_to_null(F.col("adj_close")).alias("adj_close"),
        "revision",
        "published_at",
        "quote_id",
    )


def daily_ticker_counts(quotes: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per trade date: estimated distinct tickers (HyperLogLog++) and exact distinct messages.

    The two are counted apart: in one aggregate with the exact count, Spark would keep a sketch of 13 KB for every message.
    A day's tickers meet in one task, each spelling once, so there is one sketch for each day.
    """
    valid = valid_quotes(quotes, [])
    messages = valid.groupBy("trade_date").agg(F.countDistinct("quote_id").alias("n_rows"))
    tickers = valid.select("trade_date", "ticker").distinct().repartition("trade_date")
    estimates = tickers.groupBy("trade_date").agg(F.approx_count_distinct("ticker", rsd=relative_error).alias("n_tickers"))
    return estimates.join(messages, "trade_date").select("trade_date", "n_tickers", "n_rows")
