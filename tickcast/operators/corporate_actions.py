"""Corporate actions: resolving amended announcements and adjusting closes for splits and dividends.

Announcements are re-sent when amended; the latest one for a ``(ticker, kind,
ex_date)`` is the effective one. A close on day ``d`` is adjusted by every
effective action with an ex-date after ``d``: a split of ``ratio`` new shares
per old share divides it by ``ratio``; a cash dividend multiplies it by
``1 - amount / c``, ``c`` being the close of the last bar before the ex-date.

Per ticker the actions are few and the bars one per trading day, so both
lookups (the close before each ex-date, and the first ex-date after each bar)
are running window aggregates over one date-ordered stream per ticker rather
than range joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions import nan_to_null
from tickcast.operators.asof import asof_backward

ACTION_KEY = ["ticker", "kind", "ex_date"]
KINDS = ["split", "cash_dividend"]


def resolve_announcements(actions: DataFrame) -> DataFrame:
    """The effective announcement per ``(ticker, kind, ex_date)``: latest ``announced_at``, then highest ``action_id``.

    Returns ``ticker, kind, ex_date, status, value, action_id, announced_at, usable``,
    where ``value`` is the ratio of a split or the amount of a dividend (NaN as
    null) and ``usable`` says it is positive. Repeated ``action_id``s count once.
    """
    raw_value = F.when(F.col("kind") == "split", F.col("ratio")).when(F.col("kind") == "cash_dividend", F.col("amount"))
    latest = F.max(F.struct("announced_at", "action_id", "status", raw_value.alias("value"))).alias("w")
    eff = actions.groupBy(*ACTION_KEY).agg(latest)
    value = nan_to_null(F.col("w.value"))
    return eff.select(
        *ACTION_KEY,
        F.col("w.status").alias("status"),
        value.alias("value"),
        F.col("w.action_id").alias("action_id"),
        F.col("w.announced_at").alias("announced_at"),
        F.coalesce(value > 0, F.lit(False)).alias("usable"),
    )


def effective_actions(resolved: DataFrame) -> DataFrame:
    """Active, usable effective actions: ``ticker, kind, ex_date, value, action_id, announced_at``."""
    keep = (F.col("status") == "active") & F.col("usable") & F.col("kind").isin(*KINDS)
    return resolved.where(keep).select(*ACTION_KEY, "value", "action_id", "announced_at")


def unusable_actions(resolved: DataFrame) -> DataFrame:
    """Active effective announcements whose ratio or amount is missing, NaN or not positive."""
    return resolved.where((F.col("status") == "active") & ~F.col("usable")).withColumn(
        "reason", F.concat(F.lit("unusable_"), F.when(F.col("kind") == "split", "ratio").otherwise("amount"))
    )


def adjustment_terms(effective: DataFrame, bars: DataFrame) -> DataFrame:
    """One multiplicative term per ``(ticker, ex_date)``: the product of that day's split and dividend terms.

    A dividend is ignored (term 1) when the ticker has no bar before the
    ex-date or when ``1 - amount / c`` is not positive.
    """
    dividends = effective.where(F.col("kind") == "cash_dividend")
    prior = asof_backward(dividends, bars, "ticker", "ex_date", "trade_date", "close", "prior_close", inclusive=False)
    with_close = effective.join(prior, ["ticker", "ex_date"], "left")
    dividend_term = 1 - F.col("value") / F.col("prior_close")
    term = (
        F.when(F.col("kind") == "split", 1 / F.col("value"))
        .when(F.col("prior_close").isNotNull() & (dividend_term > 0), dividend_term)
        .otherwise(F.lit(1.0))
    )
    return with_close.groupBy("ticker", "ex_date").agg(F.product(term).alias("term"))


def adjust_closes(bars: DataFrame, terms: DataFrame) -> DataFrame:
    """``factor`` and ``adjusted = close * factor`` for every bar.

    ``factor`` is the product of the terms of all later ex-dates: a running
    product over the ex-dates from the latest backwards, looked up for each bar
    at the first ex-date after it.
    """
    later_first = Window.partitionBy("ticker").orderBy(F.col("ex_date").desc())
    suffix = terms.select(
        "ticker", "ex_date", F.product("term").over(later_first.rowsBetween(Window.unboundedPreceding, 0)).alias("suffix")
    )
    bar_rows = bars.select(
        "ticker", F.col("trade_date").alias("_d"), F.lit(0).alias("_o"), F.lit(None).cast("double").alias("_f"), "close",
        *[c for c in bars.columns if c not in ("ticker", "trade_date", "close")],
    )
    action_rows = suffix.select("ticker", F.col("ex_date").alias("_d"), F.lit(1).alias("_o"), F.col("suffix").alias("_f"))
    stream = bar_rows.unionByName(action_rows, allowMissingColumns=True)
    descending = Window.partitionBy("ticker").orderBy(F.col("_d").desc(), F.col("_o").asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    factor = F.coalesce(F.last("_f", ignorenulls=True).over(descending), F.lit(1.0))
    out = stream.withColumn("factor", factor).where(F.col("_o") == 0)
    return out.select(
        "ticker",
        F.col("_d").alias("trade_date"),
        "close",
        "factor",
        (F.col("close") * F.col("factor")).alias("adjusted"),
        *[c for c in bars.columns if c not in ("ticker", "trade_date", "close")],
    )
