"""Ingest jobs write what they reject to a quarantine table next to the clean output."""

from pyspark.sql import functions as F

from tickcast.operators import corporate_actions as ca
from tickcast.operators.sheets import parse_sheet_lines
from tickcast.plans import actions, feed, sheets
from tickcast.sources import read_corporate_actions, read_sheet_lines


def test_corporate_action_quarantine_holds_the_unusable_effective_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "actions")
    stored = actions.ingest_corporate_actions(spark, sf001, out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    resolved = ca.resolve_announcements(read_corporate_actions(spark, sf001))
    expected = resolved.where((F.col("status") == "active") & ~F.col("usable")).count()
    assert quarantined.count() == expected
    assert stored.join(quarantined, ["ticker", "kind", "ex_date"], "inner").count() == 0


def test_corporate_action_quarantine_on_made_up_amendments(spark, tmp_path):
    # Made-up announcements: an amendment that loses its amount and a later cancellation.
    rows = [
        (1, "AAA", "cash_dividend", "2015-03-02", None, 0.5, "active", "2015-02-01 10:00:00"),
        (2, "AAA", "cash_dividend", "2015-03-02", None, None, "active", "2015-02-03 10:00:00"),
        (3, "BBB", "split", "2016-01-04", 2.0, None, "active", "2015-12-01 10:00:00"),
        (4, "BBB", "split", "2016-01-04", 2.0, None, "cancelled", "2015-12-02 10:00:00"),
        (3, "BBB", "split", "2016-01-04", 2.0, None, "active", "2015-12-01 10:00:00"),
    ]
    df = spark.createDataFrame(rows, "action_id long, ticker string, kind string, ex_date string, ratio double, "
                               "amount double, status string, announced_at string").select(
        "action_id", "ticker", "kind", F.to_date("ex_date").alias("ex_date"), "ratio", "amount", "status",
        F.to_timestamp("announced_at").alias("announced_at"))
    resolved = ca.resolve_announcements(df)
    assert ca.effective_actions(resolved).count() == 0
    bad = ca.unusable_actions(resolved).collect()
    assert [(r.ticker, r.action_id, r.reason) for r in bad] == [("AAA", 2, "unusable_amount")]


def test_sheet_quarantine_matches_the_rejected_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "sheets")
    sheets.ingest_panel_sheets(spark, sf001, out)
    _, rejects = parse_sheet_lines(read_sheet_lines(spark, sf001))
    assert sorted(spark.read.parquet(f"{out}/quarantine").collect()) == sorted(rejects.collect())


def test_quote_quarantine_keeps_every_rejected_reason(spark, sf001, tmp_path):
    out = str(tmp_path / "quotes")
    feed.ingest_quote_feed(spark, sf001, out)
    reasons = {r.reason for r in spark.read.parquet(f"{out}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"null_ticker", "null_date", "weekend", "bad_close"}
    assert "weekend" in reasons
