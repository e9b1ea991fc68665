"""Every distinct quote message gets one verdict, however often it was copied."""

import datetime as dt
import math

from tickcast.operators import quotes as q


def _feed():
    # Made-up feed: one message copied 200 times, competing revisions, a weekend row,
    # a row without ticker, a winner with a NaN close and a lower-case ticker spelling.
    mon, tue, sat = dt.date(2019, 1, 7), dt.date(2019, 1, 8), dt.date(2019, 1, 12)
    t0 = dt.datetime(2019, 1, 7, 18, 0)
    later = dt.datetime(2019, 1, 7, 19, 0)
    rows = [(1, "AAA", mon, 10.0, 0, t0)] * 200
    rows += [
        (2, "AAA", mon, 11.0, 1, t0),
        (3, " aaa ", mon, 12.0, 0, later),
        (4, "AAA", tue, float("nan"), 0, t0),
        (5, "BBB", sat, 5.0, 0, t0),
        (6, None, mon, 5.0, 0, t0),
        (7, "BBB", tue, 7.0, 0, t0),
        (8, "BBB", tue, 6.0, 2, t0),
    ]
    return rows


def _brute_force(rows):
    distinct = {r[0]: r for r in rows}
    bars = {}
    for qid, ticker, day, close, rev, pub in distinct.values():
        t = ticker.strip().upper() if ticker else None
        if t and day.weekday() < 5:
            bars.setdefault((t, day), []).append((pub, rev, qid))
    winners = {max(v)[2] for v in bars.values()}
    out = {}
    for qid, ticker, day, close, rev, pub in distinct.values():
        if not ticker or not ticker.strip():
            out[qid] = "null_ticker"
        elif day.weekday() >= 5:
            out[qid] = "weekend"
        elif qid not in winners:
            out[qid] = "superseded"
        elif close is None or math.isnan(close) or close <= 0:
            out[qid] = "bad_close"
        else:
            out[qid] = "accepted"
    return out


def test_each_distinct_message_gets_the_brute_force_verdict(spark):
    df = spark.createDataFrame(
        _feed(), "quote_id long, ticker string, trade_date date, close double, revision int, published_at timestamp"
    )
    got = q.classify_messages(df, [])
    rows = got.collect()
    assert len(rows) == len({r[0] for r in _feed()})
    assert {r.quote_id: r.reason for r in rows} == _brute_force(_feed())
    counts = {r.reason: r.n_rows for r in q.reject_counts(got).collect()}
    assert counts == {"accepted": 2, "superseded": 3, "bad_close": 1, "weekend": 1, "null_ticker": 1}


def test_clean_bars_hold_one_winner_per_bar(spark):
    df = spark.createDataFrame(
        _feed(), "quote_id long, ticker string, trade_date date, close double, revision int, published_at timestamp"
    )
    bars = q.clean_bars(q.classify_messages(df, ["close"]), ["close"]).collect()
    assert sorted((b.ticker, b.trade_date.isoformat(), b.close, b.close_ok) for b in bars if b.close is not None) == [
        ("AAA", "2019-01-07", 12.0, True),
        ("BBB", "2019-01-08", 6.0, True),
    ]
    assert len(bars) == 3


def test_daily_counts_keep_one_sketch_a_day(spark):
    df = spark.createDataFrame(
        _feed(), "quote_id long, ticker string, trade_date date, close double, revision int, published_at timestamp"
    )
    counts = q.daily_ticker_counts(df)
    assert {tuple(r) for r in counts.collect()} == {(dt.date(2019, 1, 7), 1, 3), (dt.date(2019, 1, 8), 2, 3)}
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("quote_id" in line for line in sketches)
