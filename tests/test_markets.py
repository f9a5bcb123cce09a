"""Indices, peers and versions of the mart on small rows with gaps, ties and repeated rows."""

import datetime as dt
import random

import numpy as np
import pytest

from barsmith.operators import markets, metrics, revisions
from barsmith.schemas import METRIC_COLUMNS
from tests.helpers import assert_same_rows

RAW = "ticker string, date string, close double"
FIRST = dt.date(2024, 1, 1)


def day(n):
    return FIRST + dt.timedelta(n)


def test_index_of_an_exchange_with_missing_and_conflicting_closes(spark):
    closes = {"A": [100.0, 110.0, float("nan"), 99.0], "B": [0.0, 5.0, 5.0, None], "C": [10.0, 10.0, 20.0, 20.0], "D": [7.0]}
    raw = [(t, str(day(n)), c) for t, own in closes.items() for n, c in enumerate(own)]
    raw += [("C", str(day(2)), 21.0), ("A", str(day(0)), 100.0), ("A", None, 3.0)]
    universe = spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "X"), ("D", None)], "ticker string, exchange string")
    got = markets.exchange_index(spark.createDataFrame(raw, RAW), universe).collect()
    assert_same_rows([tuple(r) for r in got], [
        ("X", day(0), 3, 0, 0, None, 100.0), ("X", day(1), 3, 1, 0, 0.05, 105.0), ("X", day(2), 1, 0, 0, 0.0, 105.0),
        ("X", day(3), 2, 1, 1, 0.45, 152.25), (None, day(0), 1, 0, 0, None, 100.0)])
    with pytest.raises(Exception, match="invalid date"):
        markets.exchange_index(spark.createDataFrame([("A", "2024-02-30", None)], RAW), universe).collect()


def test_peers_across_blocks_equal_a_comparison_of_all_pairs(spark):
    voice = np.random.default_rng(3)
    market = voice.normal(0, 0.01, 90)
    closes = {f"T{i:02}": 50 * np.cumprod(1 + market * (i % 4 - 1) + voice.normal(0, 0.01, 90)) for i in range(14)}
    closes["TWIN"] = 2 * closes["T05"]
    closes["STILL"] = np.full(90, 8.0)  # never changes
    closes["RARE"] = np.where(np.arange(90) < 75, 8.0, 9.0)  # changes once
    closes["BAD"] = np.where(np.arange(90) == 40, 1e9, closes["T01"])  # one absurd price
    raw = [(t, str(day(n)), float(c)) for t, own in closes.items() for n, c in enumerate(own) if (n + len(t) * ord(t[-1])) % 11]
    frame = spark.createDataFrame(raw, RAW)
    changes = {}
    for ticker in closes:
        own = [(d, c) for t, d, c in raw if t == ticker]
        changes[ticker] = {d: c / before - 1 for (_, before), (d, c) in zip(own, own[1:])}
    expected = []
    for ticker, own in changes.items():
        peers = []
        for peer, other in changes.items():
            shared = sorted(own.keys() & other.keys())
            u, v = [own[d] for d in shared], [other[d] for d in shared]
            if peer != ticker and len(shared) >= 65 and len(set(u)) > 1 and len(set(v)) > 1:
                peers.append((-round(np.corrcoef(u, v)[0, 1], 6), peer, len(shared)))
        expected += [(ticker, rank, peer, -r, n) for rank, (r, peer, n) in enumerate(sorted(peers)[:4], 1)]
    assert len({t for t, *_ in expected}) == 17
    for block in (5, 512):
        assert_same_rows([tuple(r) for r in markets.price_peers(frame, k=4, min_days=65, block=block).collect()], expected)
    assert markets.price_peers(frame.limit(0)).collect() == []


def test_known_rows_are_the_metrics_of_the_bars_that_stand(spark):
    voice, at = random.Random(4), lambda n: dt.datetime(2024, 6, 1 + n)
    versions = []
    for ticker in "AB":
        for d in range(70):
            turns = sorted(voice.choices(range(12), k=voice.randrange(2, 6)))
            versions += [(ticker, day(d), at(a), at(b) if b < 11 else None, voice.choice([None, 1.0, 2.0, 2.001]))
                         for a, b in zip(turns, turns[1:]) if a < 11 and voice.random() < 0.8]
    bars = spark.createDataFrame(versions, "ticker string, report_date date, known_from timestamp, known_until timestamp, close double")
    known = revisions.mart_revisions(bars).collect()
    assert all(r.known_until is None or r.known_from < r.known_until for r in known)
    by_day = sorted(known, key=lambda r: (r.ticker, r.report_date, r.known_from))
    for a, b in zip(by_day, by_day[1:]):  # equal neighbours would be one row
        assert (a.ticker, a.report_date, a.known_until, *a[4:]) != (b.ticker, b.report_date, b.known_from, *b[4:])
    stands = lambda since, until, n: since <= at(n) and (until is None or at(n) < until)
    staged = [(f"{t}{n}", d, None if c is None else round(c, 2)) for n in range(12) for t, d, a, b, c in versions if stands(a, b, n)]
    table = (spark.createDataFrame(staged, "ticker string, report_date date, close_price double")
             .selectExpr("ticker", "report_date", "CAST(close_price AS decimal(18,2)) AS close_price", *(f"CAST(NULL AS decimal(18,2)) AS {c}" for c in ("open_price", "high_price", "low_price")),
                         "CAST(NULL AS double) AS volume"))
    expected = [tuple(r) for r in metrics.closing_metrics(table).select(METRIC_COLUMNS).collect()]
    got = [(f"{r.ticker}{n}", r.report_date, *r[4:]) for n in range(12) for r in known if stands(r.known_from, r.known_until, n)]
    assert_same_rows(got, expected)
