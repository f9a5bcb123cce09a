"""Random small inputs checked against literal, row-by-row Python versions of the rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, getcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.operators import metrics
from barsmith.schemas import LANDED_LINES, RAW, REQUESTS, STAGED
from tests.helpers import replayed

getcontext().prec = 80
DAY0 = dt.date(2024, 1, 1)
TICKERS = ["A", "B", "C-B"]

staged_row = st.tuples(
    st.sampled_from(TICKERS), st.integers(0, 40),
    st.one_of(st.none(), st.integers(-500, 50000)))


def brute_metrics(rows):
    """Distinct rows; tickers with two different rows on a day left out; windows by position."""
    distinct = set(rows)
    by_key = {}
    for t, d, c in distinct:
        by_key.setdefault((t, d), []).append(c)
    bad = {t for (t, d), cs in by_key.items() if len(cs) > 1}
    out = set()
    for t in {t for t, _, _ in distinct} - bad:
        series = sorted((d, cs[0]) for (tt, d), cs in by_key.items() if tt == t)
        closes = [None if c is None else Decimal(c) / 100 for _, c in series]
        for i, (d, _) in enumerate(series):
            cur = closes[i]
            prev = closes[i - 1] if i > 0 else None
            delta = None if cur is None or prev is None else cur - prev

            def mean(width):
                window = [x for x in closes[max(0, i - width):i] if x is not None]
                if not window:
                    return None
                return (sum(window) / len(window)).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)

            out.add((t, DAY0 + dt.timedelta(days=d), cur, delta, mean(21), mean(51)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(staged_row, max_size=120))
def test_closing_metrics_match_a_literal_computation(spark, rows):
    data = [(DAY0 + dt.timedelta(days=d), None, None if c is None else Decimal(c) / 100, None, None, 1.0, t)
            for t, d, c in rows]
    df = spark.createDataFrame(data, STAGED)
    got = {tuple(r) for r in metrics.closing_metrics(df).collect()}
    want = brute_metrics([(t, d, c) for t, d, c in rows])
    assert got == want
    shuffled = spark.createDataFrame(list(reversed(data)), STAGED).repartition(3)
    assert {tuple(r) for r in metrics.closing_metrics(shuffled).collect()} == got


request_spec = st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 12), st.integers(-2, 8),
                         st.integers(0, 5), st.lists(st.tuples(st.integers(0, 14), st.integers(1, 9)),
                                                     max_size=6), st.booleans())


def sequential_replay(stored, requests):
    """Apply requests one at a time, in (requested_at, request_id) order, to a list of rows."""
    table = list(stored)
    for rid, (ticker, start, length, at, rows, ok) in sorted(
            enumerate(requests), key=lambda x: (x[1][3], x[0])):
        if not ok:
            continue
        lo, hi = DAY0 + dt.timedelta(days=start), DAY0 + dt.timedelta(days=start + length)
        table = [r for r in table if not (r[6] == ticker and r[0] is not None
                                          and lo <= dt.date.fromisoformat(r[0]) < hi)]
        seen = set()
        for day, price in rows:
            if (day, price) in seen:
                continue
            seen.add((day, price))
            table.append(((DAY0 + dt.timedelta(days=day)).isoformat(), float(price), float(price),
                          float(price), float(price), 1.0, ticker))
    return sorted(table, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.integers(0, 14))),
                max_size=12),
       st.lists(request_spec, max_size=5))
def test_range_replace_matches_a_sequential_replay(spark, stored_spec, requests):
    stored = [(None if d is None else (DAY0 + dt.timedelta(days=d)).isoformat(), 1.0, 1.0, 1.0, 1.0, 1.0, t)
              for t, d in stored_spec]
    req_rows, lines = [], []
    for rid, (ticker, start, length, at, rows, ok) in enumerate(requests):
        lo = DAY0 + dt.timedelta(days=start)
        req_rows.append((rid, ticker, lo, lo, lo + dt.timedelta(days=length),
                         dt.datetime(2024, 2, 1) + dt.timedelta(hours=at), "manual"))
        lines.append((rid, 0, "Date,Open,High,Low,Close,Volume,ticker"))
        for n, (day, price) in enumerate(sorted(set(rows))):
            text = (DAY0 + dt.timedelta(days=day)).isoformat()
            lines.append((rid, n + 1, f"{text},{price},{price},{price},{price},1,{ticker}"))
        if not ok:
            # A made-up corrupt line that rejects the whole file.
            lines.append((rid, len(rows) + 1, "not,a,valid,line"))
    raw = spark.createDataFrame(stored, RAW)
    reqs = spark.createDataFrame(req_rows, REQUESTS)
    landed = spark.createDataFrame(lines, LANDED_LINES)
    got = sorted((tuple(r) for r in replayed(raw, reqs, landed).collect()), key=str)
    want = sequential_replay(stored, [(t, s, n, a, sorted(set(r)), ok) for t, s, n, a, r, ok in requests])
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 10_000), st.integers(0, 600), st.integers(0, 90))
def test_backfill_matches_a_full_rebuild_on_random_histories(spark, tmp_path_factory, seed, offset, length):
    """Random histories with gaps, halts and late listings; one random interval is corrected."""
    import random

    from barsmith.plans import jobs
    from barsmith.plans.store import TableStore

    rnd = random.Random(seed)
    start_day = DAY0 - dt.timedelta(days=400)
    raw_rows = []
    for ticker in ["A", "B", "C", "D"]:
        listed = rnd.randint(0, 300)
        halt_from, halt_len = rnd.randint(0, 700), rnd.choice([0, 0, 30, 200])
        for i in range(listed, 760):
            if halt_from <= i < halt_from + halt_len or rnd.random() < 0.3:
                continue
            day = start_day + dt.timedelta(days=i)
            raw_rows.append((day.isoformat(), 1.0, 1.0, 1.0, round(rnd.uniform(1, 500), 2), 1.0, ticker, None))
    raw = spark.createDataFrame(raw_rows, jobs.RAW_STORED)
    store = TableStore(spark, str(tmp_path_factory.mktemp("backfill")))
    store.publish("raw", raw, jobs.month_of_text())
    store.publish("staged", spark.createDataFrame([], STAGED), jobs.month_of_day())
    jobs.build_mart(store, start_day, start_day + dt.timedelta(days=760))
    lo = start_day + dt.timedelta(days=offset)
    hi = lo + dt.timedelta(days=length)
    # Made-up correction: every close in the interval moves by one cent.
    corrected = store.read("raw").withColumn("close", F.when(
        F.to_date("date").between(F.lit(lo), F.lit(hi)), F.col("close") + 0.01).otherwise(F.col("close")))
    store.publish("raw", corrected, jobs.month_of_text())
    got = {tuple(r) for r in jobs.interval_backfill(store, lo, hi).collect()}
    want = {tuple(r) for r in metrics.closing_metrics(store.read("staged")).collect()}
    assert got == want
