"""Hand-checkable cases for the metrics, rounding, staging and range operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barsmith.functions.naming import batch_id, lookback_start
from barsmith.functions.prices import round_cents
from barsmith.functions.text import double_text
from barsmith.operators import metrics, staging
from barsmith.plans import jobs
from barsmith.schemas import RAW, REQUESTS, STAGED, LANDED_LINES
from barsmith.sources import landing
from tests.helpers import replayed, store_of

D = Decimal


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def staged_rows(ticker, closes, start=dt.date(2024, 1, 1)):
    days = weekdays(start, len(closes))
    return [(d, None, None if c is None else D(c).quantize(D("0.01")), None, None, 1.0, ticker)
            for d, c in zip(days, closes)]


@pytest.fixture()
def ramp(spark):
    rows = staged_rows("RAMP", range(1, 61)) + staged_rows("OTHER", [500 - i for i in range(60)])
    return spark.createDataFrame(rows, STAGED)


def by_row(df, ticker):
    return {i + 1: r for i, r in enumerate(
        df.where(F.col("ticker") == ticker).orderBy("report_date").collect())}


def test_ramp_metrics(ramp):
    got = by_row(metrics.closing_metrics(ramp), "RAMP")
    expected = {1: (None, None, None), 2: ("1.00", "1", "1"), 3: ("1.00", "1.5", "1.5"),
                6: ("1.00", "3", "3"), 22: ("1.00", "11", "11"), 23: ("1.00", "12", "11.5"),
                52: ("1.00", "41", "26"), 53: ("1.00", "42", "27"), 60: ("1.00", "49", "34")}
    for i, (delta, a20, a50) in expected.items():
        r = got[i]
        assert r.close_price == D(i)
        assert (r.close_price__dod_delta, r.close_price__avg_prev20days, r.close_price__avg_prev50days) == (
            None if delta is None else D(delta), None if a20 is None else D(a20),
            None if a50 is None else D(a50))
    assert got[22].report_date == dt.date(2024, 1, 30)
    assert got[52].report_date == dt.date(2024, 3, 12)


def test_ramp_windows_equal_joins_and_grouping(ramp):
    windows = metrics.closing_metrics(ramp).collect()
    grouped = metrics.grouped_band_average(ramp).collect()
    assert sorted(windows) == sorted(grouped)
    prev = {(r.ticker, r.report_date): r for r in metrics.previous_row_join(ramp).collect()}
    for r in windows:
        p = prev[(r.ticker, r.report_date)]
        want = None if p.prev_close_price is None else r.close_price - p.prev_close_price
        assert r.close_price__dod_delta == want
    band = metrics.band_join(ramp, 21).groupBy("ticker", "report_date").agg(
        F.avg(F.col("band_close_price").cast("decimal(34,14)")).alias("m")).collect()
    means = {(r.ticker, r.report_date): r.m for r in band}
    for r in windows:
        m = means[(r.ticker, r.report_date)]
        assert (m is None and r.close_price__avg_prev20days is None) or abs(
            m - r.close_price__avg_prev20days) < D("1e-12")


def test_band_join_row_counts(ramp):
    n = 60
    for width in (21, 51):
        got = metrics.band_join(ramp, width).where("ticker = 'RAMP'").count()
        assert got == 1 + sum(min(i - 1, width) for i in range(2, n + 1))


def test_tickers_do_not_affect_each_other(spark, ramp):
    alone = spark.createDataFrame(staged_rows("RAMP", range(1, 61)), STAGED)
    a = metrics.closing_metrics(alone).collect()
    b = metrics.closing_metrics(ramp).where("ticker = 'RAMP'").collect()
    assert sorted(a) == sorted(b)


def test_null_close_keeps_its_place(spark):
    df = spark.createDataFrame(staged_rows("N", ["10", None, "14", "15"]), STAGED)
    got = [tuple(r)[3:] for r in metrics.closing_metrics(df).orderBy("report_date").collect()]
    assert [g[0] for g in got] == [None, None, None, D("1")]
    assert [g[1] for g in got] == [None, D(10), D(10), D(12)]
    assert [g[2] for g in got] == [None, D(10), D(10), D(12)]
    doubles = metrics.closing_metrics(df, as_double=True).orderBy("report_date").collect()
    assert [r.close_price__avg_prev20days for r in doubles] == [None, 10.0, 10.0, 12.0]


def test_exact_mean_rounds_half_up_at_18_places(spark):
    # Thirds and sevenths give non-terminating means; check against Python's decimal module.
    from decimal import ROUND_HALF_UP, getcontext
    getcontext().prec = 60
    closes = ["1.00", "2.00", "2.00", "0.01", "-5.00", "3.33", "7.77"]
    df = spark.createDataFrame(staged_rows("M", closes), STAGED)
    got = [r.close_price__avg_prev20days for r in metrics.closing_metrics(df).orderBy("report_date").collect()]
    for i in range(1, len(closes)):
        prev = [D(c) for c in closes[:i]]
        want = (sum(prev) / len(prev)).quantize(D("1e-18"), rounding=ROUND_HALF_UP)
        assert got[i] == want


def test_conflicting_dates_reject_the_ticker_and_copies_count_once(spark):
    rows = staged_rows("DUP", ["1", "2", "3"]) + staged_rows("DUP", ["1"])  # exact copy of day 1
    rows += staged_rows("BAD", ["1", "2"]) + staged_rows("BAD", ["9"])  # two closes on day 1
    df = spark.createDataFrame(rows, STAGED)
    out = metrics.closing_metrics(df).collect()
    assert {r.ticker for r in out} == {"DUP"}
    assert len(out) == 3
    rejected = metrics.rejected_dates(df).collect()
    assert [(r.ticker, r.report_date) for r in rejected] == [("BAD", dt.date(2024, 1, 1))]
    dups = {(r.ticker, r.rows, r.distinct_rows) for r in metrics.staged_duplicate_dates(df).collect()}
    assert dups == {("DUP", 2, 1), ("BAD", 2, 2)}


@pytest.mark.parametrize("value,expected", [
    (0.125, "0.13"), (1.005, "1.01"), (-1.005, "-1.01"), (761.8449999999999, "761.85"),
    (10.994999885559082, "10.99"), (0.004, "0.00"), (None, None), (float("nan"), None),
    (float("inf"), None), (float("-inf"), None)])
def test_round_cents(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    got = df.select(round_cents("x").alias("r")).first().r
    assert got == (None if expected is None else D(expected))


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_interval_bounds(spark):
    raw = raw_frame(spark, [("2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
                            ("2024-01-03", 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
                            (None, 1.0, 1.0, 1.0, 1.0, 1.0, "A")])
    one = staging.interval_filter(raw, "2024-01-03", "2024-01-03").collect()
    assert [r.date for r in one] == ["2024-01-03"]
    assert staging.interval_filter(raw, "2024-01-04", "2024-01-02").count() == 0


@pytest.mark.parametrize("bad", ["2024-02-30", "2024", "2024-2-3", " 2024-01-01"])
def test_invalid_date_text_fails_the_job(spark, bad):
    raw = raw_frame(spark, [(bad, 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
                            ("2024-01-03", 1.0, 1.0, 1.0, 1.0, 1.0, "B")])
    with pytest.raises(PySparkException):
        staging.stage_prices(raw, "2024-01-01", "2024-12-31").collect()
    with pytest.raises(PySparkException):
        staging.parse_trade_date(raw).collect()


def test_restaging_is_idempotent_and_append_doubles(spark):
    raw = raw_frame(spark, [("2024-01-02", 1.0, 2.0, 0.5, 1.5, 10.0, "A")])
    empty = spark.createDataFrame([], STAGED)
    once = staging.stage_interval(empty, raw, "2024-01-01", "2024-01-31")
    twice = staging.stage_interval(once, raw, "2024-01-01", "2024-01-31")
    assert sorted(once.collect()) == sorted(twice.collect())
    doubled = staging.staging_append(staging.staging_append(empty, raw, "2024-01-01", "2024-01-31"),
                                     raw, "2024-01-01", "2024-01-31")
    assert doubled.count() == 2


def test_batch_id_and_lookback(spark):
    df = spark.createDataFrame([("BRK-B", dt.date(2024, 6, 30))], "ticker string, as_of date")
    r = df.select(lookback_start("as_of").alias("s"),
                  batch_id("ticker", lookback_start("as_of"), "as_of").alias("b")).first()
    assert r.s == dt.date(2023, 2, 16)
    assert r.b == "BRKB__20230216_20240630"


def test_double_text_is_shortest_plain_decimal(spark):
    values = [46.3872184753418, 3.0, 1e7, 1.5e-5, 123456789012.0, -0.25, 0.1 + 0.2, 1e-3, 9.999e-4]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(double_text("x").alias("t")).collect()]
    for v, t in zip(values, got):
        assert "e" not in t.lower()
        assert float(t) == v
        assert t == format(D(repr(v)), "f") or t == format(D(repr(v)), "f") + ".0"


# Range replacement: ticker A on January 2-5 plus a NULL-date row, ticker B on January 3.
STORED = [("2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, "A"), ("2024-01-03", 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
          ("2024-01-04", 1.0, 1.0, 1.0, 1.0, 1.0, "A"), ("2024-01-05", 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
          (None, 1.0, 1.0, 1.0, 1.0, 1.0, "A"), ("2024-01-03", 1.0, 1.0, 1.0, 1.0, 1.0, "B")]
HEADER = "Date,Open,High,Low,Close,Volume,ticker"


def request(spark, rid=1, at="2024-01-06 00:00:00"):
    return spark.createDataFrame(
        [(rid, "A", dt.date(2024, 1, 5), dt.date(2024, 1, 3), dt.date(2024, 1, 5),
          dt.datetime.fromisoformat(at), "manual")], REQUESTS)


def file_lines(spark, rid, data):
    rows = [(rid, 0, HEADER)] + [(rid, i + 1, line) for i, line in enumerate(data)]
    return spark.createDataFrame(rows, LANDED_LINES)


@pytest.mark.parametrize("data,expected", [
    (["2024-01-03,2,2,2,2,2,A", "2024-01-04,2,2,2,2,2,A"], 6),
    (["2024-01-03,2,2,2,2,2,A"], 5),
    ([], 4),
])
def test_range_replacement_cases(spark, data, expected):
    raw = raw_frame(spark, STORED)
    req = request(spark)
    lines = file_lines(spark, 1, data)
    once = replayed(raw, req, lines)
    got = once.collect()
    assert len(got) == expected
    assert ("2024-01-03", 1.0, 1.0, 1.0, 1.0, 1.0, "B") in [tuple(r) for r in got]
    assert any(r.date is None for r in got)
    assert not any(r.ticker == "A" and r.date in ("2024-01-03", "2024-01-04") and r.open == 1.0 for r in got)
    twice = replayed(once, req, lines)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, got), key=str)


def test_bad_file_changes_nothing(spark):
    raw = raw_frame(spark, STORED)
    # Made-up landed file whose second line has eight fields.
    lines = file_lines(spark, 1, ["2024-01-03,2,2,2,2,2,A", "2024-01-04,2,2,2,2,2,0.5,A"])
    out = replayed(raw, request(spark), lines)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(STORED, key=str)
    rejected = landing.rejected_files(lines).collect()
    assert [(r.request_id, r.first_bad_line) for r in rejected] == [(1, 2)]


def test_later_request_wins_and_order_is_by_request_time(spark):
    raw = raw_frame(spark, STORED)
    reqs = request(spark, 1, "2024-01-06 00:00:00").unionByName(request(spark, 2, "2024-01-07 00:00:00"))
    lines = (file_lines(spark, 2, ["2024-01-03,3,3,3,3,3,A"])
             .unionByName(file_lines(spark, 1, ["2024-01-03,2,2,2,2,2,A", "2024-01-04,2,2,2,2,2,A"])))
    got = {(r.date, r.open) for r in replayed(raw, reqs, lines).where("ticker = 'A'").collect()}
    assert got == {("2024-01-02", 1.0), ("2024-01-03", 3.0), ("2024-01-05", 1.0), (None, 1.0)}


def test_range_delete_is_inclusive_and_spares_null_dates(spark):
    raw = raw_frame(spark, STORED)
    out = jobs.raw_range_delete(store_of(raw), request(spark)).collect()
    assert {(r.ticker, r.date) for r in out} == {("A", "2024-01-02"), ("A", None), ("B", "2024-01-03")}


def test_jdbc_slices_cover_the_range_once():
    from barsmith.sources.jdbc import month_slices, slice_predicates
    slices = month_slices(dt.date(2024, 1, 15), dt.date(2024, 3, 3))
    assert slices == [(dt.date(2024, 1, 15), dt.date(2024, 2, 1)), (dt.date(2024, 2, 1), dt.date(2024, 3, 1)),
                      (dt.date(2024, 3, 1), dt.date(2024, 3, 4))]
    assert month_slices(dt.date(2024, 3, 1), dt.date(2024, 2, 1)) == []
    assert slice_predicates("report_date", dt.date(2024, 12, 5), dt.date(2024, 12, 31)) == [
        "report_date >= DATE '2024-12-05' AND report_date < DATE '2025-01-01'"]


def test_landed_files_read_back_to_the_normalized_rows(spark, data_root):
    """Writing landed files and loading them again gives back the provider rows."""
    import os
    from barsmith.sources import provider
    from barsmith.sources.tables import read_table
    folder = os.path.join(data_root, "odd")
    requests = read_table(spark, folder, "extract_requests")
    normalized = provider.normalize_provider_bars(
        provider.quote_history_source(requests, read_table(spark, folder, "provider_history")))
    files = landing.landing_files(requests, normalized)
    winners = landing.landing_files(requests, normalized).where("line_no = 0").count()
    assert winners == requests.select(batch_id("ticker", "range_start", "range_end")).distinct().count()
    headers = files.where("line_no = 0").select("line").distinct().collect()
    assert [r.line for r in headers] == [landing.LANDING_HEADER]
    # Re-read every file through the loader, keyed by batch id instead of request id.
    ids = files.select("batch_id").distinct().withColumn("request_id", F.xxhash64("batch_id"))
    as_lines = files.join(ids, "batch_id").select("request_id", "line_no", "line", "batch_id")
    loaded = landing.landing_csv_read(as_lines.drop("batch_id"))
    assert loaded.count() == files.where("line_no > 0").count()
    named = requests.select("request_id", batch_id("ticker", "range_start", "range_end").alias("batch_id"),
                            landing.apply_order("requested_at", "request_id").alias("o"))
    last = named.groupBy("batch_id").agg(F.max_by("request_id", "o").alias("request_id"))
    want = (normalized.join(last, "request_id")
            .select("date", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
                    "volume", "ticker"))
    got = loaded.select("date", "open", "high", "low", "close", "volume", "ticker")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_one_mart_equals_the_union_of_per_ticker_results(spark, data_root):
    import os
    from barsmith.sources.tables import read_table
    staged = read_table(spark, os.path.join(data_root, "odd"), "staged_prices")
    tickers = [r.ticker for r in staged.select("ticker").distinct().collect()]
    per_ticker = [metrics.closing_metrics(staged.where(F.col("ticker") == t)) for t in tickers]
    together = metrics.mart(metrics.closing_metrics(staged))
    union = metrics.mart(metrics.union_tickers(per_ticker))
    assert sorted(map(tuple, together.collect()), key=str) == sorted(map(tuple, union.collect()), key=str)
