"""Jobs that stop, rerun or meet unusual rows still give the result of one clean run."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from barsmith import entrypoints
from barsmith.functions.prices import round_cents
from barsmith.operators import metrics
from barsmith.plans import jobs
from barsmith.plans.store import TableStore
from barsmith.schemas import RAW, REPORT, STAGED
from barsmith.sources.tables import read_table

DAY = dt.date(2024, 1, 1)


def store_at(spark, tmp_path, name="store"):
    return TableStore(spark, str(tmp_path / name))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def stop_before(monkeypatch, number):
    """The ``number``-th manifest from now on is not written; the job fails there."""
    real, seen = TableStore._publish_manifest, []

    def publish(self, *args):
        seen.append(args[0])
        if len(seen) == number:
            raise RuntimeError("stopped for the test")
        return real(self, *args)

    monkeypatch.setattr(TableStore, "_publish_manifest", publish)


@pytest.mark.parametrize("stop", range(1, 7))
def test_replay_stopped_at_any_publish_loses_nothing(spark, tmp_path, monkeypatch, stop):
    lines = spark.createDataFrame([(r, n, text) for r, day in ((1, "2024-01-02"), (2, "2024-01-03")) for n, text in enumerate(
        ["Date,Open,High,Low,Close,Volume,ticker", f"{day},1,1,1,{r},5,A"])], "request_id bigint, line_no int, line string")
    requests = spark.createDataFrame([(r, "A", DAY, DAY + dt.timedelta(9), dt.datetime(2024, 2, r)) for r in (1, 2)],
                                     "request_id bigint, ticker string, range_start date, range_end date, requested_at timestamp")

    def replay(name, stopped):
        store = store_at(spark, tmp_path, name)
        jobs.ensure_raw(store)
        for batch in (1, 2):
            part = lines.where(F.col("request_id") == batch)
            if batch == stopped:
                with monkeypatch.context() as m:
                    stop_before(m, stop)
                    try:
                        jobs.raw_range_replace(store, requests, part)
                    except RuntimeError:
                        pass
            jobs.raw_range_replace(store, requests, part)
        return rows(store.read("raw").select("date", "close", "ticker"))

    assert replay("in-first", 1) == replay("in-second", 2) == replay("never", 0) == [("2024-01-03", 2.0, "A")]


def test_stream_reads_a_table_of_many_files(spark, data_root, tmp_path):
    for name in ("landed_lines", "extract_requests", "raw_bars", "staged_prices", "closing_report"):
        source = read_table(spark, os.path.join(data_root, "sf0.001"), name)
        source.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    one = entrypoints.landing_stream_refresh(spark, os.path.join(data_root, "sf0.001"))
    assert rows(entrypoints.landing_stream_refresh(spark, str(tmp_path))) == rows(one)


def raw_rows(spark, ticker, days):
    return spark.createDataFrame([(d.isoformat(), *[float(c)] * 4, 1.0, ticker) for d, c in days], RAW).withColumn(
        "apply_order", F.lit(None).cast("decimal(38,0)"))


@pytest.mark.parametrize("stop", [0, 1, 2])
def test_backfill_equals_a_rebuild_across_long_gaps_and_after_a_stop(spark, tmp_path, monkeypatch, stop):
    days = [(dt.date(2022, 1, d), d) for d in range(3, 8)] + [(dt.date(2024, 1, 2), 50)] + [(dt.date(2025, 5, d), 2 * d) for d in range(5, 9)]
    store = store_at(spark, tmp_path)
    store.publish("raw", raw_rows(spark, "A", days).unionByName(raw_rows(spark, "B", days)), jobs.month_of_text())
    jobs.build_mart(store, dt.date(2022, 1, 1), dt.date(2025, 12, 31))
    # A loses its only day in the interval; B gets a second, different row for that day.
    changed = (raw_rows(spark, "A", [d for d in days if d[1] != 50]).unionByName(raw_rows(spark, "B", days))
               .unionByName(raw_rows(spark, "B", [(dt.date(2024, 1, 2), 51)])))
    store.publish("raw", changed, jobs.month_of_text())
    if stop:
        with monkeypatch.context() as m:
            stop_before(m, stop)
            with pytest.raises(RuntimeError):
                jobs.interval_backfill(store, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    got = rows(jobs.interval_backfill(store, dt.date(2024, 1, 1), dt.date(2024, 1, 31)))
    assert got == rows(jobs.rebuild_mart(store)) and {r[0] for r in got} == {"A"}


def test_report_text_is_kept_exactly(spark, tmp_path):
    odd = [("  AB ", "2023-02-01", 'say "x", y', "line\nbreak", "", " "), ("C", " 2023-02-01", "1", "2", "3", "4")]
    store = store_at(spark, tmp_path)
    store.publish("report", spark.createDataFrame(odd, REPORT))
    assert rows(jobs.report_range_clear(store, "2023-02-02", "2023-02-03")) == sorted(odd, key=str)
    assert rows(jobs.report_range_clear(store, "2023-02-01", "2023-02-03")) == [odd[1]]


def test_tickers_with_one_batch_id_keep_their_own_rows(spark, tmp_path):
    universe = spark.createDataFrame([("XY-B", True), ("XYB", True)], "ticker string, is_active boolean")
    history = spark.createDataFrame([(t, dt.datetime(2024, 1, 2), c, c, c, c, 1) for t, c in (("XY-B", 1.0), ("XYB", 2.0))],
                                    "ticker string, trade_date timestamp_ntz, open double, high double, low double, close double, volume bigint")
    store = store_at(spark, tmp_path)
    jobs.ensure_raw(store)
    store.create_if_missing("landing_log", jobs.LOG_SCHEMA)
    out = jobs.ingest_quotes(store, universe, history, dt.date(2024, 2, 1), str(tmp_path / "landing"))
    assert rows(out.select("ticker", "close")) == [("XY-B", 1.0), ("XYB", 2.0)]
    landed = spark.read.text(str(tmp_path / "landing" / "files"))
    assert landed.groupBy("ticker").count().collect()[0][1] == 2


def test_an_invalid_stored_date_fails_the_append(spark, tmp_path):
    store = store_at(spark, tmp_path)
    raw_rows(spark, "A", [(DAY, 1)]).withColumn("date", F.lit("2019-02-30")).write.parquet(str(tmp_path / "raw"))
    store.attach("raw", str(tmp_path / "raw"), jobs.RAW_STORED)
    with pytest.raises(Exception, match="2019-02-30"):
        jobs.raw_append(store, spark.createDataFrame([], jobs.LOG_SCHEMA))


def test_a_deleted_row_stays_deleted_after_a_later_replay(spark, tmp_path):
    header = "Date,Open,High,Low,Close,Volume,ticker"
    schema = "request_id bigint, ticker string, range_start date, range_end date, requested_at timestamp"
    requests = spark.createDataFrame([(r, "A", DAY, DAY + dt.timedelta(5), dt.datetime(2024, 2, r)) for r in (1, 2)], schema)
    lines = lambda r, day: spark.createDataFrame([(r, 0, header), (r, 1, f"{day},1,1,1,1,5,A")], jobs.LOG_SCHEMA)
    store = store_at(spark, tmp_path)
    store.publish("raw", raw_rows(spark, "A", [(dt.date(2024, 1, 20), 7)]), jobs.month_of_text())
    jobs.raw_range_replace(store, requests, lines(1, "2024-01-02"))
    gone = requests.limit(1).select("ticker", F.lit(dt.date(2024, 1, 20)).alias("range_start"), F.lit(dt.date(2024, 1, 20)).alias("range_end"))
    assert jobs.raw_range_delete(store, gone).count() == 1
    got = jobs.raw_range_replace(store, requests, lines(2, "2024-01-20"))
    assert 7.0 not in [r.close for r in got.collect()]


def test_prices_round_by_their_exact_value(spark):
    df = spark.createDataFrame([(200.1449999999995,), (761.8449999999999,), (1.005,), (-200.1449999999995,), (0.125,)], "x double")
    assert [str(r[0]) for r in df.select(round_cents("x")).collect()] == ["200.14", "761.85", "1.01", "-200.14", "0.13"]


def test_large_prices_round_by_their_exact_value_too(spark):
    voice = random.Random(4)
    prices = [41939071.47499995, 1e15, 123456789012345.5, 0.0012345678901234565]
    prices += [float(f"{voice.randrange(10 ** (14 - d), 10 ** (15 - d))}.{voice.randrange(10 ** d):0{d}d}5") for d in range(1, 14) for _ in range(150)]
    exact = Context(prec=15, rounding=ROUND_HALF_UP)
    cents = [exact.plus(Decimal(p)).quantize(Decimal("0.01"), ROUND_HALF_UP) for p in prices]
    df = spark.createDataFrame(enumerate(prices), "i int, x double").coalesce(2)
    assert [r[0] for r in df.orderBy("i").select(round_cents("x")).collect()] == cents


def test_grouped_band_average_equals_the_joined_rows(spark):
    """Every row meets each pair of its short and long band; groups average what they meet."""
    closes = [(DAY + dt.timedelta(d), Decimal(f"{10 + d % 7}.{d % 10}0"), 60 if d == 4 else 1 + d % 3) for d in range(12)]
    staged = spark.createDataFrame([(d, c, c, c, c, 1.0, "A") for d, c, n in closes for _ in range(n)], STAGED)
    series = [(d, c) for d, c, n in closes for _ in range(n)]
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for i, (day, close) in enumerate(series):
        delta = close - series[i - 1][1] if i else None
        short, long = ([c for _, c in series[max(0, i - w):i]] for w in (21, 51))
        g = groups[day, close, delta]
        for k, band, times in ((0, short, max(1, len(long))), (2, long, max(1, len(short)))):
            g[k] += sum(band) * times
            g[k + 1] += len(band) * times
    mean = lambda total, n: (Decimal(total) / n).quantize(Decimal("1e-18"), ROUND_HALF_UP) if n else None
    expected = {(day, close, delta, mean(*g[:2]), mean(*g[2:])) for (day, close, delta), g in groups.items()}
    assert {tuple(r)[1:] for r in metrics.grouped_band_average(staged).collect()} == expected


def test_only_touched_months_and_log_buckets_are_rewritten(spark, tmp_path):
    store = store_at(spark, tmp_path)
    staged = [(dt.date(2024, m, 5), None, Decimal(m), None, None, 1.0, "A") for m in (1, 2, 3)]
    store.publish("staged", spark.createDataFrame(staged, STAGED), jobs.month_of_day())
    before = store.partitions("staged")
    assert jobs.drop_overlap(store, "2024-02-01", "2024-02-29").count() == 2
    assert store.partitions("staged") == {m: before[m] for m in ("2024-01", "2024-03")}

    ids = [1, 2, 5000]
    requests = spark.createDataFrame([(r, "A", DAY, DAY + dt.timedelta(5), dt.datetime(2024, 2, 1)) for r in ids],
                                     "request_id bigint, ticker string, range_start date, range_end date, requested_at timestamp")
    header = lambda *files: spark.createDataFrame([(r, 0, "Date,Open,High,Low,Close,Volume,ticker") for r in files], jobs.LOG_SCHEMA)
    jobs.raw_range_replace(store, requests, header(1, 5000))
    logged = store.partitions("landing_log")
    jobs.raw_range_replace(store, requests, header(2, 5000))
    assert store.partitions("landing_log")["5"] == logged["5"] and store.partitions("landing_log")["0"] != logged["0"]
    assert sorted(r.request_id for r in store.read("landing_log").collect()) == ids
