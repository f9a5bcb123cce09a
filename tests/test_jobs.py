"""Persisted jobs: reruns, failures, incremental runs, streaming and catch-up."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barsmith.operators import metrics
from barsmith.plans import jobs
from barsmith.plans.store import TableStore
from barsmith.schemas import RAW_COLUMNS, STAGED_COLUMNS
from barsmith.sources.tables import read_table, table_path
from barsmith.streaming.landing_stream import landing_stream_refresh, rejected_landed_files
from tests.helpers import replayed


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def store(spark, tmp_path, folder):
    s = TableStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:6]}"))
    s.attach("raw", table_path(folder, "raw_bars"), jobs.RAW_STORED)
    s.attach("staged", table_path(folder, "staged_prices"))
    s.attach("report", table_path(folder, "closing_report"))
    return s


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stage_interval_rerun_and_failed_run(spark, store):
    once = rows(jobs.stage_interval(store, "2024-01-01", "2024-06-30"), STAGED_COLUMNS)
    again = rows(jobs.stage_interval(store, "2024-01-01", "2024-06-30"), STAGED_COLUMNS)
    assert once == again
    version = store.version("staged")
    # A made-up stored row with an impossible date makes the next run fail.
    bad = spark.createDataFrame([("2024-02-30", 1.0, 1.0, 1.0, 1.0, 1.0, "ZZZ", None)], jobs.RAW_STORED)
    store.publish("raw", store.read("raw").unionByName(bad), jobs.month_of_text())
    with pytest.raises(PySparkException):
        jobs.stage_interval(store, "2024-01-01", "2024-06-30")
    assert store.version("staged") == version
    assert rows(store.read("staged"), STAGED_COLUMNS) == once


def test_build_mart_twice_gives_the_same_tables(store):
    first = rows(jobs.build_mart(store, "2024-01-01", "2024-06-30"))
    staged = rows(store.read("staged"), STAGED_COLUMNS)
    second = rows(jobs.build_mart(store, "2024-01-01", "2024-06-30"))
    assert first == second
    assert staged == rows(store.read("staged"), STAGED_COLUMNS)


def test_interval_backfill_equals_full_rebuild_and_spares_other_months(spark, store):
    jobs.build_mart(store, "2024-01-01", "2024-06-30")
    before = store.partitions("mart")
    raw = store.read("raw")
    # Made-up correction of every close in March 2024.
    corrected = raw.withColumn("close", F.when(F.col("date").startswith("2024-03"), F.col("close") + 1.0)
                               .otherwise(F.col("close")))
    store.publish("raw", corrected, jobs.month_of_text())
    incremental = rows(jobs.interval_backfill(store, "2024-03-01", "2024-03-31"))
    after = store.partitions("mart")
    full = rows(metrics.closing_metrics(store.read("staged")))
    assert incremental == full
    untouched = [m for m in before if m < "2024-03" or m > "2024-07"]
    assert untouched and all(after[m] == before[m] for m in untouched)


def test_replay_in_two_runs_with_a_late_file_equals_one_run(spark, store, folder):
    requests = read_table(spark, folder, "extract_requests")
    lines = read_table(spark, folder, "landed_lines")
    expected = rows(replayed(read_table(spark, folder, "raw_bars"), requests, lines))
    ids = sorted(r[0] for r in requests.orderBy("requested_at").select("request_id").collect())
    late = set(ids[::2])  # every other request arrives only in the second run
    first = lines.where(~F.col("request_id").isin(late))
    second = lines.where(F.col("request_id").isin(late))
    jobs.raw_range_replace(store, requests, first)
    got = rows(jobs.raw_range_replace(store, requests, second))
    assert got == expected
    rerun = rows(jobs.raw_range_replace(store, requests, lines))
    assert rerun == expected


def write_file(df, path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False).cast(
        pa.schema([("request_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())]))
    pq.write_table(table, str(path))


def test_stream_is_independent_of_batching_restarts_and_replays(spark, store, folder, tmp_path):
    requests = read_table(spark, folder, "extract_requests")
    lines = read_table(spark, folder, "landed_lines")
    expected = rows(replayed(read_table(spark, folder, "raw_bars"), requests, lines))
    source = tmp_path / "landing"
    # Files arrive in reverse request order, one file is cut across two parts and one comes twice.
    ids = [r[0] for r in requests.orderBy(F.desc("requested_at")).select("request_id").collect()]
    parts = []
    for i, rid in enumerate(ids):
        mine = lines.where(F.col("request_id") == rid)
        if i == 0:
            parts += [mine.where("line_no % 2 = 0"), mine.where("line_no % 2 = 1")]
        else:
            parts.append(mine)
    parts.append(lines.where(F.col("request_id") == ids[1]))
    checkpoint = str(tmp_path / "checkpoint")
    half = len(parts) // 2
    source.mkdir()
    for n, part in enumerate(parts[:half]):
        write_file(part, source / f"part-{n:04d}.parquet")
    landing_stream_refresh(spark, store, requests, str(source), checkpoint, max_files_per_trigger=2)
    for n, part in enumerate(parts[half:], start=half):
        write_file(part, source / f"part-{n:04d}.parquet")
    got = landing_stream_refresh(spark, store, requests, str(source), checkpoint,
                                 max_files_per_trigger=3)
    assert rows(got) == expected
    rejected = {r.request_id for r in rejected_landed_files(store).collect()}
    from barsmith.sources.landing import file_verdicts
    assert rejected == {r.request_id for r in file_verdicts(lines).where("first_bad_line IS NOT NULL").collect()}


def test_catch_up_numbers_the_report_once(spark, tmp_path, folder, monkeypatch):
    numbered, number_rows = [], jobs.report.number_rows
    monkeypatch.setattr(jobs.report, "number_rows", lambda *args: numbered.append(1) or number_rows(*args))
    store = TableStore(spark, str(tmp_path / "store"))
    for name, table in (("raw", "raw_bars"), ("staged", "staged_prices"), ("report", "closing_report")):
        store.attach(name, table_path(folder, table), jobs.RAW_STORED if name == "raw" else None)
    universe, provider = (read_table(spark, folder, t) for t in ("ticker_universe", "provider_history"))
    jobs.scheduled_catch_up(store, universe, provider, dt.date(2026, 6, 29), dt.date(2026, 6, 30))
    assert len(numbered) == 1


def test_catch_up_resumes_after_a_stop(spark, tmp_path, folder):
    universe = read_table(spark, folder, "ticker_universe")
    provider = read_table(spark, folder, "provider_history")

    def fresh():
        s = TableStore(spark, str(tmp_path / f"cu-{uuid.uuid4().hex[:6]}"))
        s.attach("raw", table_path(folder, "raw_bars"), jobs.RAW_STORED)
        s.attach("staged", table_path(folder, "staged_prices"))
        s.attach("report", table_path(folder, "closing_report"))
        return s

    first, last = dt.date(2026, 6, 27), dt.date(2026, 6, 29)
    straight = fresh()
    want = rows(jobs.scheduled_catch_up(straight, universe, provider, first, last))
    stopped = fresh()
    jobs.scheduled_catch_up(stopped, universe, provider, first, first)
    got = rows(jobs.scheduled_catch_up(stopped, universe, provider, first, last))
    assert got == want
    assert rows(stopped.read("raw"), RAW_COLUMNS) == rows(straight.read("raw"), RAW_COLUMNS)
    assert rows(stopped.read("mart")) == rows(straight.read("mart"))


def test_report_files_keep_sort_order(spark, store, tmp_path):
    jobs.rebuild_mart(store)
    path = str(tmp_path / "report")
    out = jobs.report_write(store, "2023-01-01", "2024-06-30", path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    lines = []
    for f in files:
        with open(os.path.join(path, f)) as fh:
            body = fh.read().splitlines()
        assert body[0].replace('"', "") == ",".join(metrics.METRIC_COLUMNS)
        lines += [tuple(x.strip('"') for x in line.split(",")) for line in body[1:]]
    keys = [(t[0], t[1]) for t in lines]
    assert keys == sorted(keys)
    assert len(lines) == out.count()


def test_ingest_lands_one_file_per_batch_with_a_header(spark, store, folder, tmp_path):
    landing_root = str(tmp_path / "landed")
    jobs.ingest_quotes(store, read_table(spark, folder, "ticker_universe"),
                       read_table(spark, folder, "provider_history"), dt.date(2026, 12, 31), landing_root)
    # Two tickers can share a batch id, so each ticker has its own folder.
    root = os.path.join(landing_root, "files")
    batches = [os.path.join(t, b) for t in os.listdir(root) if t.startswith("ticker=")
               for b in os.listdir(os.path.join(root, t)) if b.startswith("batch_id=")]
    active = read_table(spark, folder, "ticker_universe").where("is_active").count()
    assert len(batches) == active
    for b in batches:
        files = [f for f in os.listdir(os.path.join(landing_root, "files", b)) if f.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(landing_root, "files", b, files[0])) as fh:
            body = fh.read().splitlines()
        assert body[0] == "Date,Open,High,Low,Close,Volume,ticker"
        assert [x.split(",")[0] for x in body[1:]] == sorted(x.split(",")[0] for x in body[1:])


def test_closing_metrics_plan_has_no_join_and_no_python(spark, folder):
    plan = metrics.closing_metrics(read_table(spark, folder, "staged_prices"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Join" not in plan
    assert "Python" not in plan
    assert plan.count("Exchange") <= 2


def test_backfill_handles_halts_and_rejection_flips(spark, tmp_path):
    """Made-up tickers: a long trading halt, a conflict appearing and a conflict resolved."""
    from decimal import Decimal
    from barsmith.schemas import STAGED

    def bars(ticker, days, bump=0.0):
        return [(d.isoformat(), 1.0, 2.0, 0.5, 10.0 + i * 0.37 + bump, 100.0, ticker) for i, d in enumerate(days)]

    def weekdays(a, b):
        d, out = a, []
        while d <= b:
            if d.weekday() < 5:
                out.append(d)
            d += dt.timedelta(days=1)
        return out

    span = weekdays(dt.date(2023, 1, 2), dt.date(2024, 12, 31))
    halted = [d for d in span if not (dt.date(2023, 3, 1) <= d <= dt.date(2024, 2, 20))]
    raw_rows = bars("STEADY", span) + bars("HALT", halted) + bars("NEWBAD", span) + bars("FIXED", span)
    raw_rows.append(("2024-03-05", 1.0, 2.0, 0.5, 99.0, 100.0, "NEWBAD"))  # second close on one day
    raw = spark.createDataFrame([r + (None,) for r in raw_rows], jobs.RAW_STORED)
    staged_rows = [(dt.date.fromisoformat(r[0]), None, Decimal(str(round(r[4], 2))), None, None, r[5], r[6])
                   for r in bars("STEADY", span) + bars("HALT", halted) + bars("NEWBAD", span) + bars("FIXED", span)]
    staged_rows.append((dt.date(2024, 3, 6), None, Decimal("1.00"), None, None, 100.0, "FIXED"))
    store = TableStore(spark, str(tmp_path / "flip"))
    store.publish("raw", raw, jobs.month_of_text())
    store.publish("staged", spark.createDataFrame(staged_rows, STAGED), jobs.month_of_day())
    jobs.rebuild_mart(store)
    assert store.read("mart").where("ticker = 'FIXED'").count() == 0
    got = rows(jobs.interval_backfill(store, "2024-03-01", "2024-03-31"))
    want = rows(metrics.closing_metrics(store.read("staged")))
    assert got == want
    assert {r[0] for r in got} == {"STEADY", "HALT", "FIXED"}


def test_ramp_correction_changes_rows_2_to_53_only(spark, tmp_path):
    from barsmith.schemas import STAGED

    days = []
    d = dt.date(2024, 1, 1)
    while len(days) < 60:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    raw = spark.createDataFrame([(x.isoformat(), 1.0, 1.0, 1.0, float(i + 1), 1.0, "RAMP", None)
                                 for i, x in enumerate(days)], jobs.RAW_STORED)
    store = TableStore(spark, str(tmp_path / "ramp"))
    store.publish("raw", raw, jobs.month_of_text())
    store.publish("staged", spark.createDataFrame([], STAGED), jobs.month_of_day())
    jobs.build_mart(store, days[0], days[-1])
    before = {r.report_date: tuple(r) for r in store.read("mart").collect()}
    corrected = store.read("raw").withColumn(
        "close", F.when(F.col("date") == days[1].isoformat(), F.lit(20.0)).otherwise(F.col("close")))
    store.publish("raw", corrected, jobs.month_of_text())
    after = {r.report_date: tuple(r) for r in jobs.interval_backfill(store, days[1], days[1]).collect()}
    changed = [i + 1 for i, x in enumerate(days) if before[x] != after[x]]
    assert changed == list(range(2, 54))


def test_report_clear_writes_nothing_without_a_match(spark, store):
    version = store.version("report")
    kept = rows(jobs.report_range_clear(store, "1990-01-01", "1990-12-31"))
    assert store.version("report") == version
    assert kept == rows(store.read("report").select(*metrics.METRIC_COLUMNS))
    cleared = jobs.report_range_clear(store, "2023-01-01", "2023-06-30")
    assert store.version("report") == version + 1
    assert cleared.where("report_date BETWEEN '2023-01-01' AND '2023-06-30'").count() == 0
    assert cleared.count() > 0


def test_ingest_after_a_replay_orders_with_landed_files(spark, store, folder, tmp_path):
    """Replay, then ingest, then a late file requested before the ingest: equals the in-order result."""
    requests = read_table(spark, folder, "extract_requests")
    lines = read_table(spark, folder, "landed_lines")
    universe = read_table(spark, folder, "ticker_universe")
    provider = read_table(spark, folder, "provider_history")
    latest = requests.agg(F.max("requested_at")).first()[0]
    as_of = latest.date() + dt.timedelta(days=2)  # after every request, so the ingest applies last
    # In-order result: every file replayed, then the ingest on top.
    reference = TableStore(spark, str(tmp_path / "reference"))
    in_order = replayed(read_table(spark, folder, "raw_bars"), requests, lines)
    reference.publish("raw", in_order.withColumn("apply_order", F.lit(None).cast("decimal(38,0)")),
                      jobs.month_of_text())
    want = rows(jobs.ingest_quotes(reference, universe, provider, as_of))
    late = requests.orderBy("requested_at").select("request_id").first()[0]
    jobs.raw_range_replace(store, requests, lines.where(F.col("request_id") != late))
    jobs.ingest_quotes(store, universe, provider, as_of)
    got = rows(jobs.raw_range_replace(store, requests, lines.where(F.col("request_id") == late)))
    assert got == want
