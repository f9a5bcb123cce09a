"""Views, audits and sources on small rows with ties, gaps and NULLs."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql.datasource import GreaterThanOrEqual, LessThan

from barsmith.operators import periods, report, revisions
from barsmith.schemas import METRIC_COLUMNS, REPORT, STAGED
from barsmith.sources import provider
from barsmith.sources.quote_source import QuoteReader, QuoteSource
from barsmith.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.test_repairs import rows

MART = ("ticker string, report_date date, close_price decimal(18,2), close_price__dod_delta decimal(19,2), "
        "close_price__avg_prev20days decimal(38,18), close_price__avg_prev50days decimal(38,18)")


def test_phases_equal_a_loop_over_the_rows(spark):
    voice = random.Random(1)
    mart = [(t, dt.date(2024, 1, 1) + dt.timedelta(3 * d), voice.choice([None, Decimal(d)]), None,
             *(voice.choice([None, Decimal(1), Decimal(2)]) for _ in range(2))) for t in "ABCD" for d in range(80)]
    expected = []
    for ticker in "ABCD":
        phases, state = [], None
        for _, day, close, _, short, long in (r for r in mart if r[0] == ticker):
            own = None if short is None or long is None or short == long else "up" if short > long else "down"
            if own and own != state:
                phases.append([ticker, len(phases) + 1, own, day, day, 0, close, close])
                state = own
            if state:
                phases[-1][4:] = [day, phases[-1][5] + 1, phases[-1][6], close]
        expected += map(tuple, phases)
    voice.shuffle(mart)
    assert_same_rows([tuple(r) for r in periods.trend_phases(spark.createDataFrame(mart, MART)).collect()], expected)


def test_weeks_cross_the_year_and_skip_missing_prices(spark):
    staged = [(dt.date(2024, 12, 30), None, Decimal(5), None, Decimal(4), 1.0, "A"), (dt.date(2025, 1, 2), Decimal(7), None, Decimal(9), None, None, "A"),
              (dt.date(2025, 1, 2), Decimal(7), None, Decimal(9), None, None, "A"), (dt.date(2025, 1, 2), None, None, None, None, None, "B")]
    got = {(r.ticker, r.period, str(r.period_start)): tuple(r)[3:] for r in periods.period_bars(spark.createDataFrame(staged, STAGED)).collect()}
    nothing = (None, None, None, None, None, 1)
    assert got == {("A", "week", "2024-12-30"): (7, 5, 9, 4, 1.0, 2), ("A", "month", "2024-12-01"): (None, 5, None, 4, 1.0, 1),
                   ("A", "month", "2025-01-01"): (7, None, 9, None, None, 1), ("B", "week", "2024-12-30"): nothing, ("B", "month", "2025-01-01"): nothing}


def test_every_status_of_the_audit(spark):
    day = dt.date(2024, 1, 2)
    mart = spark.createDataFrame([(t, day, Decimal("1.00"), None, None, None) for t in ("OK", "OLD", "TWICE", "GONE", "BOTH")] + [("LATER", dt.date(2025, 1, 2), None, None, None, None)], MART)
    good = lambda t, close="1.00", delta="": (t, "2024-01-02", close, delta, "", "")
    published = [good("OK"), good("OLD", "2.00", "0.10"), good("TWICE"), good("TWICE"), good("BOTH"), good("BOTH", "3.00"), ("OK", "1/2/2024", "1.00", "", "", "")]
    got = rows(report.report_audit(spark.createDataFrame(published, REPORT), mart, dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    close, delta = METRIC_COLUMNS[2:4]
    assert got == [("BOTH", "2024-01-02", "outdated", 2, close), ("GONE", "2024-01-02", "missing", 0, ""), ("OK", "1/2/2024", "unbacked", 1, ""),
                   ("OLD", "2024-01-02", "outdated", 1, f"{close},{delta}"), ("TWICE", "2024-01-02", "repeated", 2, "")]


def test_revisions_equal_a_replay_request_by_request(spark):
    voice, first = random.Random(2), dt.date(2024, 1, 1)
    requests, lines, versions, standing = [], [], [], {}
    for r in range(1, 60):
        a, ticker = voice.randrange(8), voice.choice("AB")
        requests.append((r, ticker, first + dt.timedelta(a), first + dt.timedelta(a + voice.randrange(-1, 5)), dt.datetime(2024, 2, 1 + r // 3)))
        said = [(voice.choice([ticker, ticker, "C"]), first + dt.timedelta(voice.randrange(12)), voice.choice(["", "1.0", "2.0"])) for _ in range(6)]
        broken = r % 10 == 0
        lines += [(r, 0, "header"), *((r, i, f"{d},{c},1,1,1,1,{t}") for i, (t, d, c) in enumerate(said, 1)), *([(r, 9, "2024-0")] * broken)]
        for day in (requests[-1][2] + dt.timedelta(n) for n in range((requests[-1][3] - requests[-1][2]).days * (not broken))):
            bar = [c for t, d, c in said if (t, d) == (ticker, day)][-1:]
            now = standing.get((ticker, day))
            if bar != (now[1:] if now else []):
                if now:
                    versions[now[0]][4] = requests[-1][4]
                    del standing[ticker, day]
                if bar:
                    number = sum(v[:2] == [ticker, day] for v in versions) + 1
                    standing[ticker, day] = [len(versions), *bar]
                    versions.append([ticker, day, number, requests[-1][4], None, float(bar[0]) if bar[0] else None])
    voice.shuffle(requests)
    got = revisions.bar_revisions(
        spark.createDataFrame(requests, "request_id bigint, ticker string, range_start date, range_end date, requested_at timestamp"),
        spark.createDataFrame(lines + lines[:50], "request_id bigint, line_no int, line string"))
    assert_same_rows([tuple(r)[:6] for r in got.collect()], [tuple(v) for v in versions])


def test_a_folder_provider_gives_the_rows_of_the_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    history, requests = read_table(spark, folder, "provider_history"), read_table(spark, folder, "extract_requests")
    history.write.partitionBy("ticker").parquet(str(tmp_path / "quotes"))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(QuoteSource)
    options = {"provider": "barsmith.sources.quote_source:FolderProvider", "path": str(tmp_path / "quotes"), "tickers_per_task": "2"}
    source = spark.read.format("quotes").options(**options).load()
    recent = "trade_date >= timestamp_ntz'2025-01-01' AND trade_date < timestamp_ntz'2025-06-01'"
    assert_same_rows([tuple(r) for r in source.where(recent).select(history.columns).collect()], [tuple(r) for r in history.where(recent).collect()])
    fetched = lambda bars: provider.quote_history_source(requests.limit(5), bars)
    assert_same_rows([tuple(r) for r in fetched(source).collect()], [tuple(r) for r in fetched(history).collect()])
    reader = QuoteReader(options)
    assert len(reader.partitions()) == -(-history.select("ticker").distinct().count() // 2)
    day = dt.datetime(2025, 1, 1)
    assert len(list(reader.pushFilters([GreaterThanOrEqual(("trade_date",), day), LessThan(("open",), 1.0)]))) == 2 and reader.first == day
