"""Replays, appends and deletes on one store, stopped now and then, equal one pass in order."""

import datetime as dt
import random

import pytest

from barsmith.plans import jobs
from barsmith.plans.store import TableStore
from tests.test_repairs import raw_rows, rows, stop_before

DAY = dt.date(2024, 1, 28)
HEADER = "Date,Open,High,Low,Close,Volume,ticker"
REQUESTS = "request_id bigint, ticker string, range_start date, range_end date, requested_at timestamp"


def day(n):
    return DAY + dt.timedelta(n)


def in_order(base, steps):
    """The stored ``(date, close, ticker)`` after all steps, each sorted to its place by its key."""
    stored = list(base)
    for _, ticker, first, last, added in sorted(steps, key=lambda s: s[0]):
        stored = [r for r in stored if not (r[2] == ticker and first <= r[0] <= last)] + added
    return sorted(stored, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_steps_in_any_order_with_stops(spark, tmp_path, monkeypatch, seed):
    voice = random.Random(seed)
    store = TableStore(spark, str(tmp_path / "store"))
    base = [(day(n), 0.5) for n in range(8)]
    store.publish("raw", raw_rows(spark, "A", base), jobs.month_of_text())
    base = [(d.isoformat(), c, "A") for d, c in base]
    requests = [(r, voice.choice("AB"), day(a := voice.randrange(6)), day(a + voice.randrange(1, 4)), dt.datetime(2024, 2, at))
                for r, at in enumerate(voice.sample(range(1, 28), 8), 1)]
    table = spark.createDataFrame(requests, REQUESTS)
    steps, latest, waiting = [], (dt.datetime(2024, 1, 1), 0), list(requests)
    for number, kind in enumerate(["replay", *voice.sample(["replay", "append", "delete", "replay", "append", "delete"], 6)]):
        close, ticker, first = float(number + 1), voice.choice("AB"), voice.randrange(6)
        lines = lambda r, t, days: [(r, 0, HEADER), *((r, i + 1, f"{day(d)},1,1,1,{close},5,{t}") for i, d in enumerate(days))]
        if kind == "replay":
            request = waiting.pop()
            days = [(request[2] - DAY).days, 7]
            landed = spark.createDataFrame(lines(request[0], request[1], days), jobs.LOG_SCHEMA)
            run = lambda: jobs.raw_range_replace(store, table, landed)
            key, ticker, removed = (request[4], 0), request[1], (request[2], request[3] - dt.timedelta(1))
        else:
            key, days = (latest[0], latest[1] + 1), [first, first + 1] if kind == "append" else []
            landed = spark.createDataFrame(lines(900 + number, ticker, days), jobs.LOG_SCHEMA)
            span = spark.createDataFrame([(ticker, day(first), day(first + 1))], "ticker string, range_start date, range_end date")
            removed = (day(first), day(first + 1)) if kind == "delete" else (day(1), day(0))
            run = lambda: jobs.raw_append(store, landed) if kind == "append" else jobs.raw_range_delete(store, span)
        steps.append((key, ticker, removed[0].isoformat(), removed[1].isoformat(), [(day(d).isoformat(), close, ticker) for d in days]))
        latest = max(latest, key)
        with monkeypatch.context() as m:
            stop_before(m, voice.randrange(1, 5))
            try:
                run()
                continue
            except RuntimeError:
                pass
        run()
    assert rows(store.read("raw").select("date", "close", "ticker")) == in_order(base, steps)
