"""The mart follows changed staged rows as a rebuild would, and touches nothing else."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from barsmith import entrypoints
from barsmith.plans import jobs, mart
from barsmith.plans.store import TableStore
from barsmith.schemas import STAGED
from barsmith.sources.tables import read_table
from barsmith.streaming.landing_stream import landing_stream_mart
from tests.test_repairs import rows

FIRST = dt.date(2015, 1, 5)


def staged_rows(history):
    return [(day, None if c is None else Decimal(c), None if c is None else Decimal(c), None, None, 1.0, t) for (t, day, c) in history]


@pytest.mark.parametrize("seed", range(3))
def test_refreshed_mart_equals_a_rebuild(spark, tmp_path, seed):
    voice = random.Random(seed)
    store = TableStore(spark, str(tmp_path / "store"))
    # Dense, sparse and short histories, with long gaps.
    history = {(t, FIRST + dt.timedelta(d), voice.choice([None, *range(1, 90)]))
               for t, step in (("A", 1), ("B", 9), ("C", 40), ("D", 300)) for d in range(0, 900, step) if voice.random() < 0.9}
    publish = lambda: store.publish("staged", spark.createDataFrame(staged_rows(history), STAGED), jobs.month_of_day())
    publish()
    jobs.rebuild_mart(store)
    for _ in range(2):
        month = voice.choice(sorted({(day.year, day.month) for _, day, _ in history}))
        here = sorted((x for x in history if (x[1].year, x[1].month) == month), key=str)
        history -= set(voice.sample(here, len(here) // 2))
        history |= {(t, dt.date(*month, voice.randrange(1, 28)), voice.randrange(90)) for t in voice.sample("ABCDE", 2)}  # may clash
        label = f"{month[0]}-{month[1]:02d}"
        changed = [x for x in history if (x[1].year, x[1].month) == month]
        store.replace_partitions("staged", spark.createDataFrame(staged_rows(changed), STAGED), jobs.month_of_day(), [label])
        got = rows(jobs.refresh_mart(store))
        assert got == rows(jobs.rebuild_mart(store))


def test_only_months_near_a_change_are_read_and_written(spark, tmp_path, monkeypatch):
    days = [FIRST + dt.timedelta(d) for d in range(900)]
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish("staged", spark.createDataFrame(staged_rows([(t, d, 5) for t in "AB" for d in days]), STAGED), jobs.month_of_day())
    jobs.rebuild_mart(store)
    jobs.refresh_mart(store)
    changed = [(t, d, 6 if (t, d.day) == ("A", 9) else 5) for t in "AB" for d in days if (d.year, d.month) == (2016, 3)]
    store.replace_partitions("staged", spark.createDataFrame(staged_rows(changed), STAGED), jobs.month_of_day(), ["2016-03"])
    mart._counts_at(store, store.notes("mart")["staged"])
    before, read, real = store.partitions("mart"), set(), TableStore.read

    def watched(self, name, only=None, version=None):
        if name in ("staged", "mart"):
            read.update(only or [])
        return real(self, name, only, version)

    with monkeypatch.context() as m:
        m.setattr(TableStore, "read", watched)
        result = jobs.refresh_mart(store)
    after = store.partitions("mart")
    assert {m for m in after if after[m] != before[m]} == {"2016-03", "2016-04", "2016-05"}
    assert read == {"2016-01", "2016-02", "2016-03", "2016-04", "2016-05"}
    assert rows(result) == rows(jobs.rebuild_mart(store))


def test_a_stream_in_small_batches_leaves_the_rebuilt_mart(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, folder, "landed_lines")
    lines.repartition(3, "line_no").write.parquet(str(tmp_path / "lines"))
    store = entrypoints._store(spark, folder, "small-batches")
    requests = read_table(spark, folder, "extract_requests")
    got = landing_stream_mart(spark, store, requests, str(tmp_path / "lines"), str(tmp_path / "checkpoint"),
                              entrypoints.HISTORY_START, entrypoints.HISTORY_END, max_files_per_trigger=1)
    assert rows(got) == rows(entrypoints.rebuild_from_landing(spark, folder))
