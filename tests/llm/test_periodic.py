"""Periodic runs against a search of all periods and places. All texts are made up for the tests."""

import random

from barsmith.llm.periodic import find_periodic_runs

VOICE = random.Random(7)


def has_period(words, q):
    return all(a == b for a, b in zip(words, words[q:]))


def literal_runs(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start:end + q]
            if len(run) >= max(6, 4 * q) and not any(has_period(run, d) for d in range(1, q)):
                runs.append((start, len(run), q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def literal_rest(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(letters):
    parts = []
    for _ in range(VOICE.randrange(1, 5)):
        root = [VOICE.choice(letters) for _ in range(VOICE.randrange(1, 12))]
        parts += (root * VOICE.randrange(1, 9))[:VOICE.randrange(1, 60)]
    return VOICE.choice([" ", "\n", "\t \v"]).join(parts)


def test_runs_equal_a_search_of_all_periods(spark):
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "é é é é é é é", "a b a b a b a b", "a\xa0b " * 9, "x " * 5000 + "y " * 5000,
             *(looping("ab") for _ in range(250)), *(looping("abcdé") for _ in range(250))]
    rows = [(i, t, "mine", "mine") for i, t in enumerate(texts)] + [(None, texts[-1], None, None), (9, texts[9], "mine", "mine")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, runs string").repartition(3)
    got = find_periodic_runs(docs)
    assert got.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    got = got.collect()
    assert len(got) == len(rows) and {r.row for r in got} == {"mine", None}
    for r in got:
        words = (r.text or "").replace("\xa0", "_").split()
        runs = literal_runs(words) if len(words) < 3000 else [(0, 5000, 1), (5000, 5000, 1)]
        assert [tuple(x) for x in r.runs] == runs, r.text
        assert r.collapsed.replace("\xa0", "_") == literal_rest(words, runs)


def test_an_empty_table_stays_empty(spark):
    assert find_periodic_runs(spark.createDataFrame([], "text string")).count() == 0
