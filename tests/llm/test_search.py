"""Ranked search against a literal scoring of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from barsmith.llm import lexical_search

VOICE = random.Random(11)
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["the", "The", "of", "sun", "river", "É", "é", "x1", "stone", "wind", *(f"w{i}" for i in range(60))]


def text(n):
    return "".join(VOICE.choice(WORDS[:VOICE.choice([4, 10, 70])]) + VOICE.choice([" ", ", ", "\n", "-"]) for _ in range(n))


def terms_of(value):
    return TERMS.findall("".join(c.lower() if c.isascii() else c for c in value or ""))


def literal_ranking(docs, item, k):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    scored = []
    for i, c in held:
        m = 100 - 25 + 25 * sum(c.values()) * n_docs // (total or 1)
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                    for t in terms_of(item))
        if score > 0:
            scored.append((-score, -1 if i is None else i))
    return [(r + 1, None if i < 0 else i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]


def check(spark, docs, items, k, **settings):
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, "mine") for i, t in docs], "doc_id bigint, text string, score string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), k, **settings)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = {}
    for r in found.orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    expected = {i: ranking for i, t in items if (ranking := literal_ranking(docs, t, k))}
    assert got == expected


def test_ranking_equals_a_literal_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", 500)
    copies = text(30)
    docs = [(i, text(VOICE.choice([0, 1, 5, 40, 200]))) for i in range(300)] + [(i, copies) for i in range(300, 400)]
    docs += [(None, copies), (7, text(3)), (500, None), (501, " .,"), (502, text(5000))]
    items = [(1, copies), (2, text(12)), (3, "nowhere"), (4, None), (5, ""), (6, "sun sun sun river"), (None, "É é"), (8, text(300))]
    check(spark, docs, items, 20)
    check(spark, docs, items, 3, terms_at_once=200)


def test_empty_tables_give_no_rows(spark):
    check(spark, [], [(1, "sun")], 5)
    check(spark, [(1, "sun")], [], 5)
    check(spark, [(1, None), (2, "")], [(1, "sun")], 5)
