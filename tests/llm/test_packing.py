"""Packed sequences hold every token once. All texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from barsmith.llm import packing

VOICE = random.Random(3)
PARTS = [" ", "  ", "\n", "\xa0", " ", "　 ", "… ", "\x1c ", "\t", "the", "don't", "é", "12", "!?", "中文", "<|endoftext|>", "Word", "'s"]


def odd_text(n):
    return "".join(VOICE.choice(PARTS) for _ in range(n))


def least_growth(levels, length, size):
    """The sum of squares after each possible placement, computed in full."""
    def after(h):
        new = dict(levels)
        new[h] = new.get(h, 0) - (h > 0)
        new[h + length] = new.get(h + length, 0) + 1
        return sum(n * n for level, n in new.items() if 0 < level < size)
    choices = [h for h in range(size - length + 1) if h == 0 or levels.get(h)]
    return min((after(h), -h) for h in choices)


def test_every_document_goes_where_the_sum_of_squares_grows_least():
    packer = packing.Packer(16, 0)
    for _ in range(2000):
        length = VOICE.choice([3, 5, 6, 7, 11, 15])
        levels = {h: int(n) for h, n in enumerate(packer.levels) if n}
        at = packer.level_for(length)
        assert -at == least_growth(levels, length, 16)[1]
        packer.place((1, 0, np.zeros(length, np.uint32), length))


def test_pieces_hold_every_token_once_without_padding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", *(odd_text(VOICE.choice([1, 5, 60, 300, 1500])) for _ in range(200)), "a b " * 20_000, "x" * 30_000]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, offset string")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.repartition(3), path, 1, 256).collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, r.doc_tokens, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert [x for _, _, part in sorted(pieces[i]) for x in part] == ids
        assert all(n == len(ids) and ids[start:start + len(part)] == part for start, n, part in pieces[i])
    for parts in sequences.values():
        parts.sort()
        total = sum(length for _, length in parts)
        assert [offset for offset, _ in parts] == [sum(length for _, length in parts[:i]) for i in range(len(parts))]
        assert total == 256 or total < 256 and total & (total - 1) == 0
    assert sum(sum(n for _, n in parts) < 256 for parts in sequences.values()) <= 3 * 8


def test_repeated_rows_null_ids_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "sun"), (1, "sun"), (None, "rain")], "doc_id bigint, text string")
    rows = packing.pack_documents(docs.coalesce(1), path, 1, 1024).collect()
    tokens = {i: sum(r.length for r in rows if r.doc_id == i) for i in (1, None)}
    per_row = {r.doc_id: r.doc_tokens for r in rows}
    assert tokens == {1: 2 * per_row[1], None: per_row[None]}
    assert packing.pack_documents(docs.limit(0), path, 1).count() == 0
