"""What counts as a random string. All keys, paths and links are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from barsmith.llm import secrets
from barsmith.llm.common import running, spans_of

VOICE = random.Random(9)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
HARMLESS = [
    "org/blog/2024/05/how-to-bake-bread-at-home-in-7-steps", "src/main/java/org/Foo2Bar/UtilityClass9Helper",
    "MAX_RETRY_COUNT_FOR_HTTP_2_CLIENTS", "https://shop.test/category/garden-tools/item-4711-rake-with-12-teeth",
    "test_every_stage_and_operator_takes_an_empty_table", "550e8400-e29b-41d4-a716-446655440000",
    "Donaudampfschifffahrtsgesellschaft", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "x" * 40, "-" * 60, "2024-05-06_12-30-59_backup_0003"]


def found_in(spark, texts):
    df = secrets.with_secrets(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    return [r for r in df.orderBy("doc.i").collect()]


def test_paths_links_and_names_are_no_secrets(spark):
    for r in found_in(spark, HARMLESS):
        assert not r.spans, r.doc.text


def test_random_keys_are_found_also_beside_harmless_words(spark):
    keys = ["".join(VOICE.choice(ALPHABET[:62]) for _ in range(40)) for _ in range(100)]
    texts = [f"é {before}{key}{after} end" for key, (before, after) in zip(keys, [("", ""), ("example/", ""), ("my_key-", "/example"), ("x=", "==")] * 25)]
    hits = 0
    for key, r in zip(keys, found_in(spark, texts)):
        hits += any(s.start <= r.doc.text.index(key) and s.end >= r.doc.text.index(key) + len(key) for s in r.spans)
    assert hits >= 97


def test_running_values_and_places_of_many_matches(spark):
    values = [VOICE.randrange(50) for _ in range(1000)]
    df = spark.createDataFrame([(values, "é ab12 " * 700)], "v array<int>, t string")
    sums, greatest, spans = df.select(running(F.col("v"), 0, lambda a, b: a + b), running(F.col("v"), 0, F.greatest), spans_of(F.col("t"), "[a-z]+[0-9]", 0)).first()
    assert sums == [sum(values[:i + 1]) for i in range(1000)] and greatest == [max(values[:i + 1]) for i in range(1000)]
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("[a-z]+[0-9]", "é ab12 " * 700)]


def test_many_matches_in_one_text(spark):
    def seconds(n):
        df = spark.createDataFrame([("token=abcdef1 " * n,)], "text string")
        found = secrets.with_secrets(df)
        started = time.monotonic()
        masked = found.select(secrets.masked(F.col("doc.text"), F.col("spans"))).first()[0]
        assert masked == "[SECRET] " * n
        return time.monotonic() - started

    seconds(100)
    assert seconds(16_000) < 4 * seconds(8_000) + 2
