"""Finding credentials in documents: known forms, and strings too random to be prose.

Long strings of letters, digits and symbols are read through a sliding window.
A window's Shannon entropy follows from the counts of its characters, which
change only for the character that enters and the one that leaves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import let, running, spans_of

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
KINDS = ["assign", "access", "hex", "entropy"]
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}+"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
# Parts of such strings that are harmless wherever they stand: samples from manuals, and alphabets written out.
ALLOWED = r"(?i:example|placeholder|changeme|0123456789|abcdefghijklm)"
# Identifiers in their usual form of 32 digits, which are not secret.
IDENTIFIER = r"(?i:^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$)"
# Words, also joined as in CamelCase, abbreviations and short numbers, as paths, links and names of variables hold them.
WORDS = r"(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])|[0-9]{1,4}(?![0-9])|\b[A-Za-z]\b)+"


def labelled(found: Column, kind: str, kinds: list[str]) -> Column:
    """Spans with their kind and its rank, so that sorting orders them by start, then kind."""
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def guarded(text: Column, needs: str, found: Column) -> Column:
    """``found`` where ``text`` matches ``needs``, else no spans: most texts are searched only once."""
    return F.when(text.rlike(needs), found).otherwise(F.array().cast(SPANS))


def smallest_window_sum(value: Column, window: int) -> Column:
    """The least sum of ``n * log2(n)`` over the character counts of any ``window`` characters of ``value``."""
    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def slide(s: Column, char: Column) -> Column:
        full = F.length(s["held"]) == window
        leaving = let(count(s["held"], F.substring(s["held"], 1, 1)), lambda n: term(n - 1) - term(n))
        rest = F.when(full, F.substring(s["held"], 2, window)).otherwise(s["held"])
        total = s["total"] + F.when(full, leaving).otherwise(0.0) + let(count(rest, char), lambda n: term(n + 1) - term(n))
        return let(F.struct(F.concat(rest, char).alias("held"), total.alias("total")), lambda t: F.struct(
            t["held"].alias("held"), t["total"].alias("total"),
            F.when(F.length(t["held"]) == window, F.least(s["least"], t["total"])).otherwise(s["least"]).alias("least")))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    return F.aggregate(F.split(value, ""), start, slide, lambda s: s["least"])


def is_random(value: Column, window: int = 20, hex_bits: float = 3.0, mixed_bits: float = 3.7) -> Column:
    """Whether some ``window`` characters of ``value`` reach the entropy expected of its character class.

    Hexadecimal strings have 16 characters to draw from and need fewer bits than mixed ones;
    strings without a digit or without a letter are taken for words or numbers.
    """
    bits = F.when(value.rlike(r"^[0-9a-fA-F]+$"), hex_bits).otherwise(mixed_bits)
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]")
            & (smallest_window_sum(value, window) <= (math.log2(window) - bits) * window))


def known_secrets(text: Column) -> Column:
    """Spans of assignments to names like ``password``, of access keys and of long hexadecimal strings."""
    assigned = F.filter(spans_of(text, ASSIGNMENT, 2), lambda x: F.length(x["value"]) >= 6)
    return F.concat(
        guarded(text, r"(?i:passw|secret|token|api_?key)", labelled(assigned, "assign", KINDS)),
        guarded(text, ACCESS_KEY, labelled(spans_of(text, ACCESS_KEY), "access", KINDS)),
        guarded(text, HEX_KEY, labelled(spans_of(text, HEX_KEY), "hex", KINDS)))


def _outside(x: Column, known: Column) -> Column:
    """The parts of the span ``x`` that none of the sorted ``known`` spans covers, each as ``(start, end, value)``."""
    def part(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), F.substring(x["value"], start - x["start"] + 1, end - start).alias("value"))

    def cut(s: Column, k: Column) -> Column:
        return F.struct(F.concat(s["parts"], F.array(part(s["at"], k["start"]))).alias("parts"), F.greatest(s["at"], k["end"]).alias("at"))

    start = F.struct(F.array().cast("array<struct<start:int,end:int,value:string>>").alias("parts"), x["start"].alias("at"))
    return F.aggregate(known, start, cut, lambda s: F.concat(s["parts"], F.array(part(s["at"], x["end"]))))


def unusual_runs(allowed: str) -> str:
    """A pattern for neighbouring parts, joined by ``/ _ = -``, that are neither words nor ``allowed``."""
    inside = "[A-Za-z0-9+]"
    part = f"(?<!{inside})(?!{WORDS}(?!{inside}))(?!{inside}*?{allowed}){inside}++"
    return f"[/_=-]*+{part}(?:[/_=-]++{part})*+[/_=-]*+"


def random_strings(text: Column, known: Column, allowed: str = ALLOWED, shortest: int = 20) -> Column:
    """Spans of high-entropy strings outside the sorted ``known`` spans.

    Words and parts that match ``allowed`` are left out of a long string first, so that a path is
    no secret and a harmless word does not hide one. What remains in one piece, also beside a known span, is
    judged if it has ``shortest`` characters or more.
    """
    def parts(x: Column) -> Column:
        return let(F.filter(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])),
                   lambda touching: F.when(F.size(touching) == 0, F.array(x)).otherwise(_outside(x, touching)))

    def runs(x: Column) -> Column:
        return F.transform(spans_of(x["value"], unusual_runs(allowed)), lambda r: F.struct(
            (x["start"] + r["start"]).alias("start"), (x["start"] + r["end"]).alias("end"), r["value"].alias("value")))

    def long_ones(spans: Column) -> Column:
        return F.filter(spans, lambda x: x["end"] - x["start"] >= shortest)

    fresh = long_ones(F.flatten(F.transform(spans_of(text, CANDIDATE), parts)))
    suspicious = F.filter(long_ones(F.flatten(F.transform(fresh, runs))), lambda x: ~x["value"].rlike(IDENTIFIER) & is_random(x["value"]))
    return guarded(text, CANDIDATE, labelled(suspicious, "entropy", KINDS))


def with_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``known`` and ``spans``: sorted ``(start, rank, kind, end)``.

    Positions count code points of the whole text, ends are exclusive. ``spans`` holds the known
    forms and the random strings. NULL and empty texts have none. Repeated rows each get their own
    result, an empty table stays empty, and no column of ``docs`` can clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = let(F.sort_array(known_secrets(text)), lambda known: F.struct(
        known.alias("known"), F.sort_array(F.concat(known, random_strings(text, known, allowed))).alias("spans")))
    return docs.select(F.struct("*").alias("doc"), found.alias("found")).select("doc", "found.known", "found.spans")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each stretch that ``spans`` cover replaced by ``mask``; overlapping spans make one stretch."""
    def pieces(ends: Column) -> Column:
        # What stands between a span and all before it, then the mask; nothing for a span that overlaps them.
        before = F.concat(F.array(F.lit(0)), ends)
        cut = F.transform(F.arrays_zip(spans.alias("span"), F.slice(before, F.lit(1), F.size(spans)).alias("from")), lambda x: F.when(
            x["span"]["start"] < x["from"], "").otherwise(F.concat(F.substring(text, x["from"] + 1, x["span"]["start"] - x["from"]), F.lit(mask))))
        return F.concat(F.array_join(cut, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(let(running(F.transform(spans, lambda x: x["end"]), 0, F.greatest), pieces))
