"""Quality rules for documents, and verdicts on whole hosts from how often their documents fail.

A document fails when it is too short or repeats itself. One failure says
little about a host with two documents, so each host's failure rate is drawn
towards the rate of the corpus by a beta prior fitted to all hosts. Hosts
whose rate stays high lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import let, materialise, window_hashes, words_of

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """How many words lie in runs of ``width`` words that occur at least twice in ``words``."""
    def covered(w: Column) -> Column:
        # Sorted by hash, a repeated window has an equal neighbour.
        ranked = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ranked, lambda r: F.filter(r, lambda x, k: (
            (F.get(r, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(r, k + 1)["h"].eqNullSafe(x["h"])))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # Each window adds the words that the one before it has not covered.
        state = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(places, state, lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    return F.when(F.size(words) <= width, 0).otherwise(let(window_hashes(words, width), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def text_measures(text: Column) -> Column:
    """A struct of the counts named in ``MEASURES`` over the whole text; NULL text counts as empty.

    Words are separated by ASCII white space. A duplicate line holds a word and equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(words).cast("bigint").alias("n_repeat_words")))


def fails(measures: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (measures["n_words"] < min_words) | (100 * measures["n_repeat_words"] > max_repeat_percent * measures["n_words"])


def host_verdicts(judged: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """``(host, n_docs, n_failed, failure_rate, host_ok)`` from ``judged(host, failed)``.

    The prior ``beta(a, b)`` has the mean and the spread of the hosts' rates, found by
    the method of moments with each host weighted by its documents; what documents
    scatter by chance is taken off the spread. Hosts that do not differ get a strong prior.
    """
    hosts = materialise(judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed")), "hosts")
    n, docs, failed, squares, spread = hosts.agg(
        F.count(F.lit(1)), F.sum("n_docs"), F.sum("n_failed"), F.sum(F.col("n_docs").cast("double") ** 2),
        F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n_docs"))).first()
    a, b = beta_prior(n, docs or 0, failed or 0, squares or 0.0, spread or 0.0)
    rate = (F.col("n_failed") + F.lit(a)) / (F.col("n_docs") + F.lit(a + b))
    return hosts.withColumn("failure_rate", rate).withColumn("host_ok", F.col("failure_rate") <= max_failure_rate)


def beta_prior(hosts: int, docs: int, failed: int, docs_squared: float, spread: float,
               weakest: float = 2.0, strongest: float = 1e4) -> tuple[float, float]:
    """``(a, b)`` from the hosts' totals; ``spread`` is the sum of ``n_failed ** 2 / n_docs``.

    The prior weighs as much as ``a + b`` documents, between ``weakest`` and ``strongest``.
    """
    mean = min(max((failed + 0.5) / (docs + 1), 1e-6), 1 - 1e-6)
    weight, effective = strongest, docs - docs_squared / max(docs, 1)
    if hosts > 1 and effective > 0:
        between = (spread - docs * (failed / docs) ** 2 - (hosts - 1) * mean * (1 - mean)) / effective
        if between > 0:
            weight = min(max(mean * (1 - mean) / between - 1, weakest), strongest)
    return mean * weight, (1 - mean) * weight


def judge_documents(docs: DataFrame, host: str = "source", max_failure_rate: float = 0.5,
                    carried: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``measures``, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail themselves and for those of rejected hosts.
    Documents without a host are judged by themselves. Every row counts, repeated ones too.
    ``doc`` holds the ``carried`` columns, or all.
    """
    measured = docs.select(F.struct(*(carried or ["*"])).alias("doc"), F.col(host).alias("host"), text_measures(F.col("text")).alias("measures"))
    judged = materialise(measured.withColumn("base_failed", fails(F.col("measures"))), "quality")
    hosts = host_verdicts(judged.select("host", F.col("base_failed").alias("failed")), max_failure_rate)
    rejected = materialise(hosts.where("NOT host_ok").select("host", F.lit(True).alias("rejected")), "rejected-hosts")
    return judged.join(rejected, "host", "left").select(
        "doc", "measures", "base_failed", (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept"))
