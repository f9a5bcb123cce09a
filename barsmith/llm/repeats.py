"""Removing passages that the corpus already holds.

Texts are cut into lines, and lines into units at punctuation. Of all lines
that are equal after normalising, only the earliest in the order of documents
stays. The same holds for units where they form passages long enough to matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import materialise

_UNIT = re.compile(r"[^\n.!?,;:]*(?:[.!?,;:]+|\n|$)")
_WORD = re.compile(r"\w+")


def units(text: str | None, short: int = 5) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(start, end, word, words, line, digest)`` of each line and of each piece of a line or sentence with a word.

    Positions are in code points, ``word`` is the number of words before, and ``line`` is 1 for whole lines, else 0.
    The digest covers the lower-cased words, so case, punctuation and spacing do not matter; lines equal only lines.
    Units of fewer than ``short`` words are common everywhere; their digest also covers the unit before.
    """
    before, word, line, line_start = "", 0, [], 0
    text = text or ""
    for match in _UNIT.finditer(text):
        words = _WORD.findall(match.group().lower())
        if words:
            own = " ".join(words)
            digest = xxhash.xxh3_64_intdigest(own if len(words) >= short else f"{before}\n{own}")
            yield match.start(), match.end(), word, len(words), 0, digest - (1 << 63)
            before, word = own, word + len(words)
            line.append(own)
        if match.end() == len(text) or match.group().endswith("\n"):
            if line:
                own = " ".join(line)
                size = own.count(" ") + 1
                yield line_start, match.end(), word - size, size, 1, xxhash.xxh3_64_intdigest(own, seed=1) - (1 << 63)
            line, line_start = [], match.end()


def _text_units(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                found = np.array(list(units(text.as_py())), np.int64).reshape(-1, 6)
                owner = pa.array(np.full(len(found), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(owner), batch.column("row").take(owner),
                     *(pa.array(found[:, k].astype(np.int32)) for k in range(5)), pa.array(found[:, 5])],
                    ["doc_id", "row", "start", "end", "word", "words", "line", "digest"])

    numbers = [T.StructField(name, T.IntegerType()) for name in ("start", "end", "word", "words", "line")]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("row", T.LongType()), *numbers, T.StructField("digest", T.LongType())])
    return docs.mapInArrow(cut, schema)


def _with_run(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the number of their ``run`` within the text: pieces that overlap or follow each other share one."""
    in_text = Window.partitionBy("row").orderBy("word", F.desc("line"))
    reached = F.max(F.col("word") + F.col("words")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return pieces.withColumn("apart", F.when(F.col("word") > reached, 1).otherwise(0)).withColumn("run", F.sum("apart").over(in_text))


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``(doc_id, start, end, words, first_doc_ids)``: every passage of ``docs(doc_id, text)`` to remove.

    A passage is a run of neighbouring lines and units that occurred earlier, in a document with a
    smaller ``doc_id`` or before in the same text. Whole lines always count, so repeated texts go
    entirely; units within lines count in runs of ``min_words`` words or more together.
    ``first_doc_ids`` lists the documents that had the parts first. Offsets are those of the original
    text. Rows without an id come first; rows with equal ids are told apart. Lines without words stay.
    """
    found = materialise(_text_units(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")), "units")
    place = F.struct("doc_id", "row", "word")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    later = found.join(materialise(first, "repeated-units"), "digest").where(~place.eqNullSafe(F.col("first")))
    in_text, in_run = Window.partitionBy("row").orderBy("word", F.desc("line")), Window.partitionBy("row", "run")
    end = F.col("word") + F.col("words")
    in_line = F.coalesce(F.max(F.when(F.col("line") == 1, end)).over(in_text) > F.col("word"), F.lit(False))
    later = later.withColumns({"in_line": in_line, "line_number": F.sum("line").over(in_text)})
    # A line's first copy may itself be removed. Where all units of the line are repeated, theirs are the ones that stay.
    told = F.sum(F.when(F.col("in_line") & (F.col("line") == 0), F.col("words")).otherwise(0)).over(Window.partitionBy("row", "line_number"))
    later = later.withColumn("source", F.when((F.col("line") == 0) | (told < F.col("words")), F.col("first.doc_id")))
    long_enough = _with_run(later).withColumn("run_words", F.max(end).over(in_run) - F.min("word").over(in_run)).where(
        F.col("in_line") | (F.col("run_words") >= min_words))
    return _with_run(long_enough).groupBy("doc_id", "row", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max(end) - F.min("word")).cast("bigint").alias("words"),
        F.sort_array(F.collect_set("source")).alias("first_doc_ids")).select("doc_id", "start", "end", "words", "first_doc_ids")


def without_passages(text: str, passages: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches, as ``(start, end)`` in code points."""
    kept, at = [], 0
    for start, end in sorted(passages):
        kept.append(text[at:max(at, start)])
        at = max(at, end)
    return "".join([*kept, text[at:]])
