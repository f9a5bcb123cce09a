"""Prepares the documents of a corpus for training, one written table after the other.

Every stage takes what the one before kept and returns the columns of
``documents``; the last returns each text's token ids instead of its text.
A stage's result must be written before the next stage starts, which removes
the intermediate tables of the stage before. Tables of other jobs stay, also those
of a pipeline that runs in another thread.

Documents with a NULL or empty text have no words and go with the first stage. Of near duplicates, repeated
rows among them, one with the smallest id stays. Further columns pass through whatever their names, and an
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import local

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import byte_bpe, decontaminate, quality, secrets, simhash
from barsmith.llm.common import remove_tables, written_tables
from barsmith.llm.queries import rank_file
from barsmith.session import scratch_folder
from barsmith.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_behind = local()  # .tables: intermediate tables that the latest stage's result reads


def stage(step: Stage) -> Stage:
    """``step``, removing the intermediate tables of the stage before, unless ``docs`` still reads them."""
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        kept = remove_tables(getattr(_behind, "tables", []), docs)
        with written_tables() as written:
            result = step(spark, docs, sf_dir)
        _behind.tables = kept + written
        return result

    return run_step


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and those of sources that mostly fail."""
    return quality.judge_documents(docs).where("kept").select("doc.*")


@stage
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


@stage
def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@stage
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts and corrects ``n_chars``."""
    found = secrets.with_secrets(docs)
    clean = found.select("doc", secrets.masked(F.col("doc.text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return clean.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


@stage
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each text by its byte-level BPE token ids, packed as little-endian unsigned 32-bit integers."""
    return byte_bpe.with_token_ids(docs, rank_file()).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        path = scratch_folder(spark, "corpus-stage")
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
