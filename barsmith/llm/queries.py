"""The corpus operators on the tables of a folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (byte_bpe, decontaminate, lexical_search, packing, periodic, personal_data, quality, repeats,
                          secrets, sharding, simhash, token_files, web_trust)
from barsmith.session import scratch_folder
from barsmith.sources.tables import read_table

PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(PAGE_RULES.items()), "rule string, verdict string")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *columns)


def _span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _kind_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    ids = byte_bpe.with_token_ids(_documents(spark, folder), rank_file()).drop("text")
    decoded = byte_bpe.with_decoded_bytes(ids, rank_file())
    return decoded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of all documents and whether each is kept, also by its source's record."""
    judged = quality.judge_documents(_documents(spark, folder, "source"), carried=["doc_id"])
    return judged.select("doc.doc_id", *(f"measures.{m}" for m in quality.MEASURES), "base_failed", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document or an earlier place of the same text already holds."""
    return repeats.repeated_passages(_documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the near-duplicate group of each."""
    return simhash.near_duplicates(_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials."""
    found = secrets.with_secrets(_documents(spark, folder))
    return found.select("doc.doc_id", *(_kind_count(F.col("known"), k) for k in secrets.KINDS[:3]),
                        F.sha2(_span_text(F.col("known")), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontaminate.find_benchmark_passages(_documents(spark, folder), read_table(spark, folder, "benchmark"), carried=["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by rule or by its host's links."""
    judged = web_trust.judge_pages(read_table(spark, folder, "pages"), page_rules(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight, its place there, and its shard if a ninth is added."""
    sized = _documents(spark, folder).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(sized, sharding.shard_tree(8), sharding.shard_tree(9)).select(
        "doc.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data."""
    found = personal_data.find_personal_data(_documents(spark, folder), carried=["doc_id"])
    return found.select("doc.doc_id", *(_kind_count(F.col("known"), k) for k in personal_data.KINDS[:4]),
                        F.sha2(_span_text(F.col("known")), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to compressed files and returns what the files hold of each."""
    path = scratch_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lengths = token_files.write_token_files(_documents(spark, folder), tokenizer, path, end_id=2)
    return token_files.read_token_files(spark, path, lengths).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_documents(spark, folder), tokenizer, end_id=1).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Of each of ``docs(doc_id, text)`` its number of periodic runs, the longest one, and digests of all and of the text without them."""
    found = periodic.find_periodic_runs(docs.select("doc_id", "text"))
    # The longest run; of equally long ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.col2")).alias("start"), "longest.length",
        (-F.col("longest.col3")).alias("period"), F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
