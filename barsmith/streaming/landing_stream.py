"""Apply landed extraction files to the raw store as they arrive.

Landed lines are read as a file stream. Every micro-batch goes through
``foreachBatch`` into :func:`barsmith.plans.jobs.apply_landed_lines`, which
keeps the raw store equal to the in-order replay of every loadable file
received so far. The state lives in the store's tables (the landing log and
the file verdicts), not in a state store, so a correction of any age is
accepted and no watermark is needed: a late file for an earlier request is
applied as if it had come in order.

Progress is checkpointed by Structured Streaming. After a stop the query
resumes with the first unfinished micro-batch; a micro-batch that is run
again after a failure is harmless, because lines already in the log are not
added twice and the recomputation gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.plans import jobs
from barsmith.plans.store import TableStore
from barsmith.schemas import LANDED_LINES, RAW_COLUMNS


def start_landing_stream(spark: SparkSession, store: TableStore, requests: DataFrame,
                         source_folder: str, checkpoint: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         mart_span: tuple | None = None):
    """Start the streaming replay of landed lines found under ``source_folder``.

    ``requests`` is the static table of extraction requests. With
    ``available_now`` the query processes what is there and stops. With ``mart_span``, a first and a
    last day, every micro-batch also reaches the staged table and the mart.
    """
    reader = spark.readStream.schema(LANDED_LINES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_folder)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        jobs.apply_landed_lines(store, requests, batch)
        if mart_span:
            jobs.follow_raw(store, *mart_span)

    writer = lines.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_stream_refresh(spark: SparkSession, store: TableStore, requests: DataFrame,
                           source_folder: str, checkpoint: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landed lines available now into the raw store and return the raw table."""
    _drain(start_landing_stream(spark, store, requests, source_folder, checkpoint, glob, max_files_per_trigger))
    jobs.ensure_raw(store)
    return store.read("raw").select(*RAW_COLUMNS)


def landing_stream_mart(spark: SparkSession, store: TableStore, requests: DataFrame, source_folder: str, checkpoint: str,
                        start, end, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landed lines available now through raw store and staging into the mart, and return it.

    It equals a rebuild from all landed files, however the files were cut into batches. List files that
    did not load with :func:`rejected_landed_files`.
    """
    _drain(start_landing_stream(spark, store, requests, source_folder, checkpoint,
                                max_files_per_trigger=max_files_per_trigger, mart_span=(start, end)))
    return jobs.follow_raw(store, start, end)  # also after a stop between two steps, or without any file


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def rejected_landed_files(store: TableStore) -> DataFrame:
    """Files seen by the stream that do not load, with their first bad line number."""
    return store.read("file_status").where("NOT loads").select("request_id", "first_bad_line")
