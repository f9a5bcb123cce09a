"""Tables kept as one file for each batch, in folders named like ``ticker=ABC/batch_id=ABC__20240101_20240630``.

The folders are those of Spark's partitioned tables, so any Spark job can read them. On HDFS and object stores Spark
writes and reads them. On a shared local disk that takes far longer than the data needs, since Hadoop starts a process
for every file created there and moves the folders one by one at the end. There, each task writes and reads its
batches' files itself. A file is written beside the one it replaces and takes its name when it is complete, so a
repeated task changes nothing and readers never see half a file.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_PER_TASK = 500
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# What Spark escapes in the names of partition folders.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _folder(column: str, value: str) -> str:
    return f"{column}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', value) or _NO_VALUE}"


def _value(folder: str) -> str | None:
    value = folder.partition("=")[2]
    return None if value == _NO_VALUE else re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), value)


def _local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it is in another store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


class _TextFile:
    def __init__(self, path: str, schema: pa.Schema):
        self.file = open(path, "wb")

    def write(self, rows: pa.RecordBatch) -> None:
        self.file.writelines(line + b"\n" for line in rows.column(0).cast(pa.binary()).to_pylist())

    def close(self) -> None:
        self.file.close()


class _ParquetFile:
    def __init__(self, path: str, schema: pa.Schema):
        self.file = pq.ParquetWriter(path, schema)

    def write(self, rows: pa.RecordBatch) -> None:
        self.file.write_batch(rows)

    def close(self) -> None:
        self.file.close()


def write_batches(rows: DataFrame, named: list[str], order: list[str], path: str, text: bool = False) -> None:
    """Replace the file of every batch in ``rows`` by its rows, in ``order``; files of other batches stay.

    The columns ``named`` tell the batch and are not in the file, nor are those of ``order`` that start with ``_``.
    With ``text``, the only other column holds lines.
    """
    # Dealt by a key of its own: Spark leaves out a repartition by columns that both sides of a union already have been
    # dealt by, and may then read the two sides of one batch in different tasks.
    key = F.concat_ws("\0", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in named))
    sorted_rows = (rows.withColumn("_key", key).repartition("_key").sortWithinPartitions("_key", *order)
                   .drop(*(c for c in order if c.startswith("_"))))
    local = _local_path(rows.sparkSession, path)
    if local is None:
        writer = sorted_rows.drop("_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*named)
        (writer.text if text else writer.parquet)(path)
        return
    open_file, ending = (_TextFile, "txt") if text else (_ParquetFile, "parquet")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = file = folder = unfinished = None

        def finish() -> None:
            if file:
                file.close()
                os.replace(unfinished, f"{folder}/part-0.{ending}")

        for batch in batches:
            runs, content, start = batch.column(0).dictionary_encode(), batch.select(batch.schema.names[1:]), 0
            # Rows of a batch stand together, so each of its values is one run.
            for key, n in zip(runs.dictionary.to_pylist(), runs.indices.value_counts().field("counts").to_pylist()):
                if key != current:
                    finish()
                    current, folder = key, "/".join([local, *map(_folder, named, key.split("\0"))])
                    unfinished = f"{folder}/_{uuid.uuid4().hex}"
                    os.makedirs(folder, exist_ok=True)
                    file = open_file(unfinished, content.schema)
                file.write(content.slice(start, n))
                start += n
        finish()
        yield from ()

    content = [c for c in sorted_rows.columns if c not in (*named, "_key")]
    os.makedirs(local, exist_ok=True)
    sorted_rows.select("_key", *content).mapInArrow(write, "done int").write.format("noop").mode("overwrite").save()


def _read(spark: SparkSession, path: str, schema: str, rows_of: Callable[[str], Iterable[pa.RecordBatch]]) -> DataFrame:
    """``batch_id`` and the rows that ``rows_of`` finds in each file of the batch folders under ``path``."""
    folders = pa.array([f.name for f in os.scandir(path) if f.name.startswith("batch_id=")], pa.string())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (name for batch in batches for name in batch.column(0).to_pylist()):
            for file in os.listdir(f"{path}/{folder}"):
                if not file.startswith(("_", ".")):
                    for rows in rows_of(f"{path}/{folder}/{file}"):
                        yield rows.add_column(0, "batch_id", pa.array([_value(folder)] * len(rows), pa.string()))

    names = spark.createDataFrame(pa.table({"folder": folders}), "folder string")
    return names.repartition(len(folders) // FILES_PER_TASK + 1).mapInArrow(read, f"batch_id string, {schema}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``batch_id`` and the columns of ``schema`` from the Parquet files of all batches under ``path``."""
    local = _local_path(spark, path)
    if local is None:
        return spark.read.schema(f"{schema}, batch_id string").parquet(path).select("batch_id", *spark.createDataFrame([], schema).columns)
    columns = spark.createDataFrame([], schema).columns
    return _read(spark, local, schema, lambda file: (rows.select(columns) for rows in pq.ParquetFile(file).iter_batches()))


def read_batch_lines(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, line_no, line`` from the text files of all batches under ``path``.

    Each file is read whole, so line numbers come from the file itself; the trailing line break gives no extra line.
    """
    local = _local_path(spark, path)
    if local is None:
        whole = spark.read.schema("value string, batch_id string").option("wholetext", True).text(path)
        lines = whole.select("batch_id", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("line_no", "line"))
        return lines.select("batch_id", F.col("line_no").cast("int"), "line")

    def lines_of(file: str) -> Iterator[pa.RecordBatch]:
        with open(file, "rb") as f:
            lines = f.read().removesuffix(b"\n").split(b"\n")
        yield pa.RecordBatch.from_arrays([pa.array(range(len(lines)), pa.int32()), pa.array(lines, pa.binary()).cast(pa.string())],
                                         ["line_no", "line"])

    return _read(spark, local, "line_no int, line string", lines_of)
