"""A folder of named tables that jobs replace atomically.

Parquet has no ``DELETE``, and overwriting a path that the same plan reads
destroys the data it is reading. So every write goes to a new, uniquely
named version folder and is published by creating a small manifest file
numbered one above the current one. Readers take the highest-numbered
manifest, so they see the old table or the new one, never a mix, and a job
that fails before publishing leaves the old table in place.

A table may be split into partitions (for example months). A manifest lists
the live folder of every partition, so a job can replace a few partitions and
keep the others' files untouched. An empty partition is simply absent.

Manifests are created with create-if-absent on the Hadoop file system of the
table folder, which is atomic on HDFS and local disks; one writer per table
is assumed. Old versions are kept for readers still using them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_PART = "_part"
_MANIFESTS = "_manifests"


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # File-system helpers.

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def _manifest_numbers(self, name: str) -> list[int]:
        folder = self._path(name, _MANIFESTS)
        fs = self._fs(folder)
        if not fs.exists(folder):
            return []
        out = []
        for status in fs.listStatus(folder):
            stem = status.getPath().getName()
            if stem.endswith(".json") and stem[:-5].isdigit():
                out.append(int(stem[:-5]))
        return sorted(out)

    def _read_text(self, path) -> str:
        stream = self._fs(path).open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _create_text(self, path, text: str) -> None:
        out = self._fs(path).create(path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _list_partitions(self, folder: str) -> dict[str, str]:
        path = self._jvm.org.apache.hadoop.fs.Path(folder)
        fs = self._fs(path)
        found = {}
        if fs.exists(path):
            for status in fs.listStatus(path):
                child = status.getPath().getName()
                if status.isDirectory() and child.startswith(_PART + "="):
                    found[child[len(_PART) + 1:]] = f"{folder}/{child}"
        return found

    # Manifests.

    def version(self, name: str) -> int:
        numbers = self._manifest_numbers(name)
        return numbers[-1] if numbers else 0

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def manifest(self, name: str, version: int | None = None) -> dict:
        n = version or self.version(name)
        if n == 0:
            raise KeyError(f"table {name!r} does not exist under {self.root}")
        return json.loads(self._read_text(self._path(name, _MANIFESTS, f"{n:08d}.json")))

    def _publish_manifest(self, name: str, manifest: dict, expected_version: int) -> int:
        n = expected_version + 1
        self._create_text(self._path(name, _MANIFESTS, f"{n:08d}.json"), json.dumps(manifest))
        return n

    # Reading.

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.manifest(name)["schema"]))

    def partitions(self, name: str, version: int | None = None) -> dict[str, str]:
        return dict(self.manifest(name, version)["partitions"])

    def notes(self, name: str) -> dict:
        """What the job that published the live version noted about it."""
        return self.manifest(name).get("notes") or {}

    def read(self, name: str, only: list[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows of ``name``, live or as of ``version``; with ``only``, just those partitions are scanned."""
        m = self.manifest(name, version)
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        parts = m["partitions"]
        if only is not None and "all" not in parts:
            wanted = set(only)
            parts = {k: v for k, v in parts.items() if k in wanted}
        paths = list(parts.values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths)

    # Writing.

    def attach(self, name: str, path: str, schema: T.StructType | None = None) -> int:
        """Make an existing Parquet path the first version of ``name``; it is only ever read."""
        if schema is None:
            schema = self.spark.read.parquet(path).schema
        return self._publish_manifest(
            name, {"schema": schema.json(), "format": "parquet", "partitions": {"all": path}},
            self.version(name))

    def alias(self, name: str, source: str) -> int:
        """Publish the live files of ``source`` as a new version of ``name`` without copying."""
        return self._publish_manifest(name, self.manifest(source), self.version(name))

    def create_if_missing(self, name: str, schema: T.StructType) -> None:
        """Create ``name`` as an empty table unless it already exists."""
        if not self.exists(name):
            self._publish_manifest(
                name, {"schema": schema.json(), "format": "parquet", "partitions": {}}, 0)

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex}"

    def publish(self, name: str, df: DataFrame, partition: Column | None = None, notes: dict | None = None) -> int:
        """Write ``df`` as the whole new content of ``name`` and publish it, with ``notes`` about this version."""
        expected = self.version(name)
        folder = self._new_folder(name)
        parts = self._write(df, folder, partition)
        manifest = {"schema": df.schema.json(), "format": "parquet", "partitions": parts, "notes": notes}
        return self._publish_manifest(name, manifest, expected)

    def replace_partitions(self, name: str, df: DataFrame, partition: Column,
                           replaced: list[str], notes: dict | None = None) -> int:
        """Publish ``df`` as the new content of the partitions listed in ``replaced``.

        Rows of ``df`` must fall in those partitions. Every other partition
        keeps its files; a replaced partition that receives no rows is dropped.
        """
        expected = self.version(name)
        current = self.manifest(name)
        folder = self._new_folder(name)
        written = self._write(df, folder, partition)
        stray = set(written) - set(replaced)
        if stray:
            raise ValueError(f"rows outside the replaced partitions: {sorted(stray)[:5]}")
        kept = {k: v for k, v in current["partitions"].items() if k not in set(replaced)}
        if "all" in kept and current["partitions"].get("all"):
            raise ValueError(f"table {name!r} is not partitioned; publish it in full first")
        kept.update(written)
        manifest = {"schema": current["schema"], "format": "parquet", "partitions": kept, "notes": notes}
        return self._publish_manifest(name, manifest, expected)

    def _write(self, df: DataFrame, folder: str, partition: Column | None) -> dict:
        if partition is None:
            df.write.mode("error").parquet(folder)
            return {"all": folder}
        # Rebalancing on the partition column lets adaptive execution gather each
        # partition into few tasks, splitting only oversized ones, so every
        # partition gets a few large files instead of one file per task.
        tagged = df.withColumn(_PART, partition).hint("rebalance", _PART)
        tagged.write.mode("error").partitionBy(_PART).parquet(folder)
        return self._list_partitions(folder)
