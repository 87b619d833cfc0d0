"""Parquet tables and history snapshots under a caller-supplied root folder.

Parquet tables cannot be updated in place, so what changes is kept as
immutable *snapshots*: each write goes to a fresh
folder ``<root>/<table>/v=<seq>``, and Spark's output committer marks a
finished write with ``_SUCCESS``.  Readers take finished versions only, so a
write that fails half-way changes nothing that they see.  File-system calls go through Hadoop's ``FileSystem`` so roots
may be HDFS or object-store paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "v="


class Workspace:
    """Named Parquet tables (raw, staging, audit, history) under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- plain tables --------------------------------------------------------
    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` if it does not exist yet."""
        if not self.exists(f"{self.path(name)}/_SUCCESS"):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def snapshots(self, name: str) -> "SnapshotTable":
        return SnapshotTable(self, name)


class SnapshotTable:
    """A history kept as committed, immutable snapshot versions."""

    def __init__(self, ws: Workspace, name: str):
        self.ws = ws
        self.name = name
        self.base = ws.path(name)

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        out = []
        for d in self.ws.list_dirs(self.base):
            if d.startswith(SNAPSHOT_PREFIX) and self.ws.exists(f"{self.base}/{d}/_SUCCESS"):
                out.append(int(d[len(SNAPSHOT_PREFIX):]))
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def highest(self) -> int:
        """The highest version that was ever begun, committed or not; 0 if none."""
        return max((int(d[len(SNAPSHOT_PREFIX):]) for d in self.ws.list_dirs(self.base)
                    if d.startswith(SNAPSHOT_PREFIX)), default=0)

    def version_path(self, version: int) -> str:
        return f"{self.base}/{SNAPSHOT_PREFIX}{version:012d}"

    def read(self, schema: T.StructType, version: int | None = None) -> DataFrame:
        """The given (default: latest committed) snapshot; empty if none yet."""
        version = self.latest() if version is None else version
        if version is None:
            return self.ws.spark.createDataFrame([], schema)
        return self.ws.spark.read.schema(schema).parquet(self.version_path(version))

    def read_all(self, schema: T.StructType, versions: list[int]) -> DataFrame:
        """Several snapshots together; column ``v`` has each row's version."""
        tagged = T.StructType([*schema.fields, T.StructField("v", T.IntegerType())])
        if not versions:
            return self.ws.spark.createDataFrame([], tagged)
        reader = self.ws.spark.read.schema(tagged)
        return reader.option("basePath", self.base).parquet(*[self.version_path(v) for v in versions])

    def write(self, df: DataFrame, version: int, partition: str | None = "is_current") -> None:
        """Write ``df`` as snapshot ``version``; visible only once committed.

        A version is never written twice.  Histories are partitioned by
        ``is_current``, so a load's read of current rows prunes the closed ones.
        """
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(partition) if partition else writer).parquet(self.version_path(version))
