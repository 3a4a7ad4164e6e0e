"""Shared storage for stored models: the workspace folder and versioned Parquet tables.

The workspace is the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system such as HDFS or an object store), read from the
session.  Only when the session names none and Spark runs in local mode is a
private scratch folder taken, as tests do.

A versioned table is a folder of numbered Parquet versions.  A write goes to
a new version folder and becomes current only once Spark has committed it
(its ``_SUCCESS`` marker exists), so readers keep seeing the previous version
until then and a failed write leaves the table readable.  Nothing is ever
overwritten in place; old versions stay until the owner removes them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def _mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _jvm_fs(spark, path)
    fs.mkdirs(jpath)


def workspace(spark: SparkSession) -> str:
    """The shared folder for stored models and checkpoints (``spark.checkpoint.dir``).

    Also makes it the SparkContext checkpoint folder so ``DataFrame.checkpoint``
    writes there.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder of the cluster")
        folder = tempfile.mkdtemp(prefix="inkwell-workspace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the workspace for one run of ``job``."""
    folder = os.path.join(workspace(spark), "inkwell", f"{job}-{uuid.uuid4().hex[:12]}")
    _mkdirs(spark, folder)
    return folder


class VersionedTable:
    """A Parquet table stored as numbered, immutable versions under one folder.

    Each write goes to a fresh folder ``v=<number>-<token>``; a version counts
    once Spark has committed it (``_SUCCESS`` exists).  An interrupted write
    leaves an uncommitted folder that readers ignore and a retry never reuses.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @staticmethod
    def _number(name: str) -> int | None:
        if not name.startswith(VERSION_PREFIX):
            return None
        digits = name[len(VERSION_PREFIX):].split("-", 1)[0]
        return int(digits) if digits.isdigit() else None

    def _committed_folders(self) -> dict[int, str]:
        found = {}
        for name in _children(self.spark, self.path):
            number = self._number(name)
            if number is not None and _exists(self.spark, os.path.join(self.path, name, "_SUCCESS")):
                found[number] = name
        return found

    def version_path(self, version: int) -> str:
        folders = self._committed_folders()
        if version not in folders:
            raise FileNotFoundError(f"version {version} of {self.path} is not committed")
        return os.path.join(self.path, folders[version])

    def current_version(self) -> int | None:
        committed = self._committed_folders()
        return max(committed) if committed else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self.spark.read.parquet(self.version_path(version))

    def read_since(self, first: int) -> DataFrame:
        """The rows of all committed versions from number ``first`` on, for tables that only grow."""
        folders = self._committed_folders()
        return self.spark.read.parquet(*[os.path.join(self.path, folders[n])
                                         for n in sorted(folders) if n >= first])

    def read_versions(self, versions: Collection[int]) -> DataFrame:
        """The rows of the given committed versions together."""
        folders = self._committed_folders()
        return self.spark.read.parquet(*[os.path.join(self.path, folders[n]) for n in sorted(versions)])

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number once committed.

        Interrupted writes don't count, so numbers are those of finished runs.
        """
        return self.write_version(df, (self.current_version() or 0) + 1, partition_by)

    def write_version(self, df: DataFrame, version: int,
                      partition_by: list[str] | None = None) -> int:
        """Write ``df`` as version ``version``; a committed version is never replaced."""
        if version in self._committed_folders():
            raise FileExistsError(f"version {version} of {self.path} is already committed")
        folder = os.path.join(self.path, f"{VERSION_PREFIX}{version:06d}-{uuid.uuid4().hex[:8]}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return version


def store_as(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new versioned table ``name`` in a fresh workspace folder; return it stored."""
    table = VersionedTable(df.sparkSession, os.path.join(job_folder(df.sparkSession, name), name))
    table.write(df)
    return table.read()
