"""Stored tables that survive a stop at any point.

A table lives in a folder of numbered versions, ``v=000001``, ``v=000002``, ...
A version counts only once its ``_COMMITTED`` marker exists; the marker is
written after the data and its small ledger, so a stop mid-write leaves an
uncommitted version that readers ignore and the next commit replaces. Readers
always see one whole version, never a mix of two runs.

File-system calls go through Hadoop's FileSystem API on the driver, so the same
code works on any storage the cluster mounts. They touch only metadata.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Latest modification time (ms) of a file, or of the files directly inside a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return int(status.getModificationTime())
    times = [int(s.getModificationTime()) for s in fs.listStatus(p)]
    return max(times) if times else int(status.getModificationTime())


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see either whole or not at all."""
    fs, p = _fs(spark, path)
    touch(spark, f"{p.getParent()}/.{p.getName()}", text)
    if not fs.rename(_fs(spark, f"{p.getParent()}/.{p.getName()}")[1], p):
        raise FileExistsError(f"{path} was written by another run")


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files in a folder; none if there is no such folder."""
    fs, p = _fs(spark, path)
    found = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return [name for name in found if not name.startswith((".", "_"))]


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Path and size of every Parquet file in a folder and the folders below it."""
    fs, p = _fs(spark, path)
    found, listing = {}, fs.listFiles(p, True)
    while listing.hasNext():
        status = listing.next()
        if status.getPath().getName().endswith(".parquet"):
            found[status.getPath().toString()] = int(status.getLen())
    return found


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling job has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by Spark is whole once its job commit left ``_SUCCESS``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class VersionedTable:
    """A table stored as committed versions with a ledger of the batches applied to it.

    A version can also bring rows that never change again. They are stored once, inside
    that version's folder, and count from its commit on.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for s in fs.listStatus(p):
            name = s.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                out.append(int(name[2:]))
        return sorted(out)

    def folder(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def next_version(self) -> int:
        """A number above all others, those of writes that stopped included."""
        return max(self._versions(), default=0) + 1

    def _committed(self) -> list[int]:
        return [v for v in self._versions() if exists(self.spark, f"{self.folder(v)}/{MARKER}")]

    def latest(self) -> int | None:
        committed = self._committed()
        return committed[-1] if committed else None

    def read(self) -> DataFrame | None:
        v = self.latest()
        return None if v is None else self.spark.read.parquet(f"{self.folder(v)}/data")

    def read_final(self) -> DataFrame | None:
        """The rows that committed versions stored for good."""
        paths = [f"{self.folder(v)}/final" for v in self._committed()]
        paths = [p for p in paths if is_complete(self.spark, p)]
        return self.spark.read.parquet(*paths) if paths else None

    def applied(self) -> set[str]:
        """Batch ids recorded in the latest committed version's ledger."""
        v = self.latest()
        if v is None:
            return set()
        ledger = self.spark.read.parquet(f"{self.folder(v)}/ledger")
        # The ledger holds one short id per applied batch (a day or a file name).
        return {r.batch for r in ledger.select("batch").collect()}

    def commit(
        self,
        df: DataFrame,
        batches: Iterable[str],
        partition_by: list[str] | None = None,
        final: DataFrame | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version with ``batches`` added to the ledger; return the stored table.

        ``final`` holds rows that no later version changes.
        """
        latest = self.latest()
        version = self.next_version()
        target = self.folder(version)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{target}/data")
        if final is not None:
            final.write.mode("overwrite").parquet(f"{target}/final")
        done = sorted(self.applied() | set(batches)) if latest is not None else sorted(set(batches))
        self.spark.createDataFrame([(b,) for b in done], "batch string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{target}/ledger")
        touch(self.spark, f"{target}/{MARKER}")
        return self.spark.read.parquet(f"{target}/data")
