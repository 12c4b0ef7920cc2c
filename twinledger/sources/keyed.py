"""A stored table cut by a hash of its key, of which a merge rewrites only the parts it touches.

Rows lie in numbered parts, those without a key in one of their own. A version of the table is a
list of folders: for each part the one that the latest merge of that part wrote. A merge
writes new folders for the touched parts only and then, last, the marker that makes the new
version count. A stop at any point leaves the earlier version whole, and readers never see a
mix. The batches that were merged are stored with the versions, as rows, however many they are.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators.joins import broadcast_if_few
from twinledger.sources import store

#: Column of the stored files that holds a row's part.
PART = "_part"


class KeyedTable:
    """A table under ``root`` whose rows are found by ``key``.

    ``parts`` is fixed when the table is first written; take so many that a part is about one
    file's worth of rows.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, parts: int = 64):
        self.spark, self.key, self._parts = spark, key, parts
        self._versions = store.VersionedTable(spark, root)

    def _manifest(self) -> dict:
        """What the table consists of: versions by part, versions with a list of batches, and the number of parts."""
        latest = self._versions.latest()
        if latest is None:
            return {"parts": self._parts, "folders": {}, "batches": []}
        return json.loads(store.read_text(self.spark, f"{self._versions.folder(latest)}/{store.MARKER}"))

    def _part(self, key: Column, parts: int) -> Column:
        return F.when(key.isNull(), F.lit(parts)).otherwise(F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))

    def files(self) -> dict[str, list[str]]:
        """The folders of each part."""
        folders = self._manifest()["folders"]
        return {part: [f"{self._versions.folder(v)}/data/{PART}={part}" for v in versions] for part, versions in folders.items()}

    def read(self) -> DataFrame | None:
        """The whole table; None before the first write."""
        latest = self._versions.latest()
        if latest is None:
            return None
        # The empty schema table stands first, so that a table without rows has its columns too.
        paths = [f"{self._versions.folder(latest)}/schema", *(path for paths in self.files().values() for path in paths)]
        return self.spark.read.parquet(*paths)

    def merged(self) -> DataFrame:
        """(batch): every batch merged so far."""
        paths = [f"{self._versions.folder(version)}/batches" for version in self._manifest()["batches"]]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], "batch string")

    def _commit(self, rows: DataFrame, manifest: dict, replaced: list[str], batches: DataFrame | None) -> DataFrame:
        version = self._versions.next_version()
        target = self._versions.folder(version)
        # Rebalancing lets several tasks write a large part and one task many small ones.
        placed = rows.withColumn(PART, self._part(F.col(self.key), manifest["parts"])).hint("rebalance", PART)
        placed.write.mode("overwrite").partitionBy(PART).parquet(f"{target}/data")
        rows.limit(0).write.mode("overwrite").parquet(f"{target}/schema")
        folders = manifest["folders"]
        for part in map(str, range(manifest["parts"] + 1)):
            written = [version] if store.exists(self.spark, f"{target}/data/{PART}={part}") else []
            folders[part] = written if part in replaced else folders.get(part, []) + written
        if batches is not None:
            batches.select("batch").distinct().write.mode("overwrite").parquet(f"{target}/batches")
            manifest["batches"].append(version)
        store.touch(self.spark, f"{target}/{store.MARKER}", json.dumps(manifest))
        return self.read()

    def write(self, rows: DataFrame, batches: DataFrame | None = None) -> DataFrame:
        """Put ``rows`` in the place of the whole table and return it."""
        manifest = {"parts": self._parts, "folders": {}, "batches": []}
        return self._commit(rows, manifest, [], batches)

    def replace(self, keys: DataFrame, rows: DataFrame, batches: DataFrame | None = None) -> DataFrame:
        """Put ``rows`` in the place of all stored rows of ``keys`` and return the table.

        ``keys`` has one column with the keys to replace; a NULL among them stands for all rows
        without a key. If there is none, rows without a key are added to those stored. ``batches``
        (batch) is remembered.
        """
        manifest = self._manifest()
        keys = keys.select(F.col(keys.columns[0]).alias("_touched")).distinct().checkpoint()
        # At most one number per part, however many keys there are.
        touched = [str(row[0]) for row in keys.select(self._part(F.col("_touched"), manifest["parts"])).distinct().collect()]
        stored = [path for part, paths in self.files().items() if part in touched for path in paths]
        if stored:
            kept = self.spark.read.parquet(*stored).join(broadcast_if_few(keys), F.col(self.key).eqNullSafe(F.col("_touched")), "left_anti")
            rows = kept.unionByName(rows)
        return self._commit(rows, manifest, touched, batches)
