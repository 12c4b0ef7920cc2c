"""Files left behind by continuous landing, and merging the small ones among them.

Every delivered file becomes data files of its own, so that a month soon has thousands. Merging
writes larger files beside them first. A small note then lists what each merged folder replaces;
readers go by these notes, so that they find every row once before, during and after a merge,
also if it stops half-way. Replaced files are removed at the end.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.settings import session_settings
from twinledger.sources import store

#: Note in a merged folder that makes it count and lists the files it replaces.
REPLACES = "_REPLACES"


class LandedTable:
    """Rows under ``root``, kept apart by ``part_col``; each part has data files of its own."""

    def __init__(self, spark: SparkSession, root: str, part_col: str):
        self.spark, self.root, self.part_col = spark, root.rstrip("/"), part_col
        self._own: set[str] = set()

    def land(self, rows: DataFrame, file_col: str) -> None:
        """Add rows, with at least one data file for each value of ``file_col``."""
        target = f"{self.root}/{uuid.uuid4().hex}"
        keyed = rows.withColumn("_part", F.col(self.part_col)).withColumn("_file", F.col(file_col))
        # Rebalancing cuts large files, so that no task has to sort a whole one.
        keyed.hint("rebalance", "_part", "_file").write.partitionBy("_part", "_file").parquet(target)
        store.touch(self.spark, f"{target}/{REPLACES}", "[]")
        self._own.update(store.data_files(self.spark, target))

    def files(self) -> dict[str, dict[str, int]]:
        """The size in bytes of every data file that counts, by part."""
        replaced, found = set(), {}
        for folder in store.names(self.spark, self.root):
            note = store.read_text(self.spark, f"{self.root}/{folder}/{REPLACES}")
            if note is not None:
                replaced.update(json.loads(note))
                found |= store.data_files(self.spark, f"{self.root}/{folder}")
        parts: dict[str, dict[str, int]] = {}
        for path, size in found.items():
            if path not in replaced:
                part = next(name for name in path.split("/") if name.startswith("_part="))
                parts.setdefault(part.partition("=")[2], {})[path] = size
        return parts

    def read(self) -> DataFrame:
        """All rows, each once."""
        return self.spark.read.parquet(*[path for paths in self.files().values() for path in paths])

    def _merge_once(self, file_size: int) -> bool:
        """Merge small files into groups of about ``file_size`` bytes; whether there was anything to merge."""
        groups: list[list[str]] = []
        for paths in self.files().values():
            small = sorted((size, path) for path, size in paths.items() if size < file_size / 2)
            filled = file_size
            for size, path in small if len(small) > 1 else []:
                if filled + size > file_size:
                    groups.append([])
                    filled = 0
                groups[-1].append(path)
                filled += size
        groups = [group for group in groups if len(group) > 1]
        if not groups:
            return False
        target = f"{self.root}/{uuid.uuid4().hex}"
        plan = self.spark.createDataFrame([(path, at) for at, group in enumerate(groups) for path in group], "_path string, _group int")
        paths = [path for group in groups for path in group]
        # Spark names files by their encoded address, in which only a plus sign stands for itself.
        address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        grouped = self.spark.read.parquet(*paths).withColumn("_path", address).join(plan, "_path").drop("_path")
        one_each = grouped.repartitionById(len(groups), F.col("_group")).drop("_group").withColumn("_part", F.col(self.part_col))
        # A group lies in one part. With a writer kept open, its rows needn't be sorted by part first.
        with session_settings(self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "1"}):
            one_each.write.partitionBy("_part").parquet(target)
        store.put_text(self.spark, f"{target}/{REPLACES}", json.dumps(paths))
        self._own.update(store.data_files(self.spark, target))
        for path in self._own.intersection(paths):
            store.remove(self.spark, path)
        return True

    def compact(self, file_size: int = 128 << 20) -> DataFrame:
        """Merge small files until each part has at most one below half of ``file_size``.

        Returns (part, rows, files_before, files_after). Larger files stay as they are, and
        merged ones hold at most about ``file_size`` bytes. Files that another run landed are no
        longer read once they are replaced, but only this object's own ones are deleted.
        """
        before = {part: len(paths) for part, paths in self.files().items()}
        while self._merge_once(file_size):
            pass
        counts = [(part, before[part], len(paths)) for part, paths in self.files().items()]
        table = self.spark.createDataFrame(counts, "_part string, files_before long, files_after long")
        rows = self.read().groupBy(self.part_col).agg(F.count("*").alias("rows"))
        return rows.join(table, F.col(self.part_col).cast("string") == F.col("_part")).select(
            self.part_col, "rows", "files_before", "files_after"
        )
