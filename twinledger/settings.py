"""Where jobs keep the tables they store.

Stored layers, models and checkpoints go under the shared folder that the
cluster names in ``spark.checkpoint.dir``. The library only reads that setting;
it never sets it and never falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Spark SQL settings for what is started inside; the session gets its own ones back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stored tables and checkpoints."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "before running jobs that store tables"
        )
    return value.rstrip("/")


def _slug(text: str) -> str:
    """A readable name for a path, with a digest that tells apart paths of the same letters."""
    readable = re.sub(r"[^A-Za-z0-9_.-]+", "_", text.strip("/"))[-80:] or "root"
    return f"{readable}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job's stored tables, distinct per job and per input folder."""
    return f"{shared_dir(spark)}/twinledger/{_slug(job)}/{_slug(source)}"
