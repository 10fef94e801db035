"""Session helpers: recommended settings and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from touchline.sources import files

_made_here: ContextVar[list[str] | None] = ContextVar("scratch folders to remove", default=None)

# Settings every job of this package relies on. ANSI mode makes casts strict, UTC
# keeps timestamp-to-date conversions independent of the machine, and adaptive
# execution re-plans joins at run time (broadcast only below a measured size, and
# split skewed partitions such as placeholder contact keys).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime options this package expects on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs stage snapshots, cut lineage and keep streaming state under this folder, so
    it must be visible to every executor (HDFS, S3, a shared mount). The cluster
    names it; only a local-mode session without one gets a fresh temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is visible to every
        # executor thread, so it may stand in for the shared folder.
        root = tempfile.mkdtemp(prefix="touchline-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-specific folder under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/touchline-{purpose}-{uuid.uuid4().hex}"
    made = _made_here.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def scratch_removed(spark: SparkSession) -> Iterator[None]:
    """Remove at the end, also after a failure, the scratch folders that were asked for in
    between. What is read from them must have been written elsewhere by then."""
    made: list[str] = []
    before = _made_here.set(made)
    try:
        yield
    finally:
        _made_here.reset(before)
        for path in made:
            files.delete(spark, path)
