"""Versioned outputs: write a result once under a fresh folder, then publish it.

An output location holds one folder per completed write (``v=<stamp>-<id>``) and a
``_versions`` folder of small commit records. A write goes to a new version folder;
only when it has finished is a commit record moved into ``_versions``, by one rename.
Readers resolve the newest commit, so they see either the previous version whole or
the new one whole, and a stopped write leaves only an uncommitted folder that no
reader ever resolves. Nothing is deleted: earlier versions stay until the operator's
retention policy removes them.

Materialising an extract this way also cuts its lineage: later steps read the
snapshot, so re-running a lost task never sees source rows that changed meanwhile.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.sources import files

COMMITS = "_versions"


def new_version_path(location: str) -> str:
    """A fresh, never-used version folder under ``location``."""
    return f"{location.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, location: str, version_path: str, n_rows: int) -> None:
    """Publish ``version_path`` as the current version of ``location``."""
    base = location.rstrip("/")
    record = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    staging = f"{base}/_staging/{record}"
    spark.createDataFrame([(version_path, int(n_rows))], "path string, n_rows long").coalesce(1).write.json(staging)
    files.rename(spark, staging, f"{base}/{COMMITS}/{record}")


def current_version(spark: SparkSession, location: str) -> tuple[str, int] | None:
    """(folder, row count) of the newest committed version, or None."""
    base = location.rstrip("/")
    records = [n for n in files.list_names(spark, f"{base}/{COMMITS}") if not n.startswith(".")]
    if not records:
        return None
    row = spark.read.schema("path string, n_rows long").json(f"{base}/{COMMITS}/{records[-1]}").first()
    return row["path"], int(row["n_rows"])


def write_version(df: DataFrame, location: str, fmt: str = "parquet", **options) -> tuple[str, int]:
    """Write ``df`` as a new version of ``location`` and publish it.

    The row count is taken from the written copy (Parquet counts come from file
    footers), so the data is produced once. Returns the version folder and the count.
    """
    spark = df.sparkSession
    version = new_version_path(location)
    df.write.format(fmt).options(**options).mode("errorifexists").save(version)
    reader = spark.read.format(fmt).options(**options)
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    n_rows = reader.load(version).count()
    commit_version(spark, location, version, n_rows)
    return version, n_rows


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of snapshot ``name`` under ``root``."""
    current = current_version(spark, f"{root.rstrip('/')}/{name}")
    if current is None:
        raise FileNotFoundError(f"no snapshot named {name} under {root}")
    return spark.read.parquet(current[0])


def write_snapshot(df: DataFrame, root: str, name: str) -> tuple[DataFrame, int]:
    """Write ``df`` as the new version of snapshot ``name``; return it and its rows."""
    version, n_rows = write_version(df, f"{root.rstrip('/')}/{name}", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(version), n_rows


def stage_replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Materialise ``df`` as snapshot ``name`` (replacing the earlier one for readers),
    register it as a temporary view of that name, and return the snapshot."""
    snap, _ = write_snapshot(df, root, name)
    snap.createOrReplaceTempView(name)
    return snap
