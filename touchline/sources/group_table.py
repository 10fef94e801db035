"""A result table maintained from append-only inputs by replacing whole groups.

The table keeps, under one location:

* ``inputs/<name>/b=<id>``: every change set ever applied, one folder per input and
  batch (the full input is the union of its folders);
* ``result/v=<id>/_bucket=<k>``: the result, hash-bucketed on the group key, so an
  update reads and rewrites only the buckets holding a touched group;
* ``_versions/<stamp>``: commit records (JSON) naming the current folders and the
  batch ids already applied.

Applying a change set writes its rows, works out which groups they can affect,
recomputes exactly those groups from the full inputs, and commits a record that swaps
in the rewritten buckets. A batch id already recorded is skipped, which makes a
replayed micro-batch or a change set applied twice a no-op. Readers resolve the
newest record, so they never see a half-applied update. Nothing is deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.ranking import null_safe_join
from touchline.sources import files

BUCKET = "_bucket"
# Tasks that write one bucket, so that a large group is not written by one alone.
WRITERS = 4

TouchedFn = Callable[[Mapping[str, DataFrame], Mapping[str, DataFrame]], DataFrame]
RecomputeFn = Callable[[Mapping[str, DataFrame], DataFrame], DataFrame]


class GroupReplaceTable:
    """See the module docstring. ``group_cols`` are columns of the result."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        group_cols: Sequence[str],
        result_schema: StructType,
        input_schemas: Mapping[str, StructType],
        buckets: int = 64,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.group_cols = list(group_cols)
        self.result_schema = result_schema
        self.input_schemas = dict(input_schemas)
        self.buckets = buckets

    # state ---------------------------------------------------------------------

    def state(self) -> dict:
        names = [n for n in files.list_names(self.spark, f"{self.location}/_versions") if not n.startswith(".")]
        if not names:
            return {"result": {}, "inputs": {n: [] for n in self.input_schemas}, "batches": []}
        text = self.spark.read.text(f"{self.location}/_versions/{names[-1]}").first()[0]
        return json.loads(text)

    def _commit(self, state: dict) -> None:
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        staging = f"{self.location}/_staging/{stamp}"
        self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(staging)
        files.rename(self.spark, staging, f"{self.location}/_versions/{stamp}")

    def applied(self, batch_id: str) -> bool:
        return batch_id in self.state()["batches"]

    # reads ---------------------------------------------------------------------

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def input(self, name: str, state: dict | None = None) -> DataFrame:
        state = state or self.state()
        return self._read(state["inputs"].get(name, []), self.input_schemas[name])

    def result(self, state: dict | None = None) -> DataFrame:
        state = state or self.state()
        return self._read(list(state["result"].values()), self.result_schema)

    # updates -------------------------------------------------------------------

    def _bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.group_cols]), F.lit(self.buckets)).cast("int")

    def apply(
        self,
        batch_id: str,
        changes: Mapping[str, DataFrame],
        touched_groups: TouchedFn,
        recompute: RecomputeFn,
    ) -> bool:
        """Apply one change set; return False when ``batch_id`` was applied before.

        ``touched_groups(all_inputs, new_rows)`` returns the group keys (result column
        names) that the new rows can change; ``recompute(all_inputs, touched)`` returns
        the full result rows of those groups.
        """
        state = self.state()
        if batch_id in state["batches"]:
            return False
        new_paths = {}
        for name, df in changes.items():
            path = f"{self.location}/inputs/{name}/b={uuid.uuid4().hex}"
            df.select(*self.input_schemas[name].fieldNames()).write.mode("errorifexists").parquet(path, compression="zstd")
            new_paths[name] = path
        inputs = {
            name: state["inputs"].get(name, []) + ([new_paths[name]] if name in new_paths else [])
            for name in self.input_schemas
        }
        all_inputs = {name: self._read(paths, self.input_schemas[name]) for name, paths in inputs.items()}
        new_rows = {
            name: self._read([new_paths[name]] if name in new_paths else [], self.input_schemas[name])
            for name in self.input_schemas
        }
        touched = touched_groups(all_inputs, new_rows).select(*self.group_cols).distinct()
        touched = touched.withColumn(BUCKET, self._bucket_of())
        touched_dir = f"{self.location}/touched/t={uuid.uuid4().hex}"
        touched.write.parquet(touched_dir)
        touched = self.spark.read.parquet(touched_dir)
        buckets = [r[BUCKET] for r in touched.select(BUCKET).distinct().collect()]

        result_paths = dict(state["result"])
        if buckets:
            stored = [state["result"][str(b)] for b in buckets if str(b) in state["result"]]
            old = self._read(stored, self.result_schema).withColumn(BUCKET, self._bucket_of())
            kept = null_safe_join(old, touched.select(*self.group_cols), self.group_cols, "left_anti")
            fresh = recompute(all_inputs, touched.drop(BUCKET)).select(*self.result_schema.fieldNames())
            fresh = fresh.withColumn(BUCKET, self._bucket_of())
            version = f"{self.location}/result/v={time.time_ns():020d}-{uuid.uuid4().hex}"
            writer = F.pmod(F.xxhash64(*self.result_schema.fieldNames()), F.lit(WRITERS))
            kept.unionByName(fresh).repartition(F.col(BUCKET), writer).write.partitionBy(BUCKET).parquet(version, compression="zstd")
            written = set(files.list_names(self.spark, version))
            for b in buckets:
                folder = f"{BUCKET}={b}"
                if folder in written:
                    result_paths[str(b)] = f"{version}/{folder}"
                else:
                    result_paths.pop(str(b), None)
        self._commit({"result": result_paths, "inputs": inputs, "batches": state["batches"] + [batch_id]})
        return True
