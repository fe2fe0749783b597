"""Keyed tables that grow by deltas and take a bounded number of files to read.

A commit writes the winning rows of one batch as a delta and then a record that names it. The current
table is the greatest version per key over all deltas. That rule is associative, so some deltas can be
merged at any time without changing the table: once :data:`FAN_IN` of one level have come together, they
become one delta of the next level. A snapshot names the deltas that are left and the last commit in
them. Readers open the newest snapshot and the commits after it, however many there were before.

A run that stops during a merge leaves the last snapshot in place. Merged deltas stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo import runtime
from anemo.operators.resolve import latest_by_key

#: So many deltas of one level are merged into one of the next.
FAN_IN = 8


class DeltaTable:
    """A table under ``folder`` with one row per ``keys``: the greatest by ``priority`` (never NULL)."""

    #: Facts of commits that snapshots hand on.
    remembered: tuple[str, ...] = ()

    def __init__(self, folder: str, keys: list[str], priority: list[str]):
        self.folder = folder
        self.keys = keys
        self.priority = priority

    def log(self, spark: SparkSession) -> dict:
        """Live deltas with their levels, remembered facts and the name of the last commit."""
        log = runtime.latest_record(spark, f"{self.folder}/snapshots") or {"through": "", "deltas": [], "facts": []}
        for name in runtime.record_names(spark, self.folder):
            if name > log["through"]:
                commit = runtime.record(spark, self.folder, name)
                log["deltas"].append({"path": commit["delta"], "level": 0})
                log["facts"] += [{k: commit[k] for k in self.remembered}] if self.remembered else []
                log["through"] = name
        return log

    def write(self, df: DataFrame, name: str, **facts) -> None:
        """Commit the winning rows of ``df``, and ``facts`` about them, unless commit ``name`` exists.
        Names must ascend."""
        spark = df.sparkSession
        if name in runtime.record_names(spark, self.folder):
            return
        delta = f"{self.folder}/deltas/{name}-{uuid.uuid4().hex}"
        latest_by_key(df, self.keys, self.priority).write.parquet(delta)
        runtime.add_record(spark, self.folder, name, {"delta": delta, **facts})
        self.compact(spark, df.schema)

    def compact(self, spark: SparkSession, schema: T.StructType) -> None:
        """Merge the deltas of every level that has :data:`FAN_IN` or more."""
        log, level, merged = self.log(spark), 0, False
        while level <= max((d["level"] for d in log["deltas"]), default=-1):
            same = [d for d in log["deltas"] if d["level"] == level]
            if len(same) >= FAN_IN:
                path = f"{self.folder}/deltas/merged-{runtime.new_run_id()}"
                self._winners(spark, schema, same).write.parquet(path)
                log["deltas"] = [d for d in log["deltas"] if d["level"] != level] + [{"path": path, "level": level + 1}]
                merged = True
            level += 1
        if merged:
            runtime.add_record(spark, f"{self.folder}/snapshots", runtime.new_run_id(), log)

    def _winners(self, spark: SparkSession, schema: T.StructType, deltas: list[dict], where: F.Column | None = None) -> DataFrame:
        rows = spark.read.schema(schema).parquet(*(d["path"] for d in deltas))
        return latest_by_key(rows if where is None else rows.filter(where), self.keys, self.priority)

    def read(self, spark: SparkSession, schema: T.StructType, where: F.Column | None = None) -> DataFrame:
        """The current table. ``where`` may only use key columns, and reaches the scan."""
        deltas = self.log(spark)["deltas"]
        return self._winners(spark, schema, deltas, where) if deltas else spark.createDataFrame([], schema)
