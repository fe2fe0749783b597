"""Where jobs keep what they write: tables, models, checkpoints and stream state.

Everything goes under one shared folder, the cluster's ``spark.checkpoint.dir``. A session that
has none set gets a fresh local folder only when it runs in local mode; on a cluster the job
refuses to guess, because a machine-local folder would not survive an executor loss.

Each run writes a new version folder and then a record that names it, so a rerun replaces the
published output while a stopped run leaves the previous version in place. Folders and records go
through Hadoop's file systems and can be on any storage that Spark reads.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs: ``spark.checkpoint.dir`` itself, so that later sessions find
    what earlier ones kept.

    Without that setting it is the context's checkpoint folder, which is new in each session. Only a
    local-mode session without either gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="anemo-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run's output version."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work root for one job's files."""
    return "/".join([work_root(spark), "anemo", *parts])


def _place(spark: SparkSession, path: str):
    """The file system of ``path`` and its path there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder`` in order, without hidden ones; none if it doesn't exist."""
    files, place = _place(spark, folder)
    if not files.exists(place):
        return []
    return sorted(n for n in (s.getPath().getName() for s in files.listStatus(place)) if not n.startswith("."))


def add_record(spark: SparkSession, folder: str, name: str, value: dict) -> None:
    """Keep ``value`` as record ``name`` of ``folder``. It appears whole or not at all."""
    files, place = _place(spark, f"{folder}/_records/{name}")
    _, draft = _place(spark, f"{folder}/_records/.{uuid.uuid4().hex}")
    out = files.create(draft)
    try:
        out.write(json.dumps(value).encode("utf-8"))
    finally:
        out.close()
    if not files.rename(draft, place):
        raise OSError(f"could not write record {name} of {folder}")


def record_names(spark: SparkSession, folder: str) -> list[str]:
    return file_names(spark, f"{folder}/_records")


def record(spark: SparkSession, folder: str, name: str) -> dict:
    files, place = _place(spark, f"{folder}/_records/{name}")
    source = files.open(place)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


def latest_record(spark: SparkSession, folder: str) -> dict | None:
    """The record of ``folder`` with the greatest name, or None."""
    names = record_names(spark, folder)
    return record(spark, folder, names[-1]) if names else None


@contextmanager
def compiled(spark: SparkSession):
    """Inside this block Spark splits generated methods that are too long for Java to compile.

    Java interprets methods of more than :data:`COMPILED_BYTES` bytes, many times slower than compiled ones. Jobs
    that fill or parse many columns at once have such methods.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, min(int(before), COMPILED_BYTES))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and continue from the files.

    Used at stage boundaries of long jobs: later stages plan against a short lineage, a lost
    executor is recovered from the files instead of recomputing upstream shuffles, and a
    result read by several branches is computed once. (A reliable ``checkpoint()`` of a
    DataFrame would compute its lineage twice, once to count and once to write.) The files are
    removed when the application ends.
    """
    spark = df.sparkSession
    path = job_dir(spark, "_stages", new_run_id())
    with compiled(spark):
        df.write.mode("errorifexists").parquet(path)
    files, place = _place(spark, path)
    files.deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, folder: str, partition_by: list[str] | None = None, signature: dict | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet version of the table in ``folder`` and return it re-read.

    Re-reading cuts the lineage, so later stages start from the written files. ``signature``
    is stored with the version for :func:`reuse_or_publish`.
    """
    version = new_run_id()
    path = f"{folder}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with compiled(df.sparkSession):
        writer.parquet(path)
    add_record(df.sparkSession, folder, version, {"version": version, "signature": signature})
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file under ``paths`` (files or folders) is added, removed or rewritten."""
    present = [p for p in paths if exists(spark, p)]
    if not present:
        return ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(present)
    found = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h")).first()
    return f"{found['n']}-{found['h']}"


def reuse_or_publish(spark: SparkSession, folder: str, signature: dict, build) -> DataFrame:
    """The current version of the table in ``folder`` if it was built with ``signature``
    (same inputs, same settings); otherwise ``build()`` written as a new version."""
    rec = latest_record(spark, folder)
    if rec is not None and rec["signature"] == signature and exists(spark, f"{folder}/{rec['version']}"):
        return spark.read.parquet(f"{folder}/{rec['version']}")
    return publish(build(), folder, signature=signature)


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version of a table written by :func:`publish`, or None."""
    rec = latest_record(spark, folder)
    return None if rec is None else spark.read.parquet(f"{folder}/{rec['version']}")
