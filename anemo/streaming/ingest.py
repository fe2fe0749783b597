"""Streaming ingestion: telemetry and metered energy kept current as deliveries arrive.

Each micro-batch writes the greatest version of every business key it holds as a new delta folder,
recorded only after the write succeeded; a batch replayed after a failure finds its record and is
skipped. Reading the table takes the greatest version per key over all deltas (merged now and then, see
:mod:`anemo.delta_table`), the same rule as the batch resolution. So the result does not depend on how the stream is cut into micro-batches, and no
state has to hold the keys seen so far.

Rows of unknown plants (telemetry) and rows without an hour end (targets) go to side tables
through file sinks, which are exactly-once as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo import runtime
from anemo.delta_table import DeltaTable
from anemo.functions.columns import instant_to_local, nan_to_null_all
from anemo.operators.resolve import READING_KEY, READING_PRIORITY, TARGET_KEY, TARGET_PRIORITY, known_plants
from anemo.sources import tables


#: How many new files a micro-batch takes unless the caller says otherwise.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read input table ``name`` of ``data_dir`` as a stream with its declared schema.

    The table is the folder ``<name>.parquet`` with part files, or else the files ``<name>*.parquet``
    of ``data_dir``. New files there are picked up by the running query, ``files_per_batch`` at a time.
    """
    source = spark.readStream.schema(tables.SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if runtime.is_folder(spark, tables.table_path(data_dir, name)):
        return source.parquet(tables.table_path(data_dir, name))
    return source.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def _commits(table: DeltaTable):
    """A writer of micro-batches. One that is replayed after a failure finds its commit and is skipped."""
    return lambda batch, batch_id: table.write(batch, f"{batch_id:012d}")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _state_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or runtime.job_dir(spark, "streams", name, runtime.new_run_id())


def stream_scada_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest telemetry continuously into a readings table with the latest version of every
    (plant, turbine, dt); rows of unregistered plants go to a quarantine table.

    ``state_dir`` keeps checkpoints and tables between runs; a rerun with the same folder
    resumes where the last one stopped. Runs until the available input is drained and returns
    the readings table.
    """
    base = _state_dir(spark, "scada_ingest", state_dir)
    known, unknown = known_plants(stream_table(spark, data_dir, "scada_readings", files_per_batch), tables.read_plants(spark, data_dir))
    _run(unknown.writeStream.format("parquet").option("path", f"{base}/quarantine"), f"{base}/checkpoints/quarantine")
    table = DeltaTable(f"{base}/readings", list(READING_KEY), list(READING_PRIORITY))
    _run(known.select(*tables.SCADA_SCHEMA.fieldNames()).writeStream.foreachBatch(_commits(table)), f"{base}/checkpoints/readings")
    return nan_to_null_all(table.read(spark, tables.SCADA_SCHEMA))


TARGET_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("end_datetime", T.TimestampNTZType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("energy_kwh", T.DoubleType()),
    ]
)


def stream_target_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the targets table current from the stream of published and corrected energy.

    Per (plant, local hour end) the highest revision wins, then the latest publication, then
    the larger target_id; NaN labels become NULL; rows without an hour end go to a reject table.
    Returns plant_id, end_datetime, target_id, energy_kwh, revision once the input is drained.
    """
    base = _state_dir(spark, "target_upsert", state_dir)
    src = stream_table(spark, data_dir, "energy_targets", files_per_batch)
    _run(src.filter(F.col("end_datetime").isNull()).writeStream.format("parquet").option("path", f"{base}/rejected"), f"{base}/checkpoints/rejected")
    good = src.filter(F.col("end_datetime").isNotNull()).withColumn("end_datetime", instant_to_local("end_datetime"))
    table = DeltaTable(f"{base}/targets", list(TARGET_KEY), list(TARGET_PRIORITY))
    _run(good.select(*TARGET_TABLE_SCHEMA.fieldNames()).writeStream.foreachBatch(_commits(table)), f"{base}/checkpoints/targets")
    out = nan_to_null_all(table.read(spark, TARGET_TABLE_SCHEMA))
    return out.select("plant_id", "end_datetime", "target_id", "energy_kwh", "revision")
