"""Streaming hourly wind per turbine with a lateness window.

A reading counts for the hour ``h`` that contains its ``dt`` only if it arrives at most
``grace_hours`` after the hour ends (as an instant: local ``h + 1 hour`` moved to UTC, plus the
grace). Among counted readings of one (plant, turbine, dt) the latest ``received_at`` wins,
then the larger ``reading_id``.

Whether a reading is on time follows from the row alone, so files may arrive in any order. Each
micro-batch keeps its winning readings as a delta. The latest arrival seen so far is the clock: hours
whose deadline it has passed are emitted, and emitted again if an on-time reading of theirs comes in a
later file. Late rows go to a side table. When the input is drained, hours still open are added.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo import runtime
from anemo.config import LOCAL_ZONE
from anemo.delta_table import DeltaTable
from anemo.functions.columns import MICROS_PER_HOUR, floor_ntz, local_to_epoch_micros, nan_to_null
from anemo.operators.resolve import READING_KEY, READING_PRIORITY
from anemo.sources import tables
from anemo.streaming.ingest import FILES_PER_BATCH, _run, _state_dir, stream_table

# The stream's result in SQL: on-time rows (arrival at most 2 hours after the hour ends, the
# hour being Seoul time, UTC+9), the winning version per reading, then hourly means.
STREAM_HOURLY_WIND_SQL = """
WITH t AS (
  SELECT *, date_trunc('hour', dt) AS h FROM scada_readings
  WHERE epoch_us(received_at) <= epoch_us(date_trunc('hour', dt)) - 9 * 3600000000 + 3 * 3600000000
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, turbine_id, dt ORDER BY received_at DESC, reading_id DESC) AS rn FROM t
  ) WHERE rn = 1
)
SELECT plant_id, turbine_id, h AS hour_start,
       avg(CASE WHEN isnan(wind_speed_mps) THEN NULL ELSE wind_speed_mps END) AS wind_speed_mps, count(*) AS readings
FROM w GROUP BY 1, 2, 3
"""

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("wind_speed_mps", T.DoubleType()),
        T.StructField("readings", T.LongType()),
    ]
)
HOUR_KEY = ["plant_id", "turbine_id", "hour_start"]
EMITTED_SCHEMA = T.StructType(OUTPUT_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def deadline_micros(hour_start: F.Column, grace_hours: float) -> F.Column:
    """The last instant, in epoch microseconds, at which a reading of the hour is on time."""
    return local_to_epoch_micros(hour_start) + F.lit(MICROS_PER_HOUR) + F.lit(int(grace_hours * MICROS_PER_HOUR))


def with_deadline(df: DataFrame, grace_hours: float) -> DataFrame:
    """Add ``_deadline_us`` and ``on_time``."""
    late_from = deadline_micros(floor_ntz(F.col("dt")), grace_hours)
    return df.withColumn("_deadline_us", late_from).withColumn("on_time", F.unix_micros("received_at") <= F.col("_deadline_us"))


def hourly_means(winners: DataFrame) -> DataFrame:
    """Mean speed and number of readings per turbine and hour."""
    return winners.groupBy("plant_id", "turbine_id", floor_ntz(F.col("dt")).alias("hour_start")).agg(
        F.avg(nan_to_null(F.col("wind_speed_mps"))).alias("wind_speed_mps"), F.count(F.lit(1)).alias("readings")
    )


class HourlyWind:
    """The stream's tables under ``base``: winning readings, and emitted hours with the clock."""

    def __init__(self, base: str, grace_hours: float):
        self.grace_hours = grace_hours
        self.readings = DeltaTable(f"{base}/readings", list(READING_KEY), list(READING_PRIORITY))
        self.hours = DeltaTable(f"{base}/hours", HOUR_KEY, ["batch"])

    def _starts_after(self, deadline_us: int) -> F.Column:
        """Readings of hours whose deadline is after ``deadline_us``, as a bound on ``dt`` itself."""
        instant = _dt.datetime.fromtimestamp(0, _dt.timezone.utc) + _dt.timedelta(microseconds=deadline_us)
        start = instant.astimezone(ZoneInfo(LOCAL_ZONE)).replace(tzinfo=None) - _dt.timedelta(hours=1 + self.grace_hours)
        return F.col("dt") >= F.lit(start.replace(minute=0, second=0, microsecond=0).isoformat(" ")).cast("timestamp_ntz")

    def _means(self, spark: SparkSession, since_us: int | None) -> DataFrame:
        """Hourly means with their deadlines, for all hours or those with a deadline from ``since_us`` on."""
        where = None if since_us is None else self._starts_after(since_us)
        means = hourly_means(self.readings.read(spark, tables.SCADA_SCHEMA, where))
        return means.withColumn("_deadline_us", deadline_micros(F.col("hour_start"), self.grace_hours))

    def write_batch(self, on_time: DataFrame, batch_id: int) -> None:
        spark = on_time.sparkSession
        self.readings.write(on_time.select(*tables.SCADA_SCHEMA.fieldNames()), f"{batch_id:012d}")
        seen = on_time.agg(F.max(F.unix_micros("received_at")).alias("clock"), F.min("_deadline_us").alias("first")).first()
        if seen["clock"] is None:
            return
        before = (runtime.latest_record(spark, self.hours.folder) or {}).get("clock")
        clock = max(seen["clock"], before or seen["clock"])
        since = None if before is None else min(before, seen["first"])
        closed = self._means(spark, since).filter(F.col("_deadline_us") < clock)
        self.hours.write(closed.drop("_deadline_us").withColumn("batch", F.lit(batch_id).cast("long")), f"{batch_id:012d}", clock=clock)

    def result(self, spark: SparkSession) -> DataFrame:
        """Emitted hours, and those still open."""
        clock = (runtime.latest_record(spark, self.hours.folder) or {}).get("clock")
        if clock is None:
            return spark.createDataFrame([], OUTPUT_SCHEMA)
        still_open = self._means(spark, clock).filter(F.col("_deadline_us") >= clock)
        columns = OUTPUT_SCHEMA.fieldNames()
        return self.hours.read(spark, EMITTED_SCHEMA).select(*columns).unionByName(still_open.select(*columns))


def stream_hourly_wind(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    grace_hours: float = 2.0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Hourly mean wind speed per turbine from the telemetry stream, counting only readings
    that arrive within ``grace_hours`` after their hour ends.

    Returns the emitted hours once the input is drained, and the hours that are still open then.
    """
    base = _state_dir(spark, "hourly_wind", state_dir)
    src = with_deadline(stream_table(spark, data_dir, "scada_readings", files_per_batch), grace_hours)
    late = src.filter(~F.col("on_time")).select(*tables.SCADA_SCHEMA.fieldNames())
    _run(late.writeStream.format("parquet").option("path", f"{base}/late"), f"{base}/checkpoints/late")
    table = HourlyWind(base, grace_hours)
    _run(src.filter("on_time").writeStream.foreachBatch(table.write_batch), f"{base}/checkpoints/hourly")
    return table.result(spark)
