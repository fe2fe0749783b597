"""Hourly time spines: the forecast horizon and per-plant horizon hours."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.config import HORIZON_END, HORIZON_START


def _parse(ts: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(ts)


def horizon_hours(spark: SparkSession, start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Every hour from ``start`` to ``end``, both included: dt, month, hour, parity.

    Its size is fixed by the horizon (8,760 rows for one year), not by the data, so it is safe
    to broadcast.
    """
    lo, hi = _parse(start), _parse(end)
    n = int((hi - lo).total_seconds() // 3600) + 1
    base = F.lit(lo).cast(T.TimestampNTZType())
    hours = spark.range(n).select(F.timestamp_add("HOUR", F.col("id"), base).alias("dt"))
    hours = hours.withColumn("month", F.month("dt")).withColumn("hour", F.hour("dt"))
    return hours.withColumn("parity", F.when(F.col("month") % 2 == 1, F.lit("odd")).otherwise(F.lit("even")))


def plant_horizon(spark: SparkSession, plants: DataFrame, parity_col: str = "forecast_parity", start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Horizon hours whose month parity equals each plant's ``parity_col``: plant_id, dt, month, hour."""
    hours = F.broadcast(horizon_hours(spark, start, end))
    p = plants.select("plant_id", F.col(parity_col).alias("parity")).filter(F.col("parity").isNotNull())
    return p.join(hours, "parity").select("plant_id", "dt", "month", "hour")
