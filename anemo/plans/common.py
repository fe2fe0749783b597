"""Inputs shared by the jobs: the plant register, resolved telemetry and resolved targets."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.config import LOCAL_ZONE
from anemo.functions.columns import parity_of
from anemo.operators.resolve import resolve_readings, resolve_targets
from anemo.sources import tables, workbook

MODEL_PARAMS = (
    "n_estimators",
    "max_depth",
    "learning_rate",
    "subsample",
    "colsample_bytree",
    "min_child_weight",
    "reg_lambda",
    "reg_alpha",
)


def plant_config(plants: DataFrame) -> DataFrame:
    """The register with parsed month selectors: every plants column plus train_parity,
    forecast_parity (odd, even or NULL) and valid (both parities known)."""
    return (
        plants.withColumn("train_parity", parity_of(F.col("train_months")))
        .withColumn("forecast_parity", parity_of(F.col("forecast_months")))
        .withColumn("valid", F.col("train_parity").isNotNull() & F.col("forecast_parity").isNotNull())
    )


def valid_plants(plants: DataFrame) -> DataFrame:
    """Registered plants whose selectors both parse."""
    return plant_config(plants).filter("valid")


def month_has_parity(month: F.Column, parity: F.Column) -> F.Column:
    """Whether a calendar month (1-12) has the given parity."""
    return F.when(parity == "odd", month % 2 == 1).when(parity == "even", month % 2 == 0)


def readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """All telemetry resolved to one row per (plant_id, turbine_id, dt).

    ``columns`` limits the payload to what a job needs; the scan then reads only those
    columns besides the key and the arrival order (pruning cannot see into the resolution's
    struct, so it is done here).
    """
    scada = tables.read_scada(spark, data_dir)
    if columns is not None:
        keep = ["reading_id", "plant_id", "turbine_id", "dt", "received_at"]
        scada = scada.select(*keep, *[c for c in columns if c not in keep])
    return resolve_readings(scada)


def local_instant(wall_clock: str) -> dt.datetime:
    """The instant of a local wall-clock time such as ``2023-04-01 00:00:00``."""
    return dt.datetime.fromisoformat(wall_clock).replace(tzinfo=ZoneInfo(LOCAL_ZONE))


def targets(spark: SparkSession, data_dir: str, known_before: str | None = None) -> DataFrame:
    """All targets resolved to one row per (plant_id, local end_datetime). With ``known_before``, a
    local time, only those of hours that had ended and been published by then."""
    published = tables.read_targets(spark, data_dir)
    if known_before is not None:
        now = F.lit(local_instant(known_before))
        published = published.filter((F.col("end_datetime") < now) & (F.col("published_at") < now))
    return resolve_targets(published)


def workbook_series(
    spark: SparkSession, data_dir: str, plants: DataFrame | None = None, plant_ids: list[int] | None = None, known_before: str | None = None
) -> DataFrame:
    """Hourly series decoded from workbook sheets; limited to ``plants`` when given, to
    ``plant_ids`` already at the scan, and to readings timed before ``known_before``."""
    rows = tables.read_sheet_rows(spark, data_dir)
    if plant_ids is not None:
        rows = rows.filter(F.col("plant_id").isin(list(plant_ids)))
    parsed = workbook.parse_readings(rows)
    if known_before is not None:
        parsed = parsed.filter(F.col("dt") < F.lit(known_before).cast("timestamp_ntz"))
    series = workbook.hourly_series(parsed)
    if plants is not None:
        series = series.join(plants.select("plant_id"), "plant_id", "left_semi")
    return series


def telemetry(spark: SparkSession, data_dir: str, received_by=None, plant_ids: list[int] | None = None, known_before: str | None = None) -> DataFrame:
    """One telemetry table for every plant: resolved readings of plants whose source is parquet
    and the hourly workbook series of plants whose source is workbook (turbine and power NULL).

    ``received_by`` (an instant) limits telemetry to deliveries received by then; ``plant_ids``
    limits the plants; ``known_before`` (a local time) keeps what was measured and received before it.
    All filters apply before any shuffle.

    Columns: plant_id, turbine_id, dt, wind_speed_mps, wind_direction_degree, active_power_kw.
    """
    plants = tables.read_plants(spark, data_dir)
    if plant_ids is not None:
        plants = plants.filter(F.col("plant_id").isin(list(plant_ids)))
    parquet_plants = plants.filter(F.col("scada_source") == "parquet").select("plant_id")
    workbook_plants = plants.filter(F.col("scada_source") == "workbook").select("plant_id")
    cols = ["plant_id", "turbine_id", "dt", "wind_speed_mps", "wind_direction_degree", "active_power_kw"]
    scada = tables.read_scada(spark, data_dir)
    if received_by is not None:
        scada = scada.filter(F.col("received_at") <= F.lit(received_by))
    if known_before is not None:
        measured = F.col("dt") < F.lit(known_before).cast("timestamp_ntz")
        scada = scada.filter(measured & (F.col("received_at") < F.lit(local_instant(known_before))))
    if plant_ids is not None:
        scada = scada.filter(F.col("plant_id").isin(list(plant_ids)))
    parquet_rows = resolve_readings(scada).join(parquet_plants, "plant_id", "left_semi").select(*cols)
    sheet_rows = workbook_series(spark, data_dir, workbook_plants, plant_ids, known_before).select(
        "plant_id",
        F.lit(None).cast("string").alias("turbine_id"),
        "dt",
        "wind_speed_mps",
        "wind_direction_degree",
        F.lit(None).cast("double").alias("active_power_kw"),
    )
    return parquet_rows.unionByName(sheet_rows)
