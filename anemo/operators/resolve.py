"""Latest-version resolution of re-delivered and corrected records.

Telemetry and metered energy arrive more than once: exact copies share a record id, and
corrections repeat the business key with a new id. Resolution keeps one row per business key,
the one that is greatest by a priority tuple.

It is an aggregation of ``max(struct(priority..., payload...))``. Spark combines it map-side
before the shuffle, so a key that holds a large share of the rows, or many copies of one record,
costs no more than any other key; no window sorts a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.config import LOCAL_ZONE
from anemo.functions.columns import instant_to_local, nan_to_null_all

READING_KEY = ("plant_id", "turbine_id", "dt")
READING_PRIORITY = ("received_at", "reading_id")
TARGET_KEY = ("plant_id", "end_datetime")
TARGET_PRIORITY = ("revision", "published_at", "target_id")


def latest_by_key(df: DataFrame, keys: Sequence[str], priority: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal): the row greatest by ``priority``.

    Priority columns must never be NULL. Column order is kept.
    """
    keys, priority = list(keys), list(priority)
    payload = [c for c in df.columns if c not in keys and c not in priority]
    best = F.max(F.struct(*[F.col(c) for c in priority + payload])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in priority + payload]).select(
        *df.columns
    )


def resolve_readings(scada: DataFrame) -> DataFrame:
    """One reading per (plant_id, turbine_id, dt): latest ``received_at``, then larger
    ``reading_id``; NaN becomes NULL. Copies sharing a ``reading_id`` are identical, so they
    collapse too."""
    return nan_to_null_all(latest_by_key(scada, READING_KEY, READING_PRIORITY))


def local_targets(targets: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Targets with ``end_datetime`` moved to local wall clock; rows without it dropped."""
    return targets.filter(F.col("end_datetime").isNotNull()).withColumn(
        "end_datetime", instant_to_local("end_datetime", zone)
    )


def resolve_targets(targets: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One target per (plant_id, local end_datetime): highest revision, then latest
    ``published_at``, then larger ``target_id``; NaN labels become NULL.

    Returns plant_id, end_datetime, target_id, energy_kwh, revision.
    """
    t = local_targets(targets, zone).select(
        "plant_id", "end_datetime", "target_id", "energy_kwh", "revision", "published_at"
    )
    best = latest_by_key(t, TARGET_KEY, TARGET_PRIORITY)
    return nan_to_null_all(best.select("plant_id", "end_datetime", "target_id", "energy_kwh", "revision"))


def known_plants(df: DataFrame, plants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose plant_id is registered and the rest (the quarantine)."""
    ids = plants.select("plant_id").filter(F.col("plant_id").isNotNull()).distinct()
    return df.join(ids, "plant_id", "left_semi"), df.join(ids, "plant_id", "left_anti")
