"""Training rows with every numeric channel that the telemetry has, such as temperature or rotor speed.

Sensor logs differ from site to site, so channels are taken from the file's own schema: a new numeric
column becomes one more feature without any change here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo import runtime
from anemo.functions.columns import nan_to_null
from anemo.operators import sequence
from anemo.operators.resolve import READING_KEY, latest_by_key
from anemo.plans.features import TRAINING_COLUMNS, _pad_sql, build_features, match_features
from anemo.plans.targets import TRAINING_TARGETS_SQL, train_parity_targets
from anemo.sources import tables

#: Telemetry columns with a meaning of their own; a log may lack them.
MEASURED = ("wind_speed_mps", "wind_direction_degree", "active_power_kw")


def channel_names(logs: DataFrame) -> list[str]:
    """Numeric columns of ``logs`` that are neither ids nor made or measured as standard features."""
    numeric = [f.name for f in logs.schema.fields if isinstance(f.dataType, T.NumericType)]
    return [c for c in numeric if not c.endswith("_id") and c not in TRAINING_COLUMNS]


def channel_readings(logs: DataFrame) -> DataFrame:
    """One row per (plant_id, turbine_id, dt), the largest sample_id winning, with the measured columns
    (NULL if absent) and every channel as doubles; NaN becomes NULL."""
    wanted = [*MEASURED, *channel_names(logs)]
    values = [nan_to_null(F.col(c).cast("double") if c in logs.columns else F.lit(None).cast("double")).alias(c) for c in wanted]
    return latest_by_key(logs.select(*READING_KEY, "sample_id", *values), READING_KEY, ["sample_id"]).drop("sample_id")


def channel_training_set(readings: DataFrame, targets: DataFrame, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each of ``targets`` whose plant has ``readings``, with the latest feature row at most 65 minutes
    before it. Channels are filled like the standard features but not clipped."""
    channels = [c for c in readings.columns if c not in (*READING_KEY, *MEASURED)]
    features = runtime.cut(build_features(readings, "plant", bucket_rows, channels))
    return match_features(targets.join(features.select("plant_id").distinct(), "plant_id", "left_semi"), features)


def build_channel_training_set(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Write the training table of the plants with sensor logs: label, standard features and channels.
    Returns its keys, label, match, speed and channels."""
    logs = tables.read_sensor_channels(spark, data_dir)
    training = channel_training_set(channel_readings(logs), train_parity_targets(spark, data_dir), bucket_rows)
    written = runtime.publish(training, runtime.job_dir(spark, "channel_training_set"))
    return written.select(*TRAINING_COLUMNS[:5], "wind_speed_mps", *channel_names(logs))


def _channel_sql(channels: tuple[str, ...]) -> str:
    """The result for logs with these channels."""
    columns = ("wind_speed_mps", *channels)
    windows, exprs = zip(*(_pad_sql(c, "plant_id", "p") for c in columns))
    values = ", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in columns)
    matched = ", ".join(f"CASE WHEN end_datetime - dt <= INTERVAL 65 MINUTE THEN {c} END AS {c}" for c in ("dt", "turbine_id", *columns))
    return f"""
WITH r AS (
  SELECT plant_id, turbine_id, dt, {values} FROM sensor_logs
  QUALIFY row_number() OVER (PARTITION BY plant_id, turbine_id, dt ORDER BY sample_id DESC) = 1
),
b AS (SELECT plant_id, quantile_cont(wind_speed_mps, 0.01) AS lo, quantile_cont(wind_speed_mps, 0.99) AS hi FROM r GROUP BY 1),
l AS (
  SELECT r.* REPLACE (CASE WHEN wind_speed_mps < lo THEN lo WHEN wind_speed_mps > hi THEN hi ELSE wind_speed_mps END AS wind_speed_mps),
         row_number() OVER (PARTITION BY plant_id ORDER BY turbine_id NULLS LAST, dt) AS p
  FROM r JOIN b USING (plant_id)
),
n AS (SELECT *, {", ".join(windows)} FROM l),
f AS (
  SELECT plant_id, turbine_id, dt, {", ".join(exprs)} FROM n
  QUALIFY row_number() OVER (PARTITION BY plant_id, dt ORDER BY turbine_id DESC NULLS LAST) = 1
),
t AS (SELECT * FROM ({TRAINING_TARGETS_SQL}) WHERE plant_id IN (SELECT plant_id FROM r))
SELECT t.plant_id, end_datetime, energy_kwh, {matched}
FROM t ASOF LEFT JOIN f ON t.plant_id = f.plant_id AND t.end_datetime >= f.dt
"""


BUILD_CHANNEL_TRAINING_SET_SQL = _channel_sql(("air_temperature_c", "air_pressure_hpa", "rotor_speed_rpm", "pitch_angle_deg", "icing_level"))
