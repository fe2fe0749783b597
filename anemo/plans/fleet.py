"""Plant-register jobs: selector validation, forecast horizon, seasonal profiles and readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.config import EXPAND_PREFIX, HORIZON_END, HORIZON_START, UNKNOWN_TURBINE
from anemo.functions.columns import nan_to_null
from anemo.operators import aggregate
from anemo.operators.spine import horizon_hours, plant_horizon
from anemo.plans.common import month_has_parity, plant_config, readings, valid_plants
from anemo.plans.targets import VALID_PLANTS_SQL, train_parity_targets
from anemo.plans.readings import RESOLVED_READINGS_SQL
from anemo.sources import tables, workbook

VALIDATE_PLANT_CONFIG_SQL = r"""
SELECT plant_id, train_parity, forecast_parity, train_parity IS NOT NULL AND forecast_parity IS NOT NULL AS valid
FROM (
  SELECT plant_id,
         CASE WHEN lower(regexp_replace(train_months, '^\s+|\s+$', '', 'g')) IN ('odd', 'even')
              THEN lower(regexp_replace(train_months, '^\s+|\s+$', '', 'g')) END AS train_parity,
         CASE WHEN lower(regexp_replace(forecast_months, '^\s+|\s+$', '', 'g')) IN ('odd', 'even')
              THEN lower(regexp_replace(forecast_months, '^\s+|\s+$', '', 'g')) END AS forecast_parity
  FROM plants
)
"""


def validate_plant_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered plant: its parsed training and forecast parities and whether both parse."""
    return plant_config(tables.read_plants(spark, data_dir)).select("plant_id", "train_parity", "forecast_parity", "valid")


# Forecast-horizon hours in SQL: 2024-04-01 00:00 to 2025-03-31 23:00, hourly.
HORIZON_SQL = """
SELECT unnest(generate_series(TIMESTAMP '2024-04-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS dt
"""

FORECAST_HORIZON_HOURS_SQL = f"""
SELECT p.plant_id, h.dt, CAST(month(h.dt) AS INTEGER) AS month, CAST(hour(h.dt) AS INTEGER) AS hour
FROM ({VALID_PLANTS_SQL}) p JOIN ({HORIZON_SQL}) h
  ON (CASE WHEN p.forecast_parity = 'odd' THEN month(h.dt) % 2 = 1 ELSE month(h.dt) % 2 = 0 END)
"""


def forecast_horizon_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid plant, every horizon hour in months of its forecast parity."""
    return plant_horizon(spark, valid_plants(tables.read_plants(spark, data_dir)))


HORIZON_CLIMATOLOGY_SQL = f"""
WITH p AS ({VALID_PLANTS_SQL}),
r AS ({RESOLVED_READINGS_SQL}),
prof AS (
  SELECT r.plant_id, month(r.dt) AS month, hour(r.dt) AS hour, avg(wind_speed_mps) AS wind_speed_mps,
         avg(wind_direction_degree) AS wind_direction_degree
  FROM r JOIN p USING (plant_id)
  WHERE (CASE WHEN p.forecast_parity = 'odd' THEN month(r.dt) % 2 = 1 ELSE month(r.dt) % 2 = 0 END)
  GROUP BY 1, 2, 3
),
h AS ({FORECAST_HORIZON_HOURS_SQL})
SELECT h.plant_id, h.dt, h.month, h.hour, prof.wind_speed_mps, prof.wind_direction_degree
FROM h LEFT JOIN prof ON h.plant_id = prof.plant_id AND h.month = prof.month AND h.hour = prof.hour
"""


def forecast_month_profile(profile_source: DataFrame, plants: DataFrame) -> DataFrame:
    """Per valid plant, month and hour: mean speed and direction over its rows in months of its
    forecast parity (at most 144 cells per plant)."""
    p = plants.select("plant_id", "forecast_parity")
    src = profile_source.join(p, "plant_id").filter(month_has_parity(F.month("dt"), F.col("forecast_parity")))
    return aggregate.month_hour_profile(src, ["plant_id"], "dt", ["wind_speed_mps", "wind_direction_degree"])


def horizon_with_profile(spark: SparkSession, plants: DataFrame, profile_source: DataFrame, start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Horizon hours of valid plants with their (month, hour) profile: plant_id, dt, month,
    hour, wind_speed_mps, wind_direction_degree; NULL where the cell has no rows."""
    hours = plant_horizon(spark, plants, start=start, end=end)
    prof = forecast_month_profile(profile_source, plants)
    return hours.join(prof, ["plant_id", "month", "hour"], "left").select(
        "plant_id", "dt", "month", "hour", "wind_speed_mps", "wind_direction_degree"
    )


def horizon_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected speed and direction of every forecast-month horizon hour of each valid plant."""
    plants = valid_plants(tables.read_plants(spark, data_dir))
    return horizon_with_profile(spark, plants, readings(spark, data_dir))


HORIZON_TURBINE_COPIES_SQL = f"""
WITH t AS (SELECT DISTINCT plant_id, turbine_id FROM scada_readings WHERE starts_with(turbine_id, 'WTG')),
pt AS (
  SELECT p.plant_id, coalesce(t.turbine_id, 'WTG_UNKNOWN') AS turbine_id
  FROM ({VALID_PLANTS_SQL}) p LEFT JOIN t USING (plant_id)
),
h AS ({FORECAST_HORIZON_HOURS_SQL})
SELECT h.plant_id, h.dt, pt.turbine_id FROM h JOIN pt USING (plant_id)
"""


def expandable_turbines(scada: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant of ``plants``: its distinct turbine ids starting with the expandable prefix,
    exactly as delivered, or the single unknown turbine when it has none."""
    ids = scada.filter(F.col("turbine_id").startswith(EXPAND_PREFIX)).select("plant_id", "turbine_id").distinct()
    p = plants.select("plant_id")
    return p.join(ids, "plant_id", "left").select("plant_id", F.coalesce("turbine_id", F.lit(UNKNOWN_TURBINE)).alias("turbine_id"))


def horizon_turbine_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid plant, forecast horizon hour and expandable turbine."""
    plants = valid_plants(tables.read_plants(spark, data_dir))
    turbines = expandable_turbines(tables.read_scada(spark, data_dir), plants)
    return plant_horizon(spark, plants).join(turbines, "plant_id").select("plant_id", "dt", "turbine_id")


PERSISTENCE_FEATURES_SQL = f"""
SELECT plant_id, dt, wind_speed_mps AS wind_speed_mps_lag1, wind_speed_mps AS wind_speed_mps_lag24,
       wind_speed_mps AS roll_mean_24h, 0.0 AS roll_std_24h, wind_speed_mps AS roll_max_24h,
       wind_speed_mps AS roll_min_24h, wind_speed_mps * sin(2 * pi() * hour / 24) AS wind_x_hour_sin
FROM ({HORIZON_CLIMATOLOGY_SQL})
"""

PERSISTENCE_COLUMNS = ("wind_speed_mps_lag1", "wind_speed_mps_lag24", "roll_mean_24h", "roll_std_24h", "roll_max_24h", "roll_min_24h", "wind_x_hour_sin")


def with_persistence(df: DataFrame) -> DataFrame:
    """Set lags and rolling statistics of forecast rows from their climatological speed: lags,
    mean, max and min equal it, the deviation is 0, and the interaction uses the hour's sine."""
    s = F.col("wind_speed_mps")
    hour_sin = F.sin(F.lit(2.0 * 3.141592653589793) * F.col("hour") / F.lit(24.0))
    return df.withColumns(
        {
            "wind_speed_mps_lag1": s,
            "wind_speed_mps_lag24": s,
            "roll_mean_24h": s,
            "roll_std_24h": F.lit(0.0),
            "roll_max_24h": s,
            "roll_min_24h": s,
            "wind_x_hour_sin": s * hour_sin,
        }
    )


def persistence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag and rolling features of forecast hours filled with the climatological speed."""
    return with_persistence(horizon_climatology(spark, data_dir)).select("plant_id", "dt", *PERSISTENCE_COLUMNS)


CLIMATOLOGY_CELL_COVERAGE_SQL = f"""
WITH p AS ({VALID_PLANTS_SQL}),
r AS (
  SELECT r.plant_id, month(r.dt) AS month, hour(r.dt) AS hour
  FROM scada_readings r JOIN p USING (plant_id)
  WHERE r.wind_speed_mps IS NOT NULL AND NOT isnan(r.wind_speed_mps)
    AND (CASE WHEN p.forecast_parity = 'odd' THEN month(r.dt) % 2 = 1 ELSE month(r.dt) % 2 = 0 END)
),
c AS (SELECT plant_id, count(DISTINCT (month, hour)) AS cells, count(DISTINCT month) AS months FROM r GROUP BY 1)
SELECT p.plant_id, CAST(coalesce(c.cells, 0) AS INTEGER) AS cells_with_data,
       CAST(144 - coalesce(c.cells, 0) AS INTEGER) AS cells_missing,
       CAST(6 - coalesce(c.months, 0) AS INTEGER) AS months_missing
FROM p LEFT JOIN c USING (plant_id)
"""


def climatology_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid plant: how many of its 144 forecast-parity (month, hour) cells have a usable
    speed reading, how many do not, and how many forecast-parity months have none."""
    plants = valid_plants(tables.read_plants(spark, data_dir)).select("plant_id", "forecast_parity")
    scada = tables.read_scada(spark, data_dir).filter(nan_to_null(F.col("wind_speed_mps")).isNotNull())
    r = scada.join(plants, "plant_id").filter(month_has_parity(F.month("dt"), F.col("forecast_parity")))
    cells = r.select("plant_id", F.month("dt").alias("m"), F.hour("dt").alias("h")).distinct()
    per_plant = cells.groupBy("plant_id").agg(F.count(F.lit(1)).alias("_cells"), F.count_distinct("m").alias("_months"))
    out = plants.join(per_plant, "plant_id", "left")
    cells_with = F.coalesce(F.col("_cells"), F.lit(0))
    return out.select(
        "plant_id",
        cells_with.cast("int").alias("cells_with_data"),
        (F.lit(144) - cells_with).cast("int").alias("cells_missing"),
        (F.lit(6) - F.coalesce(F.col("_months"), F.lit(0))).cast("int").alias("months_missing"),
    )


def _readiness_sql() -> str:
    from anemo.plans.targets import TRAINING_TARGETS_SQL
    from anemo.plans.workbooks import PARSE_SHEET_READINGS_SQL

    return f"""
WITH cfg AS ({VALIDATE_PLANT_CONFIG_SQL}),
pq AS (SELECT plant_id, count(*) AS n FROM ({RESOLVED_READINGS_SQL}) GROUP BY 1),
wb AS (SELECT plant_id, count(*) AS n FROM ({PARSE_SHEET_READINGS_SQL}) GROUP BY 1),
tt AS (SELECT plant_id, count(*) AS n FROM ({TRAINING_TARGETS_SQL}) GROUP BY 1),
fh AS (SELECT CASE WHEN month(dt) % 2 = 1 THEN 'odd' ELSE 'even' END AS parity, count(*) AS n FROM ({HORIZON_SQL}) GROUP BY 1),
r AS (
  SELECT c.plant_id, c.valid,
         CASE WHEN p.scada_source = 'workbook' THEN coalesce(wb.n, 0) ELSE coalesce(pq.n, 0) END AS telemetry_rows,
         CASE WHEN c.valid THEN coalesce(tt.n, 0) ELSE 0 END AS train_targets,
         CAST(CASE WHEN c.valid THEN coalesce(fh.n, 0) ELSE 0 END AS INTEGER) AS forecast_hours
  FROM cfg c JOIN plants p USING (plant_id)
  LEFT JOIN pq USING (plant_id) LEFT JOIN wb USING (plant_id) LEFT JOIN tt USING (plant_id)
  LEFT JOIN fh ON fh.parity = c.forecast_parity
)
SELECT *, valid AND telemetry_rows > 0 AND train_targets > 0 AS ready FROM r
"""


PLANT_READINESS_SQL = _readiness_sql()


def plant_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-flight check per registered plant: valid selectors, telemetry rows, labelled
    training hours, forecast hours, and whether the fleet forecast can run for it."""
    plants = plant_config(tables.read_plants(spark, data_dir))
    parquet = readings(spark, data_dir).groupBy("plant_id").agg(F.count(F.lit(1)).alias("_pq"))
    sheets = workbook.parse_readings(tables.read_sheet_rows(spark, data_dir)).groupBy("plant_id").agg(F.count(F.lit(1)).alias("_wb"))
    train = train_parity_targets(spark, data_dir).groupBy("plant_id").agg(F.count(F.lit(1)).alias("_tt"))
    per_parity = horizon_hours(spark).groupBy("parity").agg(F.count(F.lit(1)).cast("int").alias("_fh"))
    out = (
        plants.join(parquet, "plant_id", "left")
        .join(sheets, "plant_id", "left")
        .join(train, "plant_id", "left")
        .join(F.broadcast(per_parity), plants["forecast_parity"] == per_parity["parity"], "left")
    )
    zero = F.lit(0).cast("long")
    telemetry = F.when(F.col("scada_source") == "workbook", F.coalesce("_wb", zero)).otherwise(F.coalesce("_pq", zero))
    train_targets = F.when(F.col("valid"), F.coalesce("_tt", zero)).otherwise(zero)
    hours = F.when(F.col("valid"), F.coalesce("_fh", F.lit(0))).otherwise(F.lit(0)).cast("int")
    out = out.select("plant_id", "valid", telemetry.alias("telemetry_rows"), train_targets.alias("train_targets"), hours.alias("forecast_hours"))
    return out.withColumn("ready", F.col("valid") & (F.col("telemetry_rows") > 0) & (F.col("train_targets") > 0))
