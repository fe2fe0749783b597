"""Telemetry jobs: ingestion, resolution reports, quality checks and per-turbine series features.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. SQL constants beside a job state
the same result in plain SQL over the input tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo import runtime
from anemo.config import CLIP_QUANTILES, INDICATOR_PREFIX, LAG_ROWS, ROLLING_ROWS, SPEED_RANGE, UNKNOWN_TURBINE, EXPAND_PREFIX
from anemo.functions.columns import (
    MICROS_PER_HOUR,
    calendar_columns,
    direction_columns,
    floor_ntz,
    local_to_epoch_micros,
    nan_to_null,
    ntz_epoch_micros,
)
from anemo.operators import aggregate, sequence
from anemo.operators.resolve import READING_KEY, READING_PRIORITY, known_plants, latest_by_key, resolve_readings
from anemo.plans.common import readings
from anemo.sources import tables

DAY_MICROS = 86_400_000_000

# Resolved telemetry in SQL: latest received_at, then larger reading_id, per key; NaN as NULL.
RESOLVED_READINGS_SQL = """
SELECT reading_id, plant_id, turbine_id, dt,
       CASE WHEN isnan(wind_speed_mps) THEN NULL ELSE wind_speed_mps END AS wind_speed_mps,
       CASE WHEN isnan(wind_direction_degree) THEN NULL ELSE wind_direction_degree END AS wind_direction_degree,
       CASE WHEN isnan(active_power_kw) THEN NULL ELSE active_power_kw END AS active_power_kw,
       received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY plant_id, turbine_id, dt
                               ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM scada_readings
) WHERE rn = 1
"""


def _day(dt: str = "dt") -> F.Column:
    return F.floor(ntz_epoch_micros(F.col(dt)) / F.lit(DAY_MICROS)).cast("long")


def series_positions(df: DataFrame) -> DataFrame:
    """Add ``_pos``: the row's position in its (plant_id, turbine_id) series ordered by dt."""
    keyed = sequence.with_turbine_key(df).withColumn("_day", _day())
    keys = ["plant_id", sequence.TURBINE_NULL, sequence.TURBINE_KEY]
    return sequence.with_positions(keyed, keys, [], ["_day"], [F.col("dt")], coarse_pos=None).drop("_day")


SERIES_KEYS = ["plant_id", sequence.TURBINE_NULL, sequence.TURBINE_KEY]


# --- ingestion ---------------------------------------------------------------------------

INGEST_SCADA_READINGS_SQL = f"""
SELECT r.* FROM ({RESOLVED_READINGS_SQL}) r WHERE r.plant_id IN (SELECT plant_id FROM plants)
"""


def ingest_scada_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load telemetry into the clean readings table, one row per (plant, turbine, dt).

    Rows of plants missing from the register go, with their original columns, to a quarantine
    table; the rest are resolved (latest ``received_at``, then larger ``reading_id``; NaN as
    NULL) and written as the readings table, which is returned.
    """
    scada = tables.read_scada(spark, data_dir)
    plants = tables.read_plants(spark, data_dir)
    good, quarantine = known_plants(scada, plants)
    runtime.publish(quarantine.select(*scada.columns), runtime.job_dir(spark, "readings_quarantine"))
    return runtime.publish(resolve_readings(good.select(*scada.columns)), runtime.job_dir(spark, "readings"))


DEDUPE_SCADA_REDELIVERIES_SQL = """
SELECT reading_id, any_value(plant_id) AS plant_id, any_value(turbine_id) AS turbine_id,
       any_value(dt) AS dt, any_value(wind_speed_mps) AS wind_speed_mps,
       any_value(wind_direction_degree) AS wind_direction_degree,
       any_value(active_power_kw) AS active_power_kw, any_value(received_at) AS received_at,
       count(*) AS deliveries
FROM scada_readings GROUP BY reading_id
"""


def dedupe_scada_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery record (``reading_id``), as delivered, with how many times it came."""
    scada = tables.read_scada(spark, data_dir)
    rest = [c for c in scada.columns if c != "reading_id"]
    out = scada.groupBy("reading_id").agg(F.max(F.struct(*rest)).alias("_r"), F.count(F.lit(1)).alias("deliveries"))
    return out.select("reading_id", *[F.col(f"_r.{c}").alias(c) for c in rest], "deliveries")


SCADA_REVISION_LOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM scada_readings),
w AS (
  SELECT plant_id, turbine_id, dt,
         count(DISTINCT reading_id) OVER k AS versions,
         min(received_at) OVER k AS first_received_at,
         max(received_at) OVER k AS last_received_at,
         reading_id, wind_speed_mps,
         row_number() OVER (PARTITION BY plant_id, turbine_id, dt ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM v WINDOW k AS (PARTITION BY plant_id, turbine_id, dt)
)
SELECT plant_id, turbine_id, dt, versions, first_received_at, last_received_at,
       reading_id AS final_reading_id,
       CASE WHEN isnan(wind_speed_mps) THEN NULL ELSE wind_speed_mps END AS final_wind_speed_mps
FROM w WHERE rn = 1 AND versions >= 2
"""


def scada_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings corrected at least once: versions, first and last arrival, and the winner."""
    scada = tables.read_scada(spark, data_dir)
    best = F.max(F.struct(*[F.col(c) for c in READING_PRIORITY], "wind_speed_mps")).alias("_w")
    out = scada.groupBy(*READING_KEY).agg(
        F.count_distinct("reading_id").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        best,
    )
    return out.filter(F.col("versions") >= 2).select(
        *READING_KEY,
        "versions",
        "first_received_at",
        "last_received_at",
        F.col("_w.reading_id").alias("final_reading_id"),
        nan_to_null(F.col("_w.wind_speed_mps")).alias("final_wind_speed_mps"),
    )


# --- arrival and coverage reports ---------------------------------------------------------

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT reading_id, plant_id, dt,
         epoch_us(received_at) - epoch_us(dt - INTERVAL 9 HOUR) AS delay_us
  FROM scada_readings
)
SELECT plant_id, CAST(date_trunc('month', dt) AS DATE) AS month_start,
       count(*) FILTER (WHERE delay_us <= 3600000000) AS on_time,
       count(*) FILTER (WHERE delay_us > 3600000000 AND delay_us <= 86400000000) AS within_day,
       count(*) FILTER (WHERE delay_us > 86400000000 AND delay_us <= 604800000000) AS within_week,
       count(*) FILTER (WHERE delay_us > 604800000000) AS later
FROM d GROUP BY 1, 2
"""


def _distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    scada = tables.read_scada(spark, data_dir)
    return scada.groupBy("reading_id").agg(F.max(F.struct("plant_id", "dt", "received_at")).alias("_r")).select(
        "reading_id", "_r.plant_id", "_r.dt", "_r.received_at"
    )


def _delay_micros() -> F.Column:
    return F.unix_micros(F.col("received_at")) - local_to_epoch_micros(F.col("dt"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and month of measurement, delivery records by arrival delay class."""
    d = _distinct_deliveries(spark, data_dir).withColumn("_delay", _delay_micros())
    hour, day, week = MICROS_PER_HOUR, 24 * MICROS_PER_HOUR, 7 * 24 * MICROS_PER_HOUR
    delay = F.col("_delay")

    def count_if(cond: F.Column, name: str) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name)

    return d.groupBy("plant_id", F.trunc(F.col("dt").cast("date"), "month").alias("month_start")).agg(
        count_if(delay <= hour, "on_time"),
        count_if((delay > hour) & (delay <= day), "within_day"),
        count_if((delay > day) & (delay <= week), "within_week"),
        count_if(delay > week, "later"),
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per plant: delivery records and the approximate median, 95th and 99th percentile of
    arrival delay in seconds (rank error at most n / ``accuracy``)."""
    d = _distinct_deliveries(spark, data_dir).withColumn("_delay_s", _delay_micros() / F.lit(1e6))
    q = F.percentile_approx("_delay_s", [0.5, 0.95, 0.99], accuracy)
    out = d.groupBy("plant_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("plant_id", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_s", "p95_s", "p99_s"])])


TURBINE_AVAILABILITY_MONTHLY_SQL = """
SELECT plant_id, turbine_id, CAST(date_trunc('month', dt) AS DATE) AS month_start,
       CAST(count(DISTINCT CASE WHEN wind_speed_mps IS NOT NULL AND NOT isnan(wind_speed_mps)
                                THEN date_trunc('hour', dt) END) AS INTEGER) AS hours_with_data,
       CAST(24 * day(last_day(min(dt))) AS INTEGER) AS hours_in_month,
       count(DISTINCT CASE WHEN wind_speed_mps IS NOT NULL AND NOT isnan(wind_speed_mps)
                           THEN date_trunc('hour', dt) END) / (24.0 * day(last_day(min(dt)))) AS availability
FROM scada_readings GROUP BY 1, 2, 3
"""


def turbine_availability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine and month: hours with a usable speed, hours in the month and their ratio."""
    scada = tables.read_scada(spark, data_dir)
    usable = nan_to_null(F.col("wind_speed_mps")).isNotNull()
    month = F.trunc(F.col("dt").cast("date"), "month")
    # Distinct usable hours first (bounded by the hours of a month), then count them.
    hours = scada.select(
        "plant_id", "turbine_id", month.alias("month_start"), F.when(usable, floor_ntz(F.col("dt"))).alias("_h")
    ).distinct()
    out = hours.groupBy("plant_id", "turbine_id", "month_start").agg(F.count("_h").cast("int").alias("hours_with_data"))
    out = out.withColumn("hours_in_month", (F.dayofmonth(F.last_day("month_start")) * 24).cast("int"))
    return out.withColumn("availability", F.col("hours_with_data") / F.col("hours_in_month"))


def _gap_runs(covered: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Maximal runs of missing hours between consecutive covered hours of each key."""
    w = sequence.Window.partitionBy(*keys).orderBy(time)
    nxt = covered.withColumn("_next", F.lead(time).over(w))
    hours = (ntz_epoch_micros(F.col("_next")) - ntz_epoch_micros(F.col(time))) / F.lit(MICROS_PER_HOUR)
    gaps = nxt.filter(F.col("_next").isNotNull() & (hours > 1))
    return gaps.select(
        *keys,
        F.timestamp_add("HOUR", F.lit(1), F.col(time)).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("_next")).alias("gap_end"),
        (hours - 1).cast("int").alias("hours"),
    )


SCADA_GAP_RUNS_SQL = """
WITH h AS (SELECT DISTINCT plant_id, turbine_id, date_trunc('hour', dt) AS h FROM scada_readings),
n AS (SELECT *, lead(h) OVER (PARTITION BY plant_id, turbine_id ORDER BY h) AS nh FROM h)
SELECT plant_id, turbine_id, h + INTERVAL 1 HOUR AS gap_start, nh - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', h, nh) - 1 AS INTEGER) AS hours
FROM n WHERE nh IS NOT NULL AND date_diff('hour', h, nh) > 1
"""


def scada_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine, every run of whole hours without any row inside its reporting span.

    The covered hours are reduced to distinct (plant, turbine, hour) first, so the window that
    pairs consecutive hours sees at most one row per hour of a turbine's span.
    """
    scada = tables.read_scada(spark, data_dir)
    covered = sequence.with_turbine_key(scada.select("plant_id", "turbine_id", floor_ntz(F.col("dt")).alias("_h")).distinct())
    runs = _gap_runs(covered, ["plant_id", sequence.TURBINE_NULL, sequence.TURBINE_KEY], "_h")
    return runs.select(
        "plant_id",
        F.when(~F.col(sequence.TURBINE_NULL), F.col(sequence.TURBINE_KEY)).alias("turbine_id"),
        "gap_start",
        "gap_end",
        "hours",
    )


# --- value checks --------------------------------------------------------------------------

SPEED_RANGE_VIOLATIONS_SQL = f"""
SELECT plant_id, turbine_id, dt, reading_id, wind_speed_mps,
       CASE WHEN wind_speed_mps < 0 THEN 'negative' ELSE 'above_range' END AS reason
FROM ({RESOLVED_READINGS_SQL}) WHERE wind_speed_mps < 0 OR wind_speed_mps > 40
"""


def speed_range_violations(spark: SparkSession, data_dir: str, low: float = SPEED_RANGE[0], high: float = SPEED_RANGE[1]) -> DataFrame:
    """Resolved readings with a speed below ``low`` (negative) or above ``high`` (above_range)."""
    r = readings(spark, data_dir, ["wind_speed_mps"])
    s = F.col("wind_speed_mps")
    reason = F.when(s < low, F.lit("negative")).when(s > high, F.lit("above_range"))
    return r.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "plant_id", "turbine_id", "dt", "reading_id", "wind_speed_mps", "reason"
    )


STUCK_SPEED_RUNS_SQL = f"""
WITH r AS ({RESOLVED_READINGS_SQL}),
s AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id, turbine_id ORDER BY dt) AS p FROM r
),
g AS (
  SELECT *, p - row_number() OVER (PARTITION BY plant_id, turbine_id, wind_speed_mps ORDER BY dt) AS grp
  FROM s WHERE wind_speed_mps IS NOT NULL
)
SELECT plant_id, turbine_id, min(dt) AS start_dt, max(dt) AS end_dt,
       any_value(wind_speed_mps) AS wind_speed_mps, count(*) AS readings
FROM g GROUP BY plant_id, turbine_id, wind_speed_mps, grp HAVING count(*) >= 6
"""


def stuck_speed_runs(spark: SparkSession, data_dir: str, min_readings: int = 6, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive readings of a turbine with the same speed.

    A run starts where the previous reading's speed differs or is NULL; each reading carries
    the position of its run's start forward (a bucketed forward fill), and runs are then plain
    groups. No group is keyed by the speed value, so a value repeated across the fleet, such as
    a calm 0.0, does not gather in one task.
    """
    r = series_positions(readings(spark, data_dir, ["wind_speed_mps"]))
    r = sequence.lag_rolling(r, SERIES_KEYS, "_pos", "wind_speed_mps", {"_prev": 1}, bucket_rows=bucket_rows)
    s, prev = F.col("wind_speed_mps"), F.col("_prev")
    start = s.isNotNull() & (prev.isNull() | (prev != s))
    r = r.withColumn("_start", F.when(start, F.col("_pos")))
    r = sequence.fill_gaps(r.withColumn("_start", F.col("_start").cast("double")), SERIES_KEYS, "_pos", {"_start": "ffill"}, bucket_rows)
    runs = r.filter(s.isNotNull()).groupBy(*SERIES_KEYS, "_start").agg(
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.first("wind_speed_mps").alias("wind_speed_mps"),
        F.count(F.lit(1)).alias("readings"),
        F.first("turbine_id").alias("turbine_id"),
        F.first("plant_id").alias("_plant"),
    )
    return runs.filter(F.col("readings") >= min_readings).select(
        "plant_id", "turbine_id", "start_dt", "end_dt", "wind_speed_mps", "readings"
    )


# --- clipping bounds -------------------------------------------------------------------------

WINSORIZE_BOUNDS_SQL = f"""
WITH r AS ({RESOLVED_READINGS_SQL}),
b AS (
  SELECT plant_id, quantile_cont(wind_speed_mps, 0.01) AS lower_mps,
         quantile_cont(wind_speed_mps, 0.99) AS upper_mps
  FROM r WHERE wind_speed_mps IS NOT NULL GROUP BY plant_id
)
SELECT b.plant_id, b.lower_mps, b.upper_mps,
       count(*) FILTER (WHERE r.wind_speed_mps < b.lower_mps) AS rows_below,
       count(*) FILTER (WHERE r.wind_speed_mps > b.upper_mps) AS rows_above
FROM b JOIN r USING (plant_id) GROUP BY ALL
"""


def winsorize_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: exact 1% and 99% speed quantiles and how many readings lie outside them."""
    r = readings(spark, data_dir, ["wind_speed_mps"])
    bounds = aggregate.quantile_bounds(r, ["plant_id"], "wind_speed_mps", CLIP_QUANTILES)
    s = F.col("wind_speed_mps")
    counts = r.join(bounds, "plant_id").groupBy("plant_id").agg(
        F.sum(F.when(s < F.col("lower_mps"), 1).otherwise(0)).cast("long").alias("rows_below"),
        F.sum(F.when(s > F.col("upper_mps"), 1).otherwise(0)).cast("long").alias("rows_above"),
    )
    return bounds.join(counts, "plant_id").select("plant_id", "lower_mps", "upper_mps", "rows_below", "rows_above")


SENSOR_SPEED_BOUNDS_SQL = """
WITH r AS (
  SELECT plant_id, CASE WHEN isfinite(wind_speed_mps) THEN wind_speed_mps END AS speed FROM sensor_logs
  QUALIFY row_number() OVER (PARTITION BY plant_id, turbine_id, dt ORDER BY sample_id DESC) = 1
)
SELECT plant_id, count(*) AS speeds, quantile_cont(speed, 0.01) AS lower_mps, quantile_cont(speed, 0.99) AS upper_mps
FROM r WHERE speed IS NOT NULL GROUP BY plant_id
"""


def sensor_speed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: exact 1% and 99% quantiles of the full-precision speeds of its sensor logs, and how
    many speeds there are. The latest sample of a time counts; NaN and infinite speeds do not."""
    logs = latest_by_key(tables.read_table(spark, data_dir, "sensor_logs"), READING_KEY, ["sample_id"])
    finite = logs.filter(F.abs("wind_speed_mps") < float("inf"))
    return aggregate.quantile_bounds(finite, ["plant_id"], "wind_speed_mps", CLIP_QUANTILES, count_as="speeds")


def approx_winsorize_bounds(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per plant: the 1% and 99% speed quantiles from a bounded-memory sketch."""
    return aggregate.approx_quantile_bounds(readings(spark, data_dir, ["wind_speed_mps"]), ["plant_id"], "wind_speed_mps", CLIP_QUANTILES, accuracy)


CLIP_WIND_SPEED_SQL = f"""
WITH r AS ({RESOLVED_READINGS_SQL}),
b AS (
  SELECT plant_id, quantile_cont(wind_speed_mps, 0.01) AS lo, quantile_cont(wind_speed_mps, 0.99) AS hi
  FROM r WHERE wind_speed_mps IS NOT NULL GROUP BY plant_id
)
SELECT r.plant_id, r.turbine_id, r.dt,
       CASE WHEN r.wind_speed_mps < b.lo THEN b.lo WHEN r.wind_speed_mps > b.hi THEN b.hi
            ELSE r.wind_speed_mps END AS wind_speed_mps
FROM r LEFT JOIN b USING (plant_id)
"""


def clipped_readings(r: DataFrame) -> DataFrame:
    """Speeds clipped to their plant's exact 1% and 99% quantiles; NULL speeds stay NULL."""
    bounds = aggregate.quantile_bounds(r, ["plant_id"], "wind_speed_mps", CLIP_QUANTILES)
    return aggregate.clip_to_bounds(r, bounds, ["plant_id"], "wind_speed_mps")


def clip_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resolved reading with its speed clipped to the plant's quantile bounds."""
    return clipped_readings(readings(spark, data_dir, ["wind_speed_mps"])).select("plant_id", "turbine_id", "dt", "wind_speed_mps")


# --- hourly and seasonal aggregates ---------------------------------------------------------

HOURLY_RESAMPLE_SQL = f"""
WITH r AS ({RESOLVED_READINGS_SQL}),
h AS (
  SELECT plant_id, turbine_id, date_trunc('hour', dt) AS dt, avg(wind_speed_mps) AS wind_speed_mps,
         avg(wind_direction_degree) AS wind_direction_degree, avg(active_power_kw) AS active_power_kw,
         count(*) AS readings
  FROM r GROUP BY 1, 2, 3
),
span AS (SELECT plant_id, turbine_id, min(dt) AS lo, max(dt) AS hi FROM h GROUP BY 1, 2),
spine AS (SELECT plant_id, turbine_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS dt FROM span)
SELECT s.plant_id, s.turbine_id, s.dt, h.wind_speed_mps, h.wind_direction_degree, h.active_power_kw,
       coalesce(h.readings, 0) AS readings
FROM spine s LEFT JOIN h ON s.plant_id = h.plant_id AND s.turbine_id IS NOT DISTINCT FROM h.turbine_id AND s.dt = h.dt
"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine, hourly means of speed, direction and power, with empty hours between its
    first and last reading as NULL rows (0 readings)."""
    r = readings(spark, data_dir)
    values = ["wind_speed_mps", "wind_direction_degree", "active_power_kw"]
    hourly = aggregate.hourly_means(r, ["plant_id", "turbine_id"], "dt", values, "readings")
    return aggregate.dense_hours(hourly, ["plant_id", "turbine_id"], "dt", fill_counts=["readings"])


CLIMATOLOGY_PROFILE_SQL = f"""
SELECT plant_id, CAST(month(dt) AS INTEGER) AS month, CAST(hour(dt) AS INTEGER) AS hour,
       avg(wind_speed_mps) AS wind_speed_mps, avg(wind_direction_degree) AS wind_direction_degree,
       count(*) AS readings
FROM ({RESOLVED_READINGS_SQL}) GROUP BY 1, 2, 3
"""


def climatology_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, month and hour of day: mean speed and direction over all history, unclipped."""
    r = readings(spark, data_dir, ["wind_speed_mps", "wind_direction_degree"])
    return aggregate.month_hour_profile(r, ["plant_id"], "dt", ["wind_speed_mps", "wind_direction_degree"], "readings")


# --- per-turbine series features --------------------------------------------------------------

LAG_FEATURES_SQL = f"""
SELECT plant_id, turbine_id, dt,
       lag(wind_speed_mps, 1) OVER w AS wind_speed_mps_lag1,
       lag(wind_speed_mps, 24) OVER w AS wind_speed_mps_lag24
FROM ({RESOLVED_READINGS_SQL}) WINDOW w AS (PARTITION BY plant_id, turbine_id ORDER BY dt)
"""


def lag_features(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Speed of the same turbine 1 and 24 readings earlier (counted in rows)."""
    r = series_positions(readings(spark, data_dir, ["wind_speed_mps"]))
    lags = {f"wind_speed_mps_lag{n}": n for n in LAG_ROWS}
    out = sequence.lag_rolling(r, SERIES_KEYS, "_pos", "wind_speed_mps", lags, bucket_rows=bucket_rows)
    return out.select("plant_id", "turbine_id", "dt", *lags)


ROLLING_STATS_SQL = f"""
SELECT plant_id, turbine_id, dt,
       avg(wind_speed_mps) OVER w AS roll_mean_24h, stddev_samp(wind_speed_mps) OVER w AS roll_std_24h,
       max(wind_speed_mps) OVER w AS roll_max_24h, min(wind_speed_mps) OVER w AS roll_min_24h
FROM ({RESOLVED_READINGS_SQL})
WINDOW w AS (PARTITION BY plant_id, turbine_id ORDER BY dt ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

ROLLING_OUTPUTS = {"roll_mean_24h": "mean", "roll_std_24h": "std", "roll_max_24h": "max", "roll_min_24h": "min"}


def rolling_stats(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Mean, sample deviation, maximum and minimum of each turbine's last 24 speeds."""
    r = series_positions(readings(spark, data_dir, ["wind_speed_mps"]))
    out = sequence.lag_rolling(r, SERIES_KEYS, "_pos", "wind_speed_mps", {}, ROLLING_ROWS, ROLLING_OUTPUTS, bucket_rows)
    return out.select("plant_id", "turbine_id", "dt", *ROLLING_OUTPUTS)


def _filled_speed(spark: SparkSession, data_dir: str, mode: str, bucket_rows: int) -> DataFrame:
    r = series_positions(readings(spark, data_dir, ["wind_speed_mps"]))
    out = sequence.fill_gaps(r, SERIES_KEYS, "_pos", {"wind_speed_mps": mode}, bucket_rows)
    return out.select("plant_id", "turbine_id", "dt", "wind_speed_mps")


INTERPOLATE_LINEAR_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id, turbine_id ORDER BY dt) AS p
  FROM ({RESOLVED_READINGS_SQL})
),
n AS (
  SELECT *,
    last_value(CASE WHEN wind_speed_mps IS NOT NULL THEN p END IGNORE NULLS) OVER a AS pp,
    last_value(wind_speed_mps IGNORE NULLS) OVER a AS pv,
    first_value(CASE WHEN wind_speed_mps IS NOT NULL THEN p END IGNORE NULLS) OVER b AS np,
    first_value(wind_speed_mps IGNORE NULLS) OVER b AS nv
  FROM r
  WINDOW a AS (PARTITION BY plant_id, turbine_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY plant_id, turbine_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT plant_id, turbine_id, dt,
       CASE WHEN wind_speed_mps IS NOT NULL THEN wind_speed_mps
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (p - pp) / (np - pp)
            ELSE pv END AS wind_speed_mps
FROM n
"""


def interpolate_linear(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Interior speed gaps of each turbine filled linearly by row position; trailing gaps take
    the last value; leading gaps stay NULL."""
    return _filled_speed(spark, data_dir, "linear", bucket_rows)


BACKWARD_FILL_SQL = f"""
SELECT plant_id, turbine_id, dt,
       first_value(wind_speed_mps IGNORE NULLS) OVER (PARTITION BY plant_id, turbine_id ORDER BY dt
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_speed_mps
FROM ({RESOLVED_READINGS_SQL})
"""


def backward_fill(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each NULL speed takes the next non-NULL speed of the same turbine."""
    return _filled_speed(spark, data_dir, "bfill", bucket_rows)


FORWARD_FILL_SQL = f"""
SELECT plant_id, turbine_id, dt,
       last_value(wind_speed_mps IGNORE NULLS) OVER (PARTITION BY plant_id, turbine_id ORDER BY dt
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_speed_mps
FROM ({RESOLVED_READINGS_SQL})
"""


def forward_fill(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each NULL speed takes the previous non-NULL speed of the same turbine."""
    return _filled_speed(spark, data_dir, "ffill", bucket_rows)


CALENDAR_FEATURES_SQL = f"""
WITH r AS ({RESOLVED_READINGS_SQL}),
d AS (SELECT plant_id, bool_or(wind_direction_degree IS NOT NULL) AS has_dir FROM r GROUP BY plant_id)
SELECT plant_id, turbine_id, dt, CAST(month(dt) AS INTEGER) AS month, CAST(hour(dt) AS INTEGER) AS hour,
       CAST(isodow(dt) - 1 AS INTEGER) AS dayofweek,
       CASE WHEN isodow(dt) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(dt) / 24) AS hour_sin, cos(2 * pi() * hour(dt) / 24) AS hour_cos,
       CASE WHEN has_dir THEN sin(radians(wind_direction_degree)) ELSE 0.0 END AS wind_dir_sin,
       CASE WHEN has_dir THEN cos(radians(wind_direction_degree)) ELSE 0.0 END AS wind_dir_cos,
       wind_speed_mps * sin(2 * pi() * hour(dt) / 24) AS wind_x_hour_sin
FROM r JOIN d USING (plant_id)
"""


def plant_has_direction(r: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """Per plant: whether any of its rows has a direction, and whether any has each column of ``others`` (``_has_<column>``)."""
    names = {"wind_direction_degree": "_has_dir"} | {c: f"_has_{c}" for c in others}
    return r.groupBy("plant_id").agg(*[F.max(F.col(c).isNotNull()).alias(name) for c, name in names.items()])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, cyclic-hour, direction and interaction features of every resolved reading."""
    r = readings(spark, data_dir, ["wind_speed_mps", "wind_direction_degree"])
    r = r.join(plant_has_direction(r), "plant_id").withColumns(calendar_columns("dt"))
    r = r.withColumns(direction_columns(F.col("wind_direction_degree"), F.col("_has_dir")))
    r = r.withColumn("wind_x_hour_sin", F.col("wind_speed_mps") * F.col("hour_sin"))
    return r.select(
        "plant_id", "turbine_id", "dt", "month", "hour", "dayofweek", "is_weekend", "hour_sin", "hour_cos",
        "wind_dir_sin", "wind_dir_cos", "wind_x_hour_sin",
    )


# --- turbine encoding -------------------------------------------------------------------------

TURBINE_VOCABULARY_SQL = """
WITH ids AS (SELECT DISTINCT plant_id, turbine_id FROM scada_readings WHERE turbine_id IS NOT NULL),
ranked AS (
  SELECT plant_id, turbine_id, 'turbine_' || turbine_id AS indicator,
         CAST(row_number() OVER (PARTITION BY plant_id ORDER BY turbine_id COLLATE "C") AS INTEGER) AS position,
         starts_with(turbine_id, 'WTG') AS expanded
  FROM ids
)
SELECT * FROM ranked
UNION ALL
SELECT DISTINCT plant_id, NULL, 'turbine_WTG_UNKNOWN', 1, TRUE FROM scada_readings
WHERE plant_id NOT IN (SELECT plant_id FROM ids)
"""


def vocabulary_of(telemetry: DataFrame) -> DataFrame:
    """Per plant, its turbine indicators: plant_id, turbine_id, indicator, position (1-based,
    code-point order), expanded (id starts with the expandable prefix). A plant without ids has
    the single indicator for the unknown turbine, with turbine_id NULL."""
    ids = telemetry.filter(F.col("turbine_id").isNotNull()).select("plant_id", "turbine_id").distinct()
    w = sequence.Window.partitionBy("plant_id").orderBy("turbine_id")
    named = ids.select(
        "plant_id",
        "turbine_id",
        F.concat(F.lit(INDICATOR_PREFIX), F.col("turbine_id")).alias("indicator"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col("turbine_id").startswith(EXPAND_PREFIX).alias("expanded"),
    )
    no_ids = telemetry.select("plant_id").distinct().join(ids.select("plant_id").distinct(), "plant_id", "left_anti")
    unknown = no_ids.select(
        "plant_id",
        F.lit(None).cast("string").alias("turbine_id"),
        F.lit(INDICATOR_PREFIX + UNKNOWN_TURBINE).alias("indicator"),
        F.lit(1).alias("position"),
        F.lit(True).alias("expanded"),
    )
    return named.unionByName(unknown)


def turbine_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's turbine indicator columns: the width and order of its one-hot encoding."""
    return vocabulary_of(tables.read_scada(spark, data_dir))


# --- performance ---------------------------------------------------------------------------

# A plant's usual power at a wind speed is the mean of its readings in the same 0.5 m/s bin.
TURBINE_POWER_SHORTFALL_SQL = f"""
WITH u AS (
  SELECT plant_id, turbine_id, CAST(date_trunc('month', dt) AS DATE) AS month_start, floor(wind_speed_mps * 2) AS bin, active_power_kw AS kw
  FROM ({RESOLVED_READINGS_SQL})
  WHERE turbine_id IS NOT NULL AND isfinite(wind_speed_mps) AND isfinite(active_power_kw)
),
b AS (SELECT *, avg(kw) OVER (PARTITION BY plant_id, bin) AS usual FROM u)
SELECT plant_id, turbine_id, month_start, count(*) AS readings, avg(kw) AS actual_kw, avg(usual) AS usual_kw,
       CASE WHEN avg(usual) <> 0 THEN avg(kw) / avg(usual) END AS performance
FROM b GROUP BY 1, 2, 3
"""


def turbine_power_shortfall(spark: SparkSession, data_dir: str, bin_mps: float = 0.5) -> DataFrame:
    """Each turbine's mean power per month against what is usual at its plant for the same wind.
    ``performance`` below 1 is a shortfall.

    Readings are summed per turbine, month and speed bin first, so the plant-wide means are taken
    over a few sums instead of all readings.
    """
    infinite = [F.lit(float("inf")), F.lit(float("-inf"))]
    used = resolve_readings(tables.read_scada(spark, data_dir)).filter(
        F.col("turbine_id").isNotNull() & ~F.col("wind_speed_mps").isin(infinite) & ~F.col("active_power_kw").isin(infinite)
    )
    month = F.trunc("dt", "month").alias("month_start")
    cells = used.groupBy("plant_id", "turbine_id", month, F.floor(F.col("wind_speed_mps") / bin_mps).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("active_power_kw").alias("kw")
    )
    same_wind = Window.partitionBy("plant_id", "bin")
    cells = cells.withColumn("usual", F.col("n") * F.sum("kw").over(same_wind) / F.sum("n").over(same_wind))
    months = cells.groupBy("plant_id", "turbine_id", "month_start").agg(
        F.sum("n").alias("readings"), (F.sum("kw") / F.sum("n")).alias("actual_kw"), (F.sum("usual") / F.sum("n")).alias("usual_kw")
    )
    return months.withColumn("performance", F.when(F.col("usual_kw") != 0, F.col("actual_kw") / F.col("usual_kw")))
