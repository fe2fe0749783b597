"""Metered-energy jobs: ingestion, reports, training-label selection and as-of matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo import runtime
from anemo.config import MATCH_TOLERANCE_MINUTES
from anemo.functions.columns import MICROS_PER_MINUTE, instant_to_local, nan_to_null, ntz_epoch_micros
from anemo.operators import sequence
from anemo.operators.asof import asof_backward, with_match
from anemo.operators.resolve import TARGET_PRIORITY, local_targets
from anemo.plans.common import month_has_parity, readings, targets, valid_plants
from anemo.plans.readings import RESOLVED_READINGS_SQL, _gap_runs
from anemo.sources import tables

# Resolved targets in SQL: per plant and Seoul-time hour end, highest revision, then latest
# publication, then larger target_id; NaN labels as NULL.
RESOLVED_TARGETS_SQL = """
SELECT plant_id, end_datetime, target_id,
       CASE WHEN isnan(energy_kwh) THEN NULL ELSE energy_kwh END AS energy_kwh, revision
FROM (
  SELECT plant_id, timezone('Asia/Seoul', end_datetime) AS end_datetime, target_id, energy_kwh, revision,
         row_number() OVER (PARTITION BY plant_id, timezone('Asia/Seoul', end_datetime)
                            ORDER BY revision DESC, published_at DESC, target_id DESC) AS rn
  FROM energy_targets WHERE end_datetime IS NOT NULL
) WHERE rn = 1
"""

# Plants whose month selectors both parse, with their parities.
VALID_PLANTS_SQL = r"""
SELECT * FROM (
  SELECT plant_id, plant_name, priority,
         CASE WHEN lower(regexp_replace(train_months, '^\s+|\s+$', '', 'g')) IN ('odd', 'even')
              THEN lower(regexp_replace(train_months, '^\s+|\s+$', '', 'g')) END AS train_parity,
         CASE WHEN lower(regexp_replace(forecast_months, '^\s+|\s+$', '', 'g')) IN ('odd', 'even')
              THEN lower(regexp_replace(forecast_months, '^\s+|\s+$', '', 'g')) END AS forecast_parity
  FROM plants
) WHERE train_parity IS NOT NULL AND forecast_parity IS NOT NULL
"""

INGEST_ENERGY_TARGETS_SQL = RESOLVED_TARGETS_SQL


def ingest_energy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metered energy into the targets table keyed by plant and local hour end.

    Rows without an hour end are dropped; corrections win (highest revision, then latest
    publication, then larger target_id); NaN labels become NULL. The table is written and
    returned.
    """
    return runtime.publish(targets(spark, data_dir), runtime.job_dir(spark, "targets"))


TARGETS_LOCAL_TIME_SQL = """
SELECT target_id, timezone('Asia/Seoul', end_datetime) AS end_datetime_local,
       timezone('Asia/Seoul', published_at) AS published_local
FROM energy_targets
"""


def targets_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published target row with its hour end and publication time on the local clock."""
    t = tables.read_targets(spark, data_dir)
    return t.select(
        "target_id",
        instant_to_local("end_datetime").alias("end_datetime_local"),
        instant_to_local("published_at").alias("published_local"),
    )


TARGET_REVISION_LOG_SQL = """
WITH t AS (SELECT *, timezone('Asia/Seoul', end_datetime) AS end_local FROM energy_targets WHERE end_datetime IS NOT NULL),
k AS (
  SELECT plant_id, end_local, count(DISTINCT target_id) AS versions, count(*) AS rows,
         arg_max(struct_pack(target_id := target_id, revision := revision, energy_kwh := energy_kwh),
                 struct_pack(r := revision, p := published_at, t := target_id)) AS w
  FROM t GROUP BY plant_id, end_local
)
SELECT plant_id, end_local AS end_datetime, versions, rows, w.target_id AS final_target_id,
       w.revision AS final_revision, CASE WHEN isnan(w.energy_kwh) THEN NULL ELSE w.energy_kwh END AS final_energy_kwh
FROM k WHERE versions >= 2 OR rows > versions
"""


def target_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered hours that were corrected or re-published, with the winning record."""
    t = local_targets(tables.read_targets(spark, data_dir))
    best = F.max(F.struct(*[F.col(c) for c in TARGET_PRIORITY], "energy_kwh")).alias("_w")
    out = t.groupBy("plant_id", "end_datetime").agg(
        F.count_distinct("target_id").alias("versions"), F.count(F.lit(1)).alias("rows"), best
    )
    return out.filter((F.col("versions") >= 2) | (F.col("rows") > F.col("versions"))).select(
        "plant_id",
        "end_datetime",
        "versions",
        "rows",
        F.col("_w.target_id").alias("final_target_id"),
        F.col("_w.revision").alias("final_revision"),
        nan_to_null(F.col("_w.energy_kwh")).alias("final_energy_kwh"),
    )


TARGET_QUALITY_REPORT_SQL = """
WITH t AS (SELECT *, timezone('Asia/Seoul', end_datetime) AS end_local FROM energy_targets),
h AS (
  SELECT plant_id, end_local, count(DISTINCT target_id) AS ids,
         arg_max(struct_pack(l := energy_kwh), struct_pack(r := revision, p := published_at, t := target_id)).l AS label
  FROM t WHERE end_local IS NOT NULL GROUP BY 1, 2
),
hm AS (
  SELECT plant_id, CAST(date_trunc('month', end_local) AS DATE) AS month_start, count(*) AS hours,
         count(*) FILTER (WHERE ids >= 2) AS corrected_hours,
         count(*) FILTER (WHERE label IS NULL OR isnan(label)) AS null_labels,
         count(*) FILTER (WHERE label < 0) AS negative_labels
  FROM h GROUP BY 1, 2
),
rm AS (
  SELECT plant_id, CAST(date_trunc('month', end_local) AS DATE) AS month_start, count(*) AS rows,
         count(DISTINCT target_id) AS records
  FROM t GROUP BY 1, 2
)
SELECT rm.plant_id, rm.month_start, rm.rows, rm.records, coalesce(hm.hours, 0) AS hours,
       coalesce(hm.corrected_hours, 0) AS corrected_hours, coalesce(hm.null_labels, 0) AS null_labels,
       coalesce(hm.negative_labels, 0) AS negative_labels
FROM rm LEFT JOIN hm ON rm.plant_id = hm.plant_id AND rm.month_start IS NOT DISTINCT FROM hm.month_start
"""


def target_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and local month: rows, records, hours, corrected hours, and missing and
    negative labels of the winning records. Rows without an hour end form a month-less row."""
    raw = tables.read_targets(spark, data_dir)
    t = raw.withColumn("end_local", instant_to_local("end_datetime"))
    month = F.trunc(F.col("end_local").cast("date"), "month").alias("month_start")
    per_month = t.groupBy("plant_id", month).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("target_id").alias("records"))
    best = F.max(F.struct(*[F.col(c) for c in TARGET_PRIORITY], "energy_kwh")).alias("_w")
    hours = t.filter(F.col("end_local").isNotNull()).groupBy("plant_id", "end_local").agg(F.count_distinct("target_id").alias("_ids"), best)
    label = F.col("_w.energy_kwh")

    def count_if(cond: F.Column, name: str) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name)

    per_hour = hours.groupBy("plant_id", F.trunc(F.col("end_local").cast("date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("hours"),
        count_if(F.col("_ids") >= 2, "corrected_hours"),
        count_if(nan_to_null(label).isNull(), "null_labels"),
        count_if(label < 0, "negative_labels"),
    )
    pm, ph = per_month.alias("m"), per_hour.alias("h")
    cond = (F.col("m.plant_id") == F.col("h.plant_id")) & F.col("m.month_start").eqNullSafe(F.col("h.month_start"))
    zero = F.lit(0).cast("long")
    return pm.join(ph, cond, "left").select(
        F.col("m.plant_id").alias("plant_id"),
        F.col("m.month_start").alias("month_start"),
        F.col("m.rows").alias("rows"),
        F.col("m.records").alias("records"),
        *[F.coalesce(F.col(f"h.{c}"), zero).alias(c) for c in ("hours", "corrected_hours", "null_labels", "negative_labels")],
    )


TARGET_GAP_RUNS_SQL = """
WITH h AS (SELECT DISTINCT plant_id, timezone('Asia/Seoul', end_datetime) AS h FROM energy_targets WHERE end_datetime IS NOT NULL),
n AS (SELECT *, lead(h) OVER (PARTITION BY plant_id ORDER BY h) AS nh FROM h)
SELECT plant_id, h + INTERVAL 1 HOUR AS gap_start, nh - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', h, nh) - 1 AS INTEGER) AS hours
FROM n WHERE nh IS NOT NULL AND date_diff('hour', h, nh) > 1
"""


def target_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant, every run of hour ends without a metered record inside its metering span."""
    t = local_targets(tables.read_targets(spark, data_dir)).select("plant_id", "end_datetime").distinct()
    return _gap_runs(t, ["plant_id"], "end_datetime")


TRAINING_TARGETS_SQL = f"""
SELECT t.plant_id, t.end_datetime, t.energy_kwh
FROM ({RESOLVED_TARGETS_SQL}) t JOIN ({VALID_PLANTS_SQL}) p USING (plant_id)
WHERE t.energy_kwh IS NOT NULL
  AND (CASE WHEN p.train_parity = 'odd' THEN month(t.end_datetime) % 2 = 1 ELSE month(t.end_datetime) % 2 = 0 END)
"""


def train_parity_targets(spark: SparkSession, data_dir: str, known_before: str | None = None) -> DataFrame:
    """Resolved, labelled targets of valid plants in months of their training parity:
    plant_id, end_datetime, target_id, energy_kwh, revision."""
    plants = valid_plants(tables.read_plants(spark, data_dir)).select("plant_id", "train_parity")
    t = targets(spark, data_dir, known_before).join(plants, "plant_id")
    keep = F.col("energy_kwh").isNotNull() & month_has_parity(F.month("end_datetime"), F.col("train_parity"))
    return t.filter(keep).drop("train_parity")


def training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid plant's labelled target hours in months of its training parity."""
    return train_parity_targets(spark, data_dir).select("plant_id", "end_datetime", "energy_kwh")


PRIORITY_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY p.priority, t.end_datetime, t.plant_id) AS position,
       t.plant_id, t.end_datetime, t.energy_kwh
FROM ({RESOLVED_TARGETS_SQL}) t JOIN plants p USING (plant_id)
"""

DAY_MICROS = 86_400_000_000


def priority_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved target hours numbered by plant priority, then time, then plant_id.

    Positions come from :func:`sequence.with_positions` with the priority as the coarse level
    and the day as the chunk, so no single task sorts the whole table.
    """
    plants = tables.read_plants(spark, data_dir).select("plant_id", "priority")
    t = targets(spark, data_dir).join(plants, "plant_id")
    t = t.withColumn("_day", F.floor(ntz_epoch_micros(F.col("end_datetime")) / F.lit(DAY_MICROS)).cast("long"))
    t = t.withColumn("_prio", F.coalesce(F.col("priority"), F.lit(2**31 - 1)))
    out = sequence.with_positions(t, [], ["_prio"], ["_day"], [F.col("end_datetime"), F.col("plant_id")], pos="_p", coarse_pos=None)
    return out.select((F.col("_p") + 1).alias("position"), "plant_id", "end_datetime", "energy_kwh")


# --- as-of matching -----------------------------------------------------------------------------

TOLERANCE_MICROS = MATCH_TOLERANCE_MINUTES * MICROS_PER_MINUTE

ASOF_MATCH_TARGETS_SQL = f"""
WITH r AS (
  SELECT * FROM (
    SELECT plant_id, dt, turbine_id, wind_speed_mps,
           row_number() OVER (PARTITION BY plant_id, dt ORDER BY turbine_id DESC NULLS LAST) AS k
    FROM ({RESOLVED_READINGS_SQL})
  ) WHERE k = 1
),
t AS ({RESOLVED_TARGETS_SQL}),
m AS (
  SELECT t.plant_id, t.end_datetime, t.energy_kwh, r.dt, r.turbine_id, r.wind_speed_mps
  FROM t ASOF LEFT JOIN r ON t.plant_id = r.plant_id AND t.end_datetime >= r.dt
)
SELECT plant_id, end_datetime, energy_kwh,
       CASE WHEN end_datetime - dt <= INTERVAL 65 MINUTE THEN dt END AS dt,
       CASE WHEN end_datetime - dt <= INTERVAL 65 MINUTE THEN turbine_id END AS turbine_id,
       CASE WHEN end_datetime - dt <= INTERVAL 65 MINUTE THEN wind_speed_mps END AS wind_speed_mps
FROM m
"""


def _match(spark: SparkSession, data_dir: str, tolerance_micros: int | None) -> DataFrame:
    t = targets(spark, data_dir).select("plant_id", "end_datetime", "energy_kwh")
    r = readings(spark, data_dir, ["wind_speed_mps"]).select("plant_id", "dt", "turbine_id", "wind_speed_mps")
    tie = [F.col("turbine_id").isNotNull(), F.col("turbine_id")]
    return asof_backward(t, r, ["plant_id"], "end_datetime", "dt", ["turbine_id", "wind_speed_mps"], tie, tolerance_micros)


def asof_match_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved target with its plant's latest reading at most 65 minutes before its end."""
    return _match(spark, data_dir, TOLERANCE_MICROS)


ASOF_MATCH_TARGETS_UNTIMED_SQL = f"""
WITH r AS (
  SELECT * FROM (
    SELECT plant_id, dt, turbine_id, wind_speed_mps,
           row_number() OVER (PARTITION BY plant_id, dt ORDER BY turbine_id DESC NULLS LAST) AS k
    FROM ({RESOLVED_READINGS_SQL})
  ) WHERE k = 1
),
t AS ({RESOLVED_TARGETS_SQL})
SELECT t.plant_id, t.end_datetime, t.energy_kwh, r.dt, r.turbine_id, r.wind_speed_mps,
       CAST(floor(date_diff('second', r.dt, t.end_datetime) / 60) AS BIGINT) AS age_minutes
FROM t ASOF LEFT JOIN r ON t.plant_id = r.plant_id AND t.end_datetime >= r.dt
"""


def asof_match_targets_untimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved target with its plant's latest reading at or before its end, however old,
    and the age of that reading in whole minutes."""
    m = _match(spark, data_dir, None)
    age = F.floor((ntz_epoch_micros(F.col("end_datetime")) - ntz_epoch_micros(F.col("dt"))) / F.lit(MICROS_PER_MINUTE))
    return m.withColumn("age_minutes", age.cast("long"))


TARGET_SCADA_COVERAGE_SQL = f"""
WITH t AS ({RESOLVED_TARGETS_SQL}),
r AS (SELECT DISTINCT plant_id, dt FROM scada_readings),
m AS (
  SELECT t.plant_id, t.end_datetime, r.dt FROM t ASOF LEFT JOIN r ON t.plant_id = r.plant_id AND t.end_datetime >= r.dt
)
SELECT plant_id, CAST(date_trunc('month', end_datetime) AS DATE) AS month_start, count(*) AS targets,
       count(*) FILTER (WHERE dt IS NOT NULL AND end_datetime - dt <= INTERVAL 65 MINUTE) AS matched,
       count(*) FILTER (WHERE dt IS NOT NULL AND end_datetime - dt <= INTERVAL 65 MINUTE) / count(*) AS share
FROM m GROUP BY 1, 2
"""


def target_scada_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and local month: targets, how many find a reading within 65 minutes before
    their end, and the share. Any row counts, so the telemetry is not resolved first."""
    t = targets(spark, data_dir).select("plant_id", "end_datetime")
    r = tables.read_scada(spark, data_dir).select("plant_id", "dt")
    m = with_match(t, r, ["plant_id"], "end_datetime", "dt", TOLERANCE_MICROS)
    out = m.groupBy("plant_id", F.trunc(F.col("end_datetime").cast("date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("targets"), F.sum(F.when(F.col("_matched"), 1).otherwise(0)).cast("long").alias("matched")
    )
    return out.withColumn("share", F.col("matched") / F.col("targets"))

