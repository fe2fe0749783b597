"""Feature jobs: the model feature table, the training set and the forecast inputs.

The feature table is built for every plant in one plan. Within a plant rows are ordered by
turbine (NULL ids last) and time. Lags and rolling statistics are per turbine over the clipped,
unfilled speed; gap filling then runs across the whole plant (or, in the per-turbine variant,
inside each turbine's series). Both use the bucketed sequence operators, so a plant holding a
large share of the telemetry is still spread over many tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo import __version__, runtime
from anemo.config import HORIZON_END, HORIZON_START, LAG_ROWS, ROLLING_ROWS
from anemo.functions.columns import calendar_columns, direction_columns, ntz_epoch_micros
from anemo.operators import sequence
from anemo.operators.asof import asof_backward
from anemo.plans.common import telemetry, valid_plants
from anemo.plans.fleet import expandable_turbines, horizon_with_profile, with_persistence
from anemo.plans.readings import ROLLING_OUTPUTS, clipped_readings, plant_has_direction
from anemo.plans.targets import TOLERANCE_MICROS, train_parity_targets
from anemo.sources import tables

DAY_MICROS = 86_400_000_000

FEATURE_COLUMNS = (
    "plant_id",
    "turbine_id",
    "dt",
    "wind_speed_mps",
    "wind_direction_degree",
    "active_power_kw",
    "month",
    "hour",
    "dayofweek",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "wind_dir_sin",
    "wind_dir_cos",
    "wind_speed_mps_lag1",
    "wind_speed_mps_lag24",
    "roll_mean_24h",
    "roll_std_24h",
    "roll_max_24h",
    "roll_min_24h",
    "wind_x_hour_sin",
)

# Columns that can hold gaps after the lags and frames are computed; all are filled.
FILLED_COLUMNS = (
    "wind_speed_mps",
    "wind_direction_degree",
    "active_power_kw",
    "wind_dir_sin",
    "wind_dir_cos",
    "wind_speed_mps_lag1",
    "wind_speed_mps_lag24",
    "roll_mean_24h",
    "roll_std_24h",
    "roll_max_24h",
    "roll_min_24h",
    "wind_x_hour_sin",
)

TURBINE_SERIES = ["plant_id", sequence.TURBINE_NULL, sequence.TURBINE_KEY]


def build_features(rows: DataFrame, fill_scope: str = "plant", bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS, channels: Sequence[str] = ()) -> DataFrame:
    """Feature rows from telemetry (plant_id, turbine_id, dt, speed, direction, power).

    ``fill_scope`` is ``plant`` (fill across the plant in turbine, time order) or ``turbine``
    (fill inside each turbine's series). ``channels`` are further columns of doubles, filled alike.
    """
    if fill_scope not in ("plant", "turbine"):
        raise ValueError("fill_scope must be 'plant' or 'turbine'")
    t = prefill_features(rows, bucket_rows, channels)
    filled = fill_features(t, fill_scope, bucket_rows, channels)
    return filled.withColumns(calendar_columns("dt")).select(*FEATURE_COLUMNS, *channels)


def prefill_features(rows: DataFrame, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS, channels: Sequence[str] = ()) -> DataFrame:
    """Feature rows before gap filling, with their plant and turbine positions and ``_beside``, which tells
    the rows that have gaps or border on them.

    Only what a row cannot tell by itself is sorted and written; its other features follow when it is read.
    Rows are dealt out once, by turbine. A turbine has one row for each time, so its series is bounded by its time span.
    """
    t = runtime.cut(rows)
    optional = ["active_power_kw", *channels]
    has = plant_has_direction(t, optional)
    t = clipped_readings(t).join(F.broadcast(has), "plant_id")
    t = sequence.with_turbine_key(t.filter("dt IS NOT NULL")).drop("turbine_id")
    t = sequence.with_positions(t, ["plant_id"], [sequence.TURBINE_NULL, sequence.TURBINE_KEY], [], [F.col("dt")])
    lags = {f"wind_speed_mps_lag{n}": n for n in LAG_ROWS}
    t = sequence.lag_rolling(t, TURBINE_SERIES, "_cpos", "wind_speed_mps", lags, ROLLING_ROWS, ROLLING_OUTPUTS, bucket_rows)
    # What a plant never reports stays missing, so it is no gap.
    gaps = [F.col(c).isNull() for c in ("wind_speed_mps", *lags, *ROLLING_OUTPUTS)]
    gaps += [F.col(c).isNull() & F.col(h) for c, h in [("wind_direction_degree", "_has_dir"), *((c, f"_has_{c}") for c in optional)]]
    t = sequence.beside_gaps(t, TURBINE_SERIES, "_cpos", reduce(operator.or_, gaps))
    t = runtime.cut(t.drop(*[f"_has_{c}" for c in optional]))
    t = t.withColumns(direction_columns(F.col("wind_direction_degree"), F.col("_has_dir"))).drop("_has_dir")
    return t.withColumn("wind_x_hour_sin", F.col("wind_speed_mps") * calendar_columns("dt")["hour_sin"])


def fill_features(prefill: DataFrame, fill_scope: str = "plant", bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS, channels: Sequence[str] = ()) -> DataFrame:
    """Fill the gaps of :func:`prefill_features` rows across the plant or within turbines, and name the turbines
    again. Only gaps and the rows beside them are sorted."""
    modes = {c: "pad" for c in (*FILLED_COLUMNS, *channels)}
    keys, pos = (["plant_id"], "_pos") if fill_scope == "plant" else (TURBINE_SERIES, "_cpos")
    filled = sequence.fill_gaps(prefill.filter("_beside"), keys, pos, modes, bucket_rows)
    turbine = F.when(~F.col(sequence.TURBINE_NULL), F.col(sequence.TURBINE_KEY))
    return prefill.filter("NOT _beside").unionByName(filled).withColumn("turbine_id", turbine)


def _missing_per_column(df: DataFrame, label: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST({c} IS NULL AS INT)" for c in FILLED_COLUMNS)
    long = df.selectExpr("plant_id", f"stack({len(FILLED_COLUMNS)}, {pairs}) AS (feature, missing)")
    return long.groupBy("plant_id", "feature").agg(F.count(F.lit(1)).alias("rows"), F.sum("missing").cast("long").alias(label))


def feature_gap_report(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per plant and filled feature column: rows, values missing before gap filling, and values
    still missing after it (columns a plant never reports, such as direction without a vane).
    Tells how much of each plant's model input is imputed rather than measured."""
    prefill = prefill_features(telemetry(spark, data_dir), bucket_rows)
    before = _missing_per_column(prefill, "missing_before_fill")
    after = runtime.cut(_missing_per_column(fill_features(prefill, "plant", bucket_rows), "missing_after_fill").drop("rows"))
    return before.join(after, ["plant_id", "feature"]).select("plant_id", "feature", "rows", "missing_before_fill", "missing_after_fill")


FEATURE_INPUTS = ("plants", "scada_readings", "sheet_rows")


def feature_table(spark: SparkSession, data_dir: str, fill_scope: str = "plant", bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The feature table for every plant, written as a table and returned re-read.

    The written table is a materialised view of its inputs: when the input files and settings
    are unchanged since the last build, that build is returned instead of recomputing it.
    """
    signature = {
        "inputs": runtime.input_signature(spark, [tables.table_path(data_dir, n) for n in FEATURE_INPUTS]),
        "fill_scope": fill_scope,
        "bucket_rows": bucket_rows,
        "version": __version__,
    }
    folder = runtime.job_dir(spark, f"features_{fill_scope}")
    return runtime.reuse_or_publish(spark, folder, signature, lambda: build_features(telemetry(spark, data_dir), fill_scope, bucket_rows))


def engineer_features(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The model feature table: clipped speed, calendar, direction, lag, rolling and interaction
    features, with gaps filled linearly across each plant, then by the next and previous value."""
    return feature_table(spark, data_dir, "plant", bucket_rows)


def engineer_features_per_turbine(spark: SparkSession, data_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The feature table with gap filling kept inside each turbine's own series."""
    out = feature_table(spark, data_dir, "turbine", bucket_rows)
    return out.select(
        "plant_id", "turbine_id", "dt", "wind_speed_mps", "wind_speed_mps_lag1", "wind_speed_mps_lag24", "roll_mean_24h",
        "roll_std_24h", "roll_max_24h", "roll_min_24h", "wind_dir_sin", "wind_dir_cos", "wind_x_hour_sin",
    )


TRAINING_COLUMNS = ("plant_id", "end_datetime", "energy_kwh", "dt", "turbine_id") + FEATURE_COLUMNS[3:]


def match_features(targets: DataFrame, features: DataFrame, tolerance_micros: int | None = TOLERANCE_MICROS) -> DataFrame:
    """Targets (plant_id, end_datetime, energy_kwh) with the plant's latest feature row at most
    the tolerance (65 minutes; None for any age) before the hour end; ties on dt go to the greatest
    turbine_id, NULL lowest."""
    payload = [c for c in features.columns if c not in ("plant_id", "dt")]
    if tolerance_micros is not None:
        features = in_months_of(targets, features, tolerance_micros)
    tie = [F.col("turbine_id").isNotNull(), F.col("turbine_id")]
    left = targets.select("plant_id", "end_datetime", "energy_kwh")
    m = asof_backward(left, features, ["plant_id"], "end_datetime", "dt", payload, tie, tolerance_micros)
    return m.select(*TRAINING_COLUMNS, *(c for c in payload if c not in TRAINING_COLUMNS))


def in_months_of(targets: DataFrame, features: DataFrame, tolerance_micros: int) -> DataFrame:
    """The feature rows that are followed within the tolerance by a month in which their plant has ``targets``, or lie
    in one. Training looks at every other month, so half of the rows need not be moved."""

    def month(time: F.Column) -> F.Column:
        return F.year(time) * 12 + F.month(time)

    months = targets.groupBy("plant_id").agg(F.collect_set(month(F.col("end_datetime"))).alias("_months"))
    reached = F.sequence(month(F.col("dt")), month(F.timestamp_add("MICROSECOND", F.lit(tolerance_micros), F.col("dt"))))
    return features.join(F.broadcast(months), "plant_id").filter(F.arrays_overlap(reached, "_months")).drop("_months")


def training_set(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """Labelled train-parity targets of valid plants matched to ``features``."""
    return match_features(train_parity_targets(spark, data_dir), features)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: each labelled train-parity target hour with the
    latest feature row within 65 minutes before it (NULL features when there is none)."""
    features = engineer_features(spark, data_dir)
    return runtime.publish(training_set(spark, data_dir, features), runtime.job_dir(spark, "training_set"))


FUTURE_COLUMNS = (
    "plant_id",
    "dt",
    "turbine_id",
    "wind_speed_mps",
    "wind_direction_degree",
    "month",
    "hour",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "wind_dir_sin",
    "wind_dir_cos",
    "wind_speed_mps_lag1",
    "wind_speed_mps_lag24",
    "roll_mean_24h",
    "roll_std_24h",
    "roll_max_24h",
    "roll_min_24h",
    "wind_x_hour_sin",
)

FUTURE_FILLED = tuple(c for c in FUTURE_COLUMNS if c not in ("plant_id", "dt", "turbine_id", "month", "hour", "is_weekend"))


def future_inputs(
    spark: SparkSession,
    plants: DataFrame,
    features: DataFrame,
    bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS,
    start: str = HORIZON_START,
    end: str = HORIZON_END,
) -> DataFrame:
    """Model inputs for every forecast hour from ``start`` to ``end`` and expandable turbine of each plant in ``plants``
    (valid plants with their parities), from the month-by-hour profile of ``features`` in the
    forecast-parity months.

    Remaining gaps (profile cells without history) are filled per plant in (dt, turbine_id)
    order: linearly by row position, then with the next value, then the previous. Only an hour's first
    and last turbine take part in that; the others are added at the end.
    """
    base = horizon_with_profile(spark, plants, features, start, end)
    has_dir = plant_has_direction(features)
    base = base.join(has_dir, "plant_id", "left").withColumn("_has_dir", F.coalesce("_has_dir", F.lit(False)))
    cal = calendar_columns("dt")
    base = base.withColumns({k: cal[k] for k in ("is_weekend", "hour_sin", "hour_cos")})
    base = base.withColumns(direction_columns(F.col("wind_direction_degree"), F.col("_has_dir")))
    base = with_persistence(base)
    turbines = runtime.cut(numbered_turbines(expandable_turbines(features, plants)))
    base = base.withColumn("_day", F.floor(ntz_epoch_micros(F.col("dt")) / F.lit(DAY_MICROS)).cast("long"))
    base = runtime.cut(sequence.with_positions(runtime.cut(base), ["plant_id"], [], ["_day"], [F.col("dt")], pos="_hour", coarse_pos=None))
    ends = base.join(turbines.select("plant_id", "_turbines").distinct(), "plant_id").withColumn("_end", F.explode(F.array(F.lit(0), F.lit(1))))
    ends = runtime.cut(ends.withColumn("_pos", F.col("_hour") * F.col("_turbines") + F.col("_end") * (F.col("_turbines") - 1)))
    filled = sequence.fill_gaps(ends, ["plant_id"], "_pos", {c: "pad" for c in FUTURE_FILLED}, bucket_rows)
    return between_ends(filled, turbines).select(*FUTURE_COLUMNS)


def numbered_turbines(turbines: DataFrame) -> DataFrame:
    """Each plant's turbines with their place from 0 in id order, ``_turbine``, and their number, ``_turbines``."""
    plant = Window.partitionBy("plant_id")
    place = F.row_number().over(plant.orderBy("turbine_id")) - 1
    return turbines.withColumns({"_turbine": place.cast("long"), "_turbines": F.count(F.lit(1)).over(plant)})


def between_ends(ends: DataFrame, turbines: DataFrame) -> DataFrame:
    """Rows for all turbines of every hour, from the filled rows of its first (``_end`` 0) and last turbine (1).

    The turbines of an hour have the same measured values, and its gaps lie on one straight line.
    """
    values = F.struct(*FUTURE_FILLED)
    same = ["plant_id", "dt", "month", "hour", "is_weekend"]
    hours = ends.groupBy(*same).agg(F.min_by(values, "_end").alias("_first"), F.max_by(values, "_end").alias("_last"))

    def value(c: str) -> F.Column:
        first, last = F.col(f"_first.{c}"), F.col(f"_last.{c}")
        return F.when(first == last, first).otherwise(first + (last - first) * F.col("_turbine") / (F.col("_turbines") - 1)).alias(c)

    return hours.join(turbines, "plant_id").select(*same, "turbine_id", *map(value, FUTURE_FILLED))


def build_future_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs for every forecast hour and turbine copy of each valid plant."""
    plants = valid_plants(tables.read_plants(spark, data_dir))
    return future_inputs(spark, plants, engineer_features(spark, data_dir))


# --- the same results in SQL ---------------------------------------------------------------------


def _pad_sql(col: str, part: str, order: str) -> tuple[str, str]:
    """Window columns and the filled expression of ``col``: linear by position ``p`` inside
    ``part`` ordered by ``order``, then next value, then previous value."""
    a = f"(PARTITION BY {part} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    b = f"(PARTITION BY {part} ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    windows = (
        f"last_value(CASE WHEN {col} IS NOT NULL THEN p END IGNORE NULLS) OVER {a} AS {col}__pp, "
        f"last_value({col} IGNORE NULLS) OVER {a} AS {col}__pv, "
        f"first_value(CASE WHEN {col} IS NOT NULL THEN p END IGNORE NULLS) OVER {b} AS {col}__np, "
        f"first_value({col} IGNORE NULLS) OVER {b} AS {col}__nv"
    )
    expr = (
        f"coalesce({col}, CASE WHEN {col}__pv IS NOT NULL AND {col}__nv IS NOT NULL "
        f"THEN {col}__pv + ({col}__nv - {col}__pv) * (p - {col}__pp) / ({col}__np - {col}__pp) END, "
        f"{col}__pv, {col}__nv) AS {col}"
    )
    return windows, expr


def _features_sql(per_turbine: bool, gap_report: bool = False) -> str:
    from anemo.plans.readings import RESOLVED_READINGS_SQL
    from anemo.plans.workbooks import INGEST_WORKBOOK_SHEETS_SQL

    if per_turbine:
        part, order = "plant_id, turbine_id", "dt"
    else:
        part, order = "plant_id", "turbine_id NULLS LAST, dt"
    windows, exprs = zip(*(_pad_sql(c, part, "p") for c in FILLED_COLUMNS))
    keep = [c for c in FEATURE_COLUMNS if c not in FILLED_COLUMNS]
    return f"""
WITH t AS (
  SELECT plant_id, turbine_id, dt, wind_speed_mps, wind_direction_degree, active_power_kw
  FROM ({RESOLVED_READINGS_SQL}) WHERE plant_id IN (SELECT plant_id FROM plants WHERE scada_source = 'parquet')
  UNION ALL
  SELECT plant_id, NULL, dt, wind_speed_mps, wind_direction_degree, NULL
  FROM ({INGEST_WORKBOOK_SHEETS_SQL}) WHERE plant_id IN (SELECT plant_id FROM plants WHERE scada_source = 'workbook')
),
b AS (
  SELECT plant_id, quantile_cont(wind_speed_mps, 0.01) AS lo, quantile_cont(wind_speed_mps, 0.99) AS hi
  FROM t WHERE wind_speed_mps IS NOT NULL GROUP BY plant_id
),
d AS (SELECT plant_id, bool_or(wind_direction_degree IS NOT NULL) AS has_dir FROM t GROUP BY plant_id),
c AS (
  SELECT t.plant_id, turbine_id, dt,
         CASE WHEN wind_speed_mps < lo THEN lo WHEN wind_speed_mps > hi THEN hi ELSE wind_speed_mps END AS wind_speed_mps,
         wind_direction_degree, active_power_kw,
         CAST(month(dt) AS INTEGER) AS month, CAST(hour(dt) AS INTEGER) AS hour,
         CAST(isodow(dt) - 1 AS INTEGER) AS dayofweek, CASE WHEN isodow(dt) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         sin(2 * pi() * hour(dt) / 24) AS hour_sin, cos(2 * pi() * hour(dt) / 24) AS hour_cos,
         CASE WHEN has_dir THEN sin(radians(wind_direction_degree)) ELSE 0.0 END AS wind_dir_sin,
         CASE WHEN has_dir THEN cos(radians(wind_direction_degree)) ELSE 0.0 END AS wind_dir_cos
  FROM t LEFT JOIN b USING (plant_id) JOIN d USING (plant_id)
),
l AS (
  SELECT *,
         lag(wind_speed_mps, 1) OVER w AS wind_speed_mps_lag1, lag(wind_speed_mps, 24) OVER w AS wind_speed_mps_lag24,
         avg(wind_speed_mps) OVER f AS roll_mean_24h, stddev_samp(wind_speed_mps) OVER f AS roll_std_24h,
         max(wind_speed_mps) OVER f AS roll_max_24h, min(wind_speed_mps) OVER f AS roll_min_24h,
         wind_speed_mps * hour_sin AS wind_x_hour_sin,
         row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS p
  FROM c
  WINDOW w AS (PARTITION BY plant_id, turbine_id ORDER BY dt),
         f AS (PARTITION BY plant_id, turbine_id ORDER BY dt ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
n AS (SELECT *, {", ".join(windows)} FROM l)
""" + (_gap_select(exprs) if gap_report else f"""SELECT {", ".join(keep)}, {", ".join(exprs)} FROM n
""")


def _gap_select(exprs) -> str:
    filled = ", ".join(e.replace(f" AS {c}", f" AS {c}__after") for e, c in zip(exprs, FILLED_COLUMNS))
    names = ", ".join(f"'{c}'" for c in FILLED_COLUMNS)
    before = ", ".join(FILLED_COLUMNS)
    after = ", ".join(f"{c}__after" for c in FILLED_COLUMNS)
    return f"""
, f AS (SELECT plant_id, {before}, {filled} FROM n),
u AS (SELECT plant_id, unnest([{names}]) AS feature, unnest([{before}]) AS b, unnest([{after}]) AS a FROM f)
SELECT plant_id, feature, count(*) AS rows, count(*) FILTER (WHERE b IS NULL) AS missing_before_fill,
       count(*) FILTER (WHERE a IS NULL) AS missing_after_fill
FROM u GROUP BY 1, 2
"""


ENGINEER_FEATURES_SQL = _features_sql(per_turbine=False)

# Per plant and filled feature column: rows, values missing before gap filling, and after it.
FEATURE_GAP_REPORT_SQL = _features_sql(per_turbine=False, gap_report=True)

ENGINEER_FEATURES_PER_TURBINE_SQL = f"""
SELECT plant_id, turbine_id, dt, wind_speed_mps, wind_speed_mps_lag1, wind_speed_mps_lag24, roll_mean_24h,
       roll_std_24h, roll_max_24h, roll_min_24h, wind_dir_sin, wind_dir_cos, wind_x_hour_sin
FROM ({_features_sql(per_turbine=True)})
"""


def _training_sql() -> str:
    from anemo.plans.targets import TRAINING_TARGETS_SQL

    payload = ", ".join(f"f.{c}" for c in FEATURE_COLUMNS[3:])
    return f"""
WITH f0 AS ({ENGINEER_FEATURES_SQL}),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plant_id, dt ORDER BY turbine_id DESC NULLS LAST) AS k FROM f0)
  WHERE k = 1
),
t AS ({TRAINING_TARGETS_SQL}),
m AS (SELECT t.plant_id, t.end_datetime, t.energy_kwh, f.dt, f.turbine_id, {payload}
      FROM t ASOF LEFT JOIN f ON t.plant_id = f.plant_id AND t.end_datetime >= f.dt)
SELECT plant_id, end_datetime, energy_kwh,
       {", ".join(f"CASE WHEN end_datetime - dt <= INTERVAL 65 MINUTE THEN {c} END AS {c}" for c in ("dt", "turbine_id") + FEATURE_COLUMNS[3:])}
FROM m
"""


BUILD_TRAINING_SET_SQL = _training_sql()


def _future_sql() -> str:
    from anemo.plans.fleet import FORECAST_HORIZON_HOURS_SQL
    from anemo.plans.targets import VALID_PLANTS_SQL

    windows, exprs = zip(*(_pad_sql(c, "plant_id", "p") for c in FUTURE_FILLED))
    keep = [c for c in FUTURE_COLUMNS if c not in FUTURE_FILLED]
    return f"""
WITH f AS ({ENGINEER_FEATURES_SQL}),
pl AS ({VALID_PLANTS_SQL}),
prof AS (
  SELECT f.plant_id, f.month, f.hour, avg(wind_speed_mps) AS wind_speed_mps, avg(wind_direction_degree) AS wind_direction_degree
  FROM f JOIN pl USING (plant_id)
  WHERE (CASE WHEN pl.forecast_parity = 'odd' THEN f.month % 2 = 1 ELSE f.month % 2 = 0 END)
  GROUP BY 1, 2, 3
),
d AS (SELECT plant_id, bool_or(wind_direction_degree IS NOT NULL) AS has_dir FROM f GROUP BY plant_id),
tu AS (
  SELECT pl.plant_id, coalesce(x.turbine_id, 'WTG_UNKNOWN') AS turbine_id
  FROM pl LEFT JOIN (SELECT DISTINCT plant_id, turbine_id FROM f WHERE starts_with(turbine_id, 'WTG')) x USING (plant_id)
),
h AS ({FORECAST_HORIZON_HOURS_SQL}),
base AS (
  SELECT h.plant_id, h.dt, tu.turbine_id, prof.wind_speed_mps, prof.wind_direction_degree, h.month, h.hour,
         CASE WHEN isodow(h.dt) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         sin(2 * pi() * h.hour / 24) AS hour_sin, cos(2 * pi() * h.hour / 24) AS hour_cos,
         CASE WHEN coalesce(d.has_dir, false) THEN sin(radians(prof.wind_direction_degree)) ELSE 0.0 END AS wind_dir_sin,
         CASE WHEN coalesce(d.has_dir, false) THEN cos(radians(prof.wind_direction_degree)) ELSE 0.0 END AS wind_dir_cos,
         prof.wind_speed_mps AS wind_speed_mps_lag1, prof.wind_speed_mps AS wind_speed_mps_lag24,
         prof.wind_speed_mps AS roll_mean_24h, 0.0 AS roll_std_24h, prof.wind_speed_mps AS roll_max_24h,
         prof.wind_speed_mps AS roll_min_24h, prof.wind_speed_mps * sin(2 * pi() * h.hour / 24) AS wind_x_hour_sin
  FROM h JOIN tu USING (plant_id)
  LEFT JOIN prof ON h.plant_id = prof.plant_id AND h.month = prof.month AND h.hour = prof.hour
  LEFT JOIN d ON h.plant_id = d.plant_id
),
l AS (SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY dt, turbine_id) AS p FROM base),
n AS (SELECT *, {", ".join(windows)} FROM l)
SELECT {", ".join(keep)}, {", ".join(exprs)} FROM n
"""


BUILD_FUTURE_INPUTS_SQL = _future_sql()
