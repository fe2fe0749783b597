"""Outages of single turbines, filled from the other turbines of their plant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo import runtime
from anemo.config import CLIP_QUANTILES
from anemo.functions.columns import clip_keep_null
from anemo.operators import aggregate
from anemo.plans.common import readings
from anemo.plans.readings import CLIP_WIND_SPEED_SQL, WINSORIZE_BOUNDS_SQL

#: Hours that a turbine and its neighbours must share before a line is drawn through them.
LEAST_COMMON_HOURS = 24
#: Neighbour speeds that differ by less are equal but for rounding.
ROUNDING = 1e-9

TURBINE = ["plant_id", "turbine_id"]

FILL_SPEED_FROM_NEIGHBOURS_SQL = f"""
WITH h AS (
  SELECT plant_id, turbine_id, date_trunc('hour', dt) AS dt, avg(wind_speed_mps) AS mps
  FROM ({CLIP_WIND_SPEED_SQL}) WHERE turbine_id IS NOT NULL GROUP BY 1, 2, 3
),
s AS (SELECT plant_id, turbine_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 HOUR)) AS dt FROM h GROUP BY 1, 2),
n AS (
  SELECT s.plant_id, s.turbine_id, s.dt, any_value(own.mps) AS own, count(o.mps) AS neighbours, avg(o.mps) AS neighbour_mps
  FROM s LEFT JOIN h own ON own.plant_id = s.plant_id AND own.turbine_id = s.turbine_id AND own.dt = s.dt
  LEFT JOIN h o ON o.plant_id = s.plant_id AND o.dt = s.dt AND o.turbine_id <> s.turbine_id
  GROUP BY 1, 2, 3
),
f AS (
  SELECT plant_id, turbine_id, count(*) AS common_hours, max(neighbour_mps) - min(neighbour_mps) > {ROUNDING} AS varies,
         regr_intercept(own, neighbour_mps) AS a, regr_slope(own, neighbour_mps) AS b
  FROM n WHERE own IS NOT NULL AND neighbours > 0 GROUP BY 1, 2
)
SELECT n.plant_id, n.turbine_id, n.dt, neighbours, neighbour_mps, coalesce(common_hours, 0) AS common_hours,
       CASE WHEN common_hours >= {LEAST_COMMON_HOURS} AND varies THEN greatest(lower_mps, least(upper_mps, a + b * neighbour_mps)) END AS wind_speed_mps
FROM n LEFT JOIN f ON f.plant_id = n.plant_id AND f.turbine_id = n.turbine_id
JOIN ({WINSORIZE_BOUNDS_SQL}) w ON w.plant_id = n.plant_id
WHERE own IS NULL AND neighbours > 0
"""


def with_neighbours(hours: DataFrame) -> DataFrame:
    """Add to hourly speeds how many other turbines of the plant have one in the hour, and their mean.

    The others are added up from both sides of the turbine. Taking its own speed off the plant's sum would
    leave rounding errors, and constant neighbours would seem to vary.
    """
    hour = Window.partitionBy("plant_id", "dt")
    others = F.lit(0.0)
    for order in (F.asc("turbine_id"), F.desc("turbine_id")):
        side = hour.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        others = others + F.coalesce(F.sum("measured_mps").over(side), F.lit(0.0))
    neighbours = F.count("measured_mps").over(hour) - F.col("measured_mps").isNotNull().cast("long")
    added = hours.withColumns({"neighbours": neighbours, "_others": others})
    return added.withColumn("neighbour_mps", F.when(F.col("neighbours") > 0, F.col("_others") / F.col("neighbours"))).drop("_others")


def filled_hours(readings: DataFrame) -> DataFrame:
    """Hourly speeds of every turbine from its first to its last reading, with outages filled.

    A line through the hours that a turbine shares with its neighbours gives its speed from theirs. Columns:
    plant_id, turbine_id, dt, measured_mps, neighbours, neighbour_mps, common_hours, wind_speed_mps (measured,
    or filled within the plant's clipping bounds), filled. Readings without a turbine only count for the bounds.
    """
    bounds = runtime.cut(aggregate.quantile_bounds(readings, ["plant_id"], "wind_speed_mps", CLIP_QUANTILES))
    clipped = aggregate.clip_to_bounds(readings.filter("turbine_id IS NOT NULL"), bounds, ["plant_id"], "wind_speed_mps")
    hourly = aggregate.hourly_means(clipped, TURBINE, "dt", ["wind_speed_mps"], None)
    hours = aggregate.dense_hours(hourly, TURBINE, "dt").withColumnRenamed("wind_speed_mps", "measured_mps")
    hours = runtime.cut(with_neighbours(hours))

    own, theirs = F.col("measured_mps"), F.col("neighbour_mps")
    known = (F.col("common_hours") >= LEAST_COMMON_HOURS) & (F.col("_range") > ROUNDING)
    lines = hours.filter(own.isNotNull() & theirs.isNotNull()).groupBy(*TURBINE).agg(
        F.count("*").alias("common_hours"),
        (F.max(theirs) - F.min(theirs)).alias("_range"),
        F.regr_intercept(own, theirs).alias("_a"),
        F.regr_slope(own, theirs).alias("_b"),
    )
    joined = hours.join(lines, TURBINE, "left").join(bounds.select("plant_id", "lower_mps", "upper_mps"), "plant_id", "left")
    estimate = F.when(known, clip_keep_null(F.col("_a") + F.col("_b") * theirs, F.col("lower_mps"), F.col("upper_mps")))
    return joined.select(
        *hours.columns,
        F.coalesce("common_hours", F.lit(0).cast("long")).alias("common_hours"),
        F.coalesce(own, estimate).alias("wind_speed_mps"),
        (own.isNull() & estimate.isNotNull()).alias("filled"),
    )


def fill_speed_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every turbine's hourly speeds with outages filled from its neighbours, and return the outages.

    Columns: plant_id, turbine_id, dt, neighbours (other turbines with a speed in the hour), neighbour_mps
    (their mean), common_hours, wind_speed_mps (NULL below 24 common hours or if the neighbours never vary).
    """
    hours = filled_hours(runtime.cut(readings(spark, data_dir, ["wind_speed_mps"])))
    hours = runtime.publish(hours, runtime.job_dir(spark, "hourly_speeds"))
    outages = hours.filter("measured_mps IS NULL AND neighbours > 0")
    return outages.select(*TURBINE, "dt", "neighbours", "neighbour_mps", "common_hours", "wind_speed_mps")
