"""Keyed aggregations: quantile bounds, clipping, hourly resampling and month-by-hour profiles.

All are hash aggregations with map-side partial aggregation, so a hot key does not concentrate
raw rows in one task. Bounds have one short row per key and are broadcast, so that clipping moves no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.config import CLIP_QUANTILES
from anemo.functions.columns import clip_keep_null, floor_ntz


def quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: tuple[float, float] = CLIP_QUANTILES,
    lower: str = "lower_mps",
    upper: str = "upper_mps",
    accuracy: int = 100_000,
    count_as: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per key, by linear interpolation between order statistics
    at position q·(n−1); NULLs ignored; keys with no value have no row. ``count_as`` adds n.

    Rows are first counted per distinct value, so ties never gather in one task. A mergeable sketch
    then gives a bracket of values around each position, and only the distinct values inside it are
    ranked, by a window that can spill. Should a bracket miss its position, all distinct values of
    that key are ranked the same way.
    """
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    counts = v.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    eps = 4.0 / accuracy
    probes = [min(1.0, max(0.0, q + side)) for q in quantiles for side in (-eps, eps)]
    stats = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_x", probes, accuracy).alias("_pa"))
    brackets = [
        F.struct(F.lit(i).alias("_qi"), (F.lit(float(q)) * (F.col("_n") - 1)).alias("_pos"), F.col("_pa")[2 * i].alias("_lo"), F.col("_pa")[2 * i + 1].alias("_hi"))
        for i, q in enumerate(quantiles)
    ]
    wanted = stats.select(*keys, "_n", F.inline(F.array(*brackets)))
    found = _order_statistics(counts, wanted, keys)
    missed = wanted.join(found.select(*keys, "_qi"), [*keys, "_qi"], "left_anti")
    everything = missed.withColumns({"_lo": F.lit(float("-inf")), "_hi": F.lit(float("inf"))})
    found = found.unionByName(_order_statistics(counts, everything, keys))
    bounds = [F.max(F.when(F.col("_qi") == i, F.col("_value"))).alias(name) for i, name in enumerate((lower, upper))]
    return found.groupBy(*keys).agg(*([F.max("_n").alias(count_as)] if count_as else []), *bounds)


def _order_statistics(counts: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The interpolated value at each wanted position whose order statistic lies in its bracket:
    keys, _qi, _n, _value."""
    x, at = F.col("_x"), [*keys, "_qi"]
    joined = counts.join(wanted, keys)
    outside = joined.groupBy(*at).agg(
        F.sum(F.when(x < F.col("_lo"), F.col("_c")).otherwise(0)).alias("_below"),
        F.min(F.when(x > F.col("_hi"), x)).alias("_above"),
    )
    upto = F.sum("_c").over(Window.partitionBy(*at).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = joined.filter(x.between(F.col("_lo"), F.col("_hi"))).withColumn("_upto", upto).join(outside, at)
    rank, last = F.floor("_pos"), F.col("_below") + F.col("_upto")

    def holds(r):
        return F.max(F.when((r < last) & (r >= last - F.col("_c")), x))

    picked = ranked.groupBy(*at, "_n", "_pos", "_above").agg(holds(rank).alias("_a"), holds(rank + 1).alias("_b")).filter("_a IS NOT NULL")
    step = F.coalesce("_b", "_above", "_a") - F.col("_a")
    return picked.select(*at, "_n", (F.col("_a") + (F.col("_pos") - rank) * step).alias("_value"))


def approx_quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: tuple[float, float] = CLIP_QUANTILES,
    accuracy: int = 10_000,
    lower: str = "lower_mps",
    upper: str = "upper_mps",
) -> DataFrame:
    """Quantiles per key from a mergeable sketch, with rank error at most n / ``accuracy``.

    Values are taken from the data. Memory per key is bounded by the sketch size whatever the
    key's row count.
    """
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
    return out.select(*keys, F.col("_q")[0].alias(lower), F.col("_q")[1].alias(upper))


def clip_to_bounds(df: DataFrame, bounds: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Clip ``value`` to the per-key ``lower_mps`` / ``upper_mps`` of ``bounds``; NULL stays."""
    joined = df.join(F.broadcast(bounds.select(*keys, "lower_mps", "upper_mps")), list(keys), "left")
    clipped = clip_keep_null(F.col(value), F.col("lower_mps"), F.col("upper_mps"))
    return joined.withColumn(value, F.coalesce(clipped, F.col(value))).select(*df.columns)


def hourly_means(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    count_as: str | None = "readings",
) -> DataFrame:
    """Mean of each of ``values`` per key and hour ``[h, h+1)``, labelled by the hour start ``h``.

    Only hours with at least one row appear; ``count_as`` counts all rows of the hour.
    """
    aggs = [F.avg(F.col(v)).alias(v) for v in values]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys, floor_ntz(F.col(time)).alias(time)).agg(*aggs)


def dense_hours(hourly: DataFrame, keys: Sequence[str], time: str, fill_counts: Sequence[str] = ()) -> DataFrame:
    """Add a row for every missing hour between each key's first and last hour.

    The spine is built per key from its first and last hour with ``sequence``, so its size is
    the key's time span in hours, then left-joined to the aggregated hours. Missing hours get
    NULL values and 0 in ``fill_counts``.
    """
    keys = list(keys)
    span = hourly.groupBy(*keys).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    spine = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(time)).alias("_s")
    h = hourly.alias("_h")
    cond = [F.col(f"_s.{k}").eqNullSafe(F.col(f"_h.{k}")) for k in keys + [time]]
    joined = spine.join(h, cond, "left")
    cols = [F.col(f"_s.{k}").alias(k) for k in keys] + [F.col(f"_s.{time}").alias(time)]
    for c in hourly.columns:
        if c in keys or c == time:
            continue
        col = F.col(f"_h.{c}")
        cols.append((F.coalesce(col, F.lit(0)) if c in fill_counts else col).alias(c))
    return joined.select(*cols)


def month_hour_profile(df: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Arithmetic mean of ``values`` per key, calendar month and hour of day of ``time``."""
    aggs = [F.avg(F.col(v)).alias(v) for v in values]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys, F.month(time).alias("month"), F.hour(time).alias("hour")).agg(*aggs)
