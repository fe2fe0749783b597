"""Backward as-of join: each left row takes the latest right row at or before its time.

Spark has no as-of join, and an inequality join would pair every target with every reading of
its plant. This one is a composition of built-ins that never emits pairs:

1. Right rows are reduced to one per (by, time) with ``max(struct(tie..., payload))``, so
   several turbines reporting the same instant cost one row (map-side combined).
2. Time is cut into buckets (one day by default). Inside a (by, bucket) partition the left and
   right rows are unioned and a running ``last(right, ignorenulls)`` ordered by time hands each
   left row its latest right row of the bucket; right rows sort first at equal times.
3. A left row with no right row earlier in its bucket takes the last right row of the nearest
   earlier non-empty bucket, found by a window over per-bucket summaries (one row per bucket).
4. A tolerance, if given, turns matches older than it into NULL.

Partitions hold one bucket of one key, so a key with a large share of the rows spreads over as
many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.columns import ntz_epoch_micros

DAY_MICROS = 86_400_000_000


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    tie: Sequence[Column] = (),
    tolerance_micros: int | None = None,
    bucket_micros: int = DAY_MICROS,
    prefix: str = "",
) -> DataFrame:
    """Left rows with the ``payload`` columns (and ``right_time``) of their match.

    ``tie`` orders right rows that share ``by`` and time; the greatest wins. Unmatched rows, and
    matches more than ``tolerance_micros`` old, get NULLs. Output columns are the left columns,
    then ``prefix + right_time`` and ``prefix + c`` for each payload column.
    """
    by = list(by)
    payload = [c for c in payload if c != right_time]
    if tolerance_micros is not None and tolerance_micros > bucket_micros:
        bucket_micros = tolerance_micros

    def bucket_of(c: str) -> Column:
        return F.floor(ntz_epoch_micros(F.col(c)) / F.lit(bucket_micros)).cast("long")

    tie_fields = [t.alias(f"_tie{i}") for i, t in enumerate(tie)]
    rstruct = F.struct(*tie_fields, *[F.col(c) for c in payload])
    r = right.filter(F.col(right_time).isNotNull()).groupBy(*by, F.col(right_time).alias("_t")).agg(F.max(rstruct).alias("_rv"))
    r = r.select(*by, "_t", F.struct(F.col("_t").alias("t"), F.col("_rv").alias("v")).alias("_r"), F.lit(0).alias("_kind"))
    r = r.withColumn("_b", bucket_of("_t"))

    lcols = left.columns
    l = left.select(*by, F.col(left_time).alias("_t"), F.struct(*[F.col(c) for c in lcols]).alias("_l"), F.lit(1).alias("_kind"))
    l = l.withColumn("_b", bucket_of("_t"))

    # Last right row of every bucket, carried to later buckets that have left rows.
    late = r if tolerance_micros is None else near_bucket_end(r, "_t", bucket_micros, tolerance_micros)
    last_of_bucket = late.groupBy(*by, "_b").agg(F.max("_r").alias("_last"))
    left_buckets = l.select(*by, "_b").distinct().withColumn("_last", F.lit(None).cast(last_of_bucket.schema["_last"].dataType))
    marks = left_buckets.withColumn("_k", F.lit(0)).unionByName(last_of_bucket.withColumn("_k", F.lit(1)))
    before = Window.partitionBy(*by).orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.withColumn("_carry", F.last("_last", True).over(before)).filter(F.col("_k") == 0).select(*by, "_b", "_carry")

    both = l.unionByName(r, allowMissingColumns=True)
    running = Window.partitionBy(*by, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("_m", F.last("_r", True).over(running)).filter(F.col("_kind") == 1)
    matched = matched.join(carry, by + ["_b"], "left").withColumn("_m", F.coalesce("_m", "_carry"))
    if tolerance_micros is not None:
        age = ntz_epoch_micros(F.col("_t")) - ntz_epoch_micros(F.col("_m.t"))
        matched = matched.withColumn("_m", F.when(age <= F.lit(tolerance_micros), F.col("_m")))
    out_cols = [F.col(f"_l.{c}").alias(c) for c in lcols]
    out_cols.append(F.col("_m.t").alias(prefix + right_time))
    out_cols += [F.col(f"_m.v.{c}").alias(prefix + c) for c in payload]
    return matched.select(*out_cols)


def near_bucket_end(rows: DataFrame, time: str, bucket_micros: int, tolerance_micros: int) -> DataFrame:
    """Rows at most the tolerance before the end of their time bucket. No others can match in a later one."""
    return rows.filter(F.pmod(ntz_epoch_micros(F.col(time)), F.lit(bucket_micros)) >= bucket_micros - tolerance_micros)


def with_match(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance_micros: int | None,
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Left rows with ``_matched``: whether some right row lies in ``[t - tolerance, t]``."""
    probe = right.select(*by, right_time).withColumn("_one", F.lit(1))
    out = asof_backward(left, probe, by, left_time, right_time, ["_one"], (), tolerance_micros, bucket_micros, "_m_")
    return out.withColumn("_matched", F.col("_m__one").isNotNull()).drop("_m__one", "_m_" + right_time)
