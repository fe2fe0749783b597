"""Row-ordered series operations that scale past one task per series.

Lags, rolling frames and gap filling count rows, so they need each row's position in its
series. A plain ``Window.partitionBy(plant)`` would put a whole plant, possibly a third of all
telemetry, into one task. Instead:

1. :func:`with_positions` numbers rows with a hierarchical prefix sum. Rows are counted per
   small chunk (for example a turbine, or a plant's day); offsets of the chunks come from windows over those
   counts, partitioned so that no window sees more rows than a series has chunks (bounded by
   its time span) or a plant has turbines. A ``row_number`` inside each chunk adds the rest.
2. :func:`lag_rolling` cuts each series into position buckets of ``bucket_rows`` rows and copies
   the last few rows of every bucket into the next one as context, so lags and frames near a
   bucket start still see their rows. Results are exact.
3. :func:`fill_gaps` summarises each bucket's first and last non-NULL value, carries them across
   buckets with a window over the summaries, and fills inside buckets with running windows. A
   gap of any length is filled exactly; no unbounded-following frame is used anywhere.
4. :func:`beside_gaps` tells which rows filling has to see. All others can stay where they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1_000_000

TURBINE_NULL = "_tnull"
TURBINE_KEY = "_tid"


def with_turbine_key(df: DataFrame, col: str = "turbine_id") -> DataFrame:
    """Add a non-NULL two-part turbine key that sorts like ``turbine_id ASC NULLS LAST``."""
    return df.withColumn(TURBINE_NULL, F.col(col).isNull()).withColumn(TURBINE_KEY, F.coalesce(F.col(col), F.lit("")))


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    coarse: Sequence[str],
    fine: Sequence[str],
    order: Sequence[Column],
    pos: str = "_pos",
    coarse_pos: str | None = "_cpos",
) -> DataFrame:
    """Number rows 0, 1, ... within ``keys`` in the order ``coarse, fine, order``.

    ``coarse`` and ``fine`` are non-NULL columns whose ordering agrees with the full order; rows
    of one (keys, coarse, fine) chunk are ordered by ``order``, which must be total. ``pos`` is
    the position within ``keys``; ``coarse_pos``, if given, the position within keys + coarse.

    Without ``fine``, rows stay dealt out by keys + coarse, so windows over these need no further shuffle.
    """
    keys, coarse, fine = list(keys), list(coarse), list(fine)
    chunk = keys + coarse + fine
    counts = df.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_n"))
    if fine:
        before_in_coarse = Window.partitionBy(*(keys + coarse)).orderBy(*fine).rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_off_c", F.coalesce(F.sum("_n").over(before_in_coarse), F.lit(0)))
    else:
        counts = counts.withColumn("_off_c", F.lit(0))
    if coarse:
        totals = counts.groupBy(*(keys + coarse)).agg(F.sum("_n").alias("_tn"))
        before_coarse = Window.partitionBy(*keys).orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn("_off_k", F.coalesce(F.sum("_tn").over(before_coarse), F.lit(0))).drop("_tn")
        counts = counts.join(totals, keys + coarse).withColumn("_off", F.col("_off_k") + F.col("_off_c"))
    else:
        counts = counts.withColumn("_off", F.col("_off_c"))
    in_chunk = Window.partitionBy(*chunk).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(in_chunk) - 1)
    out = numbered.join(counts.select(*chunk, "_off", "_off_c"), chunk)
    out = out.withColumn(pos, (F.col("_off") + F.col("_rn")).cast("long"))
    if coarse_pos:
        out = out.withColumn(coarse_pos, (F.col("_off_c") + F.col("_rn")).cast("long"))
    extra = [pos] + ([coarse_pos] if coarse_pos else [])
    return out.select(*df.columns, *extra)


def lag_rolling(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    lags: Mapping[str, int],
    frame_rows: int = 0,
    frame_outputs: Mapping[str, str] | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add lags of ``value`` and statistics over the frame of this row and ``frame_rows - 1``
    before it, within ``keys`` ordered by ``pos`` (consecutive integers from 0).

    ``lags`` maps output name to rows back. ``frame_outputs`` maps output name to one of
    ``mean``, ``std`` (sample), ``max``, ``min``; NULLs are skipped.
    """
    keys = list(keys)
    frame_outputs = dict(frame_outputs or {})
    reach = max([*lags.values(), frame_rows - 1, 0])
    if bucket_rows <= reach:
        raise ValueError(f"bucket_rows must exceed {reach}")
    p = F.col(pos)
    home = F.floor(p / F.lit(bucket_rows)).cast("long")
    copies = F.when(
        F.pmod(p, F.lit(bucket_rows)) >= F.lit(bucket_rows - reach),
        F.array(
            F.struct(home.alias("b"), F.lit(False).alias("ctx")),
            F.struct((home + 1).alias("b"), F.lit(True).alias("ctx")),
        ),
    ).otherwise(F.array(F.struct(home.alias("b"), F.lit(False).alias("ctx"))))
    spread = (
        df.withColumn("_copy", F.explode(copies))
        .withColumn("_lb", F.col("_copy.b"))
        .withColumn("_ctx", F.col("_copy.ctx"))
        .drop("_copy")
    )
    w = Window.partitionBy(*keys, "_lb").orderBy(p)
    exprs = {name: F.lag(F.col(value), n).over(w) for name, n in lags.items()}
    if frame_outputs:
        wf = w.rowsBetween(-(frame_rows - 1), 0)
        stat = {"mean": F.avg, "std": F.stddev_samp, "max": F.max, "min": F.min}
        for name, kind in frame_outputs.items():
            exprs[name] = stat[kind](F.col(value)).over(wf)
    out = spread.withColumns(exprs).filter(~F.col("_ctx"))
    return out.select(*df.columns, *[c for c in exprs if c not in df.columns])


def beside_gaps(df: DataFrame, keys: Sequence[str], pos: str, gap: Column, name: str = "_beside") -> DataFrame:
    """Add ``name``: whether a row has a ``gap``, follows or precedes one that has, or is the first or last of ``keys``.

    The nearest known values of every gap are in these rows, also where several series are filled as one. So
    :func:`fill_gaps` gives them the same values without the other rows.
    """
    w = Window.partitionBy(*keys).orderBy(pos)
    marked = df.withColumn("_gap", gap)
    sides = [F.coalesce(side("_gap", 1).over(w), F.lit(True)) for side in (F.lag, F.lead)]
    return marked.withColumn(name, F.col("_gap") | sides[0] | sides[1]).drop("_gap")


FILL_MODES = ("linear", "pad", "bfill", "ffill")


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    columns: Mapping[str, str],
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Fill NULLs of ``columns`` within ``keys`` ordered by ``pos``; non-NULL values stay.

    Modes, with positions as the interpolation axis:

    - ``linear``: interior gaps on the straight line between their neighbours, trailing gaps
      take the last value, leading gaps stay NULL;
    - ``pad``: ``linear``, then leading gaps take the next value (an all-NULL series stays NULL);
    - ``bfill``: the next non-NULL value;
    - ``ffill``: the previous non-NULL value.
    """
    keys = list(keys)
    cols = list(columns)
    for c, mode in columns.items():
        if mode not in FILL_MODES:
            raise ValueError(f"unknown fill mode {mode!r} for {c}")
    if not cols:
        return df
    p = F.col(pos)
    d = df.withColumn("_fb", F.floor(p / F.lit(bucket_rows)).cast("long"))

    # First and last known (position, value) per bucket. min/max and min_by/max_by over the
    # position keep fixed-width buffers, so this is a hash aggregation combined map-side.
    summary_aggs = []
    for i, c in enumerate(cols):
        at = F.when(F.col(c).isNotNull(), p)
        v = F.col(c).cast("double")
        summary_aggs += [
            F.min(at).alias(f"_fp{i}"),
            F.min_by(v, at).alias(f"_fv{i}"),
            F.max(at).alias(f"_lp{i}"),
            F.max_by(v, at).alias(f"_lv{i}"),
        ]
    summary = d.groupBy(*keys, "_fb").agg(*summary_aggs)

    def pair(pc: str, vc: str) -> Column:
        return F.when(F.col(pc).isNotNull(), F.struct(F.col(pc).alias("p"), F.col(vc).alias("v")))

    summary = summary.select(
        *keys,
        "_fb",
        *[pair(f"_fp{i}", f"_fv{i}").alias(f"_sf{i}") for i in range(len(cols))],
        *[pair(f"_lp{i}", f"_lv{i}").alias(f"_sl{i}") for i in range(len(cols))],
    )
    earlier = Window.partitionBy(*keys).orderBy("_fb").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("_fb")).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i in range(len(cols)):
        carry_cols += [
            F.last(f"_sl{i}", True).over(earlier).alias(f"_cp{i}"),
            F.last(f"_sf{i}", True).over(later).alias(f"_cn{i}"),
        ]
    carry = summary.select(*keys, "_fb", *carry_cols)
    d = d.join(carry, keys + ["_fb"])
    run = Window.partitionBy(*keys, "_fb").orderBy(p).rowsBetween(Window.unboundedPreceding, 0)
    rev = Window.partitionBy(*keys, "_fb").orderBy(p.desc()).rowsBetween(Window.unboundedPreceding, 0)
    # Only gaps keep their neighbours, so that rows stay small for the second sort. Positions and values are columns of
    # their own, as windows carry plain numbers along much faster than structs.
    for window, side, carried in ((run, "prev", "_cp"), (rev, "next", "_cn")):
        near = {}
        for i, c in enumerate(cols):
            for part, x in (("p", F.when(F.col(c).isNotNull(), p)), ("v", F.col(c).cast("double"))):
                near[f"_{side}{i}{part}"] = F.when(F.col(c).isNull(), F.coalesce(F.last(x, True).over(window), F.col(f"{carried}{i}.{part}")))
        d = d.withColumns(near)
    filled = {}
    for i, c in enumerate(cols):
        x = F.col(c)
        pp, pv, np, nv = (F.col(f"_{side}{i}{part}") for side in ("prev", "next") for part in ("p", "v"))
        interp = pv + (nv - pv) * (p - pp).cast("double") / (np - pp).cast("double")
        inner = F.when(pp.isNotNull() & np.isNotNull(), interp)
        mode = columns[c]
        if mode == "linear":
            v = F.coalesce(x.cast("double"), inner, pv)
        elif mode == "pad":
            v = F.coalesce(x.cast("double"), inner, pv, nv)
        elif mode == "bfill":
            v = F.coalesce(x.cast("double"), nv)
        else:
            v = F.coalesce(x.cast("double"), pv)
        filled[c] = v.cast(df.schema[c].dataType)
    return d.withColumns(filled).select(*df.columns)
