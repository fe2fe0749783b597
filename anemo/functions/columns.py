"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never depend on the session time zone: instants are converted through epoch microseconds and
wall-clock values are kept as ``timestamp_ntz``.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.config import LOCAL_ZONE

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def epoch_ntz() -> Column:
    """The wall-clock value 1970-01-01 00:00:00."""
    return F.lit(_dt.datetime(1970, 1, 1)).cast(T.TimestampNTZType())


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every double and float column, keeping names and order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def ntz_epoch_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock value."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ntz)


def instant_to_local(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Move an instant (``timestamp``) to the wall clock of ``zone`` and drop the zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_to_epoch_micros(ntz: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Epoch microseconds of the instant that a ``zone`` wall-clock value denotes."""
    ntz = F.col(ntz) if isinstance(ntz, str) else ntz
    return ntz_epoch_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz))


def floor_ntz(ntz: Column | str, unit_micros: int = MICROS_PER_HOUR) -> Column:
    """Round a wall-clock value down to a multiple of ``unit_micros`` (the hour by default)."""
    ntz = F.col(ntz) if isinstance(ntz, str) else ntz
    m = ntz_epoch_micros(ntz)
    return F.timestamp_add("MICROSECOND", m - F.pmod(m, F.lit(unit_micros)), epoch_ntz())


# The two forms, with any white space around them.
_DASHED_TIME = r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s*$"
_SLASHED_TIME = r"^\s*\d{4}/\d{2}/\d{2} \d{2}:\d{2}\s*$"


def parse_local_time(text: Column | str) -> Column:
    """Parse trimmed text as ``YYYY-MM-DD HH:MM:SS`` or ``YYYY/MM/DD HH:MM``; anything else,
    including impossible dates such as 2023-02-30, is NULL."""
    text = F.col(text) if isinstance(text, str) else text
    dashed = F.when(text.rlike(_DASHED_TIME), trim_ws(text))
    slashed = F.when(text.rlike(_SLASHED_TIME), F.concat(F.translate(trim_ws(text), "/", "-"), F.lit(":00")))
    return F.coalesce(dashed, slashed).try_cast("timestamp_ntz")


def to_local_time(df: DataFrame, name: str, zone: str = LOCAL_ZONE) -> Column:
    """Normalise column ``name`` of ``df`` to local wall clock, whatever its type.

    Instants move to ``zone``; wall-clock values stay as they are; text is parsed by
    :func:`parse_local_time`; a value that cannot be read becomes NULL.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        return instant_to_local(c, zone)
    if isinstance(dtype, T.DateType):
        return c.cast(T.TimestampNTZType())
    if isinstance(dtype, T.StringType):
        return parse_local_time(c)
    raise TypeError(f"column {name!r} of type {dtype.simpleString()} is not a time")


def calendar_columns(dt: str = "dt") -> dict[str, Column]:
    """``month``, ``hour``, ``dayofweek`` (Monday 0), ``is_weekend``, ``hour_sin``, ``hour_cos``."""
    hour = F.hour(dt)
    dow = F.weekday(dt)
    angle = F.lit(2.0 * math.pi) * hour / F.lit(24.0)
    return {
        "month": F.month(dt),
        "hour": hour,
        "dayofweek": dow,
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    }


def direction_columns(direction: Column, has_direction: Column) -> dict[str, Column]:
    """Sine and cosine of a direction in degrees; both 0 where ``has_direction`` is false."""
    rad = F.radians(direction.try_cast("double"))
    return {
        "wind_dir_sin": F.when(has_direction, F.sin(rad)).otherwise(F.lit(0.0)),
        "wind_dir_cos": F.when(has_direction, F.cos(rad)).otherwise(F.lit(0.0)),
    }


def clip_keep_null(x: Column, lower: Column, upper: Column) -> Column:
    """Bound ``x`` to ``[lower, upper]``; NULL stays NULL (``least``/``greatest`` would not)."""
    return F.when(x < lower, lower).when(x > upper, upper).otherwise(x)


def parity_of(selector: Column) -> Column:
    """``odd`` or ``even`` from a month selector, trimmed and lower-cased; anything else NULL."""
    s = F.lower(trim_ws(selector))
    return F.when(s.isin("odd", "even"), s)
