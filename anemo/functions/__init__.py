"""Column expressions used by the operators and jobs."""

from anemo.functions.columns import (
    epoch_ntz,
    calendar_columns,
    clip_keep_null,
    direction_columns,
    floor_ntz,
    instant_to_local,
    local_to_epoch_micros,
    nan_to_null,
    nan_to_null_all,
    ntz_epoch_micros,
    parity_of,
    parse_local_time,
    to_local_time,
    trim_ws,
)

__all__ = [
    "epoch_ntz",
    "calendar_columns",
    "clip_keep_null",
    "direction_columns",
    "floor_ntz",
    "instant_to_local",
    "local_to_epoch_micros",
    "nan_to_null",
    "nan_to_null_all",
    "ntz_epoch_micros",
    "parity_of",
    "parse_local_time",
    "to_local_time",
    "trim_ws",
]
