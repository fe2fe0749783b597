"""Fixed settings of the forecasting job.

These values define what the job computes; every operator takes them as parameters with these
defaults, so a caller can change any of them.
"""

from __future__ import annotations

# Plant-local wall clock used for every naive timestamp.
LOCAL_ZONE = "Asia/Seoul"

# Forecast horizon, both ends inclusive, local wall clock, hourly.
HORIZON_START = "2024-04-01 00:00:00"
HORIZON_END = "2025-03-31 23:00:00"

# A target hour may take a telemetry row at most this many minutes before its end.
MATCH_TOLERANCE_MINUTES = 65

# Lags and the rolling frame are counted in rows, not hours.
LAG_ROWS = (1, 24)
ROLLING_ROWS = 24

# Wind speed is clipped to these quantiles of each plant's speeds.
CLIP_QUANTILES = (0.01, 0.99)

# Workbook layout: the header sits on this row; data rows follow it.
HEADER_ROW = 6
# Header cells that locate the time, speed and direction columns (\n is a line break in the cell).
TIME_HEADER = "Date/Time"
SPEED_HEADER = "Nacelle\nWind Speed\n[m/s]"
DIRECTION_HEADER = "Nacelle\nWind Direction\n[deg]"
# A time cell containing this word, in any case, marks a summary row.
SUMMATION_WORD = "summation"

# Turbine one-hot encoding: indicator columns are INDICATOR_PREFIX + id; only ids starting with
# EXPAND_PREFIX get their own forecast copy; a plant without ids uses UNKNOWN_TURBINE.
INDICATOR_PREFIX = "turbine_"
EXPAND_PREFIX = "WTG"
UNKNOWN_TURBINE = "WTG_UNKNOWN"

# Model features taken from a training row, in training order; turbine indicators follow them.
BASE_FEATURES = (
    "wind_speed_mps",
    "wind_direction_degree",
    "active_power_kw",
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

# Random seed of every model fit.
MODEL_SEED = 42

# Physical range of a wind speed reading, m/s.
SPEED_RANGE = (0.0, 40.0)
