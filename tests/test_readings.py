"""Telemetry jobs against their SQL statements, on the sf0.01 tables and the odd-row copy."""

from __future__ import annotations

import pytest

from anemo.plans import readings as R
from tests.conftest import assert_same, duck

CASES = [
    (R.ingest_scada_readings, R.INGEST_SCADA_READINGS_SQL),
    (R.dedupe_scada_redeliveries, R.DEDUPE_SCADA_REDELIVERIES_SQL),
    (R.scada_revision_log, R.SCADA_REVISION_LOG_SQL),
    (R.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    (R.turbine_availability_monthly, R.TURBINE_AVAILABILITY_MONTHLY_SQL),
    (R.scada_gap_runs, R.SCADA_GAP_RUNS_SQL),
    (R.speed_range_violations, R.SPEED_RANGE_VIOLATIONS_SQL),
    (R.stuck_speed_runs, R.STUCK_SPEED_RUNS_SQL),
    (R.winsorize_bounds, R.WINSORIZE_BOUNDS_SQL),
    (R.sensor_speed_bounds, R.SENSOR_SPEED_BOUNDS_SQL),
    (R.clip_wind_speed, R.CLIP_WIND_SPEED_SQL),
    (R.hourly_resample, R.HOURLY_RESAMPLE_SQL),
    (R.climatology_profile, R.CLIMATOLOGY_PROFILE_SQL),
    (R.lag_features, R.LAG_FEATURES_SQL),
    (R.rolling_stats, R.ROLLING_STATS_SQL),
    (R.interpolate_linear, R.INTERPOLATE_LINEAR_SQL),
    (R.backward_fill, R.BACKWARD_FILL_SQL),
    (R.forward_fill, R.FORWARD_FILL_SQL),
    (R.calendar_features, R.CALENDAR_FEATURES_SQL),
    (R.turbine_vocabulary, R.TURBINE_VOCABULARY_SQL),
    (R.turbine_power_shortfall, R.TURBINE_POWER_SHORTFALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


SMALL_BUCKETS = [R.lag_features, R.rolling_stats, R.interpolate_linear, R.backward_fill, R.forward_fill, R.stuck_speed_runs]


@pytest.mark.parametrize("job", SMALL_BUCKETS, ids=[j.__name__ for j in SMALL_BUCKETS])
def test_tiny_buckets_give_the_same_result(spark, sf001, job):
    sql = dict((c[0], c[1]) for c in CASES)[job]
    assert_same(job(spark, sf001, bucket_rows=25), duck(sf001, sql))
