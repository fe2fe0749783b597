"""Metered-energy jobs against their SQL statements."""

from __future__ import annotations

import pytest

from anemo.plans import targets as T
from tests.conftest import assert_same, duck

CASES = [
    (T.ingest_energy_targets, T.INGEST_ENERGY_TARGETS_SQL),
    (T.targets_local_time, T.TARGETS_LOCAL_TIME_SQL),
    (T.target_revision_log, T.TARGET_REVISION_LOG_SQL),
    (T.target_quality_report, T.TARGET_QUALITY_REPORT_SQL),
    (T.target_gap_runs, T.TARGET_GAP_RUNS_SQL),
    (T.training_targets, T.TRAINING_TARGETS_SQL),
    (T.priority_order, T.PRIORITY_ORDER_SQL),
    (T.asof_match_targets, T.ASOF_MATCH_TARGETS_SQL),
    (T.asof_match_targets_untimed, T.ASOF_MATCH_TARGETS_UNTIMED_SQL),
    (T.target_scada_coverage, T.TARGET_SCADA_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))
