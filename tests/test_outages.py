"""Outages of turbines filled from their neighbours."""

from __future__ import annotations

import datetime as dt

import pytest

from anemo import runtime
from anemo.plans import outages
from tests.conftest import assert_same, duck

SCHEMA = "plant_id bigint, turbine_id string, dt timestamp_ntz, wind_speed_mps double"


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_outages_equal_their_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    found = outages.fill_speed_from_neighbours(spark, data)
    assert_same(found, duck(data, outages.FILL_SPEED_FROM_NEIGHBOURS_SQL))
    written = runtime.read_latest(spark, runtime.job_dir(spark, "hourly_speeds"))
    assert written.filter("filled").count() == found.filter("wind_speed_mps IS NOT NULL").count()


def test_line_through_common_hours(spark):
    """Turbine C always has half the mean of A and B plus one. It misses three hours; in one of them nobody has a speed."""
    start, rows = dt.datetime(2024, 1, 1), []
    for k in range(60):
        at = start + dt.timedelta(hours=k)
        a, b = 4 + k % 7, 6 + k % 5
        rows += [(1, "A", at, None if k == 40 else float(a)), (1, "B", at, None if k == 40 else float(b))]
        if k not in (30, 35, 40):
            rows.append((1, "C", at, (a + b) / 4 + 1))
        rows += [(2, "A", at, 0.1), (2, "B", at, 0.1), (2, "D", at, 0.1)]  # neighbours that never vary
        rows += [(2, "C", at, float(k))] if k != 30 else []
        rows += [(1, None, at, 20.0 * (k % 2))]  # wide clipping bounds
    hours = outages.filled_hours(spark.createDataFrame(rows, SCHEMA))
    found = {(r["plant_id"], r["dt"].day * 24 + r["dt"].hour - 24): r for r in hours.filter("turbine_id = 'C' AND measured_mps IS NULL").collect()}
    assert set(found) == {(1, 30), (1, 35), (1, 40), (2, 30)}
    for k in (30, 35):
        assert found[1, k]["neighbours"] == 2 and found[1, k]["common_hours"] == 57 and found[1, k]["filled"]
        assert found[1, k]["wind_speed_mps"] == pytest.approx((4 + k % 7 + 6 + k % 5) / 4 + 1)
    assert found[1, 40]["neighbours"] == 0 and found[1, 40]["wind_speed_mps"] is None
    assert found[2, 30]["neighbours"] == 3 and found[2, 30]["wind_speed_mps"] is None


def test_no_readings(spark):
    assert outages.filled_hours(spark.createDataFrame([], SCHEMA)).count() == 0
