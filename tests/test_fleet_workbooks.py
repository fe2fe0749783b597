"""Plant-register, horizon and workbook jobs against their SQL statements."""

from __future__ import annotations

import pytest

from anemo import runtime
from anemo.sources import workbook


def test_hourly_series_parses_its_readings_once(spark, tmp_path):
    readings = spark.sql("SELECT 1L AS plant_id, dt, speed AS wind_speed_mps, 90D AS wind_direction_degree FROM VALUES"
                         " (TIMESTAMP_NTZ'2023-01-01 00:10:00', 4D), (TIMESTAMP_NTZ'2023-01-01 02:00:00', 6D) AS t(dt, speed)")
    readings.write.parquet(str(tmp_path / "readings"))
    series = workbook.hourly_series(spark.read.parquet(str(tmp_path / "readings")))
    assert [r["wind_speed_mps"] for r in series.orderBy("dt").collect()] == [4.0, None, 6.0]
    assert not [f for f in series.inputFiles() if str(tmp_path) in f]


def test_long_generated_methods_are_split_while_tables_are_written(spark):
    before, seen = spark.conf.get(runtime.METHOD_LIMIT), []
    with pytest.raises(ValueError), runtime.compiled(spark):
        seen.append(int(spark.conf.get(runtime.METHOD_LIMIT)))
        raise ValueError
    assert seen == [runtime.COMPILED_BYTES] and spark.conf.get(runtime.METHOD_LIMIT) == before
