"""Feature, training-set and forecast-input jobs against their SQL statements."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from anemo import runtime
from anemo.plans import features as FE
from anemo.plans.common import telemetry
from tests.conftest import assert_same, duck

CASES = [
    (FE.engineer_features, FE.ENGINEER_FEATURES_SQL),
    (FE.engineer_features_per_turbine, FE.ENGINEER_FEATURES_PER_TURBINE_SQL),
    (FE.build_training_set, FE.BUILD_TRAINING_SET_SQL),
    (FE.build_future_inputs, FE.BUILD_FUTURE_INPUTS_SQL),
    (FE.feature_gap_report, FE.FEATURE_GAP_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


def test_turbines_of_an_hour_lie_on_the_line_between_its_first_and_last(spark):
    turbines = FE.numbered_turbines(spark.createDataFrame([(1, f"WTG0{k}") for k in (3, 1, 2)], "plant_id bigint, turbine_id string"))
    ends = spark.sql("SELECT 1L AS plant_id, TIMESTAMP_NTZ'2024-04-01 00:00:00' AS dt, 4 AS month, 0 AS hour, 0 AS is_weekend, _end FROM VALUES (0), (1) AS t(_end)")
    values = {c: F.when(F.col("_end") == 0, 4.0).otherwise(5.0) for c in FE.FUTURE_FILLED} | {"hour_cos": F.lit(0.1), "wind_direction_degree": F.lit(None).cast("double")}
    rows = FE.between_ends(ends.withColumns(values), turbines).collect()
    assert sorted((r["turbine_id"], r["wind_speed_mps"], r["hour_cos"], r["wind_direction_degree"]) for r in rows) == [
        ("WTG01", 4.0, 0.1, None),
        ("WTG02", 4.5, 0.1, None),
        ("WTG03", 5.0, 0.1, None),
    ]


def test_only_months_with_targets_are_searched_for_matches(spark):
    hours = ["2023-01-31 22:30:00", "2023-01-31 23:30:00", "2023-02-10 00:00:00", "2023-03-01 00:00:00"]
    features = spark.createDataFrame([(p, h) for p in (1, 2) for h in hours], "plant_id long, t string").selectExpr("plant_id", "CAST(t AS timestamp_ntz) AS dt")
    targets = spark.sql("SELECT 1L AS plant_id, TIMESTAMP_NTZ'2023-02-01 00:00:00' AS end_datetime")
    rows = FE.in_months_of(targets, features, FE.TOLERANCE_MICROS).collect()
    assert sorted((r["plant_id"], str(r["dt"])) for r in rows) == [(1, hours[1]), (1, hours[2])]


def test_small_buckets_give_the_same_features(spark, sf001):
    assert_same(FE.engineer_features(spark, sf001, bucket_rows=40), duck(sf001, FE.ENGINEER_FEATURES_SQL))


def test_columns_that_a_row_can_tell_are_not_written_between_steps(spark, sf0001, monkeypatch):
    written, cut = [], runtime.cut
    monkeypatch.setattr(runtime, "cut", lambda df: written.extend(df.columns) or cut(df))
    rows = FE.prefill_features(telemetry(spark, sf0001))
    derived = {"month", "hour", "hour_sin", "hour_cos", "wind_dir_sin", "wind_dir_cos", "wind_x_hour_sin"}
    assert "roll_mean_24h" in written and not derived & set(written)
    assert set(FE.FILLED_COLUMNS) <= set(rows.columns)


def test_feature_table_is_reused_while_inputs_are_unchanged(spark, sf0001):
    FE.engineer_features(spark, sf0001)
    folder = runtime.job_dir(spark, "features_plant")
    first = runtime.latest_record(spark, folder)["version"]
    FE.engineer_features(spark, sf0001)
    assert runtime.latest_record(spark, folder)["version"] == first
    FE.engineer_features(spark, sf0001, bucket_rows=50)
    assert runtime.latest_record(spark, folder)["version"] != first


def test_signature_follows_changed_files_under_uris(spark, sf0001):
    folder = "file:" + tempfile.mkdtemp(prefix="anemo-signature-")
    paths = [f"{folder}/plants.parquet", f"{folder}/missing.parquet"]
    empty = runtime.input_signature(spark, paths)
    plants = spark.read.parquet(f"{sf0001}/plants.parquet")
    plants.write.parquet(paths[0])
    one = runtime.input_signature(spark, paths)
    assert runtime.input_signature(spark, paths) == one != empty
    plants.write.mode("append").parquet(paths[0])
    assert runtime.input_signature(spark, paths) != one


def test_gap_report_fills_once_however_often_it_is_read(spark, odd_dir, capsys):
    FE.feature_gap_report(spark, odd_dir).explain()
    assert "Window" not in capsys.readouterr().out
