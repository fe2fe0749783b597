"""Incremental jobs: dated merges and feature refreshes end where a full recompute ends."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from anemo.plans import incremental as INC
from anemo.plans.features import ENGINEER_FEATURES_SQL
from anemo.plans.readings import INGEST_SCADA_READINGS_SQL
from anemo.plans.targets import RESOLVED_TARGETS_SQL
from anemo.sources import tables
from tests.conftest import assert_same, duck


def test_scada_merges_equal_batch_ingest_and_rerun_is_a_no_op(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="anemo-upsert-")
    first = INC.upsert_scada_batches(spark, odd_dir, table_dir=folder, dates_per_job=7)
    expected = duck(odd_dir, INGEST_SCADA_READINGS_SQL)
    assert_same(first, expected)
    assert_same(INC.upsert_scada_batches(spark, odd_dir, table_dir=folder), expected)


def test_target_merges_equal_batch_resolution(spark, odd_dir):
    assert_same(INC.upsert_energy_targets(spark, odd_dir, dates_per_job=5), duck(odd_dir, RESOLVED_TARGETS_SQL))


def test_stopped_merge_goes_on_with_the_first_unmerged_date(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="anemo-upsert-")
    table = INC.DatedMergeTable(spark, f"{folder}/t", ["plant_id", "turbine_id", "dt"], ["received_at", "reading_id"], "received_at")
    scada = tables.read_scada(spark, sf0001)
    dates = list(table.pending(scada).items())
    table.merge(scada, dict(dates[:3]))
    assert [m["date"] for m in table.merges()] == [d for d, _ in dates[:3]]
    assert list(table.pending(scada).items()) == dates[3:]


def test_rows_that_arrive_for_a_merged_date_are_merged_too(spark, sf0001):
    folder, half = tempfile.mkdtemp(prefix="anemo-upsert-"), tempfile.mkdtemp(prefix="anemo-half-")
    tables.read_targets(spark, sf0001).filter("target_id % 2 = 0").write.parquet(f"{half}/energy_targets.parquet")
    INC.upsert_energy_targets(spark, half, table_dir=folder)
    assert_same(INC.upsert_energy_targets(spark, sf0001, table_dir=folder), duck(sf0001, RESOLVED_TARGETS_SQL))


def test_refresh_follows_the_plant_register(spark, sf0001):
    """A plant registered after its deliveries were seen gets its rows; one taken off loses them."""
    data, folder = tempfile.mkdtemp(prefix="anemo-register-"), tempfile.mkdtemp(prefix="anemo-refresh-")
    for name in ("scada_readings", "sheet_rows"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    register = spark.read.parquet(f"{sf0001}/plants.parquet")
    with_rows = tables.read_scada(spark, sf0001).join(register.filter("scada_source = 'parquet'"), "plant_id", "left_semi")
    first, second = [r["plant_id"] for r in with_rows.select("plant_id").distinct().orderBy("plant_id").take(2)]
    cutoff = INC.default_cutoffs(spark, sf0001, runs=1)[0]
    for listed in ([first], [second]):
        register.filter(F.col("plant_id").isin(listed)).write.mode("overwrite").parquet(f"{data}/plants.parquet")
        spark.catalog.refreshByPath(data)
        assert INC.refresh_features(spark, data, cutoff, folder) == listed
        assert {r["plant_id"] for r in INC.read_refreshed(spark, folder).select("plant_id").distinct().collect()} == set(listed)


def test_refresh_runs_end_at_the_full_feature_table(spark, sf001):
    cols = list(INC.REFRESH_COLUMNS)
    sql = f"SELECT {', '.join(cols)} FROM ({ENGINEER_FEATURES_SQL})"
    cutoffs = INC.default_cutoffs(spark, sf001, runs=3)
    folder = tempfile.mkdtemp(prefix="anemo-refresh-")
    changed = [INC.refresh_features(spark, sf001, c, folder) for c in cutoffs]
    assert changed[0]
    again = INC.refresh_features(spark, sf001, cutoffs[-1] + dt.timedelta(seconds=1), folder)
    assert again == []
    assert_same(INC.read_refreshed(spark, folder).select(*cols), duck(sf001, sql))
