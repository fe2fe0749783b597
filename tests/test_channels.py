"""Training rows with the telemetry's own channels."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from anemo.plans import channels
from tests.conftest import assert_same, duck


def test_equals_its_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same(channels.build_channel_training_set(spark, folder, bucket_rows=1000), duck(folder, channels.BUILD_CHANNEL_TRAINING_SET_SQL))


def test_a_new_channel_is_one_more_feature_and_changes_no_other(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="anemo-channels-")
    for name in ("plants", "energy_targets"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    logs = spark.read.parquet(f"{sf0001}/sensor_logs.parquet")
    more = logs.withColumn("humidity", (F.col("sample_id") % 7).cast("decimal(4,1)")).withColumn("note", F.lit("x")).withColumn("gearbox_id", F.lit(5))
    more.write.parquet(f"{folder}/sensor_logs.parquet")
    before, after = (channels.build_channel_training_set(spark, d) for d in (sf0001, folder))
    assert after.columns == [*before.columns, "humidity"]
    assert after.where("dt IS NOT NULL AND humidity IS NULL").isEmpty()
    assert_same(after.drop("humidity"), before.toPandas())


def test_logs_without_speed_direction_or_rows(spark):
    logs = spark.createDataFrame([], "sample_id bigint, plant_id bigint, turbine_id string, dt timestamp_ntz, rotor float")
    targets = spark.createDataFrame([], "plant_id bigint, end_datetime timestamp_ntz, energy_kwh double")
    training = channels.channel_training_set(channels.channel_readings(logs), targets)
    assert training.columns[-1] == "rotor" and training.count() == 0
