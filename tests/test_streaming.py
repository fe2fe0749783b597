"""Streaming jobs: drained results equal the batch rules, whatever the batching or restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from anemo.plans.readings import INGEST_SCADA_READINGS_SQL
from anemo.plans.targets import RESOLVED_TARGETS_SQL
from anemo.streaming import hourly, ingest
from tests.conftest import assert_same, duck


def split_copy(src_dir: str, names: list[str], parts: int) -> str:
    """A copy of the tables with the streamed ones cut into ``parts`` delivery files."""
    folder = tempfile.mkdtemp(prefix="anemo-stream-in-")
    for name in ("plants", "scada_readings", "energy_targets", "sheet_rows"):
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        if name in names:
            step = -(-table.num_rows // parts)
            for i in range(parts):
                pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))
        else:
            pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def test_scada_stream_equals_batch_ingest(spark, sf001):
    assert_same(ingest.stream_scada_ingest(spark, sf001), duck(sf001, INGEST_SCADA_READINGS_SQL))


def test_scada_stream_in_many_batches_with_a_restart(spark, sf0001):
    folder = split_copy(sf0001, ["scada_readings"], 5)
    state = tempfile.mkdtemp(prefix="anemo-stream-state-")
    first = ingest.stream_scada_ingest(spark, folder, state_dir=state, files_per_batch=2)
    again = ingest.stream_scada_ingest(spark, folder, state_dir=state)
    expected = duck(sf0001, INGEST_SCADA_READINGS_SQL)
    assert_same(first, expected)
    assert_same(again, expected)


def test_target_stream_equals_batch_resolution(spark, odd_dir):
    assert_same(ingest.stream_target_upsert(spark, odd_dir), duck(odd_dir, RESOLVED_TARGETS_SQL))


def test_streams_read_tables_that_are_folders_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="anemo-stream-in-")
    for name in ("plants", "scada_readings", "energy_targets"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_same(ingest.stream_scada_ingest(spark, f"file:{folder}"), duck(sf0001, INGEST_SCADA_READINGS_SQL))
    assert_same(ingest.stream_target_upsert(spark, folder, files_per_batch=1), duck(sf0001, RESOLVED_TARGETS_SQL))


def test_hourly_wind_counts_every_reading_that_is_on_time_whatever_the_file_order(spark, sf0001):
    """The table's order has nothing to do with arrival, so the files overlap in arrival time."""
    folder = split_copy(sf0001, ["scada_readings"], 4)
    state = tempfile.mkdtemp(prefix="anemo-stream-state-")
    expected = duck(sf0001, hourly.STREAM_HOURLY_WIND_SQL)
    assert_same(hourly.stream_hourly_wind(spark, folder, state_dir=state, files_per_batch=1), expected)
    assert_same(hourly.stream_hourly_wind(spark, folder, state_dir=state), expected)
