"""Delta tables: merging deltas bounds the files to read and changes no result."""

from __future__ import annotations

import tempfile

import pytest

from anemo import delta_table
from anemo.delta_table import DeltaTable


@pytest.fixture
def table(monkeypatch):
    monkeypatch.setattr(delta_table, "FAN_IN", 3)
    return DeltaTable(tempfile.mkdtemp(prefix="anemo-deltas-"), ["k"], ["v"])


def test_many_commits_leave_few_deltas_and_the_same_table(spark, table):
    latest, schema = {}, "k int, v int, note string"
    for i in range(20):
        rows = [(i % 4, i, f"n{i}"), (i, 1, "once"), (None, 50 - i, "null key")]
        for k, v, note in rows:
            if k not in latest or v > latest[k][0]:
                latest[k] = v, note
        table.write(spark.createDataFrame(rows, schema).coalesce(1), f"{i:04d}")
    assert {r["k"]: (r["v"], r["note"]) for r in table.read(spark, schema).collect()} == latest
    deltas = table.log(spark)["deltas"]
    assert all(sum(d["level"] == level for d in deltas) < 3 for level in range(5)) and len(deltas) <= 5


def test_a_repeated_commit_and_a_stopped_merge_change_nothing(spark, table, monkeypatch):
    rows = spark.createDataFrame([(1, 1)], "k int, v int")
    table.write(rows, "1")
    table.write(rows, "1")
    assert len(table.log(spark)["deltas"]) == 1
    table.write(rows, "2")

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(table, "_winners", stop)
        table.write(spark.createDataFrame([(1, 5)], "k int, v int"), "3")
    assert [tuple(r) for r in table.read(spark, "k int, v int").collect()] == [(1, 5)]
    table.write(rows, "4")
    assert [tuple(r) for r in table.read(spark, "k int, v int").collect()] == [(1, 5)] and len(table.log(spark)["deltas"]) == 1
