"""Operators on small hand-made rows (all made up for the tests): worked examples and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from anemo.functions.columns import calendar_columns, instant_to_local, parse_local_time
from anemo.operators import aggregate, sequence
from anemo.operators.aggregate import quantile_bounds
from anemo.operators.asof import asof_backward, near_bucket_end
from anemo.sources import sinks, tables


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.mark.parametrize("bucket_hours", [24, 1])
def test_asof_tolerance_edges(spark, bucket_hours):
    right = spark.createDataFrame([(1, T("2024-01-01 10:00:00"), "a"), (1, T("2024-01-01 12:00:00"), "b")], "p long, dt timestamp_ntz, v string")
    times = ["09:59:00", "10:00:00", "11:05:00", "11:05:01", "12:00:00"]
    left = spark.createDataFrame([(1, T(f"2024-01-01 {t}")) for t in times], "p long, e timestamp_ntz")
    out = asof_backward(left, right, ["p"], "e", "dt", ["v"], (), 65 * 60_000_000, bucket_hours * 3_600_000_000)
    got = [r["v"] for r in out.orderBy("e").collect()]
    assert got == [None, "a", "a", None, "b"]


def test_only_rows_within_the_tolerance_can_match_in_a_later_bucket(spark):
    hours = spark.createDataFrame([(T(f"2023-02-01 {h:02d}:{m}:00"),) for h in range(24) for m in ("00", "55")], "t timestamp_ntz")
    late = near_bucket_end(hours, "t", 24 * 3_600_000_000, 65 * 60_000_000).collect()
    assert sorted(r["t"] for r in late) == [T(f"2023-02-01 {x}:00") for x in ("22:55", "23:00", "23:55")]


def test_asof_untimed_crosses_empty_buckets(spark):
    right = spark.createDataFrame([(1, T("2024-01-01 10:00:00"), "a")], "p long, dt timestamp_ntz, v string")
    left = spark.createDataFrame([(1, T("2024-01-09 00:00:00")), (2, T("2024-01-09 00:00:00"))], "p long, e timestamp_ntz")
    got = {r["p"]: r["v"] for r in asof_backward(left, right, ["p"], "e", "dt", ["v"]).collect()}
    assert got == {1: "a", 2: None}


def _series(spark, values):
    rows = [(1, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k long, p long, x double")


@pytest.mark.parametrize("bucket", [2, 3, 1000])
def test_fill_modes(spark, bucket):
    df = _series(spark, [None, 2.0, None, None, 8.0, None])
    out = sequence.fill_gaps(df.withColumn("y", F.col("x")).withColumn("b", F.col("x")).withColumn("f", F.col("x")),
                             ["k"], "p", {"x": "linear", "y": "pad", "b": "bfill", "f": "ffill"}, bucket)
    rows = out.orderBy("p").collect()
    assert [r["x"] for r in rows] == [None, 2, 4, 6, 8, 8]
    assert [r["y"] for r in rows] == [2, 2, 4, 6, 8, 8]
    assert [r["b"] for r in rows] == [2, 2, 8, 8, 8, None]
    assert [r["f"] for r in rows] == [None, 2, 2, 2, 8, 8]


def test_filling_needs_only_gaps_and_the_rows_beside_them(spark):
    values = [None, 1.0, 2.0, 4.0, 8.0, None, None, 9.0, 7.0, 5.0, 3.0, 6.0]
    df = _series(spark, values).withColumn("turbine", (F.col("p") / 6).cast("int"))
    marked = sequence.beside_gaps(df, ["turbine"], "p", F.col("x").isNull())
    some = marked.filter("_beside")
    assert sorted(r["p"] for r in some.collect()) == [0, 1, 4, 5, 6, 7, 11]
    filled = {r["p"]: r["x"] for r in sequence.fill_gaps(some, ["k"], "p", {"x": "pad"}).collect()}
    whole = {r["p"]: r["x"] for r in sequence.fill_gaps(df, ["k"], "p", {"x": "pad"}).collect()}
    assert filled == {p: whole[p] for p in filled} and whole[5] > 8


def test_positions_without_finer_chunks_leave_rows_where_they_are(spark):
    df = spark.createDataFrame([(1, t, v) for t in "ba" for v in (3, 1, 2)], "k long, t string, v long")
    out = sequence.with_positions(df, ["k"], ["t"], [], [F.col("v")])
    assert sorted((r["_pos"], r["t"], r["v"], r["_cpos"]) for r in out.collect()) == [
        (0, "a", 1, 0), (1, "a", 2, 1), (2, "a", 3, 2), (3, "b", 1, 0), (4, "b", 2, 1), (5, "b", 3, 2)
    ]


@pytest.mark.parametrize("bucket", [25, 1000])
def test_lags_and_rolling(spark, bucket):
    df = _series(spark, [2.0, 4.0, None, 9.0])
    out = sequence.lag_rolling(df, ["k"], "p", "x", {"l1": 1}, 24, {"m": "mean", "s": "std", "hi": "max", "lo": "min"}, bucket)
    rows = out.orderBy("p").collect()
    assert [r["l1"] for r in rows] == [None, 2, 4, None]
    assert [r["m"] for r in rows] == [2, 3, 3, 5]
    assert rows[0]["s"] is None and [round(r["s"], 6) for r in rows[1:]] == [1.414214, 1.414214, 3.605551]
    assert [r["hi"] for r in rows] == [2, 4, 4, 9] and [r["lo"] for r in rows] == [2, 2, 2, 2]


def test_positions_over_chunks(spark):
    rng = random.Random(7)
    rows = [(k, f"T{rng.randint(1, 3)}", rng.randint(0, 500)) for k in (1, 2) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, t string, v long").dropDuplicates(["k", "t", "v"])
    df = df.withColumn("_c", (F.col("v") / 50).cast("long"))
    out = sequence.with_positions(df, ["k"], ["t"], ["_c"], [F.col("v")]).collect()
    for k in (1, 2):
        got = sorted((r["t"], r["v"], r["_pos"]) for r in out if r["k"] == k)
        assert [g[2] for g in got] == list(range(len(got)))


def test_calendar_examples(spark):
    df = spark.createDataFrame([(T("2024-04-01 06:00:00"),), (T("2024-04-06 12:00:00"),)], "dt timestamp_ntz")
    rows = df.withColumns(calendar_columns("dt")).orderBy("dt").collect()
    assert (rows[0]["dayofweek"], rows[0]["is_weekend"], round(rows[0]["hour_sin"], 9), round(rows[0]["hour_cos"], 9)) == (0, 0, 1, 0)
    assert (rows[1]["dayofweek"], rows[1]["is_weekend"], round(rows[1]["hour_sin"], 9), round(rows[1]["hour_cos"], 9)) == (5, 1, 0, -1)


def test_time_parsing_and_zones(spark):
    texts = ["2023-02-01 00:10:00", " 2023/02/01 00:20 ", "2023-02-30 00:00:00", "--", "#VALUE!", "n/a", None, "2023-02-01 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(parse_local_time("t").alias("d")).collect()]
    assert got[:2] == [T("2023-02-01 00:10:00"), T("2023-02-01 00:20:00")] and got[2:] == [None] * 6
    inst = spark.createDataFrame([(dt.datetime(2024, 3, 31, 15, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert inst.select(instant_to_local("ts").alias("l")).first()["l"] == T("2024-04-01 00:00:00")


@pytest.mark.parametrize("accuracy", [50, 100_000])
def test_quantiles_equal_exact_percentile(spark, accuracy):
    rng = random.Random(3)
    rows = [(1, float(v)) for v in (0, 10, 20, 30, 100)] + [(1, None), (2, 5.0)]
    rows += [(3, float(rng.randint(0, 3))) for _ in range(2000)]
    rows += [(4, rng.gauss(8, 3)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k long, x double")
    got = {r["k"]: (r["lower_mps"], r["upper_mps"]) for r in aggregate.quantile_bounds(df, ["k"], "x", accuracy=accuracy).collect()}
    want = {r["k"]: tuple(r["p"]) for r in df.filter("x is not null").groupBy("k").agg(F.percentile("x", [0.01, 0.99]).alias("p")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert got[1] == pytest.approx((0.4, 97.2))


def test_quantiles_of_tied_values_equal_numpy(spark):
    """Heavy ties, one value only, and positions next to a bracket's edge."""
    rng = np.random.default_rng(3)
    groups = {1: rng.integers(0, 4, 5000).astype(float), 2: rng.normal(size=3000), 3: np.array([7.0]), 4: np.repeat([1.0, 9.0], [9899, 101])}
    df = spark.createDataFrame([(k, float(x)) for k, v in groups.items() for x in v] + [(5, None)], "k int, x double")
    for accuracy in (50, 100_000):
        got = {r["k"]: r for r in quantile_bounds(df, ["k"], "x", accuracy=accuracy, count_as="n").collect()}
        assert set(got) == set(groups)
        for k, v in groups.items():
            assert got[k]["n"] == len(v)
            assert np.allclose([got[k]["lower_mps"], got[k]["upper_mps"]], np.quantile(v, [0.01, 0.99]), rtol=1e-12)


def test_nanosecond_files_load_in_microseconds(spark, tmp_path):
    """Times before 1970 are cut down too."""
    ns = [1_700_000_000_123_456_999, -1, None]
    columns = {"reading_id": pa.array([1, 2, 3]), "dt": pa.array(ns, pa.timestamp("ns")), "received_at": pa.array(ns, pa.timestamp("ns", "UTC"))}
    pq.write_table(pa.table(columns), tmp_path / "a.parquet")
    rows = tables.read_nanosecond_scada(spark, str(tmp_path)).selectExpr("reading_id", "string(dt) AS dt", "unix_micros(received_at) AS at").orderBy("reading_id").collect()
    assert [r["dt"] for r in rows] == ["2023-11-14 22:13:20.123456", "1969-12-31 23:59:59.999999", None]
    assert [r["at"] for r in rows] == [1_700_000_000_123_456, -1, None]


def test_forecast_file_keeps_names_and_order(spark, tmp_path):
    """Made-up plant names with white space, quotes, commas, line breaks and Hangul."""
    names = [" 풍력 ", 'a "b", c', "two\nlines"]
    rows = spark.createDataFrame([(n, T("2024-04-01 00:00:00"), 1.5e-7 + i, i) for i, n in enumerate(names)], "plant_name string, end_datetime timestamp_ntz, yield_kwh double, i int")
    path = sinks.write_forecast_csv(rows.repartition(3), str(tmp_path), [F.col("i")])
    with open(path.removeprefix("file:"), encoding="utf-8") as fh:
        assert fh.read().split("\n")[2].startswith('"a ""b"", c",2024-04-01 00:00:00,')
    records = sinks.read_csv_records(spark, path).collect()
    assert [tuple(r)[:3] for r in records] == [(1, "plant_name", "end_datetime")] + [(i + 2, n, "2024-04-01 00:00:00") for i, n in enumerate(names)]
    assert [float(r["yield_kwh"]) for r in records[1:]] == [1.5e-7 + i for i in range(3)]
