"""Property tests: bucketed series operators equal a plain pandas computation for any bucket
size, and a plant's features do not depend on the other plants. Series are made up by
hypothesis for the tests."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from anemo.operators import sequence
from anemo.plans.common import telemetry
from anemo.plans.features import FEATURE_COLUMNS, build_features
from tests.conftest import assert_same

values = st.lists(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 3))), min_size=1, max_size=60)
series = st.lists(values, min_size=1, max_size=3)


def _pandas_fill(xs: list) -> dict[str, list]:
    s = pd.Series(xs, dtype="float64")
    lin = s.interpolate("linear")
    return {"linear": lin.tolist(), "pad": lin.bfill().ffill().tolist(), "bfill": s.bfill().tolist(), "ffill": s.ffill().tolist()}


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=series, bucket=st.integers(1, 9))
def test_fill_gaps_equals_pandas(spark, data, bucket):
    rows = [(k, i, v) for k, xs in enumerate(data) for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "k long, p long, x double")
    modes = ["linear", "pad", "bfill", "ffill"]
    wide = df.select("k", "p", *[F.col("x").alias(m) for m in modes])
    out = sequence.fill_gaps(wide, ["k"], "p", {m: m for m in modes}, bucket).collect()
    got = {(r["k"], r["p"]): r for r in out}
    for k, xs in enumerate(data):
        want = _pandas_fill(xs)
        for m in modes:
            assert all(_same(got[(k, i)][m], want[m][i]) for i in range(len(xs))), (m, xs)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=series, bucket=st.integers(25, 40))
def test_lags_and_frames_equal_pandas(spark, data, bucket):
    rows = [(k, i, v) for k, xs in enumerate(data) for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "k long, p long, x double")
    out = sequence.lag_rolling(df, ["k"], "p", "x", {"l1": 1, "l24": 24}, 24, {"m": "mean", "s": "std", "hi": "max", "lo": "min"}, bucket)
    got = {(r["k"], r["p"]): r for r in out.collect()}
    for k, xs in enumerate(data):
        s = pd.Series(xs, dtype="float64")
        roll = s.rolling(24, min_periods=1)
        want = {"l1": s.shift(1), "l24": s.shift(24), "m": roll.mean(), "s": roll.std(), "hi": roll.max(), "lo": roll.min()}
        for name, col in want.items():
            assert all(_same(got[(k, i)][name], col.iloc[i]) for i in range(len(xs))), (name, xs)


def test_a_plant_alone_has_the_same_features(spark, sf001):
    all_rows = build_features(telemetry(spark, sf001))
    plant = all_rows.groupBy("plant_id").count().orderBy(F.desc("count")).first()["plant_id"]
    alone = build_features(telemetry(spark, sf001, plant_ids=[plant]))
    expected = all_rows.filter(F.col("plant_id") == plant).toPandas()
    assert_same(alone.select(*FEATURE_COLUMNS), expected, list(FEATURE_COLUMNS))
