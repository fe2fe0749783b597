"""Incremental jobs: date-by-date merges of telemetry and targets, and feature refreshes that
recompute only plants with new deliveries.

Merged tables are kept as deltas with one record per merge of a date. The winner of a key is
the greatest version by its priority tuple, a rule that is associative, commutative and idempotent:
merging dates in order gives the same table as merging them at once, re-merging a date changes
nothing, and a run that stops before writing a date's record is resumed from that date. A record
holds a fingerprint of the date's rows; a date whose rows have changed since is merged again. Reads
take the greatest version per key over the recorded deltas.

The feature refresh keeps a manifest that maps each plant to the run folder holding its rows,
and the cut-off of the last completed run. A run recomputes the plants with deliveries received
after the previous cut-off, workbook plants whose sheets changed and plants registered since, writes
them to a new folder, and only then replaces the manifest, so a stopped run leaves the table as it was.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo import runtime
from anemo.delta_table import DeltaTable
from anemo.functions.columns import instant_to_local, nan_to_null_all
from anemo.operators import sequence
from anemo.operators.resolve import READING_KEY, READING_PRIORITY, TARGET_KEY, TARGET_PRIORITY, known_plants, latest_by_key
from anemo.plans.common import telemetry
from anemo.plans.features import ENGINEER_FEATURES_SQL, FEATURE_COLUMNS, build_features
from anemo.sources import tables


class DatedMergeTable(DeltaTable):
    """A keyed table fed one batch date (UTC date of column ``arrival``) at a time."""

    remembered = ("date", "rows")

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], priority: list[str], arrival: str):
        super().__init__(folder, keys, priority)
        self.spark = spark
        self.arrival = arrival

    def merges(self) -> list[dict]:
        """The dates of all merges and the fingerprints of their rows, in the order of merging."""
        return self.log(self.spark)["facts"]

    def pending(self, batch: DataFrame) -> dict[str, str]:
        """Dates of ``batch`` with rows that weren't merged yet, and the fingerprints of their rows."""
        done = {(m["date"], m["rows"]) for m in self.merges()}
        content = F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")))
        dates = batch.groupBy(_utc_date(self.arrival).alias("date")).agg(content.alias("rows")).filter("date IS NOT NULL").collect()
        return {d["date"]: d["rows"] for d in sorted(dates) if (d["date"], d["rows"]) not in done}

    def merge(self, batch: DataFrame, dates: dict[str, str]) -> None:
        """Merge the rows of ``dates`` (as from :meth:`pending`): write each date's winning rows as a
        delta of its own, then record the dates one by one in order."""
        first, last = min(dates), max(dates)
        after = _dt.date.fromisoformat(last) + _dt.timedelta(days=1)
        arrived = F.col(self.arrival)
        rows = batch.filter((arrived >= _utc_midnight(_dt.date.fromisoformat(first))) & (arrived < _utc_midnight(after)))
        rows = rows.withColumn("_batch_date", _utc_date(self.arrival)).filter(F.col("_batch_date").isin(list(dates)))
        run = runtime.new_run_id()
        delta = f"{self.folder}/deltas/{run}"
        latest_by_key(rows, self.keys + ["_batch_date"], self.priority).write.partitionBy("_batch_date").parquet(delta)
        for d in sorted(dates):
            runtime.add_record(self.spark, self.folder, f"{run}.{d}", {"date": d, "rows": dates[d], "delta": f"{delta}/_batch_date={d}"})
        self.compact(self.spark, batch.schema)

    def merge_pending(self, batch: DataFrame, dates_per_job: int) -> None:
        """Merge every pending date in order. One Spark job writes ``dates_per_job`` dates and scans
        only their span of arrival times."""
        pending = list(self.pending(batch).items())
        for i in range(0, len(pending), dates_per_job):
            self.merge(batch, dict(pending[i : i + dates_per_job]))


def _utc_date(ts: str) -> F.Column:
    return F.date_format(instant_to_local(ts, "UTC"), "yyyy-MM-dd")


def _utc_midnight(day: _dt.date) -> F.Column:
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def upsert_scada_batches(spark: SparkSession, data_dir: str, table_dir: str | None = None, dates_per_job: int = 31) -> DataFrame:
    """Merge telemetry into the readings table one arrival date (UTC) at a time.

    A delivery replaces the stored version of its (plant, turbine, dt) only when it arrived
    later, or at the same time with a larger reading_id. Rows of unregistered plants are
    quarantined. ``table_dir`` keeps the table between runs; a rerun merges the dates that are new
    or have changed rows. Returns the readings table.
    """
    base = table_dir or runtime.job_dir(spark, "upsert_scada", runtime.new_run_id())
    good, bad = known_plants(tables.read_scada(spark, data_dir), tables.read_plants(spark, data_dir))
    columns = tables.SCADA_SCHEMA.fieldNames()
    quarantine = DatedMergeTable(spark, f"{base}/quarantine", ["reading_id"], ["received_at"], "received_at")
    quarantine.merge_pending(bad.select(*columns), dates_per_job)
    readings = DatedMergeTable(spark, f"{base}/readings", list(READING_KEY), list(READING_PRIORITY), "received_at")
    readings.merge_pending(good.select(*columns), dates_per_job)
    return nan_to_null_all(readings.read(spark, tables.SCADA_SCHEMA))


def upsert_energy_targets(spark: SparkSession, data_dir: str, table_dir: str | None = None, dates_per_job: int = 31) -> DataFrame:
    """Merge published targets into the targets table one publication date (UTC) at a time.

    Keyed by plant and local hour end; a record replaces the stored one when its revision is
    higher, or equal with a later publication, or both equal with a larger target_id. Rows
    without an hour end are rejected into their own table. Returns the targets table.
    """
    base = table_dir or runtime.job_dir(spark, "upsert_targets", runtime.new_run_id())
    raw = tables.read_targets(spark, data_dir)
    rejected = DatedMergeTable(spark, f"{base}/rejected", ["target_id"], ["published_at"], "published_at")
    rejected.merge_pending(raw.filter(F.col("end_datetime").isNull()), dates_per_job)
    good = raw.filter(F.col("end_datetime").isNotNull()).withColumn("end_datetime", instant_to_local("end_datetime"))
    good = good.select("plant_id", "end_datetime", "target_id", "energy_kwh", "revision", "published_at")
    targets = DatedMergeTable(spark, f"{base}/targets", list(TARGET_KEY), list(TARGET_PRIORITY), "published_at")
    targets.merge_pending(good, dates_per_job)
    return nan_to_null_all(targets.read(spark, good.schema).drop("published_at"))


# --- incremental feature refresh ------------------------------------------------------------

REFRESH_COLUMNS = (
    "plant_id",
    "turbine_id",
    "dt",
    "wind_speed_mps",
    "wind_speed_mps_lag1",
    "roll_mean_24h",
    "roll_std_24h",
    "wind_x_hour_sin",
)

# After a run whose cut-off is the last delivery, the table is the full feature table.
REFRESH_FEATURES_SQL = f"SELECT {', '.join(REFRESH_COLUMNS)} FROM ({ENGINEER_FEATURES_SQL})"

FEATURE_DDL = (
    "plant_id bigint, turbine_id string, dt timestamp_ntz, wind_speed_mps double, wind_direction_degree double, "
    "active_power_kw double, month int, hour int, dayofweek int, is_weekend int, hour_sin double, hour_cos double, "
    "wind_dir_sin double, wind_dir_cos double, wind_speed_mps_lag1 double, wind_speed_mps_lag24 double, "
    "roll_mean_24h double, roll_std_24h double, roll_max_24h double, roll_min_24h double, wind_x_hour_sin double"
)


def _sheet_fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    rows = tables.read_sheet_rows(spark, data_dir)
    fp = rows.groupBy("plant_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h"))
    return {str(r["plant_id"]): f"{r['n']}:{r['h']}" for r in fp.collect()}


def refresh_features(spark: SparkSession, data_dir: str, cutoff: _dt.datetime, table_dir: str, bucket_rows: int = sequence.DEFAULT_BUCKET_ROWS) -> list[int]:
    """One refresh run up to ``cutoff`` (an aware instant). Returns the recomputed plant ids."""
    state = runtime.latest_record(spark, table_dir) or {"cutoff": None, "manifest": {}, "sheets": {}}
    prev = _dt.datetime.fromisoformat(state["cutoff"]) if state["cutoff"] else None
    scada = tables.read_scada(spark, data_dir).filter(F.col("received_at") <= F.lit(cutoff))
    if prev is not None:
        scada = scada.filter(F.col("received_at") > F.lit(prev))
    changed = {r["plant_id"] for r in scada.select("plant_id").distinct().collect()}
    sheets = _sheet_fingerprints(spark, data_dir)
    changed |= {int(p) for p, fp in sheets.items() if state["sheets"].get(p) != fp}
    registered = {r["plant_id"] for r in tables.read_plants(spark, data_dir).select("plant_id").distinct().collect() if r["plant_id"] is not None}
    manifest = {p: run for p, run in state["manifest"].items() if int(p) in registered}
    changed = (changed & registered) | {p for p in registered if str(p) not in manifest}
    if changed:
        run = f"{table_dir}/runs/{runtime.new_run_id()}"
        rows = telemetry(spark, data_dir, received_by=cutoff, plant_ids=sorted(changed))
        build_features(rows, "plant", bucket_rows).write.mode("errorifexists").parquet(run)
        for p in changed:
            manifest[str(p)] = run
    runtime.add_record(spark, table_dir, runtime.new_run_id(), {"cutoff": cutoff.isoformat(), "manifest": manifest, "sheets": sheets})
    return sorted(changed)


def read_refreshed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The refreshed feature table: each plant's rows from the run its manifest entry names."""
    state = runtime.latest_record(spark, table_dir) or {"manifest": {}}
    by_run: dict[str, list[int]] = {}
    for p, run in state["manifest"].items():
        by_run.setdefault(run, []).append(int(p))
    parts = [spark.read.parquet(run).filter(F.col("plant_id").isin(ids)) for run, ids in sorted(by_run.items())]
    if not parts:
        return spark.createDataFrame([], FEATURE_DDL)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*FEATURE_COLUMNS)


def default_cutoffs(spark: SparkSession, data_dir: str, runs: int = 3) -> list[_dt.datetime]:
    """Evenly spaced arrival-time cut-offs ending at the last delivery (small: ``runs`` values)."""
    r = tables.read_scada(spark, data_dir).agg(F.min(F.unix_micros("received_at")).alias("lo"), F.max(F.unix_micros("received_at")).alias("hi")).first()
    if r["hi"] is None:
        return []
    lo, hi = r["lo"], r["hi"]
    points = [lo + (hi - lo) * (i + 1) // runs for i in range(runs)]
    return [_dt.datetime.fromtimestamp(0, _dt.timezone.utc) + _dt.timedelta(microseconds=p) for p in points]


def refresh_features_incremental(spark: SparkSession, data_dir: str, cutoffs: list[_dt.datetime] | None = None, table_dir: str | None = None) -> DataFrame:
    """Keep the feature table current by recomputing only plants with new or corrected
    telemetry since the last run.

    Runs once per cut-off (default: three runs ending at the last delivery) against
    ``table_dir`` (default: a new folder) and returns the table after the last run.
    """
    folder = table_dir or runtime.job_dir(spark, "feature_refresh", runtime.new_run_id())
    for cutoff in cutoffs if cutoffs is not None else default_cutoffs(spark, data_dir):
        refresh_features(spark, data_dir, cutoff, folder)
    return read_refreshed(spark, folder).select(*REFRESH_COLUMNS)
