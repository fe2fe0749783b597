"""The forecast file: one ordered UTF-8 CSV per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo import runtime

CSV_COLUMNS = ("plant_name", "end_datetime", "yield_kwh")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_forecast_csv(df: DataFrame, folder: str, order: list[Column]) -> str:
    """Write ``df`` as one CSV with header ``plant_name,end_datetime,yield_kwh`` in ``order``.

    Values are written exactly, white space included (Spark's CSV writer trims by default).
    The rows are range-sorted in parallel and then concatenated in partition order by a single
    writer, which keeps the global order. Each run writes a new version folder and then a record
    that names its file, so a rerun replaces the output as a whole. Returns the CSV path.
    """
    version = runtime.new_run_id()
    path = f"{folder}/{version}"
    ordered = df.orderBy(*order).select(*CSV_COLUMNS).coalesce(1)
    (
        ordered.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("timestampFormat", TIME_FORMAT)
        .csv(path)
    )
    name = next(n for n in runtime.file_names(df.sparkSession, path) if n.endswith(".csv"))
    runtime.add_record(df.sparkSession, folder, version, {"csv": f"{path}/{name}"})
    return f"{path}/{name}"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of one forecast file as text, header included, numbered from 1 in file order.

    A quoted field may hold line breaks, so the file is read whole by one task, which also keeps its order.
    """
    records = (
        spark.read.schema(", ".join(f"{c} string" for c in CSV_COLUMNS))
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    return records.select((F.monotonically_increasing_id() + 1).alias("record_no"), *CSV_COLUMNS)


def latest_forecast_csv(spark: SparkSession, folder: str) -> str | None:
    """Path of the CSV of the last completed run in ``folder``."""
    rec = runtime.latest_record(spark, folder)
    return rec["csv"] if rec else None
