"""Input tables and their declared schemas.

Every job reads its inputs through :func:`read_table`, which applies the declared schema instead
of inferring one, so a file with a missing or retyped column fails at the scan rather than deep
inside a plan, and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.columns import epoch_ntz

PLANTS_SCHEMA = T.StructType(
    [
        T.StructField("plant_id", T.LongType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("capacity_kw", T.DoubleType()),
        T.StructField("scada_source", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("train_months", T.StringType()),
        T.StructField("forecast_months", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("subsample", T.DoubleType()),
        T.StructField("colsample_bytree", T.DoubleType()),
        T.StructField("min_child_weight", T.IntegerType()),
        T.StructField("reg_lambda", T.DoubleType()),
        T.StructField("reg_alpha", T.DoubleType()),
    ]
)

SCADA_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("dt", T.TimestampNTZType()),
        T.StructField("wind_speed_mps", T.DoubleType()),
        T.StructField("wind_direction_degree", T.DoubleType()),
        T.StructField("active_power_kw", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("cell_row_id", T.LongType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("end_datetime", T.TimestampType()),
        T.StructField("energy_kwh", T.DoubleType()),
        T.StructField("energy_mwh", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SENSOR_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("dt", T.TimestampNTZType()),
        T.StructField("wind_speed_mps", T.DoubleType()),
    ]
)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "plants": PLANTS_SCHEMA,
    "scada_readings": SCADA_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "energy_targets": TARGETS_SCHEMA,
    "sensor_logs": SENSOR_LOGS_SCHEMA,
    "workbook_files": WORKBOOK_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def read_scada(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scada_readings")


def read_nanosecond_scada(spark: SparkSession, path: str) -> DataFrame:
    """Telemetry files whose times are stored in nanoseconds, in the declared schema.

    Times are cut down to the microsecond at or before them. Spark reads such columns only as plain
    numbers, and only with the session setting that this function turns on.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    times = {"dt", "received_at"}
    stored = T.StructType([T.StructField(f.name, T.LongType()) if f.name in times else f for f in SCADA_SCHEMA])
    micros = {c: F.expr(f"({c} - pmod({c}, 1000)) div 1000") for c in times}
    return spark.read.schema(stored).parquet(path).withColumns(
        {"dt": F.timestamp_add("MICROSECOND", micros["dt"], epoch_ntz()), "received_at": F.timestamp_micros(micros["received_at"])}
    )


def read_sensor_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor logs with the columns that their files have: sites log different channels."""
    return spark.read.parquet(table_path(data_dir, "sensor_logs"))


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered targets; a missing targets table reads as empty, so forecasts come out empty
    instead of failing (missing telemetry, by contrast, fails the scan)."""
    try:
        return read_table(spark, data_dir, "energy_targets")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], TARGETS_SCHEMA)
