"""Workbook telemetry: sheet rows to timed readings and hourly series.

A workbook export arrives as one row per spreadsheet row (``sheet_rows``: file, sheet, row
number and the row's cell texts). A sheet is readable when its header row holds the time and
speed headers; columns are located by header name, since their order differs between files.
Everything here is column expressions and joins on (file_name, sheet_name); no row goes through
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo import runtime
from anemo.config import DIRECTION_HEADER, HEADER_ROW, SPEED_HEADER, SUMMATION_WORD, TIME_HEADER
from anemo.functions.columns import nan_to_null, parse_local_time, trim_ws
from anemo.operators.aggregate import dense_hours, hourly_means

SHEET = ("file_name", "sheet_name")


def sheet_headers(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """One row per sheet: plant_id, 1-based positions of the time, speed and direction headers
    (0 when absent) and ``readable``."""
    sheets = rows.groupBy(*SHEET).agg(F.max("plant_id").alias("plant_id"))
    header = rows.filter(F.col("row_no") == header_row).select(
        *SHEET, F.transform("cells", lambda c: trim_ws(c)).alias("_h")
    )
    header = header.groupBy(*SHEET).agg(F.first("_h").alias("_h"))
    pos = {
        "time_pos": F.array_position("_h", TIME_HEADER),
        "speed_pos": F.array_position("_h", SPEED_HEADER),
        "direction_pos": F.array_position("_h", DIRECTION_HEADER),
    }
    header = header.select(*SHEET, *[v.cast("int").alias(k) for k, v in pos.items()])
    out = sheets.join(header, list(SHEET), "left")
    out = out.fillna(0, subset=list(pos))
    return out.withColumn("readable", (F.col("time_pos") > 0) & (F.col("speed_pos") > 0))


def _cell(pos: str) -> Column:
    raw = F.when(F.col(pos) > 0, F.try_element_at("cells", F.col(pos)))
    return F.when(raw != "", raw)


def conform_columns(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Data rows (below the header) of readable sheets with their time, speed and direction
    cells, unchanged: cell_row_id, plant_id, file_name, sheet_name, row_no, time_text,
    speed_text, direction_text."""
    headers = sheet_headers(rows, header_row).filter("readable").drop("plant_id", "readable")
    data = rows.filter(F.col("row_no") > header_row).join(headers, list(SHEET))
    return data.select(
        "cell_row_id",
        "plant_id",
        "file_name",
        "sheet_name",
        "row_no",
        _cell("time_pos").alias("time_text"),
        _cell("speed_pos").alias("speed_text"),
        _cell("direction_pos").alias("direction_text"),
    )


def classify_rows(conformed: DataFrame) -> DataFrame:
    """Add ``dt`` (parsed time) and ``row_class``: blank_time, summation, bad_time or kept,
    checked in that order."""
    t = F.col("time_text")
    dt = parse_local_time(t)
    blank = t.isNull() | (trim_ws(t) == "")
    summation = F.lower(t).contains(SUMMATION_WORD)
    cls = (
        F.when(blank, F.lit("blank_time"))
        .when(summation, F.lit("summation"))
        .when(dt.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("kept"))
    )
    return conformed.withColumn("dt", dt).withColumn("row_class", cls)


def _number(text: str) -> Column:
    return nan_to_null(trim_ws(F.col(text)).try_cast("double"))


def parse_readings(rows: DataFrame, header_row: int = HEADER_ROW, classified: DataFrame | None = None) -> DataFrame:
    """Kept data rows as readings: cell_row_id, plant_id, dt, wind_speed_mps,
    wind_direction_degree. Repeated times stay separate rows."""
    classes = classified if classified is not None else classify_rows(conform_columns(rows, header_row))
    kept = classes.filter(F.col("row_class") == "kept")
    return kept.select(
        "cell_row_id",
        "plant_id",
        "dt",
        _number("speed_text").alias("wind_speed_mps"),
        _number("direction_text").alias("wind_direction_degree"),
    )


def sheet_report(rows: DataFrame, header_row: int = HEADER_ROW, classified: DataFrame | None = None) -> DataFrame:
    """Per sheet: plant_id, file_name, sheet_name, status (loaded or skipped), data_rows, kept,
    blank_time, summation, bad_time. ``classified`` may pass in :func:`classify_rows` output
    already computed for ``rows``."""
    headers = sheet_headers(rows, header_row)
    data = rows.filter(F.col("row_no") > header_row).groupBy(*SHEET).agg(F.count(F.lit(1)).alias("data_rows"))
    classes = classified if classified is not None else classify_rows(conform_columns(rows, header_row))
    counts = classes.groupBy(*SHEET).agg(
        *[F.sum(F.when(F.col("row_class") == k, 1).otherwise(0)).cast("long").alias(k) for k in ("kept", "blank_time", "summation", "bad_time")]
    )
    out = headers.join(data, list(SHEET), "left").join(counts, list(SHEET), "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "plant_id",
        "file_name",
        "sheet_name",
        F.when(F.col("readable"), F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        F.coalesce("data_rows", zero).alias("data_rows"),
        *[F.when(F.col("readable"), F.coalesce(k, zero)).otherwise(zero).alias(k) for k in ("kept", "blank_time", "summation", "bad_time")],
    )


class UnreadableWorkbookError(ValueError):
    """No sheet of a workbook plant could be read."""


def check_loadable(report: DataFrame) -> None:
    """Raise :class:`UnreadableWorkbookError` naming every plant none of whose sheets loaded."""
    per_plant = report.groupBy("plant_id").agg(F.max(F.when(F.col("status") == "loaded", 1).otherwise(0)).alias("ok"))
    bad = [r["plant_id"] for r in per_plant.filter(F.col("ok") == 0).select("plant_id").collect()]
    if bad:
        raise UnreadableWorkbookError(f"no readable workbook sheet for plant(s) {sorted(bad)}")


def skipped_sheets(report: DataFrame) -> DataFrame:
    """The skipped sheets of a :func:`sheet_report`: plant_id, file_name, sheet_name."""
    return report.filter(F.col("status") == "skipped").select("plant_id", "file_name", "sheet_name")


def hourly_series(readings: DataFrame) -> DataFrame:
    """Pool each plant's workbook readings into one hourly series from its first to its last
    reading hour: plant_id, dt, wind_speed_mps, wind_direction_degree (NULL in empty hours).

    The hours are written first, as both the span and the values come from them: sheets are parsed only once."""
    hourly = runtime.cut(hourly_means(readings, ["plant_id"], "dt", ["wind_speed_mps", "wind_direction_degree"], None))
    return dense_hours(hourly, ["plant_id"], "dt")
