"""Spreadsheet exports (.xlsx) read as Spark rows in the ``sheet_rows`` form.

Files are listed and loaded with Spark's ``binaryFile`` source, so each workbook is one row and
workbooks are decoded in parallel by ``mapInPandas``; a workbook cannot be split, so parallelism
comes from the number of files. The decoder is a small helper on the standard library: an .xlsx
file is a zip package of XML parts (workbook, sheet relations, shared strings, styles, one part
per sheet). Cells become text as a spreadsheet shows them: shared and inline strings as they
are, numbers in their shortest form, and date-formatted serial numbers as
``YYYY-MM-DD HH:MM:SS``, rounded to the second. Below a header row with the time header, the numbers of
that column, and no others, are times whatever their format. A file or sheet that cannot be opened gives
one error row, and a malformed cell is empty; neither fails the job.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.config import HEADER_ROW, TIME_HEADER

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times, East Asian ones included (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)
# What opening a damaged, encrypted or foreign file raises.
_BROKEN = (zipfile.BadZipFile, zlib.error, KeyError, ET.ParseError, ValueError, TypeError, EOFError, RuntimeError)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(el) -> str:
    """Plain text or rich text runs; phonetic readings beside them are left out."""
    return "".join(t.text or "" for t in [*el.iterfind("m:t", _NS), *el.iterfind("m:r/m:t", _NS)])


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "ymdhs")
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(str(i))
    return dates


def _number_text(value: str, is_date: bool) -> str:
    x = float(value)
    if is_date:
        stamp = _EXCEL_EPOCH + _dt.timedelta(seconds=round(x * 86_400))
        return stamp.strftime("%Y-%m-%d %H:%M:%S")
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def _cell_text(cell, shared: list[str], is_date: bool) -> str | None:
    """A cell as text; a malformed one is empty."""
    kind, value = cell.get("t"), cell.findtext("m:v", None, _NS)
    try:
        if kind == "inlineStr":
            return _text(cell.find("m:is", _NS))
        if not value:
            return value
        if kind == "s":
            return shared[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind == "d":
            return value.replace("T", " ")[:19]
        return value if kind in ("str", "e") else _number_text(value, is_date)
    except (ValueError, IndexError, OverflowError, AttributeError, TypeError):
        return None


def decode_workbook(name: str, content: bytes) -> list[tuple]:
    """Rows (file_name, sheet_name, row_no, cells, error) of one workbook."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("p:Relationship", _NS)}
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
        date_styles = _date_styles(z)
    except _BROKEN as exc:
        return [(name, None, None, None, f"unreadable workbook: {exc}")]
    out = []
    for sheet in book.iterfind("m:sheets/m:sheet", _NS):
        sheet_name = sheet.get("name")
        target = targets.get(sheet.get(f"{{{_NS['r']}}}id"), "")
        part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        try:
            root = ET.fromstring(z.read(part))
        except _BROKEN as exc:
            out.append((name, sheet_name, None, None, f"unreadable sheet: {exc}"))
            continue
        row_no, time_columns = 0, None
        for row in root.iterfind("m:sheetData/m:row", _NS):
            row_no = int(row.get("r") or row_no + 1)
            values: dict[int, str | None] = {}
            for c in row.iterfind("m:c", _NS):
                ref = _CELL_REF.match(c.get("r", ""))
                col = _column_index(ref.group(1)) if ref else max(values, default=-1) + 1
                is_date = col in time_columns if time_columns else c.get("s") in date_styles
                values[col] = _cell_text(c, shared, is_date)
            if row_no == HEADER_ROW:
                time_columns = {i for i, v in values.items() if (v or "").strip() == TIME_HEADER}
            width = max(values) + 1 if values else 1
            out.append((name, sheet_name, row_no, [values.get(i) for i in range(width)], None))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for plant_id, name, content in zip(pdf["plant_id"], pdf["file_name"], pdf["content"]):
            rows = pd.DataFrame(decode_workbook(name, bytes(content or b"")), columns=DECODED_SCHEMA.fieldNames())
            yield rows.assign(plant_id=pd.Series([plant_id] * len(rows), dtype="Int64"))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode workbooks held in a table (plant_id, file_name, content): rows as in
    :func:`read_workbooks`, with their plant."""
    schema = T.StructType([*DECODED_SCHEMA, T.StructField("plant_id", T.LongType())])
    return files.select("plant_id", "file_name", "content").mapInPandas(_decode_batches, schema)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``folder`` matching ``pattern``: one row per spreadsheet row
    (file_name, sheet_name, row_no, cells, error NULL) and one error row per unreadable file
    or sheet."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    files = files.repartition(F.col("path")).withColumn("file_name", F.substring_index("path", "/", -1))
    return decode_files(files.withColumn("plant_id", F.lit(None).cast("long"))).drop("plant_id")


def workbook_sheet_rows(decoded: DataFrame, plants: DataFrame) -> DataFrame:
    """Decoded rows in the ``sheet_rows`` form, the plant found from the plant code in the file
    name (``scada_<plant_code>_<year>_10min.xlsx``); ``cell_row_id`` is a hash of file, sheet
    and row number."""
    code = F.regexp_extract("file_name", r"^scada_(.+)_\d{4}_10min\.xlsx$", 1)
    rows = decoded.filter(F.col("error").isNull()).withColumn("plant_code", code)
    rows = rows.join(plants.select("plant_id", "plant_code"), "plant_code")
    return rows.select(
        F.xxhash64("file_name", "sheet_name", "row_no").alias("cell_row_id"),
        "plant_id",
        "file_name",
        "sheet_name",
        "row_no",
        "cells",
    )


def missing_files(spark: SparkSession, requested: list[str], decoded: DataFrame) -> DataFrame:
    """Requested workbook names that were not found among the decoded files."""
    wanted = spark.createDataFrame([(n,) for n in requested], "file_name string")
    found = decoded.select("file_name").distinct()
    return wanted.join(found, "file_name", "left_anti")
