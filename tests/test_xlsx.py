"""Workbook files: write small workbooks with zipfile, read them back through Spark."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from anemo.sources import workbook, xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_workbook(path: str, sheets: dict[str, list[list]]) -> None:
    """A minimal .xlsx: strings shared, numbers inline, datetime values as date-styled serials."""
    shared: list[str] = []
    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    if v not in shared:
                        shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
                elif isinstance(v, tuple):
                    cells.append(f'<c r="{ref}" s="1"><v>{v[0]}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    names = list(sheets)
    book = "".join(f'<sheet name="{s}" sheetId="{i}" r:id="rId{i}"/>' for i, s in enumerate(names, start=1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(names) + 1)
    )
    def esc(t: str) -> str:
        return t.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")

    strings = "".join(f'<si><t xml:space="preserve">{esc(s)}</t></si>' for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        for name, body in parts.items():
            z.writestr(name, body)


HEADER = ["Date/Time", "Nacelle\nWind Speed\n[m/s] ", "Nacelle\nWind Direction\n[deg]", "Active Power\n[kW]"]
PREAMBLE = [["report"], ["a long note"], ["units"], [], ["Page 1"]]


def test_workbooks_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="anemo-xlsx-")
    # Made-up readings for the test: one serial date (2024-02-20 00:10 is 45342 + 1/144 days),
    # one text date, a dash for a missing number and a summation row.
    data = [
        [(45342 + 1 / 144,), 7.5, 116.2, 3916.9],
        ["2024-02-20 00:20:00", "-", 100, 1.5],
        ["Summation", 99, None, None],
    ]
    write_workbook(os.path.join(folder, "scada_p9_2024_10min.xlsx"), {"2024-02": PREAMBLE + [HEADER] + data, "Info": [["Export information"]]})
    with open(os.path.join(folder, "scada_p9_2023_10min.xlsx"), "wb") as fh:
        fh.write(b"not a zip package, made up for the test")
    decoded = xlsx.read_workbooks(spark, folder)
    errors = decoded.filter(F.col("error").isNotNull()).collect()
    assert [e["file_name"] for e in errors] == ["scada_p9_2023_10min.xlsx"]
    plants = spark.createDataFrame([(9, "p9")], "plant_id bigint, plant_code string")
    rows = xlsx.workbook_sheet_rows(decoded, plants)
    assert rows.filter(F.col("sheet_name") == "2024-02").count() == 9
    header = rows.filter((F.col("sheet_name") == "2024-02") & (F.col("row_no") == 6)).first()["cells"]
    assert header == HEADER
    parsed = sorted(workbook.parse_readings(rows).select("dt", "wind_speed_mps", "wind_direction_degree").collect())
    assert [str(r["dt"]) for r in parsed] == ["2024-02-20 00:10:00", "2024-02-20 00:20:00"]
    assert parsed[0]["wind_speed_mps"] == 7.5 and parsed[1]["wind_speed_mps"] is None
    report = {r["sheet_name"]: r for r in workbook.sheet_report(rows).collect()}
    assert report["2024-02"]["status"] == "loaded" and report["2024-02"]["summation"] == 1
    assert report["Info"]["status"] == "skipped"
    missing = xlsx.missing_files(spark, ["scada_p9_2022_10min.xlsx", "scada_p9_2024_10min.xlsx"], decoded)
    assert [r["file_name"] for r in missing.collect()] == ["scada_p9_2022_10min.xlsx"]


def test_numbers_below_the_time_header_are_times_and_bad_cells_are_empty(spark):
    """Made-up rows: a serial without a date format, a speed with one, a speed that is no number."""
    folder = tempfile.mkdtemp(prefix="anemo-xlsx-")
    path = os.path.join(folder, "a.xlsx")
    write_workbook(path, {"s": PREAMBLE + [HEADER] + [[45342 + 0.7 / 86400, (6.5,), 90, 1], [45342.5, "#REF!", None, 1], ["Date", 1, 1, 1]]})
    with open(path, "rb") as fh:
        content = fh.read()
    files = spark.createDataFrame([(1, "a", content), (2, "b", None), (3, "c", content[:200])], "plant_id bigint, file_name string, content binary")
    decoded = xlsx.decode_files(files)
    assert {r["plant_id"] for r in decoded.filter("error IS NOT NULL").collect()} == {2, 3}
    rows = decoded.filter("error IS NULL").withColumn("cell_row_id", F.col("row_no").cast("long"))
    parsed = sorted((str(r["dt"]), r["wind_speed_mps"], r["plant_id"]) for r in workbook.parse_readings(rows).collect())
    assert [p[0] for p in parsed] == ["2024-02-20 00:00:01", "2024-02-20 12:00:00"]
    assert parsed[0][1:] == (6.5, 1) and parsed[1][1:] == (None, 1)


def test_cells_of_damaged_workbooks():
    """Made-up cells: a shared string that does not exist, a number that is none, a phonetic reading."""
    def cell(body):
        return xlsx.ET.fromstring(f'<c xmlns="{MAIN}" {body}</c>')

    assert xlsx._cell_text(cell('t="s"><v>7</v>'), ["a"], False) is None
    assert xlsx._cell_text(cell("><v>1,5</v>"), [], False) is None
    assert xlsx._cell_text(cell("><v>1e99</v>"), [], True) is None
    assert xlsx._cell_text(cell('t="inlineStr"><is><r><t>풍속</t></r><rPh><t>x</t></rPh></is>'), [], False) == "풍속"
