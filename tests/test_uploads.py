"""Upload validation and parsing on small files built here.

Every file below is made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from shelfcast.sources import uploads as up

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: list[list[list]], shared: bool = True) -> bytes:
    """A minimal .xlsx: each sheet is a list of rows of cell values (None = blank)."""
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            if shared:
                if v not in strings:
                    strings.append(v)
                return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        names = []
        for k, rows in enumerate(sheets, start=1):
            body = "".join(
                f'<row r="{i}">' + "".join(cell(f"{chr(64 + j)}{i}", v) for j, v in enumerate(row, start=1)) + "</row>"
                for i, row in enumerate(rows, start=1))
            zf.writestr(f"xl/worksheets/sheet{k}.xml",
                        f'<worksheet xmlns="{SHEET_NS}"><sheetData>{body}</sheetData></worksheet>')
            names.append(k)
        sheets_xml = "".join(f'<sheet name="S{k}" sheetId="{k}" r:id="rId{k}"/>' for k in names)
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{SHEET_NS}" xmlns:r="{REL_NS}"><sheets>{sheets_xml}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{k}" Target="worksheets/sheet{k}.xml" '
                       f'Type="{REL_NS}/worksheet"/>' for k in names)
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + rels + "</Relationships>")
        if strings:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{SHEET_NS}">{items}</sst>')
    return out.getvalue()


GOOD_CSV = ('sku;sold_at;qty;amount;note\n"S;1";2024-01-05;60;75;"say ""hi"""\n'
            "S2;05.02.2024;N/A;30;\nS3;2024-03-01;1.5;-2;NULL\n")
TAB_CSV = "Артикул\tДата продажи\tКол-во\tСумма, руб\nK1\t2024-01-10\t4\t40\n"
PIPE_CSV = "item.code|doc date|units sold|net.revenue\r\nP1|2024-01-01|1|2\r\n"
BAD_CSV = ("code,date,volume,revenue\n" + "".join(f"C{i},2024-01-0{i},1,1\n" for i in range(1, 7))
           + "C7,not-a-date,1,1\nC8,2024-01-08,1,5\n")
MISSING_ROLE = "code,date,volume\nC1,2024-01-01,1\n"
BOOK = workbook([[["sku", "sold_at", "qty", "amount"], ["W1", "2024-01-05", 3, 10.5], ["W2", None, 2.0, 7]],
                 [["ignored"], ["x"]]])
INLINE_BOOK = workbook([[["code", "date", "volume", "revenue"], ["Q1", "31.01.2024", 1, 2]]], shared=False)

UPLOADS = [
    (1, 10, "good.CSV", GOOD_CSV.encode()),
    (2, 10, "tab.csv", TAB_CSV.encode()),
    (3, 11, "pipe.csv", PIPE_CSV.encode()),
    (4, 11, "bad.csv", BAD_CSV.encode()),
    (5, 12, "missing.csv", MISSING_ROLE.encode()),
    (6, 12, "book.xlsx", BOOK),
    (7, 12, "inline.xlsx", INLINE_BOOK),
    (8, 13, "notes.txt", b"sku,sold_at\n"),
    (9, 13, "empty.csv", b""),
    (10, 13, "legacy.csv", "sku;Дата\n".encode("cp1251")),
    (11, 13, "cut.xlsx", BOOK[: len(BOOK) // 2]),
    (12, 13, "noextension", b"a,b\n"),
    (13, 13, "twice.csv", b"sku,sold_at,qty,amount,note,note\nT1,2024-01-01,1,2,x,y\n"),
]


@pytest.fixture(scope="module")
def uploads(spark):
    rows = [(fid, uid, name, bytearray(data), dt.datetime(2024, 1, 1, 0, 0, fid)) for fid, uid, name, data in UPLOADS]
    return spark.createDataFrame(
        rows, "file_id long, user_id long, file_name string, content binary, received_at timestamp_ntz")


def test_validate_files(uploads):
    got = {r["file_id"]: r for r in up.validate_files(uploads).collect()}
    assert {k for k, r in got.items() if r["ok"]} == {1, 2, 3, 4, 5, 6, 7, 13}
    for k in (8, 9, 10, 11, 12):
        assert got[k]["ok"] is False and got[k]["error"]
    assert all(got[k]["error"] is None for k in (1, 2, 3, 4, 5, 6, 7))


def test_delimiters_and_header_fields(uploads):
    got = {r["file_id"]: (r["delimiter"], r["header_fields"]) for r in up.detect_delimiter(uploads).collect()}
    assert got == {1: (";", 5), 2: ("\t", 4), 3: ("|", 4), 4: (",", 4), 5: (",", 3), 13: (",", 6)}


def test_csv_scan_matches_python_csv(uploads):
    got = {(r["file_id"], r["line_no"]): r["fields"] for r in up.csv_scan(uploads).collect()}
    assert got[(13, 1)]["note"] == "x"
    for fid, _, name, data in UPLOADS[:5]:
        text = data.decode()
        delim = {1: ";", 2: "\t", 3: "|"}.get(fid, ",")
        rows = list(csv.reader(io.StringIO(text.replace("\r\n", "\n")), delimiter=delim))
        header, body = rows[0], rows[1:]
        for i, row in enumerate(body, start=1):
            want = {h: (None if v in up.NULL_TOKENS else v) for h, v in zip(header, row)}
            assert got[(fid, i)] == want
        assert not any(k[0] == fid and k[1] > len(body) for k in got)


def test_excel_scan_first_sheet_only(uploads):
    cells = {(r["file_id"], r["line_no"], r["col_no"]): r for r in up.excel_scan(uploads).collect()}
    assert cells[(6, 1, 1)]["text_value"] == "W1" and cells[(6, 1, 1)]["header"] == "sku"
    assert cells[(6, 1, 3)]["number_value"] == 3.0 and cells[(6, 1, 3)]["text_value"] is None
    assert (6, 2, 2) not in cells
    assert cells[(7, 1, 2)]["text_value"] == "31.01.2024"
    assert not any(k[0] == 6 and v["header"] == "ignored" for k, v in cells.items())


def test_map_parse_and_quarantine(uploads):
    mapped = {(r["file_id"], r["line_no"]): r for r in up.map_columns(uploads).collect()}
    assert mapped[(1, 1)]["item_id"] == "S;1" and mapped[(1, 2)]["volume_text"] is None
    assert mapped[(6, 1)]["volume_text"] == "3" and mapped[(6, 1)]["revenue_text"] == "10.5"
    assert not any(k[0] == 5 for k in mapped)
    rows = {(r["file_id"], r["line_no"]): r for r in up.canonical_rows(uploads).collect()}
    assert {k[0] for k in rows} == {1, 2, 3, 6, 7, 13}
    assert rows[(1, 2)]["ts"] == dt.datetime(2024, 2, 5)
    assert rows[(7, 1)]["ts"] == dt.datetime(2024, 1, 31)
    assert rows[(1, 3)]["volume"] == 1.5 and rows[(1, 3)]["revenue"] == -2.0
    bad = {r["file_id"]: r for r in up.quarantine(uploads).collect()}
    assert set(bad) == {4, 5}
    assert bad[4]["bad_lines"] == 1 and bad[4]["first_bad_line"] == 7 and not bad[4]["missing_role"]
    assert bad[5]["missing_role"]


def _files(spark, contents: dict[str, bytes]):
    rows = [(k, 1, name, bytearray(data), dt.datetime(2024, 1, 1)) for k, (name, data) in enumerate(contents.items())]
    return spark.createDataFrame(
        rows, "file_id bigint, user_id bigint, file_name string, content binary, received_at timestamp_ntz")


def test_long_quoted_fields(spark):
    value = 'a"' * 50_000
    text = "sku;note;qty\n" + "x;" + '"' + value.replace('"', '""') + ';;";3\n' + '"";"open;4\n' + '"a;b";;"1"'
    lines = {r["line_no"]: r["values"] for r in up.csv_lines(_files(spark, {"long.csv": text.encode()})).collect()}
    assert lines == {1: ["x", value + ";;", "3"], 2: [None, '"open', "4"], 3: ["a;b", None, "1"]}


def test_damaged_workbooks_are_rejected_alone(spark):
    """Three workbooks damaged on purpose beside a good one."""
    good = workbook([[["sku", "qty"], ["k1", 2]]])

    def changed(name: str, edit) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(out, "w") as new:
            for part in old.namelist():
                new.writestr(part, edit(old.read(part)) if part == name else old.read(part))
        return out.getvalue()

    sheet = "xl/worksheets/sheet1.xml"
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as new:
        for part in old.namelist():
            new.writestr(part, old.read(part))
        start = new.getinfo(sheet).header_offset + 30 + len(sheet)
    broken = bytearray(packed.getvalue())
    broken[start:start + 8] = b"\xff" * 8
    files = _files(spark, {
        "good.xlsx": good, "packed.xlsx": bytes(broken),
        "string.xlsx": changed(sheet, lambda x: x.replace(b'<c r="A2" t="s"><v>2', b'<c r="A2" t="s"><v>99')),
        "number.xlsx": changed(sheet, lambda x: x.replace(b"<v>2</v></c></row>", b"<v>two</v></c></row>"))})
    verdicts = {r["file_name"]: r["ok"] for r in up.validate_files(files).collect()}
    assert verdicts == {"good.xlsx": True, "packed.xlsx": False, "string.xlsx": False, "number.xlsx": False}
    assert {r["file_id"] for r in up.excel_scan(files).collect()} == {0}


def test_workbook_numbers_keep_their_value(spark):
    numbers = [0.30000000000000004, 1e-13, 1e21, -2.0, 1234567.25, 5e-324]
    files = _files(spark, {"n.xlsx": workbook([[["sku", "date", "qty", "amount"]] + [["k", "2024-01-01", 1, n] for n in numbers]])})
    found = [r["revenue"] for r in up.canonical_rows(files).orderBy("line_no").collect()]
    assert found == numbers


@pytest.mark.parametrize("rows", [up.parse_dates, up.parse_numbers, up.canonical_rows, up.quarantine])
def test_files_are_decoded_once(uploads, rows):
    """Filtering must not repeat the decoding of headers and lines in the plan."""
    plan = rows(uploads)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and len(plan) < 20000
