"""Spreadsheet landing: shared and inline strings, numbers, booleans and skipped cells."""

from __future__ import annotations

import os
import zipfile

from flatvault.schema import OFFER_PAYLOAD
from flatvault.sources.workbooks import land_workbooks, read_workbook_cells, sheet_rows

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
P = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(path: str, shared: list[str], rows_xml: str, sheet_target: str = "worksheets/sheet1.xml") -> None:
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets><sheet name="a" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{P}"><Relationship Id="rId7" Target="{sheet_target}"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{M}">{sst}</sst>')
        z.writestr("xl/" + sheet_target, f'<worksheet xmlns="{M}"><sheetData>{rows_xml}</sheetData></worksheet>')


def test_sheet_rows_decode_cell_kinds(tmp_path):
    # Made-up cells for the test: a header, a row with a gap, a boolean and rich text.
    path = str(tmp_path / "a.xlsx")
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>1005</v></c><c r="C2" t="inlineStr"><is><r><t>Ро</t></r><r><t>стов</t></r></is></c>'
        '<c r="D2" t="b"><v>1</v></c></row>'
    )
    _xlsx(path, ["id", "rooms", "lift"], rows)
    with open(path, "rb") as f:
        got = list(sheet_rows(f.read()))
    assert got == [["id", "rooms", None, "lift"], ["1005", None, "Ростов", "TRUE"]]


def test_land_workbooks_names_columns_by_position(spark, tmp_path):
    folder = tmp_path / "downloads"
    folder.mkdir()
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>0</v></c>' for i in range(20))
    header += '<c r="U1" t="s"><v>0</v></c><c r="V1" t="s"><v>0</v></c>'
    # Made-up offer: id, rooms and address, everything else empty.
    row = '<row r="2"><c r="A2"><v>42</v></c><c r="B2" t="inlineStr"><is><t>2</t></is></c><c r="D2" t="inlineStr"><is><t>ул. Тестовая, 1</t></is></c></row>'
    _xlsx(str(folder / "run-1.xlsx"), ["h"], f'<row r="1">{header}</row>{row}')
    df = land_workbooks(spark, str(folder))
    assert df.columns == ["dataflow_id", "dataflow_dttm"] + OFFER_PAYLOAD
    r = df.collect()
    assert len(r) == 1
    assert (r[0]["dataflow_id"], r[0]["id_offer"], r[0]["amount_rooms"], r[0]["address"]) == ("run-1", 42, "2", "ул. Тестовая, 1")
    assert r[0]["price"] is None and os.path.exists(folder / "run-1.xlsx")


def test_workbook_with_a_missing_column_fails_the_landing(spark, tmp_path):
    import pytest

    # Made-up workbook whose header lacks one of the 22 columns.
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>0</v></c>' for i in range(21))
    _xlsx(str(tmp_path / "run-1.xlsx"), ["h"], f'<row r="1">{header}</row><row r="2"><c r="A2"><v>42</v></c></row>')
    with pytest.raises(Exception, match="workbook does not have 22 columns"):
        land_workbooks(spark, str(tmp_path)).collect()


def test_workbooks_are_read_by_tasks_piece_by_piece(spark, tmp_path):
    # Made-up workbook whose name holds an escaped colon.
    _xlsx(str(tmp_path / "run%3A1.xlsx"), ["h"], '<row r="1"><c r="A1"><v>42</v></c></row>')
    cells = read_workbook_cells(spark, str(tmp_path))
    assert [r["cells"] for r in cells.collect()] == [["42"]]
    assert "content" not in cells._jdf.queryExecution().executedPlan().toString()
