"""Workbook decoding on executors: sheet lookup, string kinds, skipped and empty cells."""

from __future__ import annotations

import os
import tempfile
import zipfile

from ledgerline.sources import workbooks
from ledgerline.sources.workbooks import column_index, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path: str, data_rows: str, shared: list[str]) -> None:
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {RNS}><sheets><sheet name="Other" sheetId="1" r:id="rId9"/>'
            f'<sheet name="Data" sheetId="2" r:id="rId7"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships {PNS}><Relationship Id="rId7" Type="{DOC}/worksheet" Target="worksheets/data.xml"/>'
            f'<Relationship Id="rId9" Type="{DOC}/worksheet" Target="/xl/worksheets/other.xml"/></Relationships>',
        )
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        zf.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{data_rows}</sheetData></worksheet>")
        zf.writestr(
            "xl/worksheets/other.xml",
            f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row>'
            "</sheetData></worksheet>",
        )


def test_column_letters():
    assert [column_index(s) for s in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_missing_sheet_is_an_error_that_names_the_workbook(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="ledgerline-xlsx-")
    _workbook(os.path.join(folder, "only.xlsx"), "", [])
    with pytest.raises(Exception, match="only.xlsx has no sheet"):
        read_workbooks(spark, folder, sheet_name="Missing", schema="a string").collect()


def test_columns_take_the_type_of_their_cells(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="ledgerline-xlsx-")
    names = ["whole", "mixed", "flag", "digits", "either", "none"]
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEF"))
    text = '<c r="D2" t="inlineStr"><is><t>007</t></is></c>'
    _workbook(
        os.path.join(folder, "a.xlsx"),
        f'<row r="1">{header}</row><row r="2"><c r="A2"><v>-12</v></c><c r="B2"><v>3</v></c><c r="C2" t="b"><v>0</v></c>{text}'
        '<c r="E2"><v>5</v></c></row>',
        names,
    )
    _workbook(
        os.path.join(folder, "b.xlsx"),
        f'<row r="1">{header}</row><row r="2"><c r="B2"><v>2.5E-3</v></c><c r="E2" t="str"><v>five</v></c></row>',
        names,
    )
    table = read_workbooks(spark, folder, sheet_name="Data")
    assert dict(table.dtypes) == {
        "source_file": "string", "sheet_row": "bigint", "whole": "bigint", "mixed": "double", "flag": "boolean",
        "digits": "string", "either": "string", "none": "string",
    }
    found = {tuple(r) for r in table.select(*names).collect()}
    assert found == {(-12, 3.0, False, "007", "5", None), (None, 0.0025, None, None, "five", None)}
    with pytest.raises(Exception, match="column 'either' holds 'five'"):
        read_workbooks(spark, folder, sheet_name="Data", schema="either bigint").collect()


def _sheet(monkeypatch, rows: str, declaration: str = "", encoding: str = "utf-8") -> tuple[list, int]:
    """The rows of a sheet, and how many of them were read by the XML parser."""
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerline-xlsx-"), "a.xlsx")
    _workbook(path, "", ["shared &lt;&amp;>"])
    text = f"{declaration}<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>"
    with zipfile.ZipFile(path) as old, zipfile.ZipFile(path + "x", "w") as new:
        for name in old.namelist():
            new.writestr(name, text.encode(encoding) if name.endswith("data.xml") else old.read(name))
    parsed, make = [], workbooks._row_parser

    def recorded(shared):
        parser, found = make(shared)

        class Parser:
            def Parse(self, piece, last=False):
                parsed.append(piece.count(b"</row>"))
                return parser.Parse(piece, last)

        return Parser(), found

    monkeypatch.setattr(workbooks, "_row_parser", recorded)
    with open(path + "x", "rb") as file:
        found = list(workbooks.sheet_rows(file.read(), "Data", path))
    monkeypatch.undo()
    return found, sum(parsed)


def test_only_unusual_rows_need_the_xml_parser(monkeypatch):
    monkeypatch.setattr(workbooks, "PIECE_BYTES", 100)
    plain = "".join(f'<row r="{r}" spans="1:2"><c r="A{r}"><v>{r}</v></c><c r="AB{r}" t="s"><v>0</v></c></row>' for r in range(2, 500))
    unusual = (
        '<row r="500"><c r="A500"><f>1+1</f><v>2</v></c><c r="B500" t="inlineStr"><is><t>a &amp; b</t></is></c></row>'
        '<row r="501"/><row r="502"><c r="A502" s="3"/><c t="b"><v>1</v></c></row>'
    )
    first = '<row r="1"><c r="A1" t="inlineStr"><is><t> n\u00e9 </t></is></c></row>'
    expected = [(1, {0: ("text", " n\u00e9 ")})]
    expected += [(r, {0: ("whole", str(r)), 27: ("text", "shared <&>")}) for r in range(2, 500)]
    expected += [(500, {0: ("whole", "2"), 1: ("text", "a & b")}), (501, {}), (502, {1: ("flag", "TRUE")})]
    found, parsed = _sheet(monkeypatch, first + plain + unusual, '<?xml version="1.0" encoding="UTF-8"?>')
    assert found == expected and parsed == 3


def test_rows_in_comments_and_other_encodings(monkeypatch):
    row = '<row r="1"><c r="A1" t="inlineStr"><is><t>\u00e9</t></is></c></row>'
    other = row.replace('"1"', '"2"').replace("A1", "A2")
    value = {0: ("text", "\u00e9")}
    assert _sheet(monkeypatch, f"{row}<!-- {other} -->{other}")[0] == [(1, value), (2, value)]
    for encoding in ("latin-1", "utf-16"):
        declaration = f'<?xml version="1.0" encoding="{encoding}"?>'
        assert _sheet(monkeypatch, row + other, declaration, encoding)[0] == [(1, value), (2, value)]
