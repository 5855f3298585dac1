"""Worksheets of many ``.xlsx`` workbooks read in parallel, one task per file.

Spark has no workbook source, so files are listed and loaded with the
``binaryFile`` source and decoded where they lie with ``mapInPandas``. An
``.xlsx`` file is a zip archive of XML parts: the workbook part names the
sheets, its relationships part maps each sheet to its XML part, and cell text
is stored inline or in the shared-strings part. Only the standard library's
``zipfile`` and XML parsers are used.

With ``header`` true, row 1 of the chosen sheet gives the column names. Numbers
arrive as numbers and text as text, digits included: a column's type is that of
its cells in all workbooks, and text where they differ. An empty cell is NULL.
Each output row carries the workbook's file name (``source_file``) and its sheet
row number (``sheet_row``). A file is decoded by one task, so each must fit in a
task's memory; the number of files sets the parallelism.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

from ledgerline.session import ship_package

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

PIECE_BYTES = 1 << 18  # how much of a sheet is parsed at a time

_WHOLE = re.compile(r"-?[0-9]{1,18}")

# What a cell holds, and the Spark type of a column with such cells only.
_TYPE_OF = {"text": StringType(), "flag": BooleanType(), "whole": LongType(), "number": DoubleType()}


@lru_cache(maxsize=20_000)  # more than a sheet has columns
def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (A is 0, Z is 25, AA is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    """All text of an ``<si>`` or ``<is>`` node (plain and rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN_NS}}}t"))


def _sheet_part(archive: zipfile.ZipFile, sheet_name: str | int) -> str | None:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheets = list(workbook.iter(f"{{{MAIN_NS}}}sheet"))
    if isinstance(sheet_name, int):
        chosen = sheets[sheet_name] if 0 <= sheet_name < len(sheets) else None
    else:
        chosen = next((s for s in sheets if s.get("name") == sheet_name), None)
    if chosen is None:
        return None
    rel_id = chosen.get(f"{{{DOC_REL_NS}}}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{{{MAIN_NS}}}si")]


def sheet_rows(content: bytes, sheet_name: str | int, source: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """(row number, {column index: (kind, text)}) for every row element of one sheet; empty cells are left out.

    Kinds are ``text``, ``flag`` (``TRUE`` or ``FALSE``), ``whole`` and ``number``, whose text is as stored. A workbook
    without that sheet is an error that names ``source``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part = _sheet_part(archive, sheet_name)
        if part is None:
            raise ValueError(f"workbook {source} has no sheet {sheet_name!r}")
        shared = _shared_strings(archive)
        with archive.open(part) as stream:
            yield from _parsed_rows(stream, shared)


# A cell that holds just a value, without formulas, rich text or escaped characters: column, inline text or type and value.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?'
    r'(?: t="inlineStr"><is><t(?: xml:space="preserve")?>([^<&\r]*)</t></is>|(?: t="(s|b|n|str)")?><v>([^<&\r]*)</v>)</c>'
)
_PLAIN_ROW = re.compile(r'\s*<row r="([0-9]+)"[^<>]*(?<!/)>')
_DECLARATION = re.compile(
    rb"""<\?xml version=["']1.0["'](?: encoding=["']utf-8["'])?(?: standalone=["']\w+["'])?\s*\?>""", re.IGNORECASE
)


def _parsed_rows(stream: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """The rows of a worksheet part, a piece of the file at a time.

    Sheets have very many small elements, and nearly all rows are plain. Those are taken out by a pattern, which is
    several times faster than a parser; the rest of the document, still well-formed, goes to an XML parser.
    """
    parser, rows = _row_parser(shared)
    rest, plain, started = b"", True, False
    while piece := stream.read(PIECE_BYTES):
        text = rest + piece
        # Comments and instructions may hold rows that don't count, and other encodings need the parser.
        plain = plain and b"<!" not in text and b"<?" not in text[0 if started or not _DECLARATION.match(text) else 2 :]
        *whole, rest = text.split(b"</row>")
        started = started or bool(whole)
        for row in whole:
            found = _plain_row(row.decode(), shared) if plain else None
            if found:
                yield found
            else:
                parser.Parse(row + b"</row>")
                yield from rows
                rows.clear()
    parser.Parse(rest, True)
    yield from rows


def _plain_row(text: str, shared: list[str]) -> tuple[int, dict[int, tuple[str, str]]] | None:
    """The row that ends with ``text``, or None if it isn't plain."""
    head = _PLAIN_ROW.match(text)
    found = _PLAIN_CELL.findall(text) if head else []
    if not head or len(found) != text.count("<c"):
        return None
    cells = {}
    for letters, inline, stored, value in found:
        if inline:
            cells[column_index(letters)] = "text", inline
        elif value:
            kind, value = _cell_value(stored or "n", value, shared)
            if value:
                cells[column_index(letters)] = kind, value
    return int(head[1]), cells


def _row_parser(shared: list[str]) -> tuple[expat.XMLParserType, list[tuple[int, dict[int, tuple[str, str]]]]]:
    """A parser for a worksheet part, and the list to which it adds each row it has read."""
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    cell_tag, row_tag, value_tag, text_tag = (f"{MAIN_NS} {name}" for name in ("c", "row", "v", "t"))
    rows: list[tuple[int, dict[int, tuple[str, str]]]] = []
    cells: dict[int, tuple[str, str]] = {}
    texts: list[str] = []
    row_no = place = position = 0
    stored, held_in = "n", value_tag

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal cells, row_no, place, position, stored, held_in
        if tag == held_in:
            parser.CharacterDataHandler = texts.append
        elif tag == cell_tag:
            stored = attributes.get("t", "n")
            held_in = text_tag if stored == "inlineStr" else value_tag
            letters = attributes.get("r", "").rstrip("0123456789")
            place = column_index(letters) if letters else position
            position += 1
        elif tag == row_tag:
            row_no, position, cells = int(attributes["r"]), 0, {}

    def end(tag: str) -> None:
        if tag == held_in:
            parser.CharacterDataHandler = None
        elif tag == cell_tag:
            if texts:
                kind, text = _cell_value(stored, "".join(texts), shared)
                if text:
                    cells[place] = kind, text
                texts.clear()
        elif tag == row_tag:
            rows.append((row_no, cells))

    parser.StartElementHandler, parser.EndElementHandler = start, end
    return parser, rows


def _cell_value(stored: str, text: str, shared: list[str]) -> tuple[str, str]:
    if stored == "n":
        return "whole" if _WHOLE.fullmatch(text) else "number", text
    if stored == "s":
        return "text", shared[int(text)]
    if stored == "b":
        return "flag", "TRUE" if text == "1" else "FALSE"
    return "text", text  # inline text, or text of a formula, an error or a date


def _file_name(path: str) -> str:
    return posixpath.basename(path.rstrip("/"))


def _sheet_columns(rows: Iterator[tuple[int, dict]], header: bool, names: list[str]) -> Iterator[tuple[int, dict]]:
    """Rows below the header as {column name: cell}; without a header, ``names`` are those of the first columns."""
    positions = dict(enumerate(names))
    for row_no, cells in rows:
        if header and row_no == 1:
            positions = {i: text for i, (_, text) in cells.items()}
            yield row_no, dict.fromkeys(positions.values())
        else:
            yield row_no, {positions[i]: cell for i, cell in cells.items() if i in positions}


def _kinds_of_columns(sheet_name: str | int):
    """Per workbook, every column of its header with each kind of cell below it; NULL if there is none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                found = {}
                for _, cells in _sheet_columns(sheet_rows(content, sheet_name, path), True, []):
                    found.update(dict.fromkeys((name, cell and cell[0]) for name, cell in cells.items()))
                names, kinds = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(kinds, pa.string())], ["name", "kind"])

    return decode


def _common_type(kinds: set[str]) -> DataType:
    if len(kinds) == 1:
        return _TYPE_OF[min(kinds)]
    return DoubleType() if kinds == {"whole", "number"} else StringType()


def _whole_number(text: str) -> int:
    number = float(text)
    if not number.is_integer():
        raise ValueError(text)
    return int(number)


# How each kind of cell becomes a value of a column's type. Any other cell is an error, so that nothing is lost unseen.
_READ_AS = {
    StringType(): dict.fromkeys(_TYPE_OF, str),
    BooleanType(): {"flag": "TRUE".__eq__},
    LongType(): {"whole": int, "number": _whole_number},
    DoubleType(): {"whole": float, "number": float},
}


def _row_decoder(sheet_name: str | int, fields: list[StructField], header: bool):
    arrow = {StringType(): pa.string(), BooleanType(): pa.bool_(), LongType(): pa.int64(), DoubleType(): pa.float64()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                numbers: list[int] = []
                values: list[list] = [[] for _ in fields]
                targets = [(f.name, column.append, _READ_AS[f.dataType]) for f, column in zip(fields, values)]
                for row_no, cells in _sheet_columns(sheet_rows(content, sheet_name, path), header, [f.name for f in fields]):
                    if header and row_no == 1:
                        continue
                    numbers.append(row_no)
                    for name, append, read_as in targets:
                        cell = cells.get(name)
                        try:
                            append(cell and read_as[cell[0]](cell[1]))
                        except (KeyError, ValueError):
                            place = f"{path}, row {row_no}, column {name!r}"
                            wanted = next(f.dataType for f in fields if f.name == name).simpleString()
                            raise ValueError(f"{place} holds {cell[1]!r}, which is no {wanted}") from None
                columns = [pa.array([_file_name(path)] * len(numbers), pa.string()), pa.array(numbers, pa.int64())]
                columns += [pa.array(column, arrow[field.dataType]) for column, field in zip(values, fields)]
                yield pa.RecordBatch.from_arrays(columns, ["source_file", "sheet_row", *(f.name for f in fields)])

    return decode


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet_name: str | int = 0,
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """One sheet of every ``.xlsx`` file under ``path`` as a table.

    ``sheet_name`` is a name or a 0-based position, the first sheet by default. Without a ``schema``, all workbooks are
    read once beforehand to learn their columns and types. A schema of string, boolean, bigint and double columns saves
    that; then other columns are left out, missing ones are NULL, and a cell of another type is an error. With
    ``header`` false, the schema must name the columns in sheet order.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    if schema is None:
        if not header:
            raise ValueError("a schema is required when the sheet has no header row")
        kinds: dict[str, set[str]] = {}
        for name, kind in files.mapInArrow(_kinds_of_columns(sheet_name), "name string, kind string").distinct().collect():
            kinds.setdefault(name, set()).update([kind] if kind else [])
        fields = [StructField(name, _common_type(kinds[name])) for name in sorted(kinds)]
    else:
        fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    table = StructType([StructField("source_file", StringType()), StructField("sheet_row", LongType()), *fields])
    return files.mapInArrow(_row_decoder(sheet_name, fields, header), table)
