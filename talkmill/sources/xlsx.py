"""Extract the raw cells of a workbook's first sheet. Type conversion is left to Spark.

This is the only module in the package that runs in Python workers. It has no package-internal
imports and is serialized with the tasks, so the package needn't be installed on executors.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa

TEXT, NUMBER, DATE = 0, 1, 2

# A cell is a (kind, raw content) tuple, or None if blank.
Cell = tuple[int, str] | None

_CELL = pa.struct([("kind", pa.int8()), ("content", pa.string())])
_ROW = pa.struct([("row_no", pa.int32()), ("cells", pa.list_(_CELL))])
SHEET_PART = pa.schema(
    [
        ("part", pa.int32()),
        ("error", pa.string()),
        ("header", pa.list_(pa.string())),
        ("data_rows", pa.int64()),
        ("rows", pa.list_(_ROW)),
    ]
)
_ROWS_PER_PART = 10_000

# Ids of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``file_bytes`` with the `SHEET_PART` columns, emitting one row per sheet part."""
    for batch in batches:
        file_indices, parts, buffered_rows = [], [], 0
        for index, content in enumerate(batch["file_bytes"]):
            for part in _read_sheet_parts(content.as_py()):
                file_indices.append(index)
                parts.append(part)
                buffered_rows += len(part["rows"])
            if buffered_rows >= _ROWS_PER_PART or index == len(batch) - 1:
                files = batch.drop_columns("file_bytes").take(file_indices)
                sheets = pa.RecordBatch.from_pylist(parts, SHEET_PART)
                names = files.schema.names + SHEET_PART.names
                yield pa.RecordBatch.from_arrays(files.columns + sheets.columns, names)
                file_indices, parts, buffered_rows = [], [], 0


def read_first_sheet(content: bytes) -> list[tuple[int, list[Cell]]]:
    """Return the non-empty rows of the first sheet as (row number, cells) tuples."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_path = _read_relationships(package, "")["officeDocument"]
        relationships = _read_relationships(package, workbook_path)
        sheet = _parse_xml_part(package, workbook_path).findall("{*}sheets/{*}sheet")[0]
        sheet_rel_id = [value for name, value in sheet.items() if name.endswith("}id")][
            0
        ]
        shared_strings = [
            _extract_text(item)
            for item in _parse_xml_part(package, relationships.get("sharedStrings"))
        ]
        date_styles = _find_date_styles(
            _parse_xml_part(package, relationships.get("styles"))
        )
        with package.open(relationships[sheet_rel_id]) as sheet_file:
            return list(_rows(sheet_file, shared_strings, date_styles))


def _read_sheet_parts(content: bytes) -> list[dict]:
    try:
        rows = read_first_sheet(content)
    except _CORRUPT_FILE_ERRORS as exc:
        return [{"part": 0, "error": f"{type(exc).__name__}: {exc}", "rows": []}]
    header = (
        [cell and cell[1] for cell in rows.pop(0)[1]]
        if rows and rows[0][0] == 1
        else []
    )
    metadata = {"header": header, "data_rows": len(rows)}
    offsets = range(0, len(rows) or 1, _ROWS_PER_PART)
    return [
        metadata | {"part": part, "rows": rows[offset : offset + _ROWS_PER_PART]}
        for part, offset in enumerate(offsets)
    ]


def _rows(sheet_file, shared_strings: list[str], date_styles: set[str]):
    row_no, column_indices = 0, {}
    for _, row in ElementTree.iterparse(sheet_file):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        cells = []
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_indices:
                column_indices[letters] = (
                    reduce(lambda acc, c: acc * 26 + ord(c) - 64, letters, 0) - 1
                )
            column_index = column_indices[letters] if letters else len(cells)
            cells += [None] * (column_index + 1 - len(cells))
            cells[column_index] = _parse_cell(
                cell, cell.findtext(value_tag), shared_strings, date_styles
            )
        row.clear()
        if any(cells):
            yield row_no, cells


def _parse_cell(
    cell, value: str | None, shared_strings: list[str], date_styles: set[str]
) -> Cell:
    match cell.get("t", "n"):
        case "n":
            return (
                (DATE if cell.get("s", "0") in date_styles else NUMBER, value)
                if value
                else None
            )
        case "s":
            value = value and shared_strings[int(value)]
        case "inlineStr":
            value = "".join(map(_extract_text, cell))
        case "b":
            value = {"0": "FALSE", "1": "TRUE"}.get(value)
        case "d":
            value = value and value.replace("T", " ").removesuffix("Z")
        case "e":
            value = None
    return (TEXT, value) if value else None


def _extract_text(item) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _extract_text(child)
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _find_date_styles(styles) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.attrib["formatCode"]
        )
        if re.search("[ymdhs]", placeholders, re.IGNORECASE):
            date_format_ids.add(int(custom_format.attrib["numFmtId"]))
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths that `part` references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in _parse_xml_part(
        package, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _parse_xml_part(package: zipfile.ZipFile, part: str | None):
    return (
        ElementTree.fromstring(package.read(part))
        if part
        else ElementTree.Element("absent")
    )
