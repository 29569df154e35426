"""A naive regex-based workbook parser, used as a reference for testing the library's reader."""

import html
import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

import duckdb

from talkmill.schemas import TIME_COLUMNS, ExportLayout, parse_field_types
from talkmill.sql_parts import parse_export_time_sql
from tests.support.comparing import table_rows

# (cell type, content), where the type is "text", "date", "whole" or "fraction".
Cell = tuple[str, str]


@cache
def sheets(data_dir: str) -> list[dict]:
    """Return workbooks in ID order; readable ones get ``header`` and ``rows``, by column letter."""
    files = sorted(
        table_rows(data_dir, "export_workbooks"), key=lambda file: file["file_id"]
    )
    for file in files:
        try:
            file["rows"] = dict(_rows(zipfile.ZipFile(io.BytesIO(file["file_bytes"]))))
        except (zipfile.BadZipFile, KeyError):
            continue
        file["header"] = {
            cell[1].lower(): column for column, cell in file["rows"].pop(1, {}).items()
        }
    return files


def read_typed_rows(data_dir: str, layout: ExportLayout) -> list[dict]:
    """Return typed rows from all valid workbooks that match `layout`, in source order."""
    rows = [
        {"file_id": file["file_id"], "row_no": row_no}
        | {
            name: _cast_cell(cells.get(file["header"].get(name)), name, data_type)
            for name, data_type in parse_field_types(layout.fields).items()
        }
        for file in sheets(data_dir)
        if file["export_kind"] == layout.kind
        if set(layout.required) <= set(file.get("header", ()))
        for row_no, cells in file["rows"].items()
    ]
    unparsed_times = [
        (row, name)
        for row in rows
        for name in TIME_COLUMNS
        if type(row.get(name)) is str
    ]
    statement = f"SELECT text, {parse_export_time_sql('text')} FROM unnest(?::VARCHAR[]) texts(text)"
    parsed_times = dict(
        duckdb.execute(
            statement, [[row[name] for row, name in unparsed_times]]
        ).fetchall()
    )
    for row, name in unparsed_times:
        row[name] = parsed_times[row[name]]
    return rows


def _cast_cell(cell: Cell | None, column_name: str, data_type: str):
    if cell is None:
        return None
    cell_type, content = cell
    if column_name in TIME_COLUMNS and cell_type != "text":
        if not 0 < float(content) < 10**6:
            return None
        return datetime(1899, 12, 30) + timedelta(
            milliseconds=round(Decimal(content) * 86_400_000)
        )
    if data_type == "bigint":
        return (
            int(Decimal(content)) if cell_type == "whole" or content.isdigit() else None
        )
    if data_type == "double":
        return None if cell_type == "text" else float(content)
    return content


def _rows(package: zipfile.ZipFile) -> Iterator[tuple[int, dict[str, Cell]]]:
    def read_part(name: str) -> str:
        return (
            package.read(f"xl/{name}").decode()
            if f"xl/{name}" in package.namelist()
            else ""
        )

    rel_id = _get_attribute(package.read("xl/workbook.xml").decode(), "r:id")
    target = _get_attribute(
        re.search(f'<[^<]*Id="{rel_id}"[^>]*>', read_part("_rels/workbook.xml.rels"))[0]
    )
    string_table = list(
        map(
            _extract_text,
            re.findall("<si>(.*?)</si>", read_part("sharedStrings.xml"), re.S),
        )
    )
    styles = read_part("styles.xml")
    custom_date_ids = re.findall(r'numFmtId="(\d+)" formatCode="[^"]*yy', styles)
    format_ids = re.findall(
        r'<xf [^>]*?numFmtId="(\d+)"', styles.partition("<cellXfs")[2]
    ) or ["0"]
    is_date = [
        format_id in custom_date_ids or 14 <= int(format_id) <= 22
        for format_id in format_ids
    ]

    rows = {}
    sheet = package.read(f"xl/{target.removeprefix('/xl/')}").decode()
    for column, row_no, attrs, body in re.findall(
        r'<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>', sheet, re.S
    ):
        cell_type, content = "text", _extract_text(body)
        if _get_attribute(attrs, "t") == "s":
            content = string_table[int(content)]
        elif content and _get_attribute(attrs, "t") in (None, "n"):
            cell_type = "whole" if float(content).is_integer() else "fraction"
            cell_type = (
                "date" if is_date[int(_get_attribute(attrs, "s") or 0)] else cell_type
            )
        if content:
            rows.setdefault(int(row_no), {})[column] = cell_type, content
    yield from rows.items()


def _get_attribute(xml: str, name: str = "Target") -> str | None:
    match = re.search(f' {name}="([^"]*)"', xml)
    return match and match[1]


def _extract_text(xml: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", xml))
