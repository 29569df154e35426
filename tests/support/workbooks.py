"""Build small XLSX workbooks for tests. All contents and file corruption are synthetic."""

import io
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
<numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>
<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""

PLAIN, BUILT_IN_DATE, CUSTOM_DATE, CUSTOM_NUMBER = range(4)


@dataclass(frozen=True)
class NumericCell:
    """A numeric cell, defined by its raw XML value and one of the style indexes above."""

    spelling: str
    style: int = PLAIN


def build_workbook(rows: Sequence[Sequence], *, shared_strings: bool = True) -> bytes:
    """Build a workbook with `rows` in its first sheet, stored after the second sheet in the ZIP."""
    string_table = [] if shared_strings else None
    parts = {
        "_rels/.rels": _relationships_xml(r1=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>
            <sheet name="Data" sheetId="2" r:id="r2"/><sheet name="Notes" sheetId="1" r:id="r1"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            r1=("worksheet", "worksheets/sheet1.xml"),
            r2=("worksheet", "/xl/worksheets/sheet2.xml"),
            r3=("styles", "styles.xml"),
            r4=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": _STYLES,
        "xl/worksheets/sheet1.xml": _sheet_xml([["ID"], [999]], string_table),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows, string_table),
    }
    items = "".join(f"<si>{text}</si>" for text in string_table or [])
    parts["xl/sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{items}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_edge_case_workbook_files() -> list[tuple]:
    """Build workbook file records covering every cell type and defect that readers must handle."""
    chats = build_workbook(
        [
            ["message_text", "Id", "DEVICE", None, "created_time", "SENDER_ID"],
            [
                " two\r\nlines ",
                1,
                "phone",
                "stray",
                "06-MAY-24 03.07.41.250318000 PM",
                "007",
            ],
            [],
            [
                "",
                NumericCell("2.0"),
                None,
                None,
                NumericCell("45418.500000012", BUILT_IN_DATE),
                "ann",
            ],
            ["", None, ""],
            ["<&>", "0003", None, None, NumericCell("45418.25", CUSTOM_DATE)],
            ["again", 1, None, None, "junk", "bob"],
            ["no id", NumericCell("4.5")],
            [None, NumericCell("9007199254740993"), None, None, NumericCell("1e300")],
            [None, None, "only the extra column"],
        ]
    )
    predictions = build_workbook(
        [
            "ID ID_CHATLOG INTENT_NAME INTENT_CONFIDENCE NLU_THRESHOLD created_time".split(),
            [
                10,
                1,
                "pay",
                NumericCell("0.4"),
                NumericCell("0.6", CUSTOM_NUMBER),
                "2024-05-06 15:07:42.5",
            ],
            [
                11,
                "3",
                "fallback",
                NumericCell("0.1"),
                1,
                NumericCell("45419", BUILT_IN_DATE),
            ],
            [12, "-1", " ask", "0.1", NumericCell("0.6"), None],
        ],
        shared_strings=False,
    )
    unscored_predictions = build_workbook(
        [
            ["intent_name", "id_chatlog", "id", "MODEL_TAG"],
            ["late", 2, 10, "v2"],
            ["ask", 2, 13, "v2"],
        ]
    )
    files = [
        ("chat", chats),
        ("predict", predictions),
        ("predict", unscored_predictions),
        ("chat", chats),
        ("chat", build_workbook([["ID", "CHANNEL"]])),
        ("chat", build_workbook([[], ["ID"], [5]])),
        ("predict", build_workbook([["id_chatlog"], [1]])),
        ("chat", chats[: len(chats) // 2]),
        ("predict", b"<html>not a workbook</html>"),
        ("chat", b""),
    ]
    return [
        (
            file_id,
            f"hà nội+{file_id}%20.xlsx",
            export_kind,
            datetime(2024, 5, 7),
            content,
        )
        for file_id, (export_kind, content) in enumerate(files, start=1)
    ]


def write_files(output_dir: Path, files: Sequence[tuple]) -> str:
    """Write workbook file records to `output_dir`, recreating the source directory layout."""
    for file_id, name, export_kind, _, content in files:
        (output_dir / export_kind).mkdir(parents=True, exist_ok=True)
        (output_dir / export_kind / f"{file_id}__{name}").write_bytes(content)
    return str(output_dir)


def _relationships_xml(**relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{elements}</Relationships>"


def _sheet_xml(rows: Sequence[Sequence], string_table: list[str] | None) -> str:
    body = ""
    for row_no, row in enumerate(rows, start=1):
        cells = (
            _cell_xml(f"{chr(ord('A') + column_index)}{row_no}", value, string_table)
            for column_index, value in enumerate(row)
            if value is not None
        )
        body += f'<row r="{row_no}">{"".join(cells)}</row>' if row else ""
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"


def _cell_xml(
    cell_ref: str, value: str | int | NumericCell, string_table: list[str] | None
) -> str:
    if not isinstance(value, str):
        cell = value if isinstance(value, NumericCell) else NumericCell(str(value))
        return f'<c r="{cell_ref}" s="{cell.style}"><v>{cell.spelling}</v></c>'
    text = "<t>" + escape(value, {"\r": "&#13;"}) + "</t>"
    if string_table is None:
        return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
    string_table.append(text)
    return f'<c r="{cell_ref}" t="s"><v>{len(string_table) - 1}</v></c>'
