"""Builders for small export files, and a naive reference parser for exports."""

import codecs
import csv
import io
import re
import unicodedata
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from html import escape, unescape

from queuelight.functions.text import CHAR_REPLACEMENTS
from queuelight.sources.landing import NULL_TOKENS, ExportFolder

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_BOMS = {
    "utf-16-le": codecs.BOM_UTF16_LE,
    "utf-16-be": codecs.BOM_UTF16_BE,
    "utf-8-sig": codecs.BOM_UTF8,
}


def make_csv_bytes(
    rows: Sequence[Sequence], delimiter: str = ",", encoding: str = "utf-8"
) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    return _BOMS.get(encoding, b"") + buffer.getvalue().encode(
        encoding.removesuffix("-sig")
    )


def make_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Render rows as sheet XML. Values are strings, numbers or (number, index into the workbook's ``formats``) tuples."""

    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value).replace(chr(13), "_x000D_")}</t></is></c>'
        if isinstance(value, tuple):
            return '<c s="{1}"><v>{0}</v></c>'.format(*value)
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)


def make_workbook_bytes(
    sheets: Mapping[str, str],
    shared_strings: str = "",
    formats: Sequence[int | str] = (0, 14, 22, 21),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Sheet parts are numbered in reverse tab order."""
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets, strict=True))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for n, name in numbered_sheets
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/s{n}.xml"/>'
        for n, _ in numbered_sheets
    )
    rels_xml += f'<Relationship Id="r0" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    rels_xml += (
        f'<Relationship Id="rs" Type="{_RELATIONSHIPS_NS}/styles" Target="looks.xml"/>'
    )
    workbook_xml = (
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets>'
    )
    format_ids = {
        code: 164 + n for n, code in enumerate(formats) if isinstance(code, str)
    }
    custom_formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{escape(code)}"/>'
        for code, format_id in format_ids.items()
    )
    cell_formats_xml = "".join(
        f'<xf numFmtId="{format_ids.get(code, code)}"/>' for code in formats
    )
    styles_xml = (
        f"<numFmts>{custom_formats_xml}</numFmts><cellXfs>{cell_formats_xml}</cellXfs>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        )
        archive.writestr(
            "xl/looks.xml",
            f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles_xml}</styleSheet>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for n, name in numbered_sheets:
            archive.writestr(
                f"xl/s{n}.xml",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheets[name]}</sheetData></worksheet>',
            )
    return buffer.getvalue()


@dataclass(frozen=True)
class ExportFile:
    file_path: str
    file_date: datetime
    content: bytes

    def dialect(self) -> tuple[str, str, str, int]:
        """Return the encoding, decoded text, delimiter and number of header fields."""
        encoding = next(
            (name for name, bom in _BOMS.items() if self.content.startswith(bom)),
            "utf-8",
        )
        try:
            text = self.content[len(_BOMS.get(encoding, b"")) :].decode(
                encoding.removesuffix("-sig")
            )
        except UnicodeDecodeError:
            encoding, text = "latin-1", self.content.decode("latin-1")
        header_line = next((line for line in re.split(r"\r?\n", text) if line), "")[
            :4096
        ]
        unquoted_text = "".join(header_line.split('"')[::2])
        delimiter = max(",;\t|", key=unquoted_text.count)
        return (
            encoding,
            text,
            delimiter,
            unquoted_text.count(delimiter) + 1 if header_line else 0,
        )

    def cells(self) -> list[tuple]:
        """Return (sheet number, sheet name, row, column, value) per non-empty cell. Assumes the sample workbook layout."""
        if not zipfile.is_zipfile(io.BytesIO(self.content)):
            return []
        archive = zipfile.ZipFile(io.BytesIO(self.content))

        def find_in_part(pattern: str, part: str) -> list:
            return re.findall(pattern, archive.read(f"xl/{part}").decode(), re.DOTALL)

        def strip_tags(xml: str) -> str:
            return unescape(re.sub("<[^>]*>", "", xml))

        shared_strings = find_in_part("<si>(.*?)</si>", "sharedStrings.xml")
        parts_by_rel_id = dict(
            find_in_part(r'Id="(\w+)"[^>]*Target="([^"]+)"', "_rels/workbook.xml.rels")
        )
        parsed_cells = []
        for sheet_no, (name, rel_id) in enumerate(
            find_in_part(r'<sheet name="([^"]+)"[^>]*r:id="(\w+)"', "workbook.xml"), 1
        ):
            for letters, row, attributes, xml in find_in_part(
                r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts_by_rel_id[rel_id]
            ):
                value = strip_tags(
                    shared_strings[int(strip_tags(xml))]
                    if 't="s"' in attributes
                    else xml
                )
                column = (
                    ord(letters[-1])
                    - 64
                    + (26 * (ord(letters[0]) - 64) if len(letters) > 1 else 0)
                )
                if value:
                    parsed_cells.append((sheet_no, name, int(row), column, value))
        return parsed_cells

    def table(self) -> list[list[str]]:
        """Return the header and data rows, or an empty list if the file is unreadable."""
        if self.file_path.lower().endswith(".xlsx"):
            rows: dict[int, dict] = {}
            for _, _, row, column, value in (
                cell for cell in self.cells() if cell[0] == 1
            ):
                rows.setdefault(row, {})[column] = value
            return [
                [row.get(n + 1, "") for n in range(max(row))] for row in rows.values()
            ]
        _, text, delimiter, _ = self.dialect()
        csv.field_size_limit(max(len(text), 1))
        try:
            table = [
                row
                for row in csv.reader(
                    io.StringIO(text, newline=""), delimiter=delimiter, strict=True
                )
                if row
            ]
        except csv.Error:
            return []
        return [] if any(len(row) > len(table[0]) for row in table) else table

    def names(self) -> list[str]:
        decomposed = (
            unicodedata.normalize(
                "NFD", header.strip().translate(str.maketrans(CHAR_REPLACEMENTS))
            )
            for header in self.table()[0]
        )
        return [
            re.sub(r"\s", "_", re.sub("[\u0300-\u036f]", "", header)).lower()
            for header in decomposed
        ]

    def verdict(self, folder: ExportFolder) -> tuple[str, str | None, int | None]:
        """Return the validation status, missing columns and record count."""
        extensions = (".csv",) if folder.exact_headers else (".csv", ".xlsx")
        if self.file_path.count("/") > 1 or not self.file_path.lower().endswith(
            extensions
        ):
            return "ignored", None, None
        if not self.table() or (
            folder.exact_headers and not self.dialect()[0].startswith("utf-8")
        ):
            return "unreadable", None, None
        missing = set(folder.exact_headers) - set(self.table()[0]) or set(
            folder.table.required
        ) - set(self.names())
        return (
            ("missing_columns", ",".join(sorted(missing)), None)
            if missing
            else (
                "accepted",
                None,
                len(self.table()) - 1,
            )
        )

    def records(self) -> list[dict]:
        lineage = {
            "source_file": self.file_path.rpartition("/")[2],
            "file_date": self.file_date,
        }
        column_names = self.names()
        return [
            {
                name: value
                for n, (name, value) in enumerate(zip(column_names, row, strict=False))
                if column_names.index(name) == n and value not in NULL_TOKENS
            }
            | {**lineage, "row_no": row_no}
            for row_no, row in enumerate(self.table()[1:], 1)
        ]
