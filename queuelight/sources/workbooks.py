"""Read cells from XLSX workbooks, for which Spark has no data source.

Executors parse the workbooks they scan using only the standard library. Each sheet is streamed out in small
parts, so a task holds the compressed workbook and its shared strings in memory, but never a whole sheet.
Unselected sheets are not decompressed. Numbers are read as their raw text and formulas as their cached result.
"""

import io
import posixpath
import re
import sys
import unicodedata
import zipfile
import zlib
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTENSIONS = ("xlsx", "xlsm")
# Spark reads several thousand staged parts at once, so they have to be small.
PART_CHARACTERS = 1 << 15

_PART_SCHEMA = (
    "part int, sheet_no int, sheet_name string, rows_before bigint, first_row array<string>, "
    "rows array<struct<row_no: bigint, cells: array<string>>>"
)
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_LAST_COLUMN, _LAST_ROW = 16384, 2**31
# The built-in number formats for dates and times of day (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# Matches literals, colours and conditions in a format code. Brackets around h, m or s denote a duration.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+])[^]]*]', re.IGNORECASE)


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a workbook.

    Attributes:
        sheet: The sheet's name or 1-based position. None reads every sheet.
        date_layouts: Maps column names to the ``strftime`` format applied to any number in that column. Other
            date cells become ISO timestamps with second precision. None leaves all date cells as raw values.
    """

    sheet: str | int | None = None
    date_layouts: Mapping[str, str] | None = None


def read_workbooks(
    files: DataFrame, options: ReadOptions | Mapping[str, ReadOptions]
) -> DataFrame:
    """Parse each file's ``content`` into numbered parts. ``options`` may be a mapping keyed by ``folder``.

    Each part has ``sheet_no``, ``sheet_name``, a chunk of the sheet's non-empty ``rows``, the chunk's offset in
    ``rows_before``, and the cells of the sheet's ``first_row``. A workbook without the requested sheet yields one
    part with a null ``sheet_no``. A corrupt workbook yields one part with null ``rows``, after any readable parts.
    """
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(_PART_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in (
                batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)
            ):
                file_options = (
                    options[file["folder"]] if isinstance(options, Mapping) else options
                )
                for part_no, part in enumerate(
                    iter_workbook_parts(file.pop("content") or b"", file_options)
                ):
                    yield pa.RecordBatch.from_pylist(
                        [file | part | {"part": part_no}], arrow_schema
                    )

    return files.mapInArrow(parse_batches, schema)


def filter_corrupt_workbooks(parts: DataFrame) -> DataFrame:
    """Return the error marker part (null ``rows``) of each corrupt workbook."""
    return parts.where(F.col("rows").isNull())


def explode_sheet_rows(parts: DataFrame) -> DataFrame:
    """Explode staged parts into sheet rows with ``row_no`` and ``cells``, excluding corrupt workbooks."""
    valid_parts = parts.join(
        filter_corrupt_workbooks(parts).where(F.col("part") > 0).select("file_path"),
        "file_path",
        "left_anti",
    )
    return valid_parts.select("*", F.inline("rows")).drop(
        "part", "rows_before", "first_row", "rows"
    )


def cells(parts: DataFrame) -> DataFrame:
    """Return one row per non-empty cell of the staged parts. Positions are 1-based."""
    position_columns = ["file_path", "sheet_no", "sheet_name", "row_no"]
    values = explode_sheet_rows(parts).select(
        *position_columns, F.posexplode("cells").alias("index", "value")
    )
    return values.where(F.col("value").isNotNull()).select(
        *position_columns, (F.col("index") + 1).alias("column_no"), "value"
    )


def iter_workbook_parts(content: bytes, options: ReadOptions) -> Iterator[dict]:
    """Lazily yield the parts of one workbook."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook = _Workbook(archive, options.date_layouts)
            selected_sheets = [
                sheet
                for sheet in workbook.tabs()
                if options.sheet in (None, *sheet[:2])
            ]
            if not selected_sheets:
                yield {"rows": []}
            for sheet_no, sheet_name, entry in selected_sheets:
                part, size = {
                    "sheet_no": sheet_no,
                    "sheet_name": sheet_name,
                    "rows_before": 0,
                    "rows": [],
                }, 0
                for row_no, values in workbook.rows(entry):
                    if size >= PART_CHARACTERS:
                        yield part
                        part, size = (
                            part
                            | {
                                "rows_before": part["rows_before"] + len(part["rows"]),
                                "rows": [],
                            },
                            0,
                        )
                    part.setdefault("first_row", values)
                    part["rows"].append((row_no, values))
                    size += len(values) + sum(map(len, filter(None, values)))
                yield part
    except _CORRUPT_WORKBOOK_ERRORS:
        yield {}


class _Workbook:
    def __init__(
        self, archive: zipfile.ZipFile, date_layouts: Mapping[str, str] | None
    ):
        self.archive = archive
        self.date_layouts = date_layouts
        self.index = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in self.index.iterfind("{*}workbookPr")
        )
        # Archive entry paths, keyed by both relationship ID and relationship type.
        self.entries = {
            key: posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            for relationship in ElementTree.fromstring(
                archive.read("xl/_rels/workbook.xml.rels")
            )
            for key in (
                relationship.attrib["Id"],
                relationship.attrib["Type"].rpartition("/")[2],
            )
        }

    def tabs(self) -> Iterator[tuple[int, str, str]]:
        """Yield the position, name and archive entry of each sheet."""
        for position, sheet in enumerate(self.index.iterfind("{*}sheets/{*}sheet"), 1):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            yield position, attributes["name"], self.entries[attributes["id"]]

    def rows(self, entry: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values of each non-empty row. The first is treated as the header."""
        row_no, column_formats = 0, None
        for row in self._children(entry, "*/{*}sheetData"):
            # Rows and cells may omit their position, which then defaults to the previous position plus one.
            row_no, column_no, values = int(row.get("r", row_no + 1)), 0, {}
            if not 0 < row_no <= _LAST_ROW:
                raise ValueError(f"no such row: {row_no}")
            for cell in row.findall(row.tag.removesuffix("row") + "c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if value := self._value(
                    cell, column_formats and column_formats.get(column_no)
                ):
                    values[column_no] = value
            if values:
                if column_formats is None and self.date_layouts:
                    column_formats = {
                        position: self.date_layouts.get(_normalize_header(header))
                        for position, header in values.items()
                    }
                yield row_no, [values.get(i + 1) for i in range(max(values))]

    def _value(self, cell: ElementTree.Element, date_format: str | None) -> str | None:
        namespace = cell.tag.removesuffix("c")
        cell_type = cell.get("t", "n")
        if (inline_string := cell.find(namespace + "is")) is not None:
            return _text(inline_string)
        if not (raw_value := cell.findtext(namespace + "v")):
            return None
        if cell_type == "s":
            buffer, offsets = self._shared_strings
            return buffer[
                offsets[int(raw_value)] : offsets[int(raw_value) + 1]
            ].decode()
        if self.date_layouts is not None and cell_type in ("n", "d"):
            if (
                date_format
                or cell_type == "d"
                or cell.get("s", "0") in self._date_styles
            ):
                return self._as_time(raw_value, cell_type, date_format)
        return raw_value

    def _as_time(self, raw_value: str, cell_type: str, date_format: str | None) -> str:
        """Format a cell as a timestamp. Values below one day are times of day; invalid dates are returned as is."""
        try:
            if cell_type == "d":
                return datetime.fromisoformat(raw_value).strftime(
                    date_format or "%Y-%m-%d %H:%M:%S"
                )
            if (days := float(raw_value)) < 0:
                return raw_value
            # The 1900 date system incorrectly treats 1900 as a leap year.
            epoch = (
                datetime(1904, 1, 1)
                if self.from_1904
                else datetime(1899, 12, 30 if days >= 60 else 31)
            )
            timestamp = epoch + timedelta(seconds=round(days * 86_400))
        except (OverflowError, ValueError):
            return raw_value
        return timestamp.strftime(
            date_format or ("%Y-%m-%d %H:%M:%S" if days >= 1 else "%H:%M:%S")
        )

    @cached_property
    def _shared_strings(self) -> tuple[bytearray, array]:
        """The shared strings as one buffer plus offsets. Separate objects would use several times the memory."""
        buffer, offsets = bytearray(), array("Q", [0])
        for item in self._children(self.entries["sharedStrings"], "*"):
            buffer += _text(item).encode()
            offsets.append(len(buffer))
        return buffer, offsets

    @cached_property
    def _date_styles(self) -> set[str]:
        if "styles" not in self.entries:
            return set()
        styles = ElementTree.fromstring(self.archive.read(self.entries["styles"]))
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub(
                "", custom_format.attrib["formatCode"]
            ).lower()
            is_date_format[int(custom_format.attrib["numFmtId"])] = (
                "[" not in format_code and bool({*"ymdhs"} & {*format_code})
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(style_no)
            for style_no, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _children(self, entry: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Stream the children of ``parent_path`` in an archive entry, removing each from the tree once parsed."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(entry) as stream:
            while chunk := stream.read(1 << 14):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    parsed_children, parent[:] = parent[:-1], parent[-1:]
                    yield from parsed_children
        parser.close()
        yield from document.iterfind(f"{parent_path}/*")


def _parse_column_number(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789").upper():
        column_no = 26 * column_no + ord(letter) - ord("A") + 1
    if not 0 <= column_no <= _LAST_COLUMN:
        raise ValueError(f"no such cell: {address}")
    return column_no


def _text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = "".join(
        element.findtext(namespace + "t", "")
        for element in (item, *item.findall(namespace + "r"))
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _normalize_header(header: str) -> str:
    unaccented = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    )
    return unaccented.strip().lower().replace(" ", "_")
