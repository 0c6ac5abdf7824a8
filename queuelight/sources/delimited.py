"""Parse CSV files with per-file encoding and delimiter detection.

Spark's CSV reader supports only one dialect and column order per read. Here each file is a row with its
bytes in ``content``, and its dialect is detected with column expressions. A directory with mixed dialects
is therefore read in a single parallel scan, without collecting a file list to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelight.functions.labels import recode

# Listed in priority order, which breaks ties between equally frequent delimiters.
DELIMITERS = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}
UTF8_BOM = b"\xef\xbb\xbf"

_SNIFFED_CHARACTERS = 4096
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_LINE_END_PATTERN = r"(?:\r?\n|\z)"
# Valid UTF-16 (complete code units and paired surrogates), matched against bytes decoded as Latin-1.
_UTF16_LE_PATTERN = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"
_UTF16_BE_PATTERN = r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z"


def with_dialect(files_df: DataFrame) -> DataFrame:
    """Add ``encoding``, the decoded ``text``, the ``delimiter`` and the number of ``header_fields``.

    The encoding is detected from the byte-order mark (BOM) and defaults to UTF-8. Content that is invalid
    in the detected encoding falls back to Latin-1.
    """
    content = F.col("content")
    encoding = F.col("encoding")
    as_latin1 = F.decode(content, "ISO-8859-1")

    def has_bom(bom: bytes) -> Column:
        return F.substring(content, 1, len(bom)) == F.lit(bom)

    valid_encoding = (
        F.when(
            has_bom(b"\xff\xfe"),
            F.when(as_latin1.rlike(_UTF16_LE_PATTERN), "utf-16-le"),
        )
        .when(
            has_bom(b"\xfe\xff"),
            F.when(as_latin1.rlike(_UTF16_BE_PATTERN), "utf-16-be"),
        )
        .when(
            F.is_valid_utf8(content.cast("string")),
            F.when(has_bom(UTF8_BOM), "utf-8-sig").otherwise("utf-8"),
        )
    )
    text = (
        F.when(encoding == "utf-8", content.cast("string"))
        .when(encoding == "utf-8-sig", F.substr(content, F.lit(4)).cast("string"))
        .when(
            encoding == "utf-16-le", F.decode(F.substr(content, F.lit(3)), "UTF-16LE")
        )
        .when(
            encoding == "utf-16-be", F.decode(F.substr(content, F.lit(3)), "UTF-16BE")
        )
        .otherwise(as_latin1)
    )
    decoded_df = files_df.withColumn(
        "encoding", F.coalesce(valid_encoding, F.lit("latin-1"))
    ).withColumn("text", text)
    return with_delimiter(decoded_df)


def with_delimiter(files_df: DataFrame) -> DataFrame:
    """Add ``delimiter``, the most frequent unquoted candidate in the first line of ``text``, and ``header_fields``."""
    first_line = F.regexp_extract("text", r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1)
    unquoted = F.regexp_replace(
        F.substring(first_line, 1, _SNIFFED_CHARACTERS), '"[^"]*+"?', ""
    )
    counts = F.array(
        *(
            F.regexp_count("_unquoted", F.lit("\\" + candidate))
            for candidate in DELIMITERS
        )
    )
    max_count = F.array_max("_counts")
    return (
        files_df.withColumns({"_has_line": first_line != "", "_unquoted": unquoted})
        .withColumn("_counts", counts)
        .withColumns(
            {
                "delimiter": F.element_at(
                    F.lit(list(DELIMITERS)),
                    F.array_position("_counts", max_count).cast("int"),
                ),
                "header_fields": F.when(F.col("_has_line"), max_count + 1).otherwise(0),
            }
        )
        .drop("_has_line", "_unquoted", "_counts")
    )


def delimiter_name(delimiter: Column) -> Column:
    return recode(delimiter, DELIMITERS)


def with_lines(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the dialect columns and ``lines``, an array of raw CSV records.

    ``lines`` is null for a malformed file: one with an unclosed quote or a record with more fields than the header.
    """
    delimiter = F.col("delimiter")
    field_pattern = _field_pattern(delimiter)
    separator = _escape_delimiter(delimiter)
    num_columns = F.coalesce(
        F.array_size(fields(first_record(F.col("text"), delimiter), delimiter)),
        F.lit(1),
    )
    record_pattern = F.format_string(
        "%s(?:%s%s){0,%d}+", field_pattern, separator, field_pattern, num_columns - 1
    )
    # Parse in a single pass: the first malformed record and all remaining text are captured as the last match.
    record_or_remainder = F.format_string(
        rf"\G(?:\r?\n)*+(%s(?={_LINE_END_PATTERN})|(?s:.+))", "_record"
    )
    last_match = F.coalesce(F.try_element_at("_records", F.lit(-1)), F.lit(""))
    return (
        with_dialect(files_df)
        .withColumn("_record", record_pattern)
        .withColumn(
            "_records",
            F.array_remove(F.regexp_extract_all("text", record_or_remainder, 1), ""),
        )
        .withColumn(
            "lines",
            F.when(
                F.regexp_like(last_match, F.format_string(r"\A%s\z", "_record")),
                F.col("_records"),
            ),
        )
        .drop("content", "text", "header_fields", "_record", "_records")
    )


def fields(line: Column, delimiter: Column) -> Column:
    """Split a CSV record into an array of fields, removing enclosing quotes and unescaping embedded ones."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    pattern = F.format_string(
        "(%s)%s", _field_pattern(delimiter), _escape_delimiter(delimiter)
    )
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(line, delimiter), pattern, 1), unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(
        F.split(line, _escape_delimiter(delimiter))
    )


def first_record(text: Column, delimiter: Column, with_end: bool = False) -> Column:
    """Extract the first record after any empty lines, optionally with its line ending. Empty if a quote is unclosed."""
    field_pattern = _field_pattern(delimiter)
    pattern = F.format_string(
        rf"\A(?:\r?\n)*+((%s(?:%s%s)*+){_LINE_END_PATTERN})",
        field_pattern,
        _escape_delimiter(delimiter),
        field_pattern,
    )
    return F.call_function("regexp_extract", text, pattern, F.lit(1 if with_end else 2))


def ends_in_quotes(text: Column, delimiter: Column) -> Column:
    field_pattern = _field_pattern(delimiter)
    return ~F.regexp_like(
        text,
        F.format_string(
            r"\A%s(?:(?:%s|\r?\n)%s)*+\z",
            field_pattern,
            _escape_delimiter(delimiter),
            field_pattern,
        ),
    )


def as_line(cells: Column) -> Column:
    """Serialize cells as a comma-separated record, with nulls as empty strings. The inverse of :func:`fields`."""
    escaped_cells = F.transform(
        cells, lambda cell: F.replace(cell, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped_cells, '","', ""), F.lit('"'))


def _escape_delimiter(delimiter: Column) -> Column:
    return F.concat(F.lit("\\"), delimiter)


def _field_pattern(delimiter: Column) -> Column:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    return F.concat(
        F.lit(rf'(?:{_QUOTED_FIELD_PATTERN}|(?!"))(?:[^\r\n'),
        _escape_delimiter(delimiter),
        F.lit(r"]++|\r(?!\n))*+"),
    )
