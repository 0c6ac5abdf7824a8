"""Split CSV exports that are too large for a single column value into smaller parts.

Each part is a self-contained CSV file: the header plus complete records. Parts go through the same
validation and parser as small files, so file size does not affect what is loaded. All files are
processed in one pass, each in parallel input splits, regardless of encoding or field quoting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelight.sources import delimited
from queuelight.workspace import stage

_BLOCK_KEY = ["file_path", "block"]


def split_into_parts(lines: DataFrame, lines_per_part: int) -> DataFrame:
    """Group raw lines into parts, given each ``line`` as bytes, its input ``split`` and its file's ``length``.

    Each part has ``file_path``, ``file_date``, a ``part`` number, the source file's ``encoding`` and its
    ``content`` in UTF-8. The content is null if the file ends inside a quoted field.
    """
    blocks = stage(
        _decode_blocks(_align_utf16_boundaries(_build_blocks(lines, lines_per_part)))
    )
    parts = stage(_align_record_boundaries(blocks))
    candidates = parts.withColumn(
        "header", delimited.first_record(F.col("text"), F.col("delimiter"))
    )
    headers = (
        candidates.filter("header != ''")
        .groupBy("file_path")
        .agg(F.min(F.struct("block", "header")).alias("first"))
    )
    header = F.when(
        F.col("block") != F.col("first.block"), F.concat("first.header", F.lit("\r\n"))
    ).otherwise("")
    content = F.concat(
        F.lit(delimited.UTF8_BOM), F.concat(header, "text").cast("binary")
    )
    return parts.join(headers, "file_path", "left").select(
        "file_path",
        "file_date",
        F.col("block").alias("part"),
        "encoding",
        content.alias("content"),
    )


def _build_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Reassemble each file's exact bytes as Latin-1 ``text``, in numbered blocks split after a 0x0A byte.

    Each block also has its byte ``offset`` and its file's ``opening`` bytes, for byte order mark (BOM) detection.
    """
    numbered = lines.withColumn("line_no", F.monotonically_increasing_id())
    chunk_id = F.expr(f"line_no div {lines_per_block}").alias("run")
    sorted_lines = F.sort_array(
        F.collect_list(
            F.struct("line_no", F.decode("line", "ISO-8859-1").alias("line"))
        )
    )
    chunk_text = F.concat(F.array_join(sorted_lines["line"], "\n"), F.lit("\n")).alias(
        "text"
    )
    chunks = stage(
        numbered.groupBy("file_path", "file_date", "length", "split", chunk_id).agg(
            chunk_text
        )
    )

    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("split", "run")
    with_sizes = chunks.withColumns(
        {"size": F.length("text"), "start": F.substring("text", 1, 2)}
    )
    offsets = with_sizes.select(
        "file_path",
        "split",
        "run",
        F.row_number().over(ordered_window).alias("block"),
        (F.sum("size").over(ordered_window) - F.col("size")).alias("offset"),
        F.lead("size").over(ordered_window).isNull().alias("is_last"),
        (F.sum("size").over(file_window) - F.col("length")).alias("surplus"),
        F.first("start").over(ordered_window).alias("opening"),
    )
    # The line reader strips a UTF-8 BOM and does not report whether the file ended with a line feed.
    size_diff, text = F.col("surplus"), F.col("text")
    bom = F.when(
        (F.col("block") == 1) & (size_diff < 0), delimited.UTF8_BOM.decode("latin-1")
    ).otherwise("")
    extra_newline = (F.col("is_last") & size_diff.isin(1, -2)).cast("int")
    restored = F.concat(bom, F.left(text, F.length(text) - extra_newline)).alias("text")
    prefix = F.when(size_diff >= 0, F.col("opening")).otherwise("").alias("opening")
    return chunks.join(offsets, ["file_path", "split", "run"]).select(
        *_BLOCK_KEY, "file_date", "offset", prefix, restored
    )


def _align_utf16_boundaries(blocks: DataFrame) -> DataFrame:
    """Align block boundaries to real line endings in UTF-16 files, where a 0x0A byte may be half of any code unit."""
    text, prefix = F.col("text"), F.col("opening")
    is_utf16_le = prefix == "\xff\xfe"
    is_utf16 = prefix.isin("\xff\xfe", "\xfe\xff")
    blocks = stage(blocks)
    # A block at an odd offset starts with the second byte of a code unit whose first byte is 0x0A.
    padding = (F.col("offset") % 2).cast("int")
    line_regex = F.when(is_utf16_le, r"(?s)\A(?:(?!\n\x00)..)*+\n\x00").otherwise(
        r"(?s)\A(?:(?!\x00\n)..)*+\x00\n"
    )
    head_length = (
        F.length(
            F.regexp_substr(F.concat(F.repeat(F.lit("\n"), padding), text), line_regex)
        )
        - padding
    )
    aligned = _move_head_to_previous_block(
        blocks.filter(is_utf16), head_length, ["file_date", "opening"]
    )
    return stage(aligned).unionByName(blocks.filter(~is_utf16).drop("offset"))


def _decode_blocks(blocks: DataFrame) -> DataFrame:
    """Decode each file by its BOM (UTF-8 by default), falling back to Latin-1 if any of its blocks is invalid."""
    text = F.col("text")
    prefix = F.col("opening")
    is_first = F.col("block") == 1
    bom = F.when(prefix.isin("\xff\xfe", "\xfe\xff"), prefix).otherwise(
        delimited.UTF8_BOM.decode("latin-1")
    )
    content = F.encode(
        F.when(is_first, text).otherwise(F.concat(bom, text)), "ISO-8859-1"
    )
    decoded = delimited.with_dialect(
        blocks.withColumns({"content": content, "as_latin1": text})
    )
    all_valid = F.bool_and(F.col("encoding") != "latin-1")
    encodings = decoded.groupBy("file_path").agg(
        F.when(all_valid, F.min_by("encoding", "block")).alias("whole")
    )
    return decoded.join(encodings, "file_path").select(
        *_BLOCK_KEY,
        "file_date",
        F.coalesce("whole", F.lit("latin-1")).alias("encoding"),
        F.when(F.col("whole").isNull(), F.col("as_latin1"))
        .otherwise(text)
        .alias("text"),
    )


def _align_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Move block boundaries that fall inside a quoted field to the end of that record.

    Each block is parsed twice, once starting outside quotes and once inside. If both parses end in the same
    quote state, that state is independent of earlier blocks. Otherwise the block preserves or toggles the state.
    """
    text = F.col("text")
    delimiter = F.col("delimiter")
    sniffed = (
        delimited.with_delimiter(blocks)
        .filter("header_fields > 0")
        .groupBy("file_path")
    )
    blocks = blocks.join(
        sniffed.agg(F.min_by("delimiter", "block").alias("delimiter")), "file_path"
    )
    from_outside, from_inside = (
        delimited.ends_in_quotes(F.concat(F.lit(prefix), text), delimiter)
        for prefix in ("", '"')
    )
    parsed = blocks.select(
        *_BLOCK_KEY,
        from_outside.alias("opens"),
        (from_outside == from_inside).alias("settles"),
    )

    file_window = Window.partitionBy("file_path")
    since_known_state = Window.partitionBy("file_path", "settled").orderBy("block")
    parsed = parsed.withColumn(
        "settled", F.count_if("settles").over(file_window.orderBy("block"))
    )
    parsed = parsed.withColumn(
        "ends_inside", F.count_if("opens").over(since_known_state) % 2 == 1
    )
    quote_states = parsed.select(
        *_BLOCK_KEY,
        F.lag("ends_inside", default=False)
        .over(file_window.orderBy("block"))
        .alias("begins_inside"),
        F.max_by("ends_inside", "block").over(file_window).alias("unclosed"),
    )
    blocks = blocks.join(stage(quote_states), _BLOCK_KEY)
    remainder_length = (
        F.length(
            delimited.first_record(F.concat(F.lit('"'), text), delimiter, with_end=True)
        )
        - 1
    )
    head_length = F.when(
        F.col("begins_inside"), F.nullif(remainder_length, F.lit(-1))
    ).otherwise(0)
    parts = _move_head_to_previous_block(
        blocks.filter("NOT unclosed"),
        head_length,
        ["file_date", "encoding", "delimiter"],
    )
    malformed = blocks.filter("unclosed AND block = 1").withColumn("text", F.lit(None))
    return parts.unionByName(malformed.select(*parts.columns))


def _move_head_to_previous_block(
    blocks: DataFrame, head_length: Column, file_columns: list[str]
) -> DataFrame:
    """Move the first ``head_length`` characters of each block, or all of them if null, to the previous block."""
    blocks = blocks.withColumn(
        "head", F.when(F.col("block") == 1, 0).otherwise(head_length)
    )
    has_boundary = F.col("head").isNotNull()
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    targets = blocks.select(
        *_BLOCK_KEY,
        F.max(F.when(has_boundary, F.col("block"))).over(preceding).alias("earlier"),
    )
    head = F.struct(
        F.col("earlier").alias("owner"),
        F.coalesce(F.left("text", "head"), "text").alias("piece"),
    )
    tail = F.struct(
        F.when(has_boundary, F.col("block")).alias("owner"),
        F.substr("text", F.col("head") + 1).alias("piece"),
    )
    fragments = blocks.join(targets, _BLOCK_KEY).select(
        *_BLOCK_KEY, *file_columns, F.inline(F.array(head, tail))
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "piece")))["piece"], ""
    ).alias("text")
    by_target = fragments.filter("owner IS NOT NULL").groupBy(
        "file_path", "owner", *file_columns
    )
    return by_target.agg(merged_text).withColumnRenamed("owner", "block")
