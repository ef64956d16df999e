"""Read a CSV export of any size in parallel as string columns, with consistent parsing rules.

A field that starts with a quote is quoted, and may contain commas, doubled quotes and line breaks.
In other fields a quote is a literal. Records end in any mix of LF and CRLF, and empty lines between
them are ignored. Spark's built-in reader cannot split such a file, and alters mixed line endings.

A task that starts in the middle of a file cannot know whether it is inside quotes. A first pass
therefore computes the final quote state of each *block* (the input split that one task reads) for
both initial states. Chaining these transitions gives the actual state at the start of every block,
and in a second pass each task joins its own lines into records. Only records that cross a block
boundary are shuffled.

The first pass also finds the headers, and checks that every line is a complete record with no extra
fields. If that check fails, an intermediate pass materializes the headers, cross-block records and
records with extra fields in scratch space. All other records are read lazily from the export, so
no copy of it is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions import csv_text
from cartlake.functions.values import empty_to_null
from cartlake.operators.rows import union_by_name
from cartlake.session import with_settings
from cartlake.sources.formats import TEXT_LINES, empty_dataframe
from cartlake.sources.scratch import materialize

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_FRAGMENT_SCHEMA = "text string, is_header boolean, begins boolean, ends boolean, file bigint, block bigint"


class ParsedExport(NamedTuple):
    """The parsed records of an export.

    Attributes:
        rows: Records with no extra fields, as string columns. Empty and missing fields are null.
        surplus: The ``record_text`` of records with extra fields, or ``None`` if there are none.
    """

    rows: DataFrame
    surplus: DataFrame | None


class _BlockSummary(NamedTuple):
    """Block metadata collected by the first pass.

    Attributes:
        header: The file's column names, if its header is a single line in its first block.
        is_regular: Whether the names are known, and no line has extra fields or an unclosed quote.
    """

    first_line: int
    last_line: int
    header_line: int
    header_width: int
    header: list[str] | None
    starts_inside: bool
    is_regular: bool
    file: int
    offset: int


def read_export(spark: SparkSession, path: str) -> ParsedExport:
    """Read a CSV file, or a directory of files with the same header.

    Raises ``ValueError`` if the export has no header, conflicting headers or an unclosed quote.
    The files must not change while the returned rows are in use.
    """
    lines = _read_lines(spark, path)
    blocks = list(_summarize_blocks(lines))
    if all(block.header_line < 0 for block in blocks):
        raise ValueError(f"{path} has no header")
    regular_df, staged_df = _assemble_records(lines, blocks)
    if staged_df is None:
        return ParsedExport(
            parse_record_columns(
                regular_df,
                _resolve_column_names(path, [block.header for block in blocks]),
            ),
            None,
        )

    headers, max_fields = staged_df.agg(F.collect_set("header"), F.max("width")).first()
    names = _resolve_column_names(path, headers)
    data_df = staged_df.filter(F.col("header").isNull())
    surplus_df = None
    if max_fields > len(names):
        fits_header = F.col("width") <= len(names)
        data_df, surplus_df = data_df.filter(fits_header), data_df.filter(
            ~fits_header
        ).select("text").toDF("record_text")
    return ParsedExport(
        parse_record_columns(
            union_by_name([regular_df, data_df.select("text")]), names
        ),
        surplus_df,
    )


def parse_record_columns(records: DataFrame, names: list[str]) -> DataFrame:
    """Replace the first column (raw CSV records) with its leading fields, aliased to ``names``."""
    text_col, *other_cols = records.columns
    values = (
        empty_to_null(F.get("fields", index)).alias(name)
        for index, name in enumerate(names)
    )
    parsed = records.select(
        csv_text.parse_fields(F.col(text_col)).alias("fields"), *other_cols
    )
    return parsed.select(*values, *other_cols)


def _resolve_column_names(path: str, headers: list[list[str]]) -> list[str]:
    """Return an export's column names, requiring all its headers to match case-insensitively."""
    distinct = sorted(map(list, set(map(tuple, headers))))
    if len({tuple(name.lower() for name in header) for header in distinct}) > 1:
        raise ValueError(f"{path} has a second header: {distinct[:2]}")
    return [name or f"_c{position}" for position, name in enumerate(distinct[0])]


def _assemble_records(
    lines: DataFrame, blocks: list[_BlockSummary]
) -> tuple[DataFrame, DataFrame | None]:
    """Join lines into records, and return the regular and the staged records separately.

    Regular records are single-block data records known to have no extra fields. The rest are staged
    in scratch space. Both have ``text`` without the line ending; staged records also have ``width``
    and ``header``. If all blocks are regular, only the known headers would be staged, so the second
    result is ``None``.
    """
    is_complete = F.col("begins") & F.col("ends")
    joined = lines.drop("file", "offset").mapInArrow(
        _make_line_joiner(blocks), _FRAGMENT_SCHEMA
    )
    fragments = _with_record_metadata(
        joined.filter(~is_complete | _is_non_empty(F.col("text")))
    )
    if all(block.is_regular for block in blocks):
        return fragments.filter(~F.col("is_header")).select("text"), None

    min_header_width = min(
        block.header_width for block in blocks if block.header_line >= 0
    )
    is_regular = (
        is_complete & ~F.col("is_header") & (F.col("width") <= min_header_width)
    )
    staged = materialize(fragments.filter(~is_regular))

    records = staged.filter(is_complete)
    if any(block.starts_inside for block in blocks):
        records = union_by_name(
            [
                records,
                materialize(
                    _with_record_metadata(
                        _merge_cross_block_records(staged.filter(~is_complete))
                    )
                ),
            ]
        )
    return fragments.filter(is_regular).select("text"), records.select(
        "text", "width", "header"
    )


def _with_record_metadata(fragments: DataFrame) -> DataFrame:
    text = F.col("text")
    header = F.when(F.col("is_header"), csv_text.parse_fields(text))
    trimmed = fragments.withColumn(
        "text", F.when(F.col("ends"), _strip_trailing_cr(text)).otherwise(text)
    )
    return trimmed.withColumns({"width": csv_text.count_fields(text), "header": header})


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line and flag whether it ends inside quotes, for both initial quote states.

    Both passes must see the same blocks and line numbers. Spark sizes blocks by the executors
    currently available, so the file is read in a session copy with a pinned minimum partition count.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    pinned_session = with_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions})
    text = F.col("value")
    has_quote = text.contains('"')
    quote_prefixed = F.concat(F.lit('"'), text)
    scanned = TEXT_LINES.reader(pinned_session).load(path)
    lines = scanned.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        (has_quote & csv_text.ends_inside_quotes(text)).alias("from_outside"),
        (~has_quote | csv_text.ends_inside_quotes(quote_prefixed)).alias("from_inside"),
    )
    # The scan keeps the pinned settings, but runs in the caller's session to reuse its warm workers.
    return empty_dataframe(spark, lines.schema).union(lines)


def _summarize_blocks(lines: DataFrame) -> Iterator[_BlockSummary]:
    """Collect one summary row per block, and propagate the quote state through each file.

    A line preserves the state, toggles it, or resets it to a fixed value. A block's final state is
    therefore the one set by its last reset, inverted once for each subsequent toggle.

    The field count of a multiline header is not known yet, and is reported as 0.
    """
    line = F.col("line")
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    last_reset = F.coalesce(F.max(F.when(from_outside == from_inside, line)), F.lit(-1))
    toggles = F.filter(
        F.collect_list(F.when(from_outside & ~from_inside, line)),
        lambda line_id: line_id > last_reset,
    )
    non_empty_line = F.when(_is_non_empty(F.col("text")), line)
    first_text = F.min_by("text", non_empty_line)
    first_is_complete = ~F.min_by(from_outside, non_empty_line)
    first_fields = csv_text.parse_fields(_strip_trailing_cr(first_text))
    summaries = lines.groupBy("file", "offset").agg(
        F.min(line).alias("first"),
        F.max(line).alias("last"),
        F.coalesce(F.min(non_empty_line), F.lit(-1)).alias("first_filled"),
        F.when(first_is_complete, csv_text.count_fields(first_text))
        .otherwise(0)
        .alias("first_width"),
        F.when(first_is_complete & (F.col("offset") == 0), first_fields).alias(
            "header"
        ),
        F.max(csv_text.count_fields(F.col("text"))).alias("widest"),
        F.bool_or(from_outside).alias("opens_quote"),
        F.max_by(from_outside, F.when(from_outside == from_inside, line)).alias(
            "settled"
        ),
        (F.size(toggles) % 2 == 1).alias("flipped"),
    )
    by_file = groupby(sorted(summaries.collect()), key=lambda summary: summary.file)
    for file_index, (file, file_blocks) in enumerate(by_file):
        in_quotes = False
        header_line = -1
        header_width = 0
        header = None
        for block in file_blocks:
            if header_line < 0:
                header_line = block.first_filled
                header_width = block.first_width
                header = block.header
            yield _BlockSummary(
                first_line=block.first,
                last_line=block.last,
                header_line=header_line,
                header_width=header_width,
                header=header,
                starts_inside=in_quotes,
                is_regular=header is not None
                and block.widest <= header_width
                and not block.opens_quote,
                file=file_index,
                offset=block.offset,
            )
            in_quotes = (
                in_quotes if block.settled is None else block.settled
            ) ^ block.flipped
        if in_quotes:
            raise ValueError(
                f"{file} ends inside a quoted value; it may have been cut off"
            )


def _make_line_joiner(
    blocks: list[_BlockSummary],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that joins lines into records or per-block record fragments.

    The closure references nothing in this library, so executors do not need it installed.
    """
    get_metadata = attrgetter(
        "first_line", "last_line", "header_line", "starts_inside", "file", "offset"
    )
    block_metadata = np.array(sorted(map(get_metadata, blocks)))
    first_line, last_line, header_line, starts_inside, file, offset = block_metadata.T

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            line, from_outside, from_inside = map(
                np.asarray, batch.drop_columns("text").columns
            )
            block = np.searchsorted(first_line, line, "right") - 1
            is_block_start = line == first_line[block]
            is_continuation = is_block_start & (starts_inside[block] == 1)

            is_reset = is_block_start | (from_outside == from_inside)
            last_reset = np.maximum.accumulate(np.arange(len(line)) * is_reset)
            toggle_parity = np.logical_xor.accumulate(from_outside & ~is_reset)
            ends_inside = (
                np.where(is_continuation, from_inside, from_outside) ^ toggle_parity
            )[last_reset] ^ toggle_parity

            bounds = np.append(
                0, np.flatnonzero(~ends_inside | (line == last_line[block])) + 1
            )
            first_rows = bounds[:-1]
            last_rows = bounds[1:] - 1
            pending = [batch[bounds[-1] :]]
            grouped = pa.LargeListArray.from_arrays(
                bounds, batch["text"].cast(pa.string())
            )
            fragments = {
                "text": pc.binary_join(grouped, "\n"),
                "is_header": line[first_rows] == header_line[block[first_rows]],
                "begins": ~is_continuation[first_rows],
                "ends": ~ends_inside[last_rows],
                "file": file[block[first_rows]],
                "block": offset[block[first_rows]],
            }
            yield pa.record_batch(fragments)

    return join_lines


def _merge_cross_block_records(parts: DataFrame) -> DataFrame:
    """Reassemble records that cross block boundaries. Each block has at most two such fragments."""
    file_window = Window.partitionBy("file").orderBy("block", "begins")
    texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    return (
        parts.withColumn("record", F.count_if("begins").over(file_window))
        .groupBy("file", "record")
        .agg(
            F.array_join(texts, "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
        )
        .withColumn("ends", F.lit(True))
    )


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _is_non_empty(text: Column) -> Column:
    return ~text.isin("", "\r")
