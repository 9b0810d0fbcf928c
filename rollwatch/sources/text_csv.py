"""Read and write CSV files with headers, treating every value as a string.

Spark's defaults silently alter values: they treat backslashes as escapes, convert empty fields to
null, split on quoted line breaks and trim whitespace on write. These settings preserve values.
"""

import csv
import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    desc,
    get,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rollwatch.errors import SnapshotError
from rollwatch.functions.csv_records import is_well_quoted
from rollwatch.functions.text import count_occurrences
from rollwatch.functions.windows import preceding_sum
from rollwatch.sources.files import FileSystem, literal_path

QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_DIALECT = {
    **QUOTE_OPTIONS,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Keep each part file small enough to be read back by a single task.
_RECORDS_PER_PART = 250_000
_MALFORMED_ERROR_MARKERS = ("MALFORMED_", "TextParsingException", "CSV header")


class Header(NamedTuple):
    """The raw column names and line ending of a CSV header."""

    names: tuple[str, ...]
    line_end: str = "\n"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of part files that each have a header, as string columns.

    Leading zeros, ``NA``, ``NULL``, surrounding spaces and quoted line breaks are preserved; empty
    fields become ``''``. A stray or unclosed quote raises ``SnapshotError``, and a record with the
    wrong number of fields fails any action that reads all its columns.
    """
    return scan_text_csv(spark, [path], read_header(spark, path)).na.fill("")


def scan_text_csv(
    spark: SparkSession, paths: Sequence[str], header: Header
) -> DataFrame:
    """Read ``paths``, which share the same header, in a single scan. Empty fields become null.

    If every line is a complete record, large files are split across tasks. Otherwise each file is
    parsed by one task, so a large feed with quoted line breaks should be landed as multiple files.
    The result is the same either way.
    """
    literal_paths = list(map(literal_path, paths))
    irregular_block = _find_irregular_blocks(
        spark, literal_paths, header.line_end
    ).first()
    if irregular_block and irregular_block.is_broken:
        # Mixed line endings are allowed as long as none of them could be part of a value.
        if not _find_irregular_blocks(spark, literal_paths, None).isEmpty():
            reason = "a stray or unclosed quote, or a stray line end"
            raise SnapshotError(
                f"{irregular_block.file_path} has a malformed record: {reason}"
            )
        irregular_block = None
    return make_text_csv_reader(
        spark, header, multiline=irregular_block is not None
    ).load(literal_paths)


def read_header(spark: SparkSession, path: str) -> Header:
    """Read the raw header of a file or first part file, since Spark renames invalid columns."""
    fs = FileSystem(spark, path)
    first_file = next(fs.data_files(path), None)
    if first_file is None:
        raise SnapshotError(f"{path} is empty")
    return parse_header(fs.lines(first_file), path)


def parse_header(lines: Iterator[str], snapshot: str) -> Header:
    """Parse the header from ``lines`` and close the iterator. Errors refer to ``snapshot``."""
    last_line = ""
    with closing(lines):
        records = csv.reader((last_line := line for line in lines), strict=True)
        try:
            names = next(filter(None, records), None)
        except csv.Error as error:
            raise SnapshotError(f"{snapshot} has a misquoted header") from error
    if names is None:
        raise SnapshotError(f"{snapshot} is empty")
    if "" in names or len({name.lower() for name in names}) < len(names):
        raise SnapshotError(f"{snapshot} has an empty or repeated column name: {names}")
    return Header(tuple(names), re.search(r"\r?\n?\Z", last_line)[0] or "\n")


def make_text_csv_reader(
    spark: SparkSession, header: Header, multiline: bool
) -> DataFrameReader:
    """Return a fail-fast reader for files whose header matches ``header``."""
    schema = StructType([StructField(name, StringType()) for name in header.names])
    # Set lineSep explicitly: auto-detection would also normalize line endings inside quotes.
    multiline_options = (
        {"multiLine": True, "lineSep": header.line_end} if multiline else {}
    )
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(**_DIALECT, **multiline_options, enforceSchema=False)
        .options(mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR")
    )


def make_text_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose output round-trips through ``read_text_csv``; nulls become ``''``."""
    # A lone empty field must be quoted, or the record would be read as a blank line.
    empty_value = '""' if len(df.columns) <= 2 else ""
    writer = df.na.fill("").write.format("csv")
    return writer.options(
        **_DIALECT, emptyValue=empty_value, maxRecordsPerFile=_RECORDS_PER_PART
    )


def is_malformed_csv(error: Exception) -> bool:
    """Return whether a Spark error was caused by malformed CSV rather than a cluster failure."""
    message = str(error)
    return any(marker in message for marker in _MALFORMED_ERROR_MARKERS)


def _find_irregular_blocks(
    spark: SparkSession, paths: list[str], line_sep: str | None
) -> DataFrame:
    """Return file blocks with lines that do not parse as standalone records, malformed first.

    Spark accepts stray quotes, and an unclosed quote would consume the rest of the file. Each
    block is validated twice, as if it started outside and inside a quoted value. The parity of
    the quote count in the preceding blocks determines which result applies.
    """
    line = col("value")
    lines_df = spark.read.text(paths, lineSep=line_sep).select(
        line, "_metadata.file_path", "_metadata.file_block_start"
    )
    # The single-line reader would skip a whitespace-only line, which is a single-field record.
    is_irregular = (
        line.contains('"') & ~is_well_quoted(line)
        | line.contains("\r")
        | line.contains("\n")
        | (line < "!") & line.rlike(r"\A[\x00-\x20]+\z")
    )
    block_keys = ["file_path", "file_block_start"]
    quote_count = count_occurrences(line, '"')
    preceding_quotes = preceding_sum(
        quote_count, Window.partitionBy(*block_keys).orderBy("position")
    )

    def has_invalid_quoting(quotes_before: Column) -> Column:
        open_quote, close_quote = (
            when(n % 2 == 1, '"') for n in (quotes_before, quotes_before + quote_count)
        )
        return bool_or(~is_well_quoted(concat_ws("", open_quote, line, close_quote)))

    blocks_df = (
        lines_df.filter(is_irregular)
        .withColumn("position", monotonically_increasing_id())
        .withColumn("earlier", preceding_quotes)
        .groupBy(*block_keys)
        .agg(
            F.sum(quote_count).alias("quotes"),
            array(
                has_invalid_quoting(col("earlier")),
                has_invalid_quoting(col("earlier") + 1),
            ).alias("strays"),
        )
    )
    file_window = Window.partitionBy("file_path")
    starts_in_quotes = (
        preceding_sum("quotes", file_window.orderBy("file_block_start")) % 2
    ).cast("int")
    is_malformed = get("strays", starts_in_quotes) | (
        F.sum("quotes").over(file_window) % 2 == 1
    )
    return blocks_df.select("file_path", is_malformed.alias("is_broken")).orderBy(
        desc("is_broken")
    )
