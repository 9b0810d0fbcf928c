"""Convert between a landing directory of CSV snapshots and a single table of their records.

The refresh reads the directory; history, screening and reports read the table.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from posixpath import basename
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    struct,
    url_decode,
    when,
)

from rollwatch.errors import SnapshotError
from rollwatch.feed import FEED_FIELDS
from rollwatch.functions.dates import parse_filename_date
from rollwatch.functions.text import quoted
from rollwatch.operators.columns import normalize_columns
from rollwatch.operators.joins import lookup_join
from rollwatch.operators.offsets import with_start_offset
from rollwatch.sources.files import FileSystem
from rollwatch.sources.inventory import read_headers
from rollwatch.sources.landing import list_snapshot_paths, write_snapshots
from rollwatch.sources.text_csv import Header, scan_text_csv
from rollwatch.sources.workspace import materialize

# Normalized column names never contain a hyphen, so these cannot collide with feed columns.
POSITION_COLUMN = "record-place"
_BLOCK = "record-block"
_SERIAL = "record-serial"
_START = "block-start"


def land_records(records: DataFrame, landing: str) -> list[str]:
    """Write each dated file in a record table as CSV with a header, and return the file names."""
    headers = {field: field.upper() for field in FEED_FIELDS}
    dated_records = records.filter(parse_filename_date("file_name").isNotNull()).select(
        "file_name", *FEED_FIELDS
    )
    return write_snapshots(dated_records.withColumnsRenamed(headers), landing)


def landed_records(spark: SparkSession, landing: str, prefix: str = "") -> DataFrame:
    """Read all snapshots under ``prefix`` into one record table, with nulls for missing fields.

    ``record_id`` starts at 1 and is ordered by file name, then by position in the file. Extra
    columns from any header follow the standard fields; one named ``record_id`` or ``file_name``
    gets the suffix ``-field``. An empty file yields no records, and a malformed one fails the job.
    """
    records = read_numbered_records(
        spark, landing, list_snapshot_paths(spark, landing, prefix)
    )
    reserved_columns = ("record_id", "file_name")
    records = records.withColumnsRenamed(
        {name: f"{name}-field" for name in reserved_columns}
    )
    missing_columns = {
        name: lit(None).cast("string") for name in set(FEED_FIELDS) - {*records.columns}
    }
    extra_columns = sorted({*records.columns} - {POSITION_COLUMN, *FEED_FIELDS})
    position_columns = (
        col(POSITION_COLUMN)[name].alias(name) for name in reserved_columns
    )
    return records.withColumns(missing_columns).select(
        *position_columns, *FEED_FIELDS, *map(quoted, extra_columns)
    )


def read_landed_headers(
    spark: SparkSession, landing: str, prefix: str = ""
) -> DataFrame:
    """Read the header of each snapshot under ``prefix``, for inspection before a load.

    Returns ``file_name``, ``snapshot_date``, ``status`` ('empty', 'bad_header' or 'ok') and,
    when the status is 'ok', the raw ``column_names``. No records are read.
    """
    entries = list(map(basename, list_snapshot_paths(spark, landing, prefix)))
    status = when(col("is_empty"), "empty").when(isnotnull("problem"), "bad_header")
    return (
        read_headers(spark, landing, entries)
        .join(_names(spark, entries), col("entry_name") == col("entry"))
        .withColumns(
            {
                "snapshot_date": parse_filename_date("file_name"),
                "status": status.otherwise("ok"),
            }
        )
        .select("file_name", "snapshot_date", "status", "column_names")
    )


def read_numbered_records(
    spark: SparkSession, landing: str, paths: Sequence[str]
) -> DataFrame:
    """Union the given snapshots by normalized column name, with nulls for missing columns.

    The ``POSITION_COLUMN`` struct holds ``file_name``, ``record_no`` (1-based per snapshot) and
    ``record_id`` (1-based across all snapshots). Snapshots with the same header share one scan.
    Only the row counts per file block are sorted, which avoids sorting the records.
    """
    empty_df = spark.range(0).select(
        _block_id(lit(""), col("id")), col("id").alias(_SERIAL)
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    records = materialize(
        reduce(union, _scan_by_header(spark, landing, paths), empty_df), "records"
    ).frame
    blocks = (
        records.groupBy(_BLOCK)
        .agg(F.min(_SERIAL).alias("serial"), count("*").alias("size"))
        .withColumn(
            "entry",
            _extract_entry_name(
                col(_BLOCK).path, FileSystem(spark, landing).depth(landing)
            ),
        )
        .withColumn("part", _natural_sort_key(col(_BLOCK).path))
        .join(_names(spark, paths), "entry")
    )
    offset_in_snapshot = col("start") - F.min("start").over(
        Window.partitionBy("file_name")
    )
    block_starts = (
        with_start_offset(blocks, "size", [], "file_name", ["part", _BLOCK])
        .withColumns(
            {"record_no": offset_in_snapshot + 1, "record_id": col("start") + 1}
        )
        .select(
            _BLOCK,
            struct("file_name", "serial", "record_no", "record_id").alias(_START),
        )
    )
    block_start = col(_START)
    offset_in_block = col(_SERIAL) - col(_START).serial
    row_numbers = (
        (block_start[name] + offset_in_block).alias(name)
        for name in ("record_no", "record_id")
    )
    position = struct(block_start.file_name.alias("file_name"), *row_numbers)
    numbered_records = lookup_join(records, block_starts, [_BLOCK]).withColumn(
        POSITION_COLUMN, position
    )
    return numbered_records.drop(_BLOCK, _SERIAL, _START)


def _scan_by_header(
    spark: SparkSession, landing: str, paths: Sequence[str]
) -> Iterator[DataFrame]:
    paths_by_header = defaultdict(list)
    for row in sorted(
        read_headers(spark, landing, list(map(basename, paths))).collect()
    ):
        if row.problem:
            raise SnapshotError(row.problem)
        if not row.is_empty:
            header = Header(tuple(row.column_names), row.line_end)
            paths_by_header[header].append(f"{landing}/{row.entry_name}")
    for header, scan_paths in paths_by_header.items():
        scan = scan_text_csv(spark, scan_paths, header)
        metadata = scan.metadataColumn("_metadata")
        block_id = _block_id(metadata.file_path, metadata.file_block_start)
        indexed_records = scan.select("*", block_id, monotonically_increasing_id())
        yield indexed_records.toDF(
            *normalize_columns(scan).columns, _BLOCK, _SERIAL
        ).na.fill("")


def _block_id(path: Column, offset: Column) -> Column:
    return struct(path.alias("path"), offset.alias("offset")).alias(_BLOCK)


def _names(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    entries = list(map(basename, paths))
    columns = {"entry": entries, "file_name": list(map(unquote, entries))}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def _extract_entry_name(uri: Column, depth: int) -> Column:
    """Return the decoded path segment that follows the first ``depth`` directories of a URI."""
    segment = get(split(regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""), "/"), depth)
    return url_decode(replace(segment, lit("+"), lit("%2B")))


def _natural_sort_key(name: Column) -> Column:
    """Zero-pad the numbers in ``name`` to twelve digits, so that part 10 sorts after part 9."""
    padded = regexp_replace(name, "[0-9]+", "0" * 11 + "$0")
    return regexp_replace(padded, "0*([0-9]{12,})", "$1")
