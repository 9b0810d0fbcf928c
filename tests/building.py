"""Builders for small test DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollwatch.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, _ARROW_TYPES[t]) for name, t in fields)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Build a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_record_rows(files: Mapping[str, list[dict]]) -> list[dict]:
    """Build ``feed_records`` rows from records keyed by file name, with IDs starting at 1."""
    rows = [
        {**record, "file_name": name}
        for name, records in files.items()
        for record in records
    ]
    return [
        {**row, "record_id": record_id} for record_id, row in enumerate(rows, start=1)
    ]


def make_download(
    download_id: int, prefix: str, started_at: str, header: str | None, **overrides
) -> dict:
    """Build a ``downloads`` row for a successful download, then apply ``overrides``."""
    return {
        "download_id": download_id,
        "feed_prefix": prefix,
        "started_at": datetime.fromisoformat(started_at),
        "http_status": 200,
        "completed": True,
        "header_line": header,
        **overrides,
    }


def make_line_rows(texts: Mapping[int, list[str]]) -> list[tuple]:
    """Build ``download_lines`` rows from lines keyed by download ID, numbered from 1."""
    lines = [
        (download_id, text) for download_id, lines in texts.items() for text in lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
