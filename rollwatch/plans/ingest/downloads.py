"""Validate downloads and write their raw CSV lines to the landing directory.

``downloads`` has one row per download attempt, and ``lines`` holds the records that follow
each download's header line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    size,
    struct,
    to_date,
    when,
    zeroifnull,
)

from rollwatch.feed import AUTHORITY_KEY, DATE_FIELDS
from rollwatch.functions.csv_records import field_count, split_record
from rollwatch.functions.headers import clean_names
from rollwatch.functions.rows import optimizer_barrier
from rollwatch.functions.sizes import estimate_row_bytes
from rollwatch.functions.text import blank_as_null
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.landing import (
    snapshot_name_column,
    write_empty_snapshots,
    write_raw_snapshots,
)
from rollwatch.sources.workspace import materialize, estimate_memory_bytes

PART_BYTES = 32 * 1024**2
# Part boundaries are off by at most 1 / _QUANTILE_ACCURACY of a part.
_QUANTILE_ACCURACY = 10


def filter_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return completed downloads with an HTTP status below 400."""
    return downloads.filter(col("completed") & (col("http_status") < 400))


def get_latest_downloads(downloads: DataFrame, group_key: str) -> DataFrame:
    """Return the latest download by start time per ``group_key``, and how many it ``replaced``."""
    order_cols = ["started_at", "download_id"]
    other_cols = [
        name for name in downloads.columns if name not in (group_key, *order_cols)
    ]
    latest = downloads.groupBy(group_key).agg(
        F.max(struct(*order_cols, *other_cols)).alias("download"),
        (count("*") - 1).alias("replaced"),
    )
    return latest.select(group_key, "download.*", "replaced")


def get_daily_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download per feed and day, with its landing ``file_name``."""
    file_name = snapshot_name_column(col("feed_prefix"), to_date("started_at"))
    return get_latest_downloads(
        filter_successful_downloads(downloads).withColumn("file_name", file_name),
        "file_name",
    )


def with_header_names(downloads: DataFrame) -> DataFrame:
    """Add ``raw_names`` and their cleaned ``names``; null if the header is missing or misquoted."""
    parsed = downloads.withColumn(
        "raw_names", split_record(blank_as_null("header_line"))
    )
    return parsed.withColumn("names", clean_names("raw_names"))


def join_downloads(
    lines: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``lines``, which may be heavily skewed on ``download_id``, to download ``metadata``."""
    return lookup_join(
        lines, metadata, ["download_id"], how, byte_size=estimate_memory_bytes(metadata)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into verbatim ``field_values``, dropping empty and misquoted lines."""
    records = lines.filter(col("line_text") != "")
    parsed = optimizer_barrier(split_record("line_text")).alias("field_values")
    return records.select("line_id", "download_id", parsed).filter(
        isnotnull("field_values")
    )


def validate_lines(lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add each line's ``field_count`` and first failed check (``problem``, null if valid).

    The checks, in order: unknown_download, empty, bad_header, bad_quoting,
    too_few_fields and too_many_fields. Each line is validated independently of adjacent lines.
    """
    headers = downloads.select(
        "download_id",
        coalesce(field_count(blank_as_null("header_line")), lit(0)).alias(
            "header_count"
        ),
    )
    expected = col("header_count")
    actual = col("field_count")
    with_counts = join_downloads(lines, headers, "left").withColumn(
        "field_count", optimizer_barrier(when(expected > 0, field_count("line_text")))
    )
    problem = (
        when(expected.isNull(), "unknown_download")
        .when(col("line_text") == "", "empty")
        .when(expected == 0, "bad_header")
        .when(actual.isNull(), "bad_quoting")
        .when(actual < expected, "too_few_fields")
        .when(actual > expected, "too_many_fields")
    )
    return with_counts.select(*lines.columns, "field_count", problem.alias("problem"))


def download_verdicts(
    downloads: DataFrame,
    lines: DataFrame,
    required_cols: Sequence[str] = (AUTHORITY_KEY, *DATE_FIELDS),
) -> DataFrame:
    """Return each download's record counts and verdict: 'ok' or the first rejection reason."""
    counts = (
        validate_lines(lines, downloads)
        .filter(col("line_text") != "")
        .groupBy("download_id")
        .agg(
            count("*").alias("record_count"), count("problem").alias("malformed_count")
        )
    )
    names = col("names")
    has_duplicates = size(array_distinct(names)) < size(names)
    missing_cols = array_except(lit(list(required_cols)), names)
    verdict = (
        when(isnull("http_status") | (col("http_status") >= 400), "http_error")
        .when(~col("completed"), "incomplete")
        .when(blank_as_null("header_line").isNull(), "empty_file")
        .when(names.isNull() | array_contains(names, "") | has_duplicates, "bad_header")
        .when(size(missing_cols) > 0, "missing_column")
        .when(col("malformed_count") > 0, "malformed_records")
        .otherwise("ok")
    )
    return (
        with_header_names(downloads)
        .join(counts, "download_id", "left")
        .select(
            "download_id", "feed_prefix", *counts.columns[1:], verdict.alias("verdict")
        )
        .na.fill(0)
    )


def land_downloads(
    downloads: DataFrame,
    lines: DataFrame,
    landing_dir: str,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Write the latest successful download per feed and day as that day's landing snapshot.

    Lines are written verbatim, including malformed ones. A download larger than ``part_bytes`` is
    split into consecutive part files, each with a header, so that no single task has to write or
    later read all of it. Returns one row per landed snapshot.
    """
    plan = materialize(
        _plan_snapshots(downloads, lines, part_bytes), "landing_plan"
    ).frame
    is_headerless = isnull("header_line")
    max_parts, headerless_count, plan_bytes = plan.agg(
        coalesce(F.max("part_count"), lit(1)),
        count_if(is_headerless),
        zeroifnull(F.sum(estimate_row_bytes(plan.schema))),
    ).first()
    with_header = plan.filter(~is_headerless)
    header_lines = with_header.select(
        "file_name",
        explode(sequence(lit(0), col("part_count") - 1)).alias("part"),
        lit(None).cast("long").alias("position"),
        col("header_line").alias("line_text"),
    )
    targets = with_header.select("download_id", "file_name", "part_count")
    lines_with_target = lookup_join(
        lines, targets, ["download_id"], byte_size=plan_bytes
    )
    record_lines = _with_part_number(lines_with_target, max_parts).select(
        "file_name", "part", col("line_id").alias("position"), "line_text"
    )
    write_raw_snapshots(header_lines.unionByName(record_lines), landing_dir, max_parts)
    if headerless_count:
        headerless = plan.filter(is_headerless).select("file_name").toLocalIterator()
        write_empty_snapshots(
            plan.sparkSession, landing_dir, (row.file_name for row in headerless)
        )
    return plan.drop("header_line", "part_count")


def _with_part_number(lines: DataFrame, max_parts: int) -> DataFrame:
    """Add a ``part`` number that increases with ``line_id``, using quantiles to handle id gaps."""
    if max_parts == 1:
        return lines.withColumn("part", lit(0))
    probabilities = [i / max_parts for i in range(1, max_parts)]
    quantiles = percentile_approx(
        "line_id", probabilities, _QUANTILE_ACCURACY * max_parts
    )
    bounds = (
        lines.filter(col("part_count") > 1)
        .groupBy("download_id")
        .agg(quantiles.alias("cuts"))
    )

    def binary_search_step(offset: Column, stride: Column) -> Column:
        exceeds_bound = get("cuts", offset + stride - 1) < col("line_id")
        return when(exceeds_bound, offset + stride).otherwise(offset)

    strides = lit([2**power for power in reversed(range(max_parts.bit_length()))])
    part = floor(
        aggregate(strides, lit(0), binary_search_step) * col("part_count") / max_parts
    )
    return lookup_join(lines, bounds, ["download_id"], "left").withColumn("part", part)


def _plan_snapshots(
    downloads: DataFrame, lines: DataFrame, part_bytes: int
) -> DataFrame:
    sizes = lines.groupBy("download_id").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("byte_count"),
    )
    has_lines = isnotnull("header_line") & isnotnull("line_count")
    snapshots = (
        get_daily_downloads(downloads)
        .join(sizes, "download_id", "left")
        .select(
            "file_name",
            to_date("started_at").alias("snapshot_date"),
            "download_id",
            when(has_lines, col("line_count")).otherwise(0).alias("line_count"),
            when(has_lines, col("byte_count")).otherwise(0).alias("byte_count"),
            "replaced",
            "header_line",
        )
    )
    return snapshots.withColumn("part_count", floor(col("byte_count") / part_bytes) + 1)
