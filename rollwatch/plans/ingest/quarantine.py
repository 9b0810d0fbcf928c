"""Load downloads, quarantine malformed lines, and recover those that can be parsed leniently.

Loaded records are stored in a Parquet table with partitions ``recovered=0`` and ``recovered=1``, so
recovery never rewrites the much larger set of valid records. Each record maps cleaned header names
to values. A line is always written to its target table before it is removed from its source table:
an interrupted run loses no data, and a rerun leaves each line in exactly one table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    when,
)

from rollwatch.functions.csv_records import split_record_lenient, split_record
from rollwatch.functions.headers import disambiguate_names
from rollwatch.functions.rows import optimizer_barrier
from rollwatch.plans.ingest.downloads import (
    validate_lines,
    join_downloads,
    filter_successful_downloads,
    with_header_names,
)
from rollwatch.sources.partitions import PartitionedTable
from rollwatch.sources.tables import StoredTable
from rollwatch.sources.workspace import materialize

_RECORD_SCHEMA = (
    "line_id bigint, download_id bigint, record map<string, string>, recovered int"
)
_AS_DELIVERED, _RECOVERED = 0, 1


def load_lines(
    downloads: DataFrame, lines: DataFrame, path: str, quarantine: StoredTable
) -> None:
    """Load valid records from successful downloads and quarantine invalid lines with a reason.

    Both tables are overwritten, so previously recovered records are quarantined again.
    """
    successful = filter_successful_downloads(downloads)
    loaded_table = _get_loaded_table(downloads.sparkSession, path)
    validated = validate_lines(lines, successful)
    invalid = validated.filter(~col("problem").isin("unknown_download", "empty"))
    reason = col("problem").alias("reason")
    quarantine.replace(
        invalid.select("line_id", "download_id", reason, "field_count", "line_text")
    )
    record = map_from_arrays("names", split_record("line_text")).alias("record")
    valid = join_downloads(
        validated.filter(isnull("problem")), _get_headers(successful)
    )
    loaded_table.write_partition(
        valid.select("line_id", "download_id", record).write, _AS_DELIVERED
    )
    loaded_table.set_aside([str(_RECOVERED)])


def recover_records(
    downloads: DataFrame, path: str, quarantine: StoredTable
) -> DataFrame:
    """Move quarantined lines that ``reparse_lines`` marks padded or complete to the loaded table.

    All other lines remain in quarantine unchanged. Returns the outcome of each line reparsed in
    this run.
    """
    loaded_table = _get_loaded_table(downloads.sparkSession, path)
    quarantined = quarantine.read()
    reparsed = materialize(reparse_lines(quarantined, downloads), "reread_lines").frame
    recovered = reparsed.filter(col("outcome").isin("padded", "complete")).select(
        "line_id",
        "download_id",
        map_from_arrays("names", "field_values").alias("record"),
    )
    existing = (
        loaded_table.read(_RECORD_SCHEMA)
        .filter(col("recovered") == _RECOVERED)
        .drop("recovered")
    )
    loaded_table.write_partition(
        existing.join(recovered, "line_id", "left_anti").union(recovered).write,
        _RECOVERED,
    )
    quarantine.replace(quarantined.join(recovered, "line_id", "left_anti"))
    return reparsed.drop("names")


def reparse_lines(lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """Leniently reparse the lines of downloads that have a parseable header.

    Returns ``outcome``, ``field_values`` and ``names`` for each line. The outcome is the first
    match among 'blank' (only spaces and tabs), 'unclosed' (unterminated quote), 'too_long',
    'padded' (padded with ``''`` to the header's length) and 'complete'. ``field_values`` is null
    for the first two.
    """
    is_blank = col("line_text").rlike(r"\A[ \t]*\z")
    values = col("values")
    parsed = join_downloads(lines, _get_headers(downloads)).withColumn(
        "values", optimizer_barrier(when(~is_blank, split_record_lenient("line_text")))
    )
    missing_count = size("names") - size(values)
    outcome = (
        when(is_blank, "blank")
        .when(values.isNull(), "unclosed")
        .when(missing_count < 0, "too_long")
        .when(missing_count > 0, "padded")
        .otherwise("complete")
    )
    padded = concat(values, array_repeat(lit(""), missing_count)).alias("field_values")
    return parsed.select(
        "line_id", "download_id", outcome.alias("outcome"), padded, "names"
    )


def _get_loaded_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "recovered")


def _get_headers(downloads: DataFrame) -> DataFrame:
    headers = with_header_names(downloads).filter(isnotnull("raw_names"))
    return headers.select("download_id", disambiguate_names("names").alias("names"))
