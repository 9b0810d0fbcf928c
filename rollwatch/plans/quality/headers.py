"""Header validation and schema drift detection for downloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    lag,
    nullifzero,
    posexplode,
    size,
    when,
)

from rollwatch.functions.csv_records import split_record
from rollwatch.plans.ingest.downloads import (
    join_downloads,
    filter_successful_downloads,
    with_header_names,
)


def validate_header_columns(downloads: DataFrame) -> DataFrame:
    """Return a row per column of each parseable header, with its normalized name and any ``problem``."""
    columns = with_header_names(downloads).select(
        "download_id",
        "raw_names",
        "names",
        posexplode("names").alias("index", "clean_name"),
    )
    occurrences = size("names") - size(array_remove("names", col("clean_name")))
    return columns.select(
        "download_id",
        (col("index") + 1).alias("column_no"),
        get("raw_names", "index").alias("raw_name"),
        "clean_name",
        when(col("clean_name") == "", "empty")
        .when(occurrences > 1, "collision")
        .alias("problem"),
    )


def detect_schema_changes(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find columns added, dropped or moved between consecutive usable downloads of each feed.

    ``filled_count`` is the number of non-empty values in the column, taken from the earlier
    download if the column was dropped and from the later one otherwise.
    """
    headers = with_header_names(filter_successful_downloads(downloads)).filter(
        isnotnull("names")
    )
    feed_window = Window.partitionBy("feed_prefix").orderBy("started_at", "download_id")
    header_pairs = headers.withColumns(
        {
            "old_id": lag("download_id").over(feed_window),
            "old_names": lag("names").over(feed_window),
        }
    )
    columns = header_pairs.withColumn(
        "clean_name", explode(array_union("old_names", "names"))
    )
    old_pos, new_pos = (
        nullifzero(array_position(names, col("clean_name"))).cast("int")
        for names in ("old_names", "names")
    )
    change_kind = (
        when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "dropped")
        .otherwise("moved")
    )
    changes = columns.filter(~old_pos.eqNullSafe(new_pos)).select(
        "download_id",
        "clean_name",
        "feed_prefix",
        change_kind.alias("change_kind"),
        old_pos.alias("old_position"),
        new_pos.alias("new_position"),
        when(new_pos.isNull(), col("old_id"))
        .otherwise(col("download_id"))
        .alias("source_id"),
        (coalesce(new_pos, old_pos) - 1).alias("index"),
    )
    with_counts = changes.join(
        _count_non_empty_values(headers, lines), ["source_id", "index"], "left"
    )
    return with_counts.drop("source_id", "index").na.fill(0, ["filled_count"])


def _count_non_empty_values(headers: DataFrame, lines: DataFrame) -> DataFrame:
    column_counts = headers.select("download_id", size("names").alias("width"))
    records = join_downloads(lines.filter(col("line_text") != ""), column_counts)
    parsed = records.withColumn("values", split_record("line_text"))
    valid_values = when(size("values") == col("width"), col("values"))
    return (
        parsed.select("download_id", posexplode(valid_values).alias("index", "value"))
        .filter(col("value") != "")
        .groupBy(col("download_id").alias("source_id"), "index")
        .agg(count("*").alias("filled_count"))
    )
