"""Reports by legal basis. ``exclusions`` must be one snapshot; ``lookup`` must have unique keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    regexp_extract,
    sequence,
    trim,
    trunc,
    when,
)

from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.text import blank_as_null
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.joins import enrich
from rollwatch.sources.workspace import materialize

_MONTHS_PER_YEAR = 12


def count_by_authority(exclusions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return record and business counts and the start date range per code in the list or lookup."""
    records = exclusions.select(
        "excltype",
        parse_feed_date("excldate").alias("excldate"),
        (trim("busname") != "").alias("is_business"),
    )
    # Union in the lookup keys as null-filled rows so that unused codes appear with zero counts.
    counts = (
        records.unionByName(lookup.select("excltype"), allowMissingColumns=True)
        .groupBy("excltype")
        .agg(
            count("is_business").alias("record_count"),
            count_if("is_business").alias("business_count"),
            F.min("excldate").alias("first_excldate"),
            F.max("excldate").alias("last_excldate"),
        )
    )
    enriched = enrich(counts, lookup, "excltype")
    return enriched.select(
        "excltype", "ssa_num", "excl_description", *counts.columns[1:]
    )


def compute_monthly_trend(exclusions: DataFrame) -> DataFrame:
    """Count exclusions per code and start month, including empty months, with rolling totals."""
    month = trunc(parse_feed_date("excldate"), "month").alias("month_start")
    monthly_counts = exclusions.groupBy("excltype", month).agg(
        count("*").alias("record_count")
    )
    counts = materialize(monthly_counts.dropna(), "monthly_counts").frame
    all_months = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    months = counts.agg(all_months).scalar()
    codes = counts.select("excltype").distinct().withColumn("months", months)
    date_spine = codes.select("excltype", explode("months").alias("month_start"))
    zero_filled = date_spine.join(counts, ["excltype", "month_start"], "left").na.fill(
        0
    )
    code_window = Window.partitionBy("excltype").orderBy("month_start")
    trailing_year_window = code_window.rowsBetween(1 - _MONTHS_PER_YEAR, 0)
    return zero_filled.select(
        "*",
        F.sum("record_count").over(trailing_year_window).alias("trailing_year_count"),
        F.sum("record_count").over(code_window).alias("running_count"),
        lag("record_count", _MONTHS_PER_YEAR).over(code_window).alias("year_ago_count"),
    )


def compute_term_completion(exclusions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute when each exclusion completes the term stated in its legal basis description."""
    years = regexp_extract("excl_description", r"(?i): ([0-9]{1,2}) year", 1)
    terms = lookup.select(
        "excltype",
        "ssa_num",
        blank_as_null(years).cast("int").alias("term_years"),
        col("excl_description").rlike("(?i)permanent").alias("is_permanent"),
    )
    eligible_on = add_months("excldate", col("term_years") * _MONTHS_PER_YEAR)
    status = (
        when(isnull("ssa_num"), "unknown_basis")
        .when(col("is_permanent"), "permanent")
        .when(isnull("term_years"), "no_fixed_term")
        .when(isnull("excldate"), "no_start")
        .when(eligible_on <= col("snapshot_date"), "served")
        .otherwise("serving")
    )
    return enrich(coerce_dates(exclusions, ["excldate"]), terms, "excltype").select(
        "record_id",
        "excltype",
        "excldate",
        "term_years",
        eligible_on.alias("eligible_on"),
        status.alias("status"),
    )
