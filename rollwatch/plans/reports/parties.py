"""Reports that count distinct people and businesses rather than records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    isnotnull,
    sort_array,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from rollwatch.feed import PARTY_FIELDS
from rollwatch.functions.dates import parse_feed_date
from rollwatch.functions.identity import ADDRESS_KEY_COLUMNS
from rollwatch.functions.text import folded
from rollwatch.functions.windows import preceding_sum
from rollwatch.operators.columns import coerce_dates
from rollwatch.plans.snapshots import (
    SnapshotSeries,
    has_party_name,
    get_party_rows,
    get_rows_with_address,
)


def build_counts_cube(exclusions: DataFrame) -> DataFrame:
    """Count records and distinct parties by state, category and exclusion year.

    A null dimension marks a subtotal. Year 0 represents a missing exclusion date.
    """
    normalized = exclusions.select(
        folded("statecode").alias("statecode"),
        folded("category").alias("category"),
        zeroifnull(year(parse_feed_date("excldate"))).alias("excl_year"),
        when(has_party_name(), struct(*map(folded, PARTY_FIELDS))).alias("party"),
    )
    return normalized.cube("statecode", "category", "excl_year").agg(
        count("*").alias("record_count"), count_distinct("party").alias("party_count")
    )


def get_top_specialties(exclusions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each state's ``top_n`` specialties by excluded party count, including ties.

    Ranks are computed over distinct counts, which keeps each state's window partition small
    regardless of how many specialties it has.
    """
    group_columns = ["statecode", "category", "specialty"]
    specialty_counts = (
        get_party_rows(exclusions)
        .withColumns({name: folded(name) for name in group_columns})
        .filter((col("statecode") != "") & (col("specialty") != ""))
        .groupBy(*group_columns)
        .agg(count_distinct(*PARTY_FIELDS).alias("party_count"))
    )
    state_window = Window.partitionBy("statecode")
    rank = preceding_sum("count", state_window.orderBy(desc("party_count"))) + 1
    state_total = F.sum(col("party_count") * col("count")).over(state_window)
    histogram = specialty_counts.groupBy("statecode", "party_count").count()
    ranks = histogram.withColumns(
        {
            "state_rank": rank.cast("int"),
            "state_share": col("party_count") / state_total,
        }
    )
    return specialty_counts.join(
        ranks.filter(col("state_rank") <= top_n), histogram.columns[:2]
    ).select(*specialty_counts.columns, "state_rank", "state_share")


def find_repeat_parties(series: SnapshotSeries) -> DataFrame:
    """Return parties with multiple exclusion dates across all snapshots, with each exclusion's code.

    Exclusions are deduplicated by party and date.
    """
    exclusions = (
        get_party_rows(series.rows())
        .groupBy(*PARTY_FIELDS, "excldate")
        .agg(F.min("excltype").alias("excltype"))
        .transform(coerce_dates, ["excldate"])
    )
    dated_exclusion = when(isnotnull("excldate"), struct("excldate", "excltype"))
    parties = exclusions.groupBy(*PARTY_FIELDS).agg(
        count("excldate").alias("exclusion_count"),
        sort_array(collect_list(dated_exclusion)).alias("exclusions"),
    )
    dates = col("exclusions.excldate")
    gaps = transform(dates, lambda day, index: datediff(day, get(dates, index - 1)))
    return parties.filter(col("exclusion_count") > 1).select(
        *PARTY_FIELDS,
        "exclusion_count",
        array_min(dates).alias("first_excldate"),
        array_max(dates).alias("last_excldate"),
        array_min(gaps).alias("shortest_gap_days"),
        col("exclusions.excltype").alias("excltypes"),
    )


def find_shared_addresses(exclusions: DataFrame, min_parties: int = 3) -> DataFrame:
    """Return addresses shared by at least ``min_parties`` distinct excluded parties."""
    party_addresses = (
        coerce_dates(get_rows_with_address(get_party_rows(exclusions)), ["excldate"])
        .groupBy(*ADDRESS_KEY_COLUMNS, *PARTY_FIELDS)
        .agg(
            F.min("excldate").alias("first_excldate"),
            F.max("excldate").alias("last_excldate"),
        )
    )
    addresses = party_addresses.groupBy(*ADDRESS_KEY_COLUMNS).agg(
        count("*").alias("party_count"),
        count_if(col("busname") != "").alias("business_count"),
        F.min("first_excldate").alias("first_excldate"),
        F.max("last_excldate").alias("last_excldate"),
    )
    return addresses.filter(col("party_count") >= min_parties)
