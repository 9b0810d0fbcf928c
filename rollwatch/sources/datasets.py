"""Input tables, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.feed import FEED_FIELDS
from rollwatch.sources.files import literal_path

SCHEMAS = {
    "feed_records": "record_id bigint, file_name string, "
    + ", ".join(f"{field} string" for field in FEED_FIELDS),
    "landing_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "authority_texts": "edition bigint, body string",
    "downloads": (
        "download_id bigint, feed_prefix string, started_at timestamp_ntz, http_status int, "
        "completed boolean, header_line string"
    ),
    "download_lines": "line_id bigint, download_id bigint, line_text string",
    "providers": (
        "provider_id bigint, npi string, lastname string, firstname string, midname string, "
        "busname string, dob date, specialty string, address string, city string, "
        "statecode string, zip string, enrolled_on date, left_on date"
    ),
    "claims": (
        "claim_id bigint, patient_id bigint, billing_npi string, rendering_npi string, "
        "ordering_npi string, service_code string, service_date date, "
        "received_at timestamp_ntz, paid_amount decimal(12,2)"
    ),
    "claim_details": "claim_id bigint, service_state string, paying_program string",
    "ownerships": (
        "filing_id bigint, owner_id bigint, owned_id bigint, share_pct decimal(5,2), filed_on date"
    ),
    "match_reviews": (
        "review_id bigint, provider_id bigint, record_id bigint, raised_at timestamp_ntz, "
        "is_match boolean"
    ),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{literal_path(data_dir)}/{table}.parquet"
    )


def load_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the download attempts and their raw lines."""
    return load(spark, data_dir, "downloads"), load(spark, data_dir, "download_lines")


def load_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 256 * 1024**3
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # By default, Spark skips files more than a week older than the latest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[table]).options(**options)
    # The file stream source rejects a plain path to a single file, but accepts a matching glob.
    return reader.parquet(f"{literal_path(data_dir)}/{{{table}}}.parquet")
