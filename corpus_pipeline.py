"""Pipeline from raw documents to the token IDs of a filtered, deduplicated, balanced training mix.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Every stage handles
long texts without truncation, accepts null IDs and sources, and maps empty input to empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from rollwatch.llm.documents import load_documents
from rollwatch.llm.exact_dedup import drop_exact_duplicates
from rollwatch.llm.mixing import mix_sources
from rollwatch.llm.quality import filter_by_quality
from rollwatch.llm.queries import WORD_TOKENIZER
from rollwatch.llm.session import tune_for_texts
from rollwatch.llm.simhash import drop_near_duplicates
from rollwatch.llm.streaming_bpe import round_trip_documents
from rollwatch.llm.vocabulary import get_tokenizer_path
from rollwatch.sources.workspace import materialize, short_lived_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, strip boilerplate lines and recompute ``n_chars`` if present.

    Null and blank texts are dropped. Thresholds are inclusive, and duplicate rows are kept or
    dropped together.
    """
    filtered_df = filter_by_quality(docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts differ at most in whitespace.

    Keeps the longest document, breaking ties by lowest ID. Duplicate rows collapse to one, and
    null and blank texts compare as equal.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates.

    Keeps the lowest ID. Duplicate rows collapse to one; null and blank texts share a fingerprint.
    """
    tune_for_texts(spark)
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy.

    Duplicate rows are sampled together. Null and blank texts have zero weight, and ties are
    broken by hash.
    """
    return mix_sources(docs).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the token ``ids`` and the ``decoded`` text for each row.

    Null and blank texts yield no tokens. Duplicate rows are encoded separately, and all other
    columns are dropped.
    """
    tune_for_texts(spark)
    encoded_df = round_trip_documents(docs, get_tokenizer_path(WORD_TOKENIZER))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", col("text").alias("decoded"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each.

    Once a stage is materialized, its intermediate tables and the previous output are dropped.
    """
    docs = load_documents(spark, sf_dir)
    current_table = None
    for name, stage in STAGES:
        with short_lived_tables(spark):
            previous_table, current_table = current_table, materialize(
                stage(spark, docs, sf_dir), name, lasting=True
            )
        docs = current_table.frame
        if previous_table:
            previous_table.discard()
    return docs
