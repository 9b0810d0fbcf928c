"""Report queries that run each corpus operator on the ``documents`` table of a data directory.

These are entry points, so each one configures its session with ``tune_for_texts``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    try_divide,
    zeroifnull,
)

from rollwatch.llm.collocations import top_k_per_language, find_collocations
from rollwatch.llm.documents import in_fold, load_documents
from rollwatch.llm.exact_dedup import exact_duplicates
from rollwatch.llm.language_id import fit_languages, predict_languages
from rollwatch.llm.lm_scoring import score_documents
from rollwatch.llm.mixing import mix_sources
from rollwatch.llm.periodic_runs import find_runs, summarize_runs
from rollwatch.llm.prefix_bpe import round_trip_bytes
from rollwatch.llm.quality import evaluate_quality
from rollwatch.llm.session import tune_for_texts
from rollwatch.llm.simhash import find_near_duplicates
from rollwatch.llm.streaming_bpe import round_trip_documents
from rollwatch.llm.substring_dedup import remove_repeated_spans
from rollwatch.llm.token_counts import count_tokens
from rollwatch.llm.token_files import read_token_files, write_token_files
from rollwatch.llm.vocabulary import get_tokenizer_path
from rollwatch.sources.workspace import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
PHRASES_PER_LANGUAGE = 2000
# Equivalent to 50 four-letter words, each followed by a space.
PASSAGE_BYTES = 250


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which document is kept in each group of exact duplicates, up to whitespace."""
    return exact_duplicates(_load_corpus(spark, data_dir))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated spans of 400+ bytes, and hash the rest.

    ``has_repeat`` also flags passages as short as 250 bytes, which are counted but not removed.
    """
    deduped_df = remove_repeated_spans(
        _load_corpus(spark, data_dir), passage_bytes=PASSAGE_BYTES
    )
    n_removed = col("n_bytes") - octet_length("kept")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (col("n_passage_bytes") > 0).alias("has_repeat"),
        "n_passage_bytes",
        zeroifnull(try_divide(n_removed, "n_bytes")).alias("removed_share"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the corpus."""
    return score_documents(_load_corpus(spark, data_dir), held_out=in_fold(2, 7))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return find_near_duplicates(_load_corpus(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a sample the size of the corpus, with the sources weighted more evenly."""
    sampled_df = mix_sources(_load_corpus(spark, data_dir))
    return sampled_df.select("document.doc_id", "document.source", "*").drop("document")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded_df = round_trip_documents(
        _load_corpus(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return encoded_df.select("doc_id", *_token_digests("text"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's location and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        _load_corpus(spark, data_dir), output_dir, get_tokenizer_path(BYTE_TOKENIZER)
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(_load_corpus(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using centroids fitted on 4/5 of the corpus."""
    documents = _load_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions_df = predict_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        _load_corpus(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and decoded bytes."""
    encoded_df = round_trip_bytes(
        _load_corpus(spark, data_dir), get_tokenizer_path(BYTE_RANKS)
    )
    return encoded_df.select("doc_id", *_token_digests("decoded"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association strength."""
    return top_k_per_language(
        find_collocations(_load_corpus(spark, data_dir)), PHRASES_PER_LANGUAGE
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic runs and a digest of its text with the repeats removed."""
    return summarize_runs(find_runs(_load_corpus(spark, data_dir)))


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(tune_for_texts(spark), data_dir)


def _token_digests(decoded_col: str) -> list[Column]:
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decoded_col, 256).alias("decoded_sha256"),
    ]
