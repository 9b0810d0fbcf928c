"""Run the models on a data directory. Artifacts are written to new paths in the shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from rollwatch.functions.dates import date_literal
from rollwatch.plans.authorities import load_authorities
from rollwatch.plans.learning import (
    authority_code,
    billing_risk,
    forecast,
    list_linkage,
    match_score,
)
from rollwatch.plans.snapshots import load_latest_list
from rollwatch.sources.datasets import load, load_downloads
from rollwatch.sources.workspace import materialize, scratch_path


def learn_match_score(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on the alerts raised before ``holdout_start``, save the model and score all alerts."""
    is_holdout = to_date("raised_at") >= date_literal(holdout_start)
    alerts = load(spark, data_dir, "match_reviews").withColumn("held_out", is_holdout)
    providers = load(spark, data_dir, "providers")
    records = load(spark, data_dir, "feed_records")
    alert_features = materialize(
        match_score.build_match_features(alerts, providers, records), "alerts"
    ).frame
    model_path = scratch_path(spark, "match_model")
    match_score.train_match_model(alert_features.filter(~col("held_out")), model_path)
    scored = match_score.score_alerts(alert_features, model_path)
    return scored.select("review_id", "is_match", "held_out", "match_score")


def suggest_authority_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's legal basis, training on the records whose code is in the lookup."""
    lookup = load_authorities(spark, data_dir, unique_keys=True)
    return authority_code.suggest_codes(load_latest_list(spark, data_dir), lookup)


def learn_billing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider's billing similarity to excluded providers, to help prioritize audits."""
    return billing_risk.compute_risk_scores(
        load_latest_list(spark, data_dir), load(spark, data_dir, "claims")
    )


def forecast_monthly_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new exclusions per provider category for the next year and backtest the past year."""
    return forecast.forecast_monthly_counts(load_latest_list(spark, data_dir))


def link_lists_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each regional record without an NPI match to its most likely national record."""
    regional_records = list_linkage.get_regional_records(
        *load_downloads(spark, data_dir)
    )
    return list_linkage.link_to_national_list(
        regional_records, load_latest_list(spark, data_dir)
    )
