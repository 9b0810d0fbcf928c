"""Suggest a record's legal authority code from its provider type, using naive Bayes.

The model is a table of counts per feature and code, so it scales to any number of features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    isnull,
    lit,
    log,
    log1p,
    size,
    struct,
    trim,
    when,
)

from rollwatch.functions.text import folded
from rollwatch.operators.joins import enrich, lookup_join
from rollwatch.sources.workspace import materialize

HOLD_OUT_ONE_IN = 5
_SMOOTHING = 0.25


def suggest_codes(exclusions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predict the most likely ``lookup`` key for each record. Lookup keys must be unique.

    ``row_use`` marks each row as 'training', 'unmatched' (needs a suggestion) or 'held_out'
    (used to measure accuracy). If there are no training rows, the suggestion falls back to
    the smallest lookup key.
    """
    data_split = (
        when(isnull("ssa_num"), "unmatched")
        .when(col("record_id") % HOLD_OUT_ONE_IN == 0, "held_out")
        .otherwise("training")
    )
    features_df = enrich(exclusions, lookup, "excltype").select(
        "record_id",
        data_split.alias("row_use"),
        "excltype",
        _extract_features().alias("traits"),
    )
    examples = materialize(features_df, "code_examples").frame
    training_df = examples.filter(col("row_use") == "training")
    if training_df.isEmpty():
        min_key = lookup.agg(F.min("excltype")).scalar()
        return examples.drop("traits").withColumn("suggested_excltype", min_key)
    predictions = _predict_codes(examples.select("traits").distinct(), training_df)
    return lookup_join(examples, predictions, ["traits"]).drop("traits")


def _predict_codes(feature_sets: DataFrame, training_df: DataFrame) -> DataFrame:
    """Predict ``suggested_excltype`` per distinct ``traits`` array; ties go to the smallest code.

    A code's score is a baseline that treats all features as unseen, plus a gain for each feature
    observed with it. Only codes that co-occur with a feature, and the code with the highest
    baseline, therefore need to be scored.
    """
    feature = explode("traits").alias("trait")
    counts = (
        training_df.select("excltype", feature).groupBy("trait", "excltype").count()
    )
    counts = materialize(counts, "trait_counts")
    vocab_size = counts.frame.select("trait").distinct().count()
    record_count = count("*")
    feature_count = F.sum(size("traits"))
    base_score = log(record_count) - feature_count / record_count * log(
        feature_count / _SMOOTHING + vocab_size
    )
    codes = materialize(
        training_df.groupBy("excltype").agg(_to_decimal(base_score).alias("base")),
        "codes",
    )

    gain = _to_decimal(log1p(col("count") / _SMOOTHING)).alias("gain")
    exploded_features = feature_sets.select("traits", feature)
    matched_counts = lookup_join(
        exploded_features, counts.frame, ["trait"], byte_size=counts.byte_size
    )
    default_code = codes.frame.orderBy(desc("base"), "excltype").first().excltype
    gains = (
        matched_counts.select("traits", "excltype", gain)
        .union(feature_sets.select("traits", lit(default_code), lit(0)))
        .groupBy("traits", "excltype")
        .agg(F.sum("gain").alias("gain"))
    )
    best_code = F.min(struct(-col("base") - col("gain"), "excltype")).excltype
    scored = lookup_join(gains, codes.frame, ["excltype"], byte_size=codes.byte_size)
    return scored.groupBy("traits").agg(best_code.alias("suggested_excltype"))


def _to_decimal(score: Column) -> Column:
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    return score.cast("decimal(18,10)")


def _extract_features() -> Column:
    # State and dates are left out: cross-validation showed that they only add noise.
    return array(
        concat(lit("specialty:"), folded("specialty")),
        concat(lit("category:"), folded("category")),
        when(trim("busname") != "", "business").otherwise("person"),
    )
