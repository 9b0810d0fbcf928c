"""Train a classifier on past reviews to predict which screening alerts are true matches.

An alert pairs a ``provider_id`` with a ``record_id``. The model uses only field comparisons
as features, never the IDs.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, levenshtein, struct, substring, when

from rollwatch.functions.npi import is_usable_npi
from rollwatch.functions.text import blank_as_null, folded, normalize_text
from rollwatch.operators.classifier import fit_classifier, with_score
from rollwatch.operators.columns import coerce_dates
from rollwatch.operators.joins import lookup_join

_NAME_FIELDS = ("lastname", "firstname", "busname")
_COMPARISON_FIELDS = (
    *_NAME_FIELDS,
    "dob",
    "initial",
    "npi",
    "address",
    "zip",
    "statecode",
    "specialty",
)
_FUZZY_FIELDS = (*_NAME_FIELDS, "dob", "npi")
_MAX_EDIT_DISTANCE = 2

MATCH_FEATURES = (
    *(
        f"{outcome}_{field}"
        for field in _COMPARISON_FIELDS
        for outcome in ("same", "other")
    ),
    *(f"near_{field}" for field in _FUZZY_FIELDS),
)


def build_match_features(
    alerts: DataFrame, providers: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the alerts whose provider and record both exist, with ``MATCH_FEATURES`` added.

    A field missing on either side is neither an agreement nor a disagreement, so a missing
    NPI does not count against a match the way a mismatched one does.
    """
    alerted_records = lookup_join(
        records, alerts.select("record_id").distinct(), ["record_id"]
    )
    pairs = alerts.join(
        _normalize_for_comparison(providers, "provider_id", "enrolled"), "provider_id"
    ).join(
        _normalize_for_comparison(
            coerce_dates(alerted_records, ["dob"]), "record_id", "excluded"
        ),
        "record_id",
    )
    features: dict[str, Column] = {}
    for field in _COMPARISON_FIELDS:
        enrolled = col(f"enrolled.{field}")
        excluded = col(f"excluded.{field}")
        features[f"same_{field}"] = enrolled == excluded
        features[f"other_{field}"] = enrolled != excluded
        if field in _FUZZY_FIELDS:
            features[f"near_{field}"] = (
                levenshtein(enrolled, excluded, _MAX_EDIT_DISTANCE) > 0
            )
    return pairs.select(
        *alerts.columns,
        *(features[name].cast("double").alias(name) for name in MATCH_FEATURES),
    )


def train_match_model(alert_features: DataFrame, model_path: str) -> None:
    """Train on the alerts labeled in ``is_match`` and save the model to a path that must be new."""
    labeled = alert_features.filter(isnotnull("is_match"))
    fit_classifier(labeled, MATCH_FEATURES, "is_match").save(model_path)


def score_alerts(alert_features: DataFrame, model_path: str) -> DataFrame:
    """Add ``match_score`` to the alert features using a saved model."""
    model = LogisticRegressionModel.load(model_path)
    return with_score(alert_features, model, MATCH_FEATURES, "match_score")


def _normalize_for_comparison(
    df: DataFrame, id_column: str, struct_name: str
) -> DataFrame:
    values = {
        **{field: folded(field) for field in (*_NAME_FIELDS, "statecode", "specialty")},
        "dob": col("dob").cast("string"),
        "initial": substring(folded("midname"), 1, 1),
        "npi": when(is_usable_npi("npi"), col("npi")),
        "address": normalize_text("address"),
        "zip": substring("zip", 1, 5),
    }
    fields = (blank_as_null(values[field]).alias(field) for field in _COMPARISON_FIELDS)
    return df.select(id_column, struct(*fields).alias(struct_name))
