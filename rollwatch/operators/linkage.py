"""Unsupervised record linkage (Fellegi and Sunter, 1969) without materializing record pairs.

The model needs the number of left-right pairs that agree on exactly each set of fields. Pairs
that agree on *at least* a set of fields are counted by grouping both sides on those fields and
multiplying the group sizes; exact counts follow by subtraction. This covers every pair, so no
blocking rule can miss a match, and a common surname aggregates to a single row.

A field may have several agreement levels: columns ranging from the exact value to increasingly
coarse keys, such as a name and its phonetic code. A *pattern* lists the finest level of each
field on which a pair agrees.
"""

import math
import warnings
from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    struct,
)

from rollwatch.errors import ConvergenceWarning
from rollwatch.functions.rows import concat_length_prefixed, explode_rows
from rollwatch.operators.joins import lookup_join

Field = str | tuple[str, ...]
Pattern = tuple[str, ...]

_FITTING_TOLERANCE = 1e-9
_INITIAL_AGREEMENT_PROBABILITY = 0.9


def count_agreement_patterns(
    left: DataFrame, right: DataFrame, fields: Sequence[Field]
) -> dict[Pattern, int]:
    """Count the pairs of distinct rows with each exact agreement pattern of the string ``fields``.

    Nulls never match.
    """
    patterns = [
        tuple(filter(None, combination))
        for combination in _get_level_combinations(fields)
    ]
    columns = [level for field in fields for level in _levels(field)]
    tagged_left = left.select(*columns, lit(True).alias("is_left"))
    combined = tagged_left.union(right.select(*columns, lit(False))).distinct()
    pair_count = count_if("is_left").cast("decimal(19)") * count_if(~col("is_left"))
    key_counts = (
        _explode_pattern_keys(combined, patterns)
        .groupBy("pattern", "key")
        .agg(pair_count.alias("n"))
    )
    inclusive_counts = dict(key_counts.groupBy("pattern").sum("n").collect())
    exact_counts: dict[Pattern, int] = {}
    for index, pattern in enumerate(patterns):
        stricter_patterns = (
            p for p in exact_counts if set(pattern) <= _get_implied_levels(p, fields)
        )
        exact_counts[pattern] = int(inclusive_counts.get(index, 0)) - sum(
            map(exact_counts.get, stricter_patterns)
        )
    return exact_counts


def estimate_match_probabilities(
    counts: Mapping[Pattern, int], fields: Sequence[Field], most_steps: int = 20_000
) -> dict[Pattern, float]:
    """Estimate the match probability of each pattern from ``count_agreement_patterns``.

    Expectation-maximization fits each field's agreement rates among matches and non-matches,
    assuming the fields are conditionally independent. Emits a ``ConvergenceWarning`` if the fit
    does not converge within ``most_steps`` iterations.

    Errors in true matches are correlated in practice, so the fit overestimates the matches of
    some weak patterns. Each probability is therefore capped at the fraction of the pattern's
    pairs that chance agreement does not explain.
    """
    probabilities = {
        pattern: _INITIAL_AGREEMENT_PROBABILITY * (2 * len(pattern) > len(fields))
        for pattern in counts
    }
    for _ in range(most_steps):
        matches = _compute_expected_pair_counts(
            {p: counts[p] * probabilities[p] for p in counts}, fields
        )
        non_matches = _compute_expected_pair_counts(
            {p: counts[p] * (1 - probabilities[p]) for p in counts}, fields
        )
        previous = probabilities
        probabilities = {
            p: matches[p] / (matches[p] + non_matches[p]) if matches[p] else 0.0
            for p in counts
        }
        if (
            max(abs(probabilities[p] - previous[p]) for p in counts)
            < _FITTING_TOLERANCE
        ):
            break
    else:
        warnings.warn(
            f"Match weights still moved after {most_steps} steps", ConvergenceWarning, 2
        )
    upper_bounds = {p: max(0.0, 1 - non_matches[p] / max(counts[p], 1)) for p in counts}
    return {p: min(probabilities[p], upper_bounds[p]) for p in counts}


def find_best_links(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    probabilities: Mapping[Pattern, float],
    threshold: float = 0.5,
) -> DataFrame:
    """Link each left row to its most likely right row, if the probability exceeds ``threshold``.

    Returns both ids, ``agreed_on``, ``match_probability`` and ``candidate_count``, the
    number of right rows tied on the best pattern. Ties are broken by the smallest id.
    """
    ranked = sorted(
        probabilities, key=lambda p: (probabilities[p], len(p)), reverse=True
    )
    patterns = [p for p in ranked if p and probabilities[p] > threshold] or ranked[:1]
    candidates = (
        _explode_pattern_keys(right, patterns)
        .groupBy("pattern", "key")
        .agg(F.min(right_id).alias(right_id), count("*").alias("candidate_count"))
    )
    left_keys = _explode_pattern_keys(left, patterns).select(left_id, "pattern", "key")
    best_matches = (
        lookup_join(left_keys, candidates, ["pattern", "key"])
        .groupBy(left_id)
        .agg(F.min(struct("pattern", right_id, "candidate_count")).alias("best"))
    )
    pattern_array = array(*(lit(list(pattern)) for pattern in patterns))
    probability_array = lit([probabilities[pattern] for pattern in patterns])
    return best_matches.select(
        left_id,
        f"best.{right_id}",
        get(pattern_array, "best.pattern").alias("agreed_on"),
        get(probability_array, "best.pattern").alias("match_probability"),
        "best.candidate_count",
    ).filter(col("match_probability") > threshold)


def _explode_pattern_keys(df: DataFrame, patterns: Iterable[Pattern]) -> DataFrame:
    """Explode each row by pattern into a ``pattern`` index and join ``key``, dropping null keys."""
    keys = (
        {"pattern": lit(i), "key": concat_length_prefixed(pattern)}
        for i, pattern in enumerate(patterns)
    )
    return df.select("*", explode_rows(*keys)).filter(isnotnull("key"))


def _levels(field: Field) -> tuple[str, ...]:
    return (field,) if isinstance(field, str) else field


def _get_level_combinations(fields: Sequence[Field]) -> list[tuple[str | None, ...]]:
    """Return every combination of one level or ``None`` per field, stricter agreement first."""
    return list(product(*([*_levels(field), None] for field in fields)))


def _get_implied_levels(pattern: Pattern, fields: Sequence[Field]) -> set[str]:
    """Return the levels in ``pattern`` plus all coarser levels of the same fields."""
    implied_by_level = {
        levels[i]: levels[i:]
        for levels in map(_levels, fields)
        for i in range(len(levels))
    }
    return {implied for level in pattern for implied in implied_by_level[level]}


def _compute_expected_pair_counts(
    pair_counts: dict[Pattern, float], fields: Sequence[Field]
) -> dict[Pattern, float]:
    """Return the expected pair count per pattern, assuming the fields agree independently."""
    total = sum(pair_counts.values())
    patterns = {
        combination: tuple(filter(None, combination))
        for combination in _get_level_combinations(fields)
    }
    # A pseudocount of 0.5 per level keeps rates away from 0 and 1, where the fit would get stuck.
    marginals = [dict.fromkeys([*_levels(field), None], 0.5) for field in fields]
    for combination, pattern in patterns.items():
        for marginal, level in zip(marginals, combination):
            marginal[level] += pair_counts[pattern]
    scale = total / math.prod(sum(marginal.values()) for marginal in marginals)
    return {
        pattern: scale * math.prod(map(dict.get, marginals, combination))
        for combination, pattern in patterns.items()
    }
