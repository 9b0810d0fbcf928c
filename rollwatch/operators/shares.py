"""Ownership share propagation through a graph with cycles. See ``equations`` for the algorithm."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from rollwatch.operators.components import connected_components
from rollwatch.operators.equations import (
    Terms,
    build_initial_terms,
    has_few_open_terms,
    is_open,
    open_term_aggregates,
    iterate_until_converged,
    join_parent_summaries,
)
from rollwatch.operators.joins import lookup_join
from rollwatch.operators.knots import solve_capped_shares
from rollwatch.shipping import ship_library
from rollwatch.sources.workspace import materialize

_TOLERANCE = 1e-12
# Prevents a positive share from underflowing to zero when multiplied by many small weights.
_MIN_SHARE = 1e-300
_ITERATIONS_BETWEEN_SOLVES = 8


def compute_source_shares(
    edges: DataFrame, sources: DataFrame, knot_terms: int = 2**20
) -> DataFrame:
    """Return ``node`` and ``share`` for each non-source node reachable from a source.

    ``edges`` must also have a positive ``weight``. Sources have a share of 1. Any other share is
    the weighted sum of the parents' shares, capped at 1. If cycles allow multiple solutions,
    the least fixed point is returned.

    Nodes that almost fully own each other would take thousands of iterations to converge, so
    unresolved components are periodically solved directly, each within one task. ``knot_terms``
    limits component size to bound task memory; larger components iterate to the same result.
    """

    def run_iteration(terms: Terms) -> DataFrame:
        should_solve = terms.step % _ITERATIONS_BETWEEN_SOLVES == 0
        return (
            _solve_components(terms.frame, knot_terms)
            if should_solve
            else _extend_shares(terms)
        )

    flow = when(is_open(), 0.0).otherwise(col("weight"))
    terms = build_initial_terms(edges, sources).withColumns(
        {"flow": flow, "changed": ~is_open()}
    )
    converged = iterate_until_converged(_sum_terms(terms), run_iteration)
    return _summarize_shares(converged).where(col("share") > 0).select("node", "share")


def _sum_terms(terms: DataFrame) -> DataFrame:
    """Sum terms by node and parent. ``flow`` is the part of the weight traced to sources so far."""
    return terms.groupBy("node", "parent").agg(
        F.sum("weight").alias("weight"),
        F.sum("flow").alias("flow"),
        bool_or("changed").alias("changed"),
    )


def _summarize_shares(terms: DataFrame) -> DataFrame:
    """Compute each node's current ``share`` and an ``is_final`` flag."""
    node_totals = terms.groupBy("node").agg(
        F.sum("flow").alias("share"),
        F.sum(when(~is_open(), col("flow"))).alias("known"),
        (F.sum("weight") <= 1 + _TOLERANCE).alias("never_capped"),
        *open_term_aggregates("weight", "flow"),
    )
    # A cycle reduced to a single self-loop can be solved as a geometric series.
    has_only_self_loop = (col("open_count") == 1) & (col("first.parent") == col("node"))
    series_sum = col("known") / greatest(
        1 - col("first.weight"), "known", lit(_MIN_SHARE)
    )
    share = least(coalesce(when(has_only_self_loop, series_sum), "share"), lit(1.0))
    is_final = (col("open_count") == 0) | has_only_self_loop | (share == 1)
    return node_totals.withColumns({"share": share, "is_final": is_final})


def _extend_shares(terms: Terms) -> DataFrame:
    weight = col("weight")
    share = col("share")
    is_final = col("is_final")
    can_substitute = ~is_final & has_few_open_terms() & col("never_capped")

    def apply_weight(amount: Column) -> Column:
        clamped = greatest(weight * amount, lit(_MIN_SHARE))
        return when(amount > 0, clamped).otherwise(0.0)

    def build_term(parent: Column, term_weight: Column, term_flow: Column) -> Column:
        return struct(
            parent.alias("parent"),
            apply_weight(term_weight).alias("weight"),
            apply_weight(term_flow).alias("flow"),
        )

    def substitute_term(term: Column) -> Column:
        return when(
            can_substitute, build_term(term["parent"], term["weight"], term["flow"])
        )

    known_share = when(is_final, share).when(can_substitute, col("known"))
    successors = array(
        build_term(lit(None), known_share, known_share),
        substitute_term(col("first")),
        substitute_term(col("second")),
        when(~is_final & ~can_substitute, build_term(col("parent"), lit(1.0), share)),
    )
    flow = col("flow")
    changed = when(flow > 0, weight * share > flow * (1 + _TOLERANCE)).otherwise(
        share > 0
    )
    extended_terms = (
        join_parent_summaries(terms, _summarize_shares(terms.frame))
        .select("node", changed.alias("changed"), successors.alias("successors"))
        .select("node", "changed", inline("successors"))
        .where(weight > 0)
    )
    resolved_terms = terms.frame.where(~is_open()).withColumn("changed", lit(False))
    return _sum_terms(resolved_terms.unionByName(extended_terms))


def _solve_components(terms: DataFrame, max_terms: int) -> DataFrame:
    """Replace the terms of each component connected by open terms with its solved shares.

    Oversized components are first pruned of the acyclic branches downstream of their cycles. The
    cycles do not depend on those branches, and later iterations propagate the result to them.
    """
    edges = terms.where(is_open()).selectExpr("node AS a", "parent AS b")
    members = _find_small_components(edges, max_terms)
    oversized = lookup_join(edges, members.toDF("a", "component"), ["a"], "left_anti")
    if not oversized.isEmpty():
        members = members.union(
            _find_small_components(_prune_acyclic_branches(oversized), max_terms)
        )
    labeled_terms = lookup_join(terms, members, ["node"], "left")
    ship_library(terms.sparkSession)
    solved = (
        labeled_terms.where(isnotnull("component"))
        .withColumns({"other": coalesce("parent", "node"), "is_open": is_open()})
        .groupBy("component")
        .applyInPandas(_solve_component, "node bigint, flow double")
        .withColumns({"weight": col("flow"), "changed": lit(True)})
    )
    unsolved = labeled_terms.where(isnull("component")).select(*terms.columns)
    return unsolved.unionByName(solved, allowMissingColumns=True)


def _find_small_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Return ``node`` and ``component`` for connected components of at most ``max_edges`` edges."""
    degrees = edges.groupBy(col("a").alias("node")).count()
    members = materialize(
        connected_components(edges).join(degrees, "node", "left"), "knots"
    ).frame
    component_sizes = members.groupBy("component").agg(F.sum("count").alias("links"))
    small_components = component_sizes.where(col("links") <= max_edges)
    return members.join(small_components, "component", "left_semi").select(
        "node", "component"
    )


def _prune_acyclic_branches(edges: DataFrame) -> DataFrame:
    """Keep only the edges of nodes that are in a cycle or upstream of one."""
    current = materialize(edges, "links")
    while True:
        parents = current.frame.select(col("b").alias("a")).distinct()
        pruned = materialize(current.frame.join(parents, "a", "left_semi"), "links")
        has_converged = pruned.frame.count() == current.frame.count()
        current.discard()
        if has_converged:
            return pruned.frame
        current = pruned


def _solve_component(terms_pdf: pd.DataFrame) -> pd.DataFrame:
    node_ids = np.union1d(terms_pdf.node, terms_pdf.other)
    node_idx = np.searchsorted(node_ids, terms_pdf.node)
    parent_idx = np.searchsorted(node_ids, terms_pdf.other)
    known_shares = np.bincount(
        node_idx, terms_pdf.weight * ~terms_pdf.is_open, len(node_ids)
    )
    weights = (terms_pdf.weight * terms_pdf.is_open).to_numpy()
    shares, reachable = solve_capped_shares(known_shares, node_idx, parent_idx, weights)
    return pd.DataFrame({"node": node_ids, "flow": shares.clip(_MIN_SHARE, 1)})[
        reachable
    ]
