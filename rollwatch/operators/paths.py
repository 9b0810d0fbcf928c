"""Multi-source shortest paths. See ``equations`` for the algorithm."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from rollwatch.operators.equations import (
    Terms,
    build_initial_terms,
    has_few_open_terms,
    is_open,
    open_term_aggregates,
    iterate_until_converged,
    join_parent_summaries,
)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` for each reachable non-source node.

    ``edges`` has ``parent`` and ``node`` columns, and ``sources`` has distinct ``node`` values.
    Ties on distance are broken by the smallest source.
    """
    terms = build_initial_terms(edges, sources).withColumns(
        {"hops": lit(1), "is_new": lit(True)}
    )
    converged = iterate_until_converged(_keep_shortest_terms(terms), _extend_paths)
    return converged.filter(~is_open()).select("node", "hops", "source")


def _keep_shortest_terms(terms: DataFrame) -> DataFrame:
    shortest = F.min(struct("hops", "source", "is_new")).alias("best")
    changed = (col("best.is_new") & ~is_open()).alias("changed")
    deduplicated = terms.groupBy("node", "parent").agg(shortest)
    return deduplicated.select("node", "parent", "best.hops", "best.source", changed)


def _extend_paths(terms: Terms) -> DataFrame:
    shortest_known = F.min(when(~is_open(), struct("hops", "source"))).alias("known")
    summaries = terms.frame.groupBy("node").agg(
        shortest_known, *open_term_aggregates("hops")
    )
    can_substitute = has_few_open_terms()

    def build_term(parent: Column, extra_hops: Column, source: Column) -> Column:
        hops = col("hops") + extra_hops
        return struct(
            parent.alias("parent"), hops.alias("hops"), source.alias("source")
        )

    null = lit(None)
    successors = array(
        build_term(null, col("known.hops"), col("known.source")),
        when(can_substitute, build_term(col("first.parent"), col("first.hops"), null)),
        when(
            can_substitute, build_term(col("second.parent"), col("second.hops"), null)
        ),
        when(~can_substitute, build_term(col("parent"), lit(0), null)),
    )
    extended_terms = (
        join_parent_summaries(terms, summaries)
        .select("node", inline(successors), lit(True).alias("is_new"))
        .filter(isnotnull("hops") & ~col("parent").eqNullSafe(col("node")))
    )
    resolved_terms = (
        terms.frame.filter(~is_open()).drop("changed").withColumn("is_new", lit(False))
    )
    return _keep_shortest_terms(resolved_terms.unionByName(extended_terms))
