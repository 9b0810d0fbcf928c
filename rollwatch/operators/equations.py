"""Shared fixed-point iteration for operators that traverse directed edges from source nodes.

Each ``node`` has one equation, stored in a table of *terms*. A term is either resolved
(``parent`` is null) or open (it still depends on a parent). Each iteration propagates resolved
values along one edge. A parent with at most two open terms is also substituted by those terms,
which doubles the path length an iteration covers. Chains and simple cycles therefore converge
in a logarithmic number of iterations, without enumerating node pairs. Iteration continues until
nothing changes; there is no depth limit. Nodes that no open term references are pruned from
the working set, so later iterations only process what is still open.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from rollwatch.functions.sizes import estimate_fixed_row_bytes
from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import materialize

# An open term references two nodes, so above this ratio pruning at least halves the table.
_TERMS_PER_OPEN_TERM = 6


class Terms(NamedTuple):
    """The input terms of iteration ``step``, with an upper bound (``most``) on their row count."""

    frame: DataFrame
    most: int
    step: int


def build_initial_terms(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Build one term per edge, excluding edges into a source.

    An edge out of a source gives a resolved term that records that node in ``source``.
    """
    stored_sources = materialize(sources_df.select("node"), "sources")
    filtered_edges_df = lookup_join(
        edges_df,
        stored_sources.frame,
        ["node"],
        "left_anti",
        byte_size=stored_sources.byte_size,
    )
    parents_df = stored_sources.frame.select(
        col("node").alias("parent"), col("node").alias("source")
    )
    terms_df = lookup_join(
        filtered_edges_df,
        parents_df,
        ["parent"],
        "left",
        byte_size=2 * stored_sources.byte_size,
    )
    return terms_df.withColumn("parent", when(isnull("source"), col("parent")))


def iterate_until_converged(
    terms_df: DataFrame, step_fn: Callable[[Terms], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` until no term is ``changed`` or none is open, then return all terms."""
    stored_terms = materialize(terms_df, "terms")
    converged_dfs = []
    for step in count(1):
        terms_df = stored_terms.frame
        counts_df = terms_df.agg(F.count("*"), count_if(is_open()), count_if("changed"))
        n_terms, n_open, n_changed = counts_df.first()
        if not n_open or not n_changed:
            break
        if n_terms > _TERMS_PER_OPEN_TERM * n_open:
            open_df = terms_df.filter(is_open())
            resolved_df = terms_df.filter(~is_open())
            active_nodes_df = open_df.select(
                explode(array("node", "parent")).alias("node")
            ).distinct()
            converged_dfs.append(
                materialize(
                    resolved_df.join(active_nodes_df, "node", "left_anti"), "settled"
                ).frame
            )
            terms_df = open_df.unionByName(
                resolved_df.join(active_nodes_df, "node", "left_semi")
            )
        previous_terms = stored_terms
        stored_terms = materialize(step_fn(Terms(terms_df, n_terms, step)), "terms")
        previous_terms.discard()
    return reduce(DataFrame.unionByName, converged_dfs, terms_df)


def is_open() -> Column:
    """Return whether a term still depends on a parent."""
    return isnotnull("parent")


def open_term_aggregates(*fields: str) -> list[Column]:
    """Build aggregates that count a node's open terms and capture up to two of them."""
    term = when(is_open(), struct("parent", *fields))
    open_count = count_if(is_open())
    return [
        open_count.alias("open_count"),
        F.min(term).alias("first"),
        when(open_count > 1, F.max(term)).alias("second"),
    ]


def has_few_open_terms() -> Column:
    """Return whether ``open_term_aggregates`` captured every open term, allowing substitution."""
    return col("open_count") <= 2


def join_parent_summaries(terms: Terms, summaries_df: DataFrame) -> DataFrame:
    """Join open terms to their parent's summary, dropping those whose parent has no terms."""
    return lookup_join(
        terms.frame.filter(is_open()),
        summaries_df.withColumnRenamed("node", "parent"),
        ["parent"],
        byte_size=terms.most * estimate_fixed_row_bytes(summaries_df.schema),
    )
