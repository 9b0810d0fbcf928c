"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rollwatch.operators.joins import lookup_join
from rollwatch.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges_df`` (columns ``a`` and ``b``).

    A component is labelled with one of its node ids. Each iteration relabels every node with
    its best-ranked neighbour and drops the resulting self-loops, so the graph shrinks.
    Ranking by a fresh hash contracts even a long chain in a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Alternate
    iterations rank by id instead, which collapses a star around its smallest node in one step.
    """
    label_history = []
    stored_edges = materialize(edges_df.select("a", "b"), "links")
    for iteration in count():
        edges_df = stored_edges.frame
        labels = materialize(
            _find_best_neighbours(edges_df, iteration), "component_names"
        )
        label_history.append(labels)
        for endpoint in ("a", "b"):
            edges_df = _relabel_nodes(
                edges_df, endpoint, labels.frame, labels.byte_size
            )
        cross_edges_df = edges_df.filter(col("a") != col("b"))
        canonical_df = cross_edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        previous_edges = stored_edges
        stored_edges = materialize(canonical_df.distinct(), "links")
        previous_edges.discard()
        if stored_edges.frame.isEmpty():
            break
    stored_edges.discard()
    next_labels = label_history.pop()
    components_df = next_labels.frame
    for labels in reversed(label_history):
        components_df = _relabel_nodes(
            labels.frame, "component", components_df, next_labels.byte_size
        )
        next_labels = labels
    return components_df


def _find_best_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    def rank(node: Column) -> Column:
        return xxhash64(node, lit(iteration)) if iteration % 2 else node

    a, b = col("a"), col("b")
    best_endpoint = when(rank(a) < rank(b), a).otherwise(b).alias("better")
    endpoints_df = edges_df.select(explode(array(a, b)).alias("node"), best_endpoint)
    return endpoints_df.groupBy("node").agg(
        min_by("better", rank(col("better"))).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, byte_size: int
) -> DataFrame:
    joined_df = lookup_join(
        df, labels_df.toDF(column, "_name"), [column], "left", byte_size=byte_size
    )
    return joined_df.withColumn(column, coalesce("_name", column)).drop("_name")
