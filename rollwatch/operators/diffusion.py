"""Score diffusion from seed nodes over a weighted, undirected graph."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from rollwatch.functions.rows import explode_rows
from rollwatch.operators.joins import FactTable
from rollwatch.sources.workspace import materialize

_SWEEP_STEPS = 10


def diffuse_scores(
    edges_df: DataFrame, seeds_df: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Solve score = (mark + weighted mean of the neighbours' scores) / 2 for all nodes with edges.

    ``edges_df`` has ``a``, ``b`` and ``weight``, one row per pair; ``seeds_df`` has the distinct
    values of ``node`` whose mark is 1 rather than 0. Returns ``node``, ``is_marked``,
    ``neighbour_count`` and a ``score`` within ``tolerance`` of the solution.

    Each step is one join and one sum, so the neighbours of a high-degree node are never collected.
    Chebyshev step sizes need half as many steps as plain averaging. Each sweep ends with one
    unit step, which halves the error, so its change in the scores bounds the remaining error.

    The edges are shuffled once and stay cached throughout. A step shuffles only the scores and
    each task's partial sums, of which there is at most one per directed edge.
    """
    a, b = col("a"), col("b")
    directions = explode_rows({"node": a, "neighbour": b}, {"node": b, "neighbour": a})
    directed_df = materialize(edges_df, "links").frame.select(directions, "weight")
    marks_df = seeds_df.select("node", lit(1.0).alias("mark"))
    degrees_df = directed_df.groupBy("node").agg(
        count("*").alias("neighbour_count"), F.sum("weight").alias("weight")
    )
    nodes_df = materialize(
        degrees_df.join(marks_df, "node", "left").na.fill({"mark": 0.0}), "nodes"
    ).frame
    # A self-loop carries each node's mark, total weight and score into the same aggregation.
    self_loops_df = nodes_df.select(
        "node", col("node").alias("neighbour"), "weight", "mark"
    )
    graph = FactTable(
        directed_df.unionByName(self_loops_df, allowMissingColumns=True), ["neighbour"]
    )

    scores_df = nodes_df.select("node", (col("mark") / 2).alias("score"))
    stored_scores = None
    # Partial sums compress better in the shuffle when each task emits them sorted.
    with graph.pinned(order="node") as join_edges:
        while True:
            for step_size in _compute_step_sizes():
                scores_df = _step(join_edges, scores_df, step_size)
            previous_scores, stored_scores = stored_scores, materialize(
                scores_df, "scores"
            )
            scores_df = stored_scores.frame
            if previous_scores:
                previous_scores.discard()
            if scores_df.filter(F.abs("change") > tolerance).isEmpty():
                break
    return nodes_df.join(scores_df, "node").select(
        "node",
        (col("mark") > 0).alias("is_marked"),
        "neighbour_count",
        least(greatest("score", lit(0.0)), lit(1.0)).alias("score"),
    )


def _compute_step_sizes() -> list[float]:
    # Reciprocals of the Chebyshev nodes on [1/2, 3/2], which contains the system's eigenvalues.
    angles = (math.pi * (step + 0.5) / _SWEEP_STEPS for step in range(_SWEEP_STEPS))
    return [*(1 / (1 + math.cos(angle) / 2) for angle in angles), 1.0]


def _step(
    join_edges: Callable[[DataFrame], DataFrame], scores_df: DataFrame, length: float
) -> DataFrame:
    messages_df = join_edges(scores_df.selectExpr("node AS neighbour", "score"))
    own_score = "if(mark IS NULL, 0, score)"
    residual = "if(mark IS NULL, score / 2, mark / 2 - score)"
    total_weight = "max(if(mark IS NULL, NULL, weight))"
    return messages_df.groupBy("node").agg(
        expr(
            f"sum(weight * ({own_score} + {length}D * {residual})) / {total_weight} AS score"
        ),
        expr(f"sum(weight * {residual}) / {total_weight} AS change"),
    )
