"""PageRank by power iteration with extrapolation.

Teleportation adds the same amount to every node, so the scores are proportional to the solution of score = 1 + inflow.
An estimate's residual is propagated along the edges step by step, and plain power iteration sums the resulting flows.
That takes over a hundred shuffles for ten digits of precision. Here each pass of a few steps instead weights the flows
to minimize the residual, which takes a quarter of the steps. See Sidi, "Vector extrapolation methods with applications
to solution of large systems of equations and to PageRank computations" (2008).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.frames import sum_or_zero, union_all
from spokehouse.operators.lookup import lookup
from spokehouse.sources.scratch import materialize

STEPS_PER_PASS = 12


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_pass: int = STEPS_PER_PASS,
) -> DataFrame:
    """Compute the `score` of each `node`: its stationary probability under a random walk with teleportation.

    `edges` has one row per `source` and `target`, both in `nodes`, with a positive `weight`. Dangling nodes (those
    without outgoing edges) always teleport. The L1 error of the scores is at most `tolerance`.
    """
    transitions = materialize(_build_transition_edges(nodes, edges, damping))
    flow_cols = [f"flow_{step}" for step in range(steps_per_pass + 1)]
    estimate = nodes.select(
        "node", F.lit(0.0).alias("score"), F.lit(1.0).alias(flow_cols[0])
    )
    while True:
        flows = materialize(_propagate_scores(estimate, transitions, flow_cols))
        # Keep plain power iteration as a candidate, so a pass never does worse than it would without extrapolation.
        candidates = [
            _score_and_residual(flow_cols, np.ones(steps_per_pass)),
            _score_and_residual(
                flow_cols, _solve_least_squares_weights(flows, flow_cols)
            ),
        ]
        metrics = (
            F.struct(sum_or_zero(F.abs(residual)), sum_or_zero(score))
            for score, residual in candidates
        )
        (error, mass), (score, residual) = min(
            zip(flows.agg(*metrics).first(), candidates), key=lambda pair: pair[0]
        )
        if 2 * error <= tolerance * (1 - damping) * mass:
            return flows.select("node", F.try_divide(score, F.lit(mass)).alias("score"))
        estimate = flows.select(
            "node", score.alias("score"), residual.alias(flow_cols[0])
        )


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability, `share`, and add a self-loop with a null share per node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = damping * F.col("weight") / F.col("outgoing")
    transitions = lookup(edges, out_weights, "source").select(
        "source", "target", share.alias("share")
    )
    return union_all(
        [
            transitions,
            nodes.select(F.col("node").alias("source"), F.col("node").alias("target")),
        ]
    )


def _propagate_scores(
    estimate: DataFrame, transitions: DataFrame, flow_cols: Sequence[str]
) -> DataFrame:
    """Add one inflow column per step. The null-share self-loops carry each node's existing columns forward."""
    for previous_col, next_col in pairwise(flow_cols):
        passthrough = (
            F.expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
            for name in estimate.columns[1:]
        )
        estimate = (
            transitions.join(estimate.withColumnRenamed("node", "source"), "source")
            .groupBy(F.col("target").alias("node"))
            .agg(
                *passthrough,
                sum_or_zero(F.col("share") * F.col(previous_col)).alias(next_col),
            )
        )
    return estimate


def _residual_coefficients(weights: np.ndarray) -> np.ndarray:
    """Return each flow's residual coefficient after all but the last are added to the scores with these weights."""
    return np.append(1.0, weights) - np.append(weights, 0.0)


def _score_and_residual(
    flow_cols: Sequence[str], weights: np.ndarray
) -> tuple[Column, Column]:
    """Build the score and residual expressions for the given weights."""

    def weighted_sum(factors: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{factor!r}D * {name}"
                for factor, name in zip(factors.tolist(), flow_cols)
            )
        )

    return F.col("score") + weighted_sum(weights), weighted_sum(
        _residual_coefficients(weights)
    )


def _solve_least_squares_weights(
    flows: DataFrame, flow_cols: Sequence[str]
) -> np.ndarray:
    """Find the weights that minimize the squared residual. Only the flows' Gram matrix is collected to the driver."""
    gram = np.zeros((len(flow_cols), len(flow_cols)))
    exploded = flows.select(
        *flow_cols, F.posexplode(F.array(*flow_cols)).alias("step", "flow")
    )
    for step, *sums in (
        exploded.groupBy("step")
        .agg(*(F.expr(f"sum(flow * {name})") for name in flow_cols))
        .collect()
    ):
        gram[step] = sums

    unit_weights = np.ones(len(flow_cols) - 1)
    diff_matrix = np.diff(np.eye(len(flow_cols)), axis=0)
    correction, *_ = np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T,
        diff_matrix @ gram @ _residual_coefficients(unit_weights),
        rcond=None,
    )
    return unit_weights - correction
