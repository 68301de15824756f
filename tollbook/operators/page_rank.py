"""Weighted PageRank using iterative joins, with a proven error bound on every score.

The scores are proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no special
handling for dangling nodes. Any ``x`` solves that equation exactly if each node's constant 1 is replaced
by ``1 - residual``, where ``residual`` is what one more iteration would add to it, and the solution is
monotonic in those terms. So once they differ by a factor of at most ``1 + tolerance``, every score is
within that factor of its converged value.

Plain iteration converges slowly, so every few steps the iterates are linearly combined to minimize the
residual (reduced rank extrapolation; see Sidi, "Vector Extrapolation Methods with Applications to
Solution of Large Systems of Equations and to PageRank Computations", 2008). This halves the iteration count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tollbook.operators.joins import with_group_totals
from tollbook.sources.workspace import LoopState, materialize

_EDGES_PER_SHARD = 100_000
_STEPS_PER_EXTRAPOLATION = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(node, score)`` for ``(source, target, weight)`` edges with positive weights; scores sum to 1."""
    transitions = materialize(_build_transition_edges(edges, damping))
    max_shards = transitions.agg(F.max("shards")).first()[0]
    ranks = transitions.filter("own").select("node", "shards", lit(1.0).alias("x0"))
    if max_shards is None:
        return ranks.select("node", col("x0").alias("score"))

    # If no node is sharded, each iteration's output is already partitioned for the next join.
    join_keys = ["node", "shard"] if max_shards > 1 else ["node"]
    iterates = [col(f"x{step}") for step in range(_STEPS_PER_EXTRAPOLATION + 1)]
    residuals = [after - before for before, after in zip(iterates, iterates[1:])]
    state = LoopState()
    while True:
        # The iterations between extrapolations form one query, so they reuse one shuffle of the edges.
        for step in range(_STEPS_PER_EXTRAPOLATION):
            ranks = _run_iteration(transitions.drop("shards"), ranks, join_keys, step)
        ranks = state.store(ranks)
        weights = _solve_extrapolation_weights(ranks, residuals)
        estimate = _weighted_sum(iterates[:-1], weights)
        residual = _weighted_sum(residuals, weights)
        low, high, total, improvement = ranks.agg(
            F.min(1 - residual),
            F.max(1 - residual),
            F.sum(estimate),
            F.sum(F.abs(residuals[-1]) - F.abs(residual)),
        ).first()
        if 0 < high <= low * (1 + tolerance):
            return ranks.select("node", (estimate / total).alias("score"))
        # Plain iteration always reduces the L1 residual, so continuing from the better estimate must terminate.
        next_estimate = (
            _weighted_sum(iterates[1:], weights) if improvement > 0 else iterates[-1]
        )
        ranks = ranks.select("node", "shards", next_estimate.alias("x0"))


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of its source's rank that each edge carries, sharding the edges of high-degree nodes.

    Every node also gets a zero-weight self-loop, flagged ``own``, that carries its earlier iterates forward.
    """
    self_loops = [
        struct(
            col(endpoint).alias("source"),
            col(endpoint).alias("target"),
            lit(0).alias("weight"),
        )
        for endpoint in ("source", "target")
    ]
    all_edges = edges.select(
        inline(array(struct("source", "target", "weight"), *self_loops))
    )
    merged = materialize(
        all_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    totals = with_group_totals(
        merged,
        ["source"],
        "target",
        leaving=(F.sum, col("weight")),
        degree=(F.sum, lit(1)),
    )
    num_shards = ceil(col("degree") / _EDGES_PER_SHARD)
    return totals.select(
        col("source").alias("node"),
        pmod(xxhash64("target"), num_shards).alias("shard"),
        num_shards.alias("shards"),
        "target",
        (col("source") == col("target")).alias("own"),
        (damping * coalesce(try_divide("weight", "leaving"), lit(0.0))).alias("share"),
    )


def _run_iteration(
    transitions: DataFrame, ranks: DataFrame, join_keys: list[str], step: int
) -> DataFrame:
    """Compute the next iterate from ``x<step>`` and add it to ``ranks``, keeping the earlier iterates."""
    existing_cols = [
        F.max(when(col("own"), col(name))).alias(name)
        for name in ranks.columns
        if name != "node"
    ]
    if "shard" in join_keys:
        ranks = ranks.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    inflow = F.sum(col(f"x{step}") * col("share"))
    contributions = transitions.join(ranks.hint("shuffle_hash"), join_keys)
    return contributions.groupBy(col("target").alias("node")).agg(
        *existing_cols, (1 + inflow).alias(f"x{step + 1}")
    )


def _solve_extrapolation_weights(
    ranks: DataFrame, residuals: Sequence[Column]
) -> list[float]:
    """Solve for weights that sum to 1 and minimize the L2 norm of the combined ``residuals`` over all nodes."""
    *earlier, last = residuals
    deltas = [residual - last for residual in earlier]
    dot_products = ranks.agg(
        *(F.sum(delta * other) for delta in deltas for other in (*deltas, last))
    ).first()
    normal_equations = np.reshape(dot_products, (len(deltas), -1))
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], -normal_equations[:, -1], rcond=None
    )[0].tolist()
    return [*weights, 1 - sum(weights)]


def _weighted_sum(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(column * weight for column, weight in zip(columns, weights))
