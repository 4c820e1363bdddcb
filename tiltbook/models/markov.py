"""Per-symbol Markov chain of transitions between imbalance states."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, expr, get, lit, posexplode

from tiltbook.functions.clock import SECOND_MS
from tiltbook.operators.timeline import bucket_by_hour_with_overlap, value_at_offset

STATE_BIN_EDGES = (-0.6, -0.2, 0.2, 0.6)


def compute_stationary_distribution(
    history: DataFrame, bin_edges: Sequence[float] = STATE_BIN_EDGES
) -> DataFrame:
    """Return the outgoing transition count and the self-transition and stationary probabilities per symbol and state.

    A state is the number of ``bin_edges`` at or below the imbalance. Add-one (Laplace) smoothing of the transition
    counts guarantees a unique stationary distribution.
    """
    n_states = len(bin_edges) + 1

    def to_state(col_name: str) -> Column:
        return sum((col(col_name) >= edge).cast("int") for edge in bin_edges)

    @arrow_udf("array<double>")
    def solve_stationary(counts: pa.Array) -> pa.Array:
        smoothed_counts = (
            counts.flatten().to_numpy().reshape(-1, n_states, n_states) + 1.0
        )
        transitions = smoothed_counts / smoothed_counts.sum(axis=2, keepdims=True)
        stationary_probs = np.linalg.solve(
            (np.eye(n_states) - transitions + 1).transpose(0, 2, 1), np.ones(n_states)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * n_states, stationary_probs.ravel()
        )

    counts_sql = ", ".join(
        f"count_if(move = {transition_id})"
        for transition_id in range(n_states * n_states)
    )
    chains = (
        bucket_by_hour_with_overlap(history, after=SECOND_MS)
        .withColumn("next", value_at_offset(1))
        .filter(col("is_own") & col("next").isNotNull())
        .withColumn("move", to_state("imbalance") * n_states + to_state("next"))
        .groupBy("symbol")
        .agg(expr(f"array({counts_sql})").alias("counts"))
        .select(
            "symbol",
            "counts",
            posexplode(solve_stationary("counts")).alias("state", "long_run_share"),
        )
    )
    outgoing_counts = F.slice("counts", col("state") * n_states + 1, n_states)
    n_outgoing = aggregate(
        outgoing_counts, lit(0).cast("bigint"), lambda total, count: total + count
    )
    self_transition_prob = (get(outgoing_counts, "state") + 1) / (n_outgoing + n_states)
    return chains.select(
        "symbol",
        "state",
        n_outgoing.alias("moves"),
        self_transition_prob.alias("stay_chance"),
        "long_run_share",
    )
