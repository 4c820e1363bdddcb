"""Market regime detection with a Gaussian hidden Markov model (HMM) of imbalance and depth, trained by Baum-Welch.

Both features are standardised per symbol, so one model covers all symbols and regimes are relative to each
symbol. A symbol's full history is a single chain in which missing seconds are unobserved steps, but it is
distributed across tasks in hourly sequences. Each hour is reduced to a small transfer matrix, and a scan over
these matrices gives the forward and backward probabilities at the hour boundaries. Tasks then run the
forward-backward pass on their hours and return sufficient statistics, which Spark sums for the model update.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    log,
    sort_array,
    stddev_pop,
    struct,
    zeroifnull,
)

from tiltbook.execution import checkpoint_df, spread
from tiltbook.functions.clock import HOUR_MS, SECOND_MS, floor_to
from tiltbook.operators.joins import skew_safe_join
from tiltbook.operators.timeline import with_adjacent_value

_FEATURES = ("tilt_score", "depth_score")
_LABELS_SCHEMA = (
    "symbol string, window_start bigint, imbalance double, "
    "regime int, confidence double, regime_tilt double, regime_depth double"
)
_TRANSFER_MATRIX_SCHEMA = "symbol string, hour bigint, transfer array<double>"
_BOUNDARY_PROBS_SCHEMA = (
    "symbol string, hour bigint, before array<double>, after array<double>"
)
_MIN_VARIANCE = 0.01
_MAX_SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters per regime: initial and transition probabilities, and each feature's mean and variance."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def label_regimes(
    history: DataFrame,
    n_regimes: int = 3,
    max_iterations: int = 100,
    tolerance: float = 2e-3,
) -> DataFrame:
    """Label every second with its most probable regime, numbered from most ask-heavy to most bid-heavy.

    ``confidence`` is the regime's posterior probability. ``regime_tilt`` and ``regime_depth`` are its mean
    imbalance and log depth, in standard deviations from the symbol's own mean.
    """
    sequences = checkpoint_df(_build_hourly_sequences(history))
    model = fit_regimes(sequences, n_regimes, max_iterations, tolerance)
    return _with_boundary_probs(sequences, model).mapInArrow(
        partial(_label_batches, model), _LABELS_SCHEMA
    )


def fit_regimes(
    sequences: DataFrame, n_regimes: int, max_iterations: int, tolerance: float
) -> RegimeModel:
    """Run EM until the mean log-likelihood improves by less than ``tolerance``; warn if it does not converge."""
    model = RegimeModel(
        start=np.full(n_regimes, 1 / n_regimes),
        transitions=0.85 * np.eye(n_regimes) + 0.15 / n_regimes,
        means=np.column_stack([np.linspace(-1, 1, n_regimes), np.zeros(n_regimes)]),
        variances=np.tile([1 / n_regimes, 1.0], (n_regimes, 1)),
    )
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        partial_stats = _with_boundary_probs(sequences, model).mapInArrow(
            partial(_e_step, model), "slot bigint, value double"
        )
        stats = dict(partial_stats.groupBy("slot").sum("value").collect())
        if not stats:
            return model
        prev_log_likelihood = log_likelihood
        model, log_likelihood = _m_step(
            np.array([stats[slot] for slot in range(len(stats))]), n_regimes
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            return model
    warnings.warn(
        f"the regimes had not converged after {max_iterations} iterations",
        RuntimeWarning,
        stacklevel=2,
    )
    return model


def _build_hourly_sequences(history: DataFrame) -> DataFrame:
    """Collect ``points`` per symbol and hour. ``pause`` is the gap in seconds since the symbol's previous point."""
    log_depth = log(F.abs("weighted_bids") / 2 + F.abs("weighted_asks") / 2 + 1e-4)
    clipped_imbalance = least(greatest("imbalance", lit(-1.0)), lit(1.0))
    features = dict(zip(_FEATURES, (clipped_imbalance, log_depth), strict=True))
    features_df = checkpoint_df(
        history.withColumns(features).select(
            "symbol", "window_start", "imbalance", *features
        )
    )
    symbol_stats = features_df.groupBy("symbol").agg(
        *[avg(name).alias(f"{name}_mean") for name in features],
        *[
            greatest(stddev_pop(name), lit(1e-6)).alias(f"{name}_spread")
            for name in features
        ],
    )
    z_scores = [
        ((col(name) - col(f"{name}_mean")) / col(f"{name}_spread")).alias(name)
        for name in features
    ]
    epoch_second = expr(f"window_start DIV {SECOND_MS}")
    gap_seconds = zeroifnull(epoch_second - col("previous")).alias("pause")
    points = sort_array(
        collect_list(struct("window_start", "imbalance", gap_seconds, *z_scores))
    )
    joined_df = skew_safe_join(
        features_df, symbol_stats, ["symbol"], "window_start"
    ).withColumn("hour", floor_to("window_start", HOUR_MS))
    lagged_df = with_adjacent_value(
        joined_df,
        "previous",
        epoch_second,
        keys=["symbol"],
        bucket=["hour"],
        order=["window_start"],
    )
    return (
        spread(lagged_df, "symbol", "hour")
        .groupBy("symbol", "hour")
        .agg(points.alias("points"))
    )


def _with_boundary_probs(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Add forward probabilities at each hour's start (``before``) and backward probabilities at its end (``after``)."""
    transfer_matrices = sequences.mapInArrow(
        partial(_compute_transfer_matrices, model), _TRANSFER_MATRIX_SCHEMA
    )
    boundary_probs = transfer_matrices.groupBy("symbol").applyInArrow(
        _compute_boundary_probs, _BOUNDARY_PROBS_SCHEMA
    )
    return skew_safe_join(sequences, boundary_probs, ["symbol", "hour"], "hour")


def _compute_transfer_matrices(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sequences in _batch_by_length(batches):
        matrices = (
            _SequenceBatch(model, sequences["points"])
            .transfers()
            .reshape(len(sequences), -1)
        )
        yield sequences.select(["symbol", "hour"]).append_column(
            "transfer", pa.array(matrices.tolist())
        )


def _compute_boundary_probs(hours: pa.Table) -> pa.Table:
    hours = hours.sort_by("hour")
    flat_matrices = np.array(hours["transfer"].to_pylist())
    n_regimes = math.isqrt(flat_matrices.shape[1])
    transfer_matrices = flat_matrices.reshape(-1, n_regimes, n_regimes)
    forward_probs, backward_probs = np.full((2, len(hours), n_regimes), 1 / n_regimes)
    for hour in range(1, len(hours)):
        forward_probs[hour] = _normalise(
            forward_probs[hour - 1] @ transfer_matrices[hour - 1]
        )
        backward_probs[-hour - 1] = _normalise(
            transfer_matrices[-hour] @ backward_probs[-hour]
        )
    boundary_probs = {
        "before": forward_probs.tolist(),
        "after": backward_probs.tolist(),
    }
    return pa.table(
        {"symbol": hours["symbol"], "hour": hours["hour"], **boundary_probs}
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _m_step(stats: np.ndarray, n_regimes: int) -> tuple[RegimeModel, float]:
    """Return the model re-estimated from sufficient statistics, and the previous model's mean log-likelihood."""
    split_indices = np.cumsum([1, 1, len(_FEATURES), len(_FEATURES)])
    start_counts, weights, sums, sums_sq, transition_counts = np.hsplit(
        stats[1:].reshape(n_regimes, -1), split_indices
    )
    weights = weights + 1e-9
    start_counts = start_counts.ravel() + 1
    transition_counts = transition_counts + 1e-3
    means = sums / weights
    order = np.argsort(means[:, 0])
    model = RegimeModel(
        start=(start_counts / start_counts.sum())[order],
        transitions=(transition_counts / transition_counts.sum(axis=1, keepdims=True))[
            np.ix_(order, order)
        ],
        means=means[order],
        variances=np.maximum(sums_sq / weights - means**2, _MIN_VARIANCE)[order],
    )
    return model, stats[0] / weights.sum()


def _e_step(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sequences in _batch_by_length(batches):
        result = _ForwardBackward(model, sequences)
        weights = result.posteriors.T
        regime_stats = [
            result.starts,
            weights.sum(axis=1),
            weights @ result.features,
            weights @ result.features**2,
            result.moves,
        ]
        stats = np.append(result.log_likelihood, np.column_stack(regime_stats))
        yield pa.record_batch({"slot": np.arange(len(stats)), "value": stats})


def _label_batches(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sequences in _batch_by_length(batches):
        points = sequences["points"]
        posteriors = _ForwardBackward(model, sequences).posteriors
        regime = posteriors.argmax(axis=1)
        yield pa.record_batch(
            {
                "symbol": sequences["symbol"].take(pc.list_parent_indices(points)),
                "window_start": points.flatten().field("window_start"),
                "imbalance": points.flatten().field("imbalance"),
                "regime": regime.astype(np.int32),
                "confidence": posteriors.max(axis=1),
                "regime_tilt": model.means[regime, 0],
                "regime_depth": model.means[regime, 1],
            }
        )


def _batch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-limited batches of similar-length sequences to reduce padding overhead."""
    for batch in batches:
        order = pc.sort_indices(pc.list_value_length(batch["points"]))
        for offset in range(0, len(order), _MAX_SEQUENCES_PER_BATCH):
            yield batch.take(order[offset : offset + _MAX_SEQUENCES_PER_BATCH])


class _SequenceBatch:
    """A batch of observation sequences, with each time step vectorized across the batch."""

    def __init__(self, model: RegimeModel, points: pa.Array):
        flat_points = points.flatten()
        lengths = pc.list_value_length(points).to_numpy()
        self.features = np.column_stack(
            [flat_points.field(name).to_numpy() for name in _FEATURES]
        )
        squared_distances = (
            self.features[:, None, :] - model.means
        ) ** 2 / model.variances
        log_density = -0.5 * (
            squared_distances + np.log(2 * np.pi * model.variances)
        ).sum(axis=2)
        self.peaks = log_density.max(axis=1, keepdims=True)
        self.evidence = np.exp(log_density - self.peaks)

        # A symbol's first observation has a gap of 0 and uses the initial distribution instead of a transition.
        self.pauses, self.pause_of = np.unique(
            flat_points.field("pause").to_numpy(), return_inverse=True
        )
        gap_transitions = np.array(
            [
                np.linalg.matrix_power(model.transitions, gap)
                for gap in self.pauses.tolist()
            ]
        )
        gap_transitions[self.pauses == 0] = model.start
        self.matrices = gap_transitions[self.pause_of] * self.evidence[:, None, :]

        offsets = np.cumsum(lengths) - lengths
        active_sequences = (
            np.flatnonzero(lengths > step) for step in range(lengths.max())
        )
        self.steps = [
            (seq_idx, offsets[seq_idx] + step)
            for step, seq_idx in enumerate(active_sequences)
        ]

    def transfers(self) -> np.ndarray:
        """Return each sequence's transfer matrix: P(observations, final regime | preceding regime), up to scale."""
        product = self.matrices[self.steps[0][1]]
        for seq_idx, point_idx in self.steps[1:]:
            unscaled = product[seq_idx] @ self.matrices[point_idx]
            product[seq_idx] = unscaled / unscaled.sum(axis=(1, 2), keepdims=True)
        return product


class _ForwardBackward(_SequenceBatch):
    """Scaled forward-backward pass over sequences with known boundary probabilities."""

    def __init__(self, model: RegimeModel, hours: pa.RecordBatch):
        super().__init__(model, hours["points"])
        alpha, beta = (
            np.array(hours[name].to_pylist()) for name in ("before", "after")
        )
        prev_alphas, betas = np.empty((2, *self.evidence.shape))
        for seq_idx, point_idx in self.steps:
            prev_alphas[point_idx] = alpha[seq_idx]
            alpha[seq_idx] = _normalise(
                (prev_alphas[point_idx, None] @ self.matrices[point_idx])[:, 0]
            )
        for seq_idx, point_idx in reversed(self.steps):
            betas[point_idx] = beta[seq_idx]
            beta[seq_idx] = _normalise(
                (self.matrices[point_idx] @ betas[point_idx, :, None])[:, :, 0]
            )

        joint = (prev_alphas[:, None] @ self.matrices)[:, 0]
        self.posteriors = _normalise(joint * betas)
        self.starts = self.posteriors[self.pauses[self.pause_of] == 0].sum(axis=0)
        self.log_likelihood = np.log(joint.sum(axis=1)).sum() + self.peaks.sum()

        destination_weights = (
            self.evidence * betas / (joint * betas).sum(axis=1, keepdims=True)
        )
        endpoint_weights = np.zeros((len(self.pauses), *model.transitions.shape))
        np.add.at(
            endpoint_weights,
            self.pause_of,
            prev_alphas[:, :, None] * destination_weights[:, None, :],
        )
        self.moves = sum(
            map(
                partial(_expected_gap_transitions, model.transitions),
                self.pauses.tolist(),
                endpoint_weights,
            )
        )


def _expected_gap_transitions(
    transitions: np.ndarray, pause: int, ends: np.ndarray
) -> np.ndarray:
    """Return expected transition counts over a gap of ``pause`` steps, given the endpoint regime weights ``ends``.

    The sum over those steps is the upper-right block of a block matrix power.
    """
    block_matrix = np.block(
        [[transitions.T, ends], [np.zeros_like(ends), transitions.T]]
    )
    return (
        transitions
        * np.linalg.matrix_power(block_matrix, pause)[: len(ends), len(ends) :]
    )
