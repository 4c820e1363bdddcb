"""Pairwise imbalance correlations between symbols.

Self-joining the history by second would produce one row per symbol pair per second. Instead, each
symbol's hourly values are collected into a vector and each day's symbols are hashed into blocks of bounded
size. Matrix multiplication then gives the hourly moments of all symbol pairs in a block pair. One task processes
a block pair for the whole day and pre-aggregates its hours. Only those sums are shuffled, and the results are exact.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tiltbook.execution import checkpoint_df, spread
from tiltbook.functions.clock import DAY_MS, HOUR_MS, SECOND_MS, floor_to
from tiltbook.operators.components import connected_components
from tiltbook.operators.joins import skew_safe_join
from tiltbook.operators.timeline import bucket_by_hour_with_overlap

_BLOCK_SYMBOLS = 256
_MOMENTS_SCHEMA = (
    "symbol_a string, symbol_b string, lag_seconds int, pairs bigint, "
    "mean_a double, mean_b double, squares_a double, squares_b double, products double"
)


def pair_correlations(
    history: DataFrame,
    max_lag: int = 1,
    min_pairs: int = 60,
    block_symbols: int = _BLOCK_SYMBOLS,
) -> DataFrame:
    """Compute the correlation of every symbol pair at each lag from ``-max_lag`` to ``max_lag`` seconds.

    A positive lag pairs ``symbol_a`` with later values of ``symbol_b``, meaning that ``symbol_a`` leads.
    """
    return _correlate(
        _collect_hourly_points(history, max_lag), max_lag, min_pairs, block_symbols
    )


def correlated_groups(
    history: DataFrame, min_correlation: float = 0.5, min_pairs: int = 60
) -> DataFrame:
    """Group symbols into connected components of the correlation graph, each labelled by its smallest symbol."""
    hourly_points = _collect_hourly_points(history, 0)
    correlation = col("correlation")
    is_correlated = (correlation >= min_correlation) & ~isnan(correlation)
    edges = _correlate(hourly_points, 0, min_pairs, _BLOCK_SYMBOLS).filter(
        is_correlated
    )
    components = connected_components(edges, "symbol_a", "symbol_b").withColumnRenamed(
        "node", "symbol"
    )
    components_with_size = components.join(
        components.groupBy("component").count(), "component"
    )
    symbols = (
        hourly_points.select("symbol")
        .distinct()
        .join(components_with_size, "symbol", "left")
    )
    return symbols.select(
        "symbol",
        coalesce("component", "symbol").alias("group_symbol"),
        coalesce("count", lit(1)).alias("group_size"),
    )


def _collect_hourly_points(history: DataFrame, max_lag: int) -> DataFrame:
    """Collect ``points`` into one row per symbol and hour, including the ``max_lag`` seconds after that hour."""
    point = struct((col("offset") / SECOND_MS).cast("int").alias("second"), "imbalance")
    bucketed_df = bucket_by_hour_with_overlap(
        history, after=max_lag * SECOND_MS
    ).repartition("symbol", "hour")
    return checkpoint_df(
        bucketed_df.groupBy("symbol", "hour").agg(collect_list(point).alias("points"))
    )


def _correlate(
    hourly_points: DataFrame, max_lag: int, min_pairs: int, block_symbols: int
) -> DataFrame:
    def compute_moments(vectors: pa.Table) -> pa.Table:
        return _compute_block_pair_moments(vectors, range(-max_lag, max_lag + 1))

    partition_keys = ("day", "low_block", "high_block")
    return (
        spread(
            _replicate_to_block_pairs(hourly_points, min_pairs, block_symbols),
            *partition_keys,
        )
        .groupBy(*partition_keys, "hour")
        .applyInArrow(compute_moments, _MOMENTS_SCHEMA)
        .groupBy("symbol_a", "symbol_b", "lag_seconds")
        .agg(F.sum("pairs").alias("pairs"), _pooled_correlation().alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )


def _pooled_correlation() -> Column:
    """Compute Pearson's r from hourly moments by combining within-hour and between-hour variation."""
    pairs = col("pairs")

    def pool_comoments(within_col: str, left: str, right: str) -> Column:
        left_total = F.sum(pairs * col(left))
        right_total = F.sum(pairs * col(right))
        between_hours = F.sum(
            pairs * col(left) * col(right)
        ) - left_total * right_total / F.sum(pairs)
        return F.sum(within_col) + between_hours

    varies_a, varies_b = (
        (F.max(f"squares_{x}") > 0) | (F.min(f"mean_{x}") < F.max(f"mean_{x}"))
        for x in "ab"
    )
    norm_a, norm_b = (
        sqrt(pool_comoments(f"squares_{x}", f"mean_{x}", f"mean_{x}")) for x in "ab"
    )
    return when(
        varies_a & varies_b,
        try_divide(pool_comoments("products", "mean_a", "mean_b"), norm_a * norm_b),
    )


def _replicate_to_block_pairs(
    hourly_points: DataFrame, min_pairs: int, block_symbols: int
) -> DataFrame:
    """Replicate each symbol's hourly vector to each of that day's block pairs that includes the symbol's block."""
    # A symbol with fewer than ``min_pairs`` rows cannot have enough paired observations with any other symbol.
    row_counts = hourly_points.groupBy("symbol").agg(
        F.sum(array_size("points")).alias("rows")
    )
    vectors = skew_safe_join(
        hourly_points,
        row_counts.filter(col("rows") >= min_pairs),
        ["symbol"],
        "hour",
        "left_semi",
    )
    vectors = vectors.withColumn("day", floor_to("hour", DAY_MS))
    block_counts = vectors.groupBy("day").agg(
        ceil(count_distinct("symbol") / block_symbols).alias("blocks")
    )
    return (
        skew_safe_join(vectors, block_counts, ["day"], "symbol")
        .withColumn("block", pmod(xxhash64("symbol"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )


class _SymbolBlock:
    """Dense symbol-by-second matrices for a block of symbols, with missing seconds filled with zero."""

    def __init__(self, vectors: pa.Table, width: int):
        self.symbols = vectors["symbol"].combine_chunks()
        points = vectors["points"].combine_chunks()
        row = pc.list_parent_indices(points).to_numpy()
        flat_points = points.flatten()
        second = flat_points.field("second").to_numpy()
        value = flat_points.field("imbalance").to_numpy()

        # Assign each value a dense rank within its symbol. Sums of these small integers are exact,
        # so they reliably detect whether a symbol is constant over the seconds it shares with another.
        order = np.lexsort((value, row))
        row = row[order]
        second = second[order]
        value = value[order]
        is_new_value = np.append(True, (np.diff(row) != 0) | (np.diff(value) != 0))[
            : len(row)
        ]
        self._distinct = value[is_new_value]
        self._first_distinct = np.searchsorted(
            row[is_new_value], np.arange(len(vectors))
        )
        bounds = np.searchsorted(row, np.arange(len(vectors) + 1))
        self._median = value[(bounds[:-1] + bounds[1:]) // 2]

        self.present, self.centred, self._ranks = np.zeros((3, len(vectors), width))
        self.present[row, second] = 1
        self.centred[row, second] = value - self._median[row]
        self._ranks[row, second] = (
            np.cumsum(is_new_value) - 1 - self._first_distinct[row]
        )

    def describe(
        self, seconds: np.ndarray, other_mask: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the centred sum, mean and sum of squared deviations over each symbol pair's shared ``seconds``."""
        values = self.centred[:, seconds]
        ranks = self._ranks[:, seconds]
        total, sum_sq, rank_total, rank_sum_sq = (
            term @ other_mask.T for term in (values, values**2, ranks, ranks**2)
        )
        is_constant = counts * rank_sum_sq == rank_total**2
        constant = self._distinct[
            self._first_distinct[:, None] + (rank_total // counts).astype(np.int64)
        ]
        mean = np.where(is_constant, constant, self._median[:, None] + total / counts)
        return total, mean, np.where(is_constant, 0, sum_sq - total**2 / counts)


def _compute_block_pair_moments(vectors: pa.Table, lags: Sequence[int]) -> pa.Table:
    """Compute symbol-pair moments across two blocks, or within one, counting each pair in its earlier second's hour."""
    seconds_per_hour = HOUR_MS // SECOND_MS
    is_diagonal = vectors["low_block"][0] == vectors["high_block"][0]

    def build_block(col_name: str) -> _SymbolBlock:
        return _SymbolBlock(
            vectors.filter(pc.equal(vectors["block"], vectors[col_name])),
            seconds_per_hour + max(lags),
        )

    low_block = build_block("low_block")
    high_block = low_block if is_diagonal else build_block("high_block")

    moment_tables = []
    for a, b in (
        [(low_block, high_block)]
        if is_diagonal
        else [(low_block, high_block), (high_block, low_block)]
    ):
        has_data_a = a.present.any(axis=0)
        has_data_b = b.present.any(axis=0)
        for lag in lags:
            seconds_a = np.arange(seconds_per_hour) + max(-lag, 0)
            seconds_a = seconds_a[has_data_a[seconds_a] & has_data_b[seconds_a + lag]]
            present_a, present_b = (
                a.present[:, seconds_a],
                b.present[:, seconds_a + lag],
            )
            pair_counts = present_a @ present_b.T
            safe_counts = np.maximum(pair_counts, 1)
            total_a, mean_a, squares_a = a.describe(seconds_a, present_b, safe_counts)
            total_b, mean_b, squares_b = (
                stat.T for stat in b.describe(seconds_a + lag, present_a, safe_counts.T)
            )
            products = (
                a.centred[:, seconds_a] @ b.centred[:, seconds_a + lag].T
                - total_a * total_b / safe_counts
            )
            pair_indices = pair_counts.nonzero()
            columns = {
                "symbol_a": a.symbols.take(pair_indices[0]),
                "symbol_b": b.symbols.take(pair_indices[1]),
                "lag_seconds": np.full(len(pair_indices[0]), lag, dtype=np.int32),
                "pairs": pair_counts[pair_indices].astype(np.int64),
                "mean_a": mean_a[pair_indices],
                "mean_b": mean_b[pair_indices],
                "squares_a": squares_a[pair_indices],
                "squares_b": squares_b[pair_indices],
                "products": products[pair_indices],
            }
            moment_tables.append(
                pa.table(columns).filter(
                    pc.less(columns["symbol_a"], columns["symbol_b"])
                )
            )
    return pa.concat_tables(moment_tables)
