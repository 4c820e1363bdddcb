"""Models of the one-second mid-price response to order book imbalance."""

import math
from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    element_at,
    exp,
    greatest,
    least,
    lit,
    nanvl,
    try_divide,
    var_pop,
    when,
)

from tiltbook.analytics.market import MIN_PRICE_MOVE, forward_returns, imbalance_returns
from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import SECOND_MS, epoch_millis
from tiltbook.functions.depth import WEIGHTED_DEPTH, level_shares
from tiltbook.operators.events import filter_quoted_events

_MIN_VARIANCE = 1e-12
_MAX_LOG_ODDS = 30.0


def fit_price_response(events: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a per-symbol least-squares regression of the one-second forward return on imbalance."""
    x, y = col("imbalance"), col("return_bps")
    has_variance = least(var_pop(x), var_pop(y)) >= _MIN_VARIANCE
    slope = when(has_variance, try_divide(covar_pop(x, y), var_pop(x)))
    return (
        imbalance_returns(events)
        .groupBy("symbol")
        .agg(
            count("*").alias("pairs"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            try_divide(slope * covar_pop(x, y), var_pop(y)).alias("r_squared"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def fit_level_weights(
    events: DataFrame, depth: int = WEIGHTED_DEPTH, l2_penalty: float = 1.0
) -> DataFrame:
    """Fit level weights by ridge regression of the one-second forward return on each level's bid surplus.

    Spark aggregates the normal equations in one pass; only the ``depth`` by ``depth`` system is solved on the driver.
    """
    quotes = filter_quoted_events(events).withColumn(
        "surplus", level_shares("-", depth)
    )
    upper_indices = list(zip(*np.triu_indices(depth), strict=True))
    gram_sql = ", ".join(f"sum(surplus[{i}] * surplus[{j}])" for i, j in upper_indices)
    rhs_sql = ", ".join(f"sum(surplus[{i}] * return_bps)" for i in range(depth))
    sums = forward_returns(quotes, ["surplus"]).selectExpr(
        "count(*)", f"array({gram_sql})", f"array({rhs_sql})"
    )
    n_pairs, gram_upper, rhs = sums.first()

    weights = np.zeros(depth)
    if n_pairs:
        gram = np.zeros((depth, depth))
        gram[np.triu_indices(depth)] = gram_upper
        weights = np.linalg.solve(
            gram + np.triu(gram, 1).T + l2_penalty * np.eye(depth), rhs
        )
    ranks = events.sparkSession.range(1, depth + 1, numPartitions=1).select(
        col("id").cast("int").alias("level_rank")
    )
    weight = element_at(lit(weights.tolist()), col("level_rank"))
    return ranks.withColumns({"weight": weight, "pairs": lit(n_pairs).cast("bigint")})


def predict_direction(events: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the probability that each price move from ``split_time`` onward is up, given the preceding imbalance.

    The logistic model is trained only on moves that completed before ``split_time``.
    """
    return_bps = col("return_bps")
    window_start = col("window_start")
    split_ms = epoch_millis(split_time)
    nonzero_returns = imbalance_returns(events).filter(
        F.abs(return_bps) > MIN_PRICE_MOVE
    )
    imputed_imbalance = nanvl("imbalance", lit(0.0)).alias("imbalance")
    price_moves = checkpoint_df(
        nonzero_returns.select(
            "symbol",
            "window_start",
            imputed_imbalance,
            (return_bps > 0).alias("went_up"),
        )
    )

    intercept, slope = _fit_logistic_regression(
        price_moves.filter(window_start + 2 * SECOND_MS <= split_ms)
    )
    log_odds = intercept + slope * col("imbalance")
    clipped_log_odds = least(
        greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)
    )
    probability = (1 / (1 + exp(-clipped_log_odds))).alias("up_probability")
    return price_moves.filter(window_start >= split_ms).select(
        "symbol", "window_start", "went_up", probability
    )


def _fit_logistic_regression(price_moves: DataFrame) -> tuple[float, float]:
    """Return the intercept and slope, or zeros (even odds) if the classes do not overlap, as no MLE exists then."""
    bound_exprs = [
        agg_fn(when(col("went_up") == went_up, col("imbalance")))
        for went_up in (False, True)
        for agg_fn in (F.min, F.max)
    ]
    min_down, max_down, min_up, max_up = (
        math.nan if bound is None else bound
        for bound in price_moves.agg(*bound_exprs).first()
    )
    if not (min_up < max_down and min_down < max_up):
        return 0.0, 0.0
    train_df = price_moves.select(
        array_to_vector(array("imbalance")).alias("features"),
        col("went_up").cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial").fit(train_df)
    return model.intercept, float(model.coefficients[0])
