"""One-second-ahead imbalance forecasts from an autoregressive model pooled across symbols."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, covar_pop, lit

from tiltbook.functions.clock import SECOND_MS, epoch_millis
from tiltbook.operators.timeline import bucket_by_hour_with_overlap, value_at_offset


def forecast_imbalance(
    history: DataFrame, split_time: datetime, max_lags: int = 3
) -> DataFrame:
    """Train on rows before ``split_time``, then forecast each remaining row that has a row one second earlier."""
    split_ms = epoch_millis(split_time)
    window_start = col("window_start")
    lag_cols = [f"lag_{seconds}" for seconds in range(1, max_lags + 1)]
    intercept, coefs = _fit_autoregression(
        _with_lags(history.filter(window_start < split_ms), lag_cols), lag_cols
    )

    test_df = _with_lags(
        history.filter(window_start >= split_ms - max_lags * SECOND_MS), lag_cols
    ).filter(window_start >= split_ms)
    forecast = sum((coef * col(name) for name, coef in coefs.items()), lit(intercept))
    return test_df.select(
        "symbol", "window_start", "imbalance", forecast.alias("forecast")
    )


def _with_lags(history: DataFrame, lag_cols: list[str]) -> DataFrame:
    """Add one lagged imbalance column per second, backfilling a missing second from the following one."""
    lag_values = [value_at_offset(-seconds) for seconds in range(1, len(lag_cols) + 1)]
    filled_lags = {
        name: coalesce(*reversed(lag_values[: index + 1]))
        for index, name in enumerate(lag_cols)
    }
    lagged_df = bucket_by_hour_with_overlap(
        history, before=len(lag_cols) * SECOND_MS
    ).withColumns(filled_lags)
    return lagged_df.filter(col("is_own") & col(lag_cols[0]).isNotNull())


def _fit_autoregression(
    train_df: DataFrame, lag_cols: list[str]
) -> tuple[float, dict[str, float]]:
    """Fit by least squares from covariances computed in one pass, selecting the lag order by BIC."""
    columns = ["imbalance", *lag_cols]
    count, means, covariances = train_df.agg(
        F.count("*"),
        array(*[avg(name) for name in columns]),
        array(*[covar_pop(*sorted([x, y])) for x in columns for y in columns]),
    ).first()
    if not count or not np.isfinite(covariances).all():
        return 0.0, {}
    covariances = np.reshape(covariances, (len(columns), len(columns)))
    if covariances[1, 1] <= 1e-24:
        return 0.0, {}

    candidates = []
    for order in range(1, len(lag_cols) + 1):
        lag_slice = slice(1, order + 1)
        coefs = np.linalg.lstsq(
            covariances[lag_slice, lag_slice], covariances[0, lag_slice]
        )[0]
        residual_variance = max(
            covariances[0, 0] - coefs @ covariances[0, lag_slice], 1e-24
        )
        candidates.append(
            (
                count * math.log(residual_variance) + order * math.log(count),
                coefs.tolist(),
            )
        )
    _, coefs = min(candidates)
    return means[0] - float(np.dot(coefs, means[1 : len(coefs) + 1])), dict(
        zip(lag_cols, coefs, strict=False)
    )
