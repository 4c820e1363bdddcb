"""DuckDB SQL for the only query in ``learning`` that can be expressed in SQL."""

from tiltbook.plans.inputs_sql import EVENTS_CTES, RETURNS_CTES, query

_HAS_SUFFICIENT_VARIANCE = (
    "var_pop(imbalance) >= 1e-12 AND var_pop(return_bps) >= 1e-12"
)

FIT_PRICE_RESPONSE = query(
    EVENTS_CTES,
    RETURNS_CTES,
    f"""SELECT symbol, count(*) AS pairs, if({_HAS_SUFFICIENT_VARIANCE}, regr_slope(return_bps, imbalance), NULL) AS slope,
        if({_HAS_SUFFICIENT_VARIANCE}, regr_intercept(return_bps, imbalance), NULL) AS intercept,
        if({_HAS_SUFFICIENT_VARIANCE}, regr_r2(return_bps, imbalance), NULL) AS r_squared
    FROM paired WHERE horizon_seconds = 1 GROUP BY 1 HAVING pairs >= 10""",
)
