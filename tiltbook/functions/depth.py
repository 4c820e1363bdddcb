"""Column expressions over order book price levels."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    sort_array,
    struct,
    to_json,
    when,
)

# The feed marks a deleted level with exactly this quantity string. Other representations of zero are regular levels.
TOMBSTONE = "0.00000000"
# Number of levels per side in a published book, and number used to compute the imbalance.
PUBLISHED_DEPTH = 20
WEIGHTED_DEPTH = 10

BID, ASK = "bid", "ask"

_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"


def has_valid_levels() -> Column:
    """Check that ``bids`` and ``asks`` are non-null and every price and quantity is an unsigned decimal string.

    A single regex match on the JSON-serialized levels is much cheaper than one per value, and JSON escaping
    prevents a value from being mistaken for a delimiter.
    """
    level_pattern = rf'\{{"price":"{_DECIMAL}","quantity":"{_DECIMAL}"\}}'
    return (
        to_json(concat("bids", "asks"))
        .rlike(rf"\A\[(?:{level_pattern},?+)*+\]\z")
        .eqNullSafe(True)
    )


def best_price_sort_keys(
    side_col: str = "side", price_col: str = "price"
) -> list[Column]:
    """Return sort keys that put the best level first (highest bid, lowest ask), breaking ties by price string."""
    numeric_price = col(price_col).cast("double")
    return [
        when(col(side_col) == BID, -numeric_price).otherwise(numeric_price),
        col(price_col),
    ]


def collect_side(side: str) -> Column:
    """Aggregate the rows of one ``side`` into an array of (price, quantity) structs, best price first."""
    sort_key, price = best_price_sort_keys()
    level = when(
        col("side") == side, struct(sort_key, struct(price, "quantity").alias("level"))
    )
    return sort_array(collect_list(level)).getField("level")


def weighted_depth(quantities_col: str, depth: int = WEIGHTED_DEPTH) -> Column:
    """Sum the first ``depth`` values of an ``array<double>`` column with linearly decreasing weights.

    At the default depth the weights are 1.0, 0.9 ... 0.1. Missing levels count as zero. The sum is
    unrolled because higher-order functions are interpreted, whereas this form supports code generation.
    """
    weights = [1.0 - level * (1.0 / depth) for level in range(depth)]
    terms = [
        f"{_quantity_at_level_sql(quantities_col, level)} * {weight!r}D"
        for level, weight in enumerate(weights)
    ]
    return expr(" + ".join(["0D", *terms]))


def imbalance_ratio(bids: Column, asks: Column) -> Column:
    """Compute ``(bids - asks) / (bids + asks)``: 1 for only bids, -1 for only asks, 0 if the total is 0."""
    total = bids + asks
    return when(total == 0, 0.0).otherwise((bids - asks) / total)


def level_shares(operator: Literal["+", "-"], depth: int = WEIGHTED_DEPTH) -> Column:
    """Return bid plus or minus ask quantity for each of the top ``depth`` levels, divided by their total quantity."""
    bids, asks = (
        [_quantity_at_level_sql(f"{side}_quantities", level) for level in range(depth)]
        for side in (BID, ASK)
    )
    levels_sql = ", ".join(
        f"{bid} {operator} {ask}" for bid, ask in zip(bids, asks, strict=True)
    )
    totals_sql = f"array_repeat({' + '.join(bids + asks)}, {depth})"
    return expr(
        f"zip_with(array({levels_sql}), {totals_sql}, (level, total) -> nanvl(level / total, 0D))"
    )


def _quantity_at_level_sql(quantities_col: str, level: int) -> str:
    return f"coalesce(get(`{quantities_col}`, {level}), 0D)"
