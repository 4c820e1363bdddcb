"""Type casting and validation of published order book events.

An event is *valid* if it contains no nulls and every price and quantity, at any depth, is numeric.
It is *quoted* if its book is also well formed: both sides present, positive, sorted and not crossed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    get,
    row_number,
    sort_array,
)

from tiltbook.functions.numbers import INFINITY, has_no_nulls
from tiltbook.functions.once import with_columns_once

# Maps each array<double> column added by ``with_numeric_arrays`` to the string field it is cast from.
NUMERIC_ARRAY_COLUMNS = {
    "bid_prices": "bids.price",
    "bid_quantities": "bids.quantity",
    "ask_prices": "asks.price",
    "ask_quantities": "asks.quantity",
}
EVENT_FIELDS = ("symbol", "event_time", "last_update_id")


def with_numeric_arrays(events: DataFrame) -> DataFrame:
    """Add the ``NUMERIC_ARRAY_COLUMNS`` and an ``is_valid`` flag to every event."""
    books = events.withColumn(
        "is_valid", reduce(and_, [col(name).isNotNull() for name in EVENT_FIELDS])
    )
    for name, source_field in NUMERIC_ARRAY_COLUMNS.items():
        books = with_columns_once(
            books, {name: col(source_field).try_cast("array<double>")}
        )
        books = with_columns_once(
            books, {"is_valid": col("is_valid") & has_no_nulls(name)}
        )
    return books


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return valid events with their ``NUMERIC_ARRAY_COLUMNS``. An event with any invalid level is dropped."""
    return with_numeric_arrays(events).filter("is_valid").drop("is_valid")


def filter_quoted_events(events: DataFrame) -> DataFrame:
    """Return quoted events with their ``NUMERIC_ARRAY_COLUMNS``, ``mid`` price and ``spread``."""
    best_bid = get("bid_prices", 0)
    best_ask = get("ask_prices", 0)
    quoted = filter_valid_events(events).filter(best_bid < best_ask)
    for name in NUMERIC_ARRAY_COLUMNS:
        is_well_formed = (array_min(name) > 0) & (array_max(name) < INFINITY)
        if name.endswith("prices"):
            is_well_formed &= col(name) == sort_array(name, asc=name == "ask_prices")
        quoted = (
            with_columns_once(quoted, {"is_sane": is_well_formed})
            .filter("is_sane")
            .drop("is_sane")
        )
    return quoted.withColumns(
        {"mid": (best_bid + best_ask) / 2, "spread": best_ask - best_bid}
    )


def to_typed_books(events: DataFrame) -> DataFrame:
    """Return deduplicated valid events with prices and quantities cast to double, preserving level order."""
    levels_schema = "array<struct<price:double,quantity:double>>"
    deduplicated = filter_valid_events(events).dropDuplicates(["arrival_seq"])
    return deduplicated.select(
        "arrival_seq",
        *EVENT_FIELDS,
        arrays_zip("bid_prices", "bid_quantities").cast(levels_schema).alias("bids"),
        arrays_zip("ask_prices", "ask_quantities").cast(levels_schema).alias("asks"),
    )


def best_quotes(events: DataFrame) -> DataFrame:
    """Return deduplicated valid events with the first listed price on each side, or null for an empty side."""
    best_prices = [
        get("bids.price", 0).alias("best_bid"),
        get("asks.price", 0).alias("best_ask"),
    ]
    return (
        filter_valid_events(events)
        .select("arrival_seq", *EVENT_FIELDS, *best_prices)
        .distinct()
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate valid events by symbol, event time and update id (ignoring levels), keeping the first arrival."""
    arrival_rank = row_number().over(
        Window.partitionBy("event_time", "symbol", "last_update_id").orderBy(
            "arrival_seq"
        )
    )
    # Spark also applies the rank = 1 filter before the shuffle, which reduces shuffle size for heavily duplicated keys.
    deduplicated = (
        filter_valid_events(events)
        .withColumn("copy", arrival_rank)
        .filter(col("copy") == 1)
    )
    return deduplicated.select(*EVENT_FIELDS, "bids", "asks", "arrival_seq")
