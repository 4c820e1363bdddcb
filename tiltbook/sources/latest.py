"""The latest value per symbol: the table that serves lookups and its key-value store representation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    struct,
    substr,
    try_subtract,
    when,
)

from tiltbook.functions.formats import format_stored_value
from tiltbook.functions.numbers import parse_integer, parse_number
from tiltbook.operators.imbalance import latest_per_symbol
from tiltbook.schemas import (
    WINDOW_BOUND_COLUMNS,
    MEASURE_COLUMNS,
    WINDOWS,
    WINDOW_COLUMNS,
)
from tiltbook.sources.versioned import VersionedTable

# The store has two keys per symbol: one for the imbalance alone, and one for a hash of all five fields.
PLAIN_PREFIX = "imbalance:"
DETAIL_PREFIX = "imbalance:detail:"

_FIELDS = (*WINDOW_BOUND_COLUMNS, *MEASURE_COLUMNS)


def parse_stored_hashes(hashes: DataFrame) -> DataFrame:
    """Pivot a dump of the store's hashes to one row per symbol. Missing fields become 0, unparseable ones null."""
    details = hashes.filter(col("store_key").startswith(DETAIL_PREFIX))
    pivoted = details.groupBy(
        substr("store_key", lit(len(DETAIL_PREFIX) + 1)).alias("symbol")
    ).agg(
        *[
            F.max(when(col("field_name") == name, col("field_text"))).alias(name)
            for name in _FIELDS
        ]
    )
    return pivoted.fillna("0", list(_FIELDS)).select(
        "symbol",
        *[parse_integer(col(name)).alias(name) for name in WINDOW_BOUND_COLUMNS],
        *[parse_number(col(name)).alias(name) for name in MEASURE_COLUMNS],
    )


def to_key_values(latest: DataFrame) -> DataFrame:
    """Return six rows per symbol to load into the store. The plain key has an empty field name."""

    def build_entry(prefix: str, field_name: str, source_column: str) -> Column:
        return struct(
            concat(lit(prefix), "symbol").alias("store_key"),
            lit(field_name).alias("field_name"),
            format_stored_value(source_column).alias("field_text"),
        )

    details = [build_entry(DETAIL_PREFIX, name, name) for name in _FIELDS]
    return latest.select(
        inline(array(build_entry(PLAIN_PREFIX, "", "imbalance"), *details))
    )


def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``existing`` by symbol, ignoring stale updates and recording each ``outcome``."""
    old, new = col("old"), col("new")
    joined = existing.select("symbol", struct(*_FIELDS).alias("old")).join(
        updates.select("symbol", struct(*_FIELDS).alias("new")), "symbol", "full"
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | (new["window_end"] < old["window_end"]), "kept")
        .otherwise("replaced")
    )
    entry = when(col("outcome") == "kept", old).otherwise(new)
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("entry", entry)
        .select("symbol", "entry.*", "outcome")
    )


def compare_with_history(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Check per symbol that the latest-value store matches the history, since the same job writes both."""
    fields = struct("window_end", *MEASURE_COLUMNS)
    served = col("served")
    archived = col("archived")
    joined = latest.select("symbol", fields.alias("served")).join(
        latest_per_symbol(history).select("symbol", fields.alias("archived")),
        "symbol",
        "full",
    )
    status = (
        when(served.isNull(), "not_served")
        .when(archived.isNull(), "not_archived")
        .when(served["window_end"] < archived["window_end"], "store_behind")
        .when(served["window_end"] > archived["window_end"], "archive_behind")
        .when(served == archived, "agree")
        .otherwise("differ")
    )
    window_ends = [
        served["window_end"].alias("served_end"),
        archived["window_end"].alias("archived_end"),
    ]
    return joined.select("symbol", *window_ends, status.alias("verdict"))


def with_age(latest: DataFrame, now: int | None = None) -> DataFrame:
    """Add ``age_ms``, the time from an entry's window end to ``now``, which defaults to the latest window end."""
    reference_time = (
        latest.agg(F.max("window_end")).scalar() if now is None else lit(now)
    )
    return latest.withColumn("age_ms", try_subtract(reference_time, "window_end"))


class LatestTable:
    """A versioned table of each symbol's latest window and its ``outcome`` from the most recent upsert."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionedTable(spark, path, f"{WINDOWS}, outcome string")

    def read(self) -> DataFrame:
        """Return the current entries."""
        return self._versions.read()

    def load(self, entries: DataFrame) -> None:
        """Upsert entries without rounding. The input must have at most one row per symbol."""
        if self._versions.newest() is None:
            self._replace(
                entries.select(*WINDOW_COLUMNS, lit("inserted").alias("outcome"))
            )
        else:
            self._replace(merge_latest(self.read(), entries))

    def upsert(self, windows: DataFrame) -> None:
        """Round and upsert each symbol's latest window. Idempotent with respect to the window values."""
        self.load(latest_per_symbol(windows))

    def expire(self, ttl_ms: int, now: int | None = None) -> None:
        """Drop entries that are at least ``ttl_ms`` milliseconds old or whose age is unknown."""
        self._replace(
            with_age(self.read(), now).filter(col("age_ms") < ttl_ms).drop("age_ms")
        )

    def _replace(self, entries: DataFrame) -> None:
        self._versions.write(entries, (self._versions.newest() or 0) + 1)
