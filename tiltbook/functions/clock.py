"""Arithmetic on epoch milliseconds. All times are UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    try_subtract,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Hour labels, such as 2026-06-01--13, name the archive's partition directories.
HOUR_LABEL_FORMAT = "%Y-%m-%d--%H"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_millis(instant: datetime) -> int:
    """Convert a timezone-aware ``datetime`` to epoch milliseconds."""
    return (instant - _EPOCH) // timedelta(milliseconds=1)


def is_hour_label(text: str) -> bool:
    """Check whether ``text`` is a valid, zero-padded hour label."""
    try:
        return (
            datetime.strptime(text, HOUR_LABEL_FORMAT).strftime(HOUR_LABEL_FORMAT)
            == text
        )
    except ValueError:
        return False


def is_before(timestamp_col: str, cutoff: datetime) -> Column:
    """Check whether ``timestamp_col`` is before ``cutoff``, in a form that allows Parquet predicate pushdown."""
    return col(timestamp_col) < timestamp_millis(lit(epoch_millis(cutoff)))


def floor_to(millis: Column | str, interval_ms: Column | int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_ms``."""
    return try_subtract(millis, pmod(millis, lit(interval_ms)))


def day_label(millis: Column | str) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd``."""
    return date_from_unix_date(
        (floor_to(millis, DAY_MS) / DAY_MS).try_cast("int")
    ).cast("string")


def hour_label(millis: Column | str) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd--HH``."""
    return concat(
        day_label(millis), lit("--"), _format_time_field(millis, HOUR_MS, DAY_MS)
    )


def time_of_day(millis: Column | str) -> Column:
    """Format epoch milliseconds as ``HH:mm:ss``."""
    return concat(
        _format_time_field(millis, HOUR_MS, DAY_MS),
        lit(":"),
        _format_time_field(millis, MINUTE_MS, HOUR_MS),
        lit(":"),
        _format_time_field(millis, SECOND_MS, MINUTE_MS),
    )


def _format_time_field(millis: Column | str, unit_ms: int, period_ms: int) -> Column:
    return lpad(floor(pmod(millis, lit(period_ms)) / unit_ms).cast("string"), 2, "0")
