"""String formatting for window results. Formats are locale-independent and round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from tiltbook.schemas import WINDOW_COLUMNS

# Format strings for log and CSV archive lines, with fields in WINDOW_COLUMNS order,
# and the number of decimal places stored in the archive and the latest-value store.
LOG_LINE_FORMAT = "[%s] window=%d~%d | imbalance=%.4f (bids=%.2f, asks=%.2f)"
ARCHIVE_LINE_FORMAT = "%s,%d,%d,%.6f,%.4f,%.4f"
STORED_DECIMALS = {"imbalance": 6, "weighted_bids": 4, "weighted_asks": 4}


def format_log_line() -> Column:
    """Format a window as a human-readable log line."""
    return format_string(LOG_LINE_FORMAT, *WINDOW_COLUMNS)


def format_archive_line() -> Column:
    """Format a window as an unquoted CSV line."""
    return format_string(ARCHIVE_LINE_FORMAT, *WINDOW_COLUMNS)


def format_stored_value(col_name: str) -> Column:
    """Format a window bound or measure column as a string for the key-value store."""
    if col_name in STORED_DECIMALS:
        return format_string(f"%.{STORED_DECIMALS[col_name]}f", col_name)
    return col(col_name).cast("string")


def round_stored_measures() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that rounds each measure to its stored precision."""
    return {
        col_name: F.round(col_name, decimals)
        for col_name, decimals in STORED_DECIMALS.items()
    }
