"""Batch job that compacts the CSV archive into a deduplicated, typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiltbook.execution import run_concurrently
from tiltbook.sources.archive import deduplicate_windows, parse_lines, parse_valid_lines
from tiltbook.sources.history import write_hourly_table
from tiltbook.sources.sinks import append_new_rows


def compact_archive(lines: DataFrame, output: str) -> None:
    """Write one row per symbol and window to ``history``, by window hour, and invalid lines to ``quarantine``.

    Affected hourly partitions are overwritten, so ``lines`` must contain every line ever archived for them.
    """
    invalid_lines = (
        parse_lines(lines)
        .filter(~col("is_sound"))
        .select(*lines.columns)
        .hint("rebalance")
    )
    run_concurrently(
        lines.sparkSession,
        lambda: write_hourly_table(
            deduplicate_windows(parse_valid_lines(lines)), f"{output}/history"
        ),
        lambda: append_new_rows(invalid_lines, f"{output}/quarantine", ["line_id"]),
    )
