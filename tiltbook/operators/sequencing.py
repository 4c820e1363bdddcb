"""Classify each depth diff by its effect on its session's order book.

A session starts at its snapshot's update id. A diff is *stale* if the book already covers it, a *gap* if
preceding updates are missing (which ends the session), and *applied* otherwise. Until the first gap, the book's
id before a diff is the maximum of all preceding ids, so classification needs only window functions.

Snapshots and diffs are combined into one *log*, where *opening* rows precede the diffs and hold the session's
initial state. An opening row is a snapshot, a cursor saved by a stream after its last batch, or a cursor
derived for each slice after the first in a very long session.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    try_subtract,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import HOUR_MS, floor_to
from tiltbook.functions.depth import has_valid_levels
from tiltbook.operators.joins import skew_safe_join
from tiltbook.operators.slicing import Slices, plan_slices, assign_single_slice
from tiltbook.operators.timeline import with_adjacent_value
from tiltbook.schemas import SESSION_KEY

APPLIED = "applied"
STALE = "stale"
GAP = "gap"
AFTER_GAP = "after_gap"
NO_SNAPSHOT = "no_snapshot"
MALFORMED = "malformed"

# Number of diffs a collector buffers before requesting the snapshot. They are applied but not published.
WARMUP_DIFFS = 10

# Spark config key: the target number of bid and ask entries per task, regardless of log size.
ENTRIES_PER_TASK = "spark.tiltbook.taskEntries"
_DEFAULT_ENTRIES_PER_TASK = 500_000


@dataclass(frozen=True)
class SessionLog:
    """Opening rows and classified diffs, partitioned by session and slice.

    In addition to their input columns, diffs have ``status``, ``id_before``, ``in_warmup`` and ``publishes``.
    """

    rows: DataFrame
    slices: Slices

    def diffs(self) -> DataFrame:
        """Return the classified diffs."""
        return self.rows.filter(~col("opening"))

    def effective(self) -> DataFrame:
        """Return the rows that determine book state: opening rows and applied diffs."""
        return self.rows.filter(col("opening") | (col("status") == APPLIED))

    def statuses(self) -> DataFrame:
        """Return each diff's status, the previous book id if its session was active, and its ``publishes`` flag."""
        previous_id = when(
            col("status").isin(APPLIED, STALE, GAP), col("id_before")
        ).alias("id_before")
        return self.diffs().select(
            "arrival_seq", "symbol", "session_id", "status", previous_id, "publishes"
        )

    def publications(self) -> DataFrame:
        """Return the diffs that publish a book, with that book's update id. A stale diff leaves the id unchanged."""
        book_id = greatest("id_before", "final_update_id").alias("last_update_id")
        publishing_diffs = self.rows.filter("publishes")
        return publishing_diffs.select(
            "arrival_seq", "symbol", "session_id", "event_time", "status", book_id
        )

    def gaps(self) -> DataFrame:
        """Return each diff that ended a session with a sequence gap, with the expected and received update ids."""
        expected_id = col("id_before") + 1
        received_id = col("first_update_id")
        return self.rows.filter(col("status") == GAP).select(
            "symbol",
            "session_id",
            "arrival_seq",
            "event_time",
            expected_id.alias("expected_id"),
            received_id.alias("received_id"),
            try_subtract(received_id, expected_id).alias("missed_updates"),
            "in_warmup",
        )


def filter_well_formed_diffs(diffs: DataFrame) -> DataFrame:
    """Return the diffs with no null required fields and with plain decimal prices and quantities."""
    return diffs.filter(_is_well_formed_diff())


def flag_malformed_diffs(diffs: DataFrame) -> DataFrame:
    """Flag malformed diffs for ``sequence_diffs`` by setting their ``final_update_id`` to null."""
    return diffs.withColumn(
        "final_update_id", when(_is_well_formed_diff(), col("final_update_id"))
    )


def filter_well_formed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots with no null required fields and with plain decimal prices and quantities."""
    return snapshots.filter(col("last_update_id").isNotNull() & has_valid_levels())


def snapshots_to_opening_rows(snapshots: DataFrame) -> DataFrame:
    """Convert snapshots to opening rows. Expects well-formed snapshots, one per session."""
    return snapshots.select(
        *SESSION_KEY,
        "received_at",
        col("last_update_id").alias("final_update_id"),
        lit(0).cast("bigint").alias("diff_count"),
        lit(False).alias("ended"),
        "bids",
        "asks",
    )


def estimate_level_partitions(*messages: DataFrame) -> int | None:
    """Estimate the partition count for the entries in these snapshots or diffs, or return None if one is enough.

    Spark sizes tasks by compressed shuffle size and creates no more than the configured shuffle partitions.
    However, task memory scales with the number of entries, which are exploded and sorted, often more than once.
    A DataFrame without ``bids`` and ``asks`` may provide each message's entry count in an ``entries`` column.
    """
    spark = messages[0].sparkSession
    total_rows = (
        reduce(DataFrame.union, map(_count_exploded_rows, messages))
        .agg(F.sum("weight"))
        .first()[0]
        or 0
    )
    required_tasks = total_rows / int(
        spark.conf.get(ENTRIES_PER_TASK, str(_DEFAULT_ENTRIES_PER_TASK))
    )
    num_cores = spark.sparkContext.defaultParallelism
    return (
        math.ceil(required_tasks / num_cores) * num_cores
        if required_tasks > 1
        else None
    )


def plan_session_slices(diffs: DataFrame, num_partitions: int | None = None) -> Slices:
    """Plan the slices of sessions that are too long for one task. ``diffs`` may still be raw frames."""
    return plan_slices(diffs, SESSION_KEY, "arrival_seq", num_partitions)


def build_session_log(
    snapshots: DataFrame,
    diffs: DataFrame,
    warmup: int = WARMUP_DIFFS,
    with_levels: bool = True,
) -> SessionLog:
    """Classify recorded diffs, including malformed ones, against recorded snapshots."""
    opening_rows = snapshots_to_opening_rows(filter_well_formed_snapshots(snapshots))
    slices = plan_session_slices(
        diffs, estimate_level_partitions(snapshots, diffs) if with_levels else None
    )
    return sequence_diffs(
        opening_rows, flag_malformed_diffs(diffs), slices, warmup, with_levels
    )


def sequence_diffs(
    opening_rows: DataFrame,
    diffs: DataFrame,
    slices: Slices,
    warmup: int = WARMUP_DIFFS,
    with_levels: bool = True,
) -> SessionLog:
    """Classify ``diffs`` in a single shuffle, starting from the session state in ``opening_rows``.

    An opening row holds the book's id in ``final_update_id``, the number of diffs already processed in
    ``diff_count``, and whether a gap ``ended`` the session. A diff with a null final id is malformed.
    Disable ``with_levels`` when books are not needed, to keep a stored or cached log small.
    """
    diff_count = col("final_update_id").isNotNull().cast("bigint")
    rows = diffs.withColumns(
        {"opening": lit(False), "diff_count": diff_count, "ended": lit(False)}
    )
    rows = rows.unionByName(
        opening_rows.withColumn("opening", lit(True)), allowMissingColumns=True
    )
    if not with_levels:
        rows = rows.drop("bids", "asks")
    if not slices.any_cut:
        return SessionLog(
            _classify_diffs(assign_single_slice(rows), slices, warmup), slices
        )

    # Checkpoint long sessions, as carrying state across slices rereads them. Each row is still validated only once.
    short_sessions, long_sessions = slices.divide(rows)
    sliced_rows = checkpoint_df(
        slices.assign(long_sessions, when(~col("opening"), col("arrival_seq")))
    )
    derived_rows = checkpoint_df(
        _build_slice_opening_rows(sliced_rows, slices)
    ).withColumn("_derived", lit(True))
    rows = (
        assign_single_slice(short_sessions)
        .unionByName(sliced_rows)
        .unionByName(derived_rows, allowMissingColumns=True)
    )
    return SessionLog(
        _classify_diffs(rows, slices, warmup)
        .filter(col("_derived").isNull())
        .drop("_derived"),
        slices,
    )


def align_diffs(snapshots: DataFrame, diffs: DataFrame) -> DataFrame:
    """Join each well-formed diff to its session's snapshot id and flag whether the snapshot already covers it."""
    snapshot_ids = filter_well_formed_snapshots(snapshots).select(
        *SESSION_KEY, col("last_update_id").alias("snapshot_id")
    )
    is_covered = (col("final_update_id") <= col("snapshot_id")).alias("covered")
    joined_df = skew_safe_join(
        filter_well_formed_diffs(diffs), snapshot_ids, SESSION_KEY, "arrival_seq"
    )
    return joined_df.select(
        "arrival_seq",
        "symbol",
        "session_id",
        "first_update_id",
        "final_update_id",
        "snapshot_id",
        is_covered,
    )


def summarize_sessions(log: SessionLog) -> DataFrame:
    """Return each session's publication statistics, end reason and downtime until its symbol published again."""
    published_at = when(col("publishes"), col("event_time"))
    end_reason = (
        when(~bool_or("opening"), NO_SNAPSHOT)
        .when(bool_or(col("status") == GAP), GAP)
        .otherwise("closed")
    )
    sessions = (
        log.rows.filter(col("final_update_id").isNotNull())
        .groupBy("symbol", "session_id")
        .agg(
            F.sum("diff_count").alias("diffs"),
            count_if("publishes").alias("published"),
            end_reason.alias("end_reason"),
            F.min(published_at).alias("first_published"),
            F.max(published_at).alias("last_published"),
        )
    )
    # Give each session with no publications its own key, so that it neither has nor becomes a successor.
    unpublished_key = when(col("published") == 0, col("session_id"))
    with_resume_time = with_adjacent_value(
        sessions.withColumns(
            {"silent": unpublished_key, "hour": floor_to("first_published", HOUR_MS)}
        ),
        "resumed_at",
        "first_published",
        keys=["symbol", "silent"],
        bucket=["hour"],
        order=["first_published", "session_id"],
        following=True,
    )
    downtime_ms = try_subtract("resumed_at", "last_published")
    return with_resume_time.select(*sessions.columns, downtime_ms.alias("resume_ms"))


def _count_exploded_rows(messages: DataFrame) -> DataFrame:
    """Count the rows each message explodes into: one for the message itself and one per entry."""
    counts = {
        "bids": array_size("bids.price"),
        "asks": array_size("asks.price"),
        "entries": col("entries"),
    }
    available_counts = [
        coalesce(count, lit(0))
        for name, count in counts.items()
        if name in messages.columns
    ]
    return messages.select(sum(available_counts, lit(1)).alias("weight"))


def _is_well_formed_diff() -> Column:
    event_time, first_id, final_id = (
        col(name) for name in ("event_time", "first_update_id", "final_update_id")
    )
    return (
        event_time.isNotNull()
        & first_id.isNotNull()
        & final_id.isNotNull()
        & has_valid_levels()
    )


def _preceding_rows_window(slices: Slices) -> WindowSpec:
    ordered_window = Window.partitionBy(*SESSION_KEY, *slices.columns).orderBy(
        desc("opening"), "arrival_seq"
    )
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def _min_required_book_id() -> Column:
    """Return the minimum book id at which a diff is contiguous or stale rather than a gap."""
    first_id = col("first_update_id")
    final_id = col("final_update_id")
    return when(first_id > final_id, final_id).when(
        first_id <= final_id, try_subtract(first_id, lit(1))
    )


def _has_sequence_gap() -> Column:
    return col("id_before") < _min_required_book_id()


def _classify_diffs(rows: DataFrame, slices: Slices, warmup: int) -> DataFrame:
    preceding_rows = _preceding_rows_window(slices)
    with_state = slices.distribute(rows).withColumns(
        {
            "id_before": F.max("final_update_id").over(preceding_rows),
            "in_warmup": coalesce(F.sum("diff_count").over(preceding_rows), lit(0))
            < warmup,
            "_opened": bool_or("opening").over(preceding_rows),
        }
    )
    status = (
        when(col("opening"), None)
        .when(col("final_update_id").isNull(), MALFORMED)
        .when(~col("_opened").eqNullSafe(True), NO_SNAPSHOT)
        .when(
            bool_or(col("ended") | _has_sequence_gap()).over(preceding_rows), AFTER_GAP
        )
        .when(col("final_update_id") <= col("id_before"), STALE)
        .when(_has_sequence_gap(), GAP)
        .otherwise(APPLIED)
    )
    should_publish = (
        ~col("opening") & col("status").isin(APPLIED, STALE) & ~col("in_warmup")
    )
    return (
        with_state.withColumn("status", status)
        .withColumn("publishes", should_publish)
        .drop("_opened")
    )


def _build_slice_opening_rows(rows: DataFrame, slices: Slices) -> DataFrame:
    """Build an opening row for each slice after the first in a long session.

    Each slice is summarized independently by its maximum id and the minimum starting id it requires
    to avoid a gap. A prefix scan over those summaries then gives each slice's initial state.
    """
    is_potential_gap = col("id_before").isNull() | _has_sequence_gap()
    summaries = (
        rows.withColumn(
            "id_before", F.max("final_update_id").over(_preceding_rows_window(slices))
        )
        .groupBy(*SESSION_KEY, "slice", "last_slice")
        .agg(
            F.max("final_update_id").alias("top_id"),
            F.max(when(is_potential_gap, _min_required_book_id())).alias("needed_id"),
            F.sum("diff_count").alias("diffs"),
            bool_or("opening").alias("opens"),
            bool_or("ended").alias("was_ended"),
        )
    )
    preceding_slices = (
        Window.partitionBy(*SESSION_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_id = col("final_update_id")
    required_id = col("needed_id")
    has_gap = when(col("opens"), required_id.isNotNull()).otherwise(
        start_id < required_id
    )
    return (
        summaries.withColumn("final_update_id", F.max("top_id").over(preceding_slices))
        .select(
            *SESSION_KEY,
            "slice",
            "last_slice",
            "final_update_id",
            F.sum("diffs").over(preceding_slices).alias("diff_count"),
            bool_or(col("was_ended") | has_gap)
            .over(preceding_slices)
            .eqNullSafe(True)
            .alias("ended"),
            bool_or("opens").over(preceding_slices).alias("opening"),
        )
        .filter("opening")
    )
