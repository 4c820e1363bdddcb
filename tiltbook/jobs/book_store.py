"""Order book state store, updated once per load by incremental batch jobs and streaming queries.

Session state is persisted in a table between loads instead of in per-key streaming state. Each load therefore
uses the same operators as a batch job: a skewed session with a third of the load is sliced like any other, and
no book or backlog of diffs has to fit in a single state value. The table has one folder per load and session
bucket. A load reads and writes only the buckets it affects, so closed sessions cost only storage and their
state is never evicted.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
)

from tiltbook.execution import cached, run_concurrently
from tiltbook.operators.joins import skew_safe_join
from tiltbook.operators.levels import final_levels
from tiltbook.operators.replay import with_saved_levels
from tiltbook.operators.sequencing import (
    APPLIED,
    GAP,
    MALFORMED,
    NO_SNAPSHOT,
    STALE,
    SessionLog,
    estimate_level_partitions,
    sequence_diffs,
    plan_session_slices,
    snapshots_to_opening_rows,
    filter_well_formed_diffs,
    filter_well_formed_snapshots,
)
from tiltbook.schemas import DEPTH_DIFFS, SESSION_KEY
from tiltbook.sources.files import ManagedFolders
from tiltbook.sources.sinks import deliver_batch
from tiltbook.sources.tables import create_empty_df
from tiltbook.sources.versioned import VersionedTable

LevelRetention = Literal["all", "live", "none"]

SKIPPED_DIFFS_SCHEMA = (
    "symbol string, session_id bigint, arrival_seq bigint, behind_seq bigint"
)
# Sessions with adjacent ids tend to be active at the same time, so each contiguous id range shares a bucket.
_SESSION_ID_SHIFT_BITS = 10
_NUM_BUCKETS = 4096

_SCHEMA = (
    f"{DEPTH_DIFFS}, diff_count bigint, ended boolean, "
    "side string, price string, quantity string, update_id bigint, part string"
)
# Columns populated by each record type ("part") of the state table. All three are saved in a single write.
_PART_COLUMNS = {
    "cursor": ("arrival_seq", "received_at", "final_update_id", "diff_count", "ended"),
    "level": ("side", "price", "quantity", "update_id"),
    "waiting": (
        "arrival_seq",
        "received_at",
        "event_time",
        "first_update_id",
        "final_update_id",
        "bids",
        "asks",
    ),
}


class BookStore:
    """State store for each session's cursor, price levels and diffs buffered until its snapshot arrives.

    ``keep_levels`` controls which sessions retain their levels: ``all``, only ``live`` ones (not ended by a
    sequence gap), or ``none``. A diff at or below its session's last ``arrival_seq`` is a duplicate or late. It is
    not applied, and is recorded in the table at ``skipped_path``, which defaults to ``<path>/skipped``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep_levels: LevelRetention = "all",
        skipped_path: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._keep_levels = keep_levels
        self._skipped = skipped_path or f"{path}/skipped"
        self._index = VersionedTable(
            spark, f"{path}/index", "bucket int, folder string"
        )
        self._own = ManagedFolders(spark, path)

    def levels(self) -> DataFrame:
        """Return the current price levels, each with the id of the message that last updated it."""
        return _select_state_part(
            self._read(dict(self._index.read().collect())), "level"
        )

    def merge(
        self, snapshots: DataFrame, diffs: DataFrame, arrivals: DataFrame | None = None
    ) -> None:
        """Merge snapshots and diffs as the next load. Malformed or already merged messages leave levels unchanged.

        Pass ``arrivals`` (see ``advance``) when the diffs are expensive to compute.
        """
        latest_load_id = self._index.newest()
        load_id = 0 if latest_load_id is None else latest_load_id + 1
        if arrivals is None:
            arrivals = diffs.unionByName(snapshots, allowMissingColumns=True)
        self.advance(
            load_id,
            filter_well_formed_snapshots(snapshots),
            filter_well_formed_diffs(diffs),
            arrivals,
        )

    def advance(
        self,
        load_id: int,
        snapshots: DataFrame,
        diffs: DataFrame,
        arrivals: DataFrame,
        consumers: Sequence[Callable[[SessionLog], None]] = (),
    ) -> None:
        """Apply a load of well-formed messages and pass its session log to each of the ``consumers``.

        Load ids start at 0, and a session's diffs must have increasing ``arrival_seq`` across loads. A retry restarts
        from the previous load's state. ``arrivals`` is any cheap DataFrame of the messages' session keys and
        ``arrival_seq``. If it also has ``bids`` and ``asks``, or an ``entries`` count, those are used to size tasks.
        """
        bucket_folders = (
            dict(self._index.read(load_id - 1).collect()) if load_id > 0 else {}
        )
        input_buckets = (
            arrivals.agg(collect_set(_session_bucket())).first()[0]
            if bucket_folders
            else []
        )
        affected_folders = {
            bucket: bucket_folders[bucket]
            for bucket in input_buckets
            if bucket in bucket_folders
        }
        state = self._read(affected_folders)
        has_levels = self._keep_levels != "none"
        num_partitions = (
            estimate_level_partitions(arrivals, state) if has_levels else None
        )
        opening_rows = snapshots_to_opening_rows(snapshots)
        arrivals = arrivals.select(*SESSION_KEY, "arrival_seq")
        if affected_folders:
            opening_rows, diffs = _resume_sessions(state, opening_rows, diffs)
            # Count saved levels like diffs when planning slices, so a session with a very deep book is also split.
            arrivals = arrivals.unionByName(
                state.filter(col("part") != "cursor").select(*arrivals.columns)
            )
        log = sequence_diffs(
            opening_rows,
            diffs,
            plan_session_slices(arrivals, num_partitions),
            with_levels=has_levels,
        )
        with cached(log.rows):
            buckets, skipped_count = log.rows.agg(
                collect_set(_session_bucket()), count_if(_is_skipped())
            ).first()
            if (bucket_folders.keys() - affected_folders).intersection(buckets):
                raise ValueError(
                    "arrivals must list the sessions of all snapshots and diffs of the load"
                )
            replay_log = log
            parts = [
                _to_state_part(_get_session_cursors(log), "cursor"),
                _to_state_part(log.rows.filter(_is_awaiting_snapshot()), "waiting"),
            ]
            if has_levels and affected_folders:
                levels = skew_safe_join(
                    _select_state_part(state, "level"),
                    self._carried_books(log),
                    SESSION_KEY,
                    "price",
                )
                replay_log = with_saved_levels(
                    log, levels.filter("reached").drop("reached")
                )
                parts.append(_to_state_part(levels.filter(~col("reached")), "level"))
            if has_levels:
                parts.append(
                    _to_state_part(final_levels(replay_log.effective()), "level")
                )
            actions = [partial(consumer, replay_log) for consumer in consumers]
            if skipped_count:
                skipped_diffs = log.rows.filter(_is_skipped()).select(
                    "symbol", "session_id", "arrival_seq", "behind_seq"
                )
                actions.append(
                    partial(deliver_batch, skipped_diffs, self._skipped, load_id)
                )
            run_concurrently(
                self._spark,
                *actions,
                partial(self._save, load_id, parts, buckets, bucket_folders),
            )

    def _read(self, bucket_folders: Mapping[int, str]) -> DataFrame:
        if not bucket_folders:
            return create_empty_df(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(
            *[f"{self._path}/{name}" for name in bucket_folders.values()]
        )

    def _save(
        self,
        load_id: int,
        parts: Sequence[DataFrame],
        buckets: list[int],
        bucket_folders: dict[int, str],
    ) -> None:
        """Write the affected ``buckets`` to new folders, then commit them by writing this load's index."""
        if self._index.newest(before=load_id + 1) == load_id:
            return
        load_dir = f"loads/{load_id:010d}-{uuid.uuid4().hex}"
        new_state = reduce(
            lambda acc, part: acc.unionByName(part, allowMissingColumns=True), parts
        )
        bucketed = new_state.withColumn("bucket", _session_bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed.sortWithinPartitions("bucket", "part").write.partitionBy(
            "bucket"
        ).parquet(f"{self._path}/{load_dir}")
        new_folders = {bucket: f"{load_dir}/bucket={bucket}" for bucket in buckets}
        bucket_folders = bucket_folders | new_folders
        index = {
            "bucket": pa.array(bucket_folders, pa.int32()),
            "folder": pa.array(bucket_folders.values(), pa.string()),
        }
        self._index.write(
            self._spark.createDataFrame(pa.table(index)).coalesce(1), load_id
        )
        self._own.advance(new_folders.values(), bucket_folders.values())

    def _carried_books(self, log: SessionLog) -> DataFrame:
        """Return the sessions whose saved levels are retained, flagged ``reached`` if a diff was applied or stale."""
        is_retained = (
            col("resumed")
            if self._keep_levels == "all"
            else col("resumed") & ~col("ended")
        )
        sessions = log.rows.groupBy(*SESSION_KEY).agg(
            bool_or(is_retained).alias("carried"),
            bool_or(col("status").isin(APPLIED, STALE))
            .eqNullSafe(True)
            .alias("reached"),
        )
        return sessions.filter("carried").drop("carried")


def _session_bucket() -> Column:
    return pmod(
        F.hash(shiftright("session_id", _SESSION_ID_SHIFT_BITS)), lit(_NUM_BUCKETS)
    )


def _resume_sessions(
    state: DataFrame, opening_rows: DataFrame, diffs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Combine saved state with a load, dropping repeat snapshots and invalidating duplicate or late diffs."""
    session_state = state.filter(col("part") != "level")
    high_water_marks = session_state.groupBy(*SESSION_KEY).agg(
        F.max("arrival_seq").alias("behind_seq")
    )
    cursors = _select_state_part(session_state, "cursor").withColumn(
        "resumed", lit(True)
    )
    joined_diffs = skew_safe_join(
        diffs, high_water_marks, SESSION_KEY, "arrival_seq", "left"
    )
    is_new = col("behind_seq").isNull() | (col("arrival_seq") > col("behind_seq"))
    checked_diffs = joined_diffs.withColumn(
        "final_update_id", when(is_new, col("final_update_id"))
    )
    return (
        opening_rows.join(cursors, list(SESSION_KEY), "left_anti").unionByName(
            cursors, allowMissingColumns=True
        ),
        checked_diffs.unionByName(
            _select_state_part(session_state, "waiting"), allowMissingColumns=True
        ),
    )


def _get_session_cursors(log: SessionLog) -> DataFrame:
    """Return the final cursor of each session that has received its snapshot, as an opening row for the next load."""
    sets_update_id = col("opening") | (col("status") == APPLIED)
    sessions = log.rows.filter(~_is_awaiting_snapshot() & ~_is_skipped()).groupBy(
        *SESSION_KEY
    )
    return sessions.agg(
        F.max("arrival_seq").alias("arrival_seq"),
        F.max("received_at").alias("received_at"),
        F.max(when(sets_update_id, col("final_update_id"))).alias("final_update_id"),
        F.sum("diff_count").alias("diff_count"),
        bool_or(col("ended") | col("status").eqNullSafe(GAP)).alias("ended"),
    )


def _is_awaiting_snapshot() -> Column:
    return col("status").eqNullSafe(NO_SNAPSHOT)


def _is_skipped() -> Column:
    return col("status").eqNullSafe(MALFORMED)


def _to_state_part(df: DataFrame, part_name: str) -> DataFrame:
    available_cols = [
        column for column in _PART_COLUMNS[part_name] if column in df.columns
    ]
    return df.select(*SESSION_KEY, *available_cols, lit(part_name).alias("part"))


def _select_state_part(state: DataFrame, part_name: str) -> DataFrame:
    return state.filter(col("part") == part_name).select(
        "symbol", "session_id", *_PART_COLUMNS[part_name]
    )
