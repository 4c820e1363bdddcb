"""Replay the session log to produce the top levels of the order book after every diff.

A single book can be built with an aggregation (see ``levels``), but doing so per diff would produce diffs times
levels rows. Instead, Spark classifies, partitions and sorts the log, and each task replays its partition as a
stream of Arrow batches, keeping one book in memory at a time. Each slice of a long session starts from a book
computed with DataFrame operations, so all slices can run in parallel.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    upper,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.depth import ASK, BID, PUBLISHED_DEPTH, TOMBSTONE
from tiltbook.operators.levels import (
    LEVEL_KEY,
    get_latest_level_updates,
    explode_level_updates,
    top_levels,
)
from tiltbook.operators.sequencing import APPLIED, SessionLog
from tiltbook.schemas import SESSION_KEY, SIDES

_HEADER_COLUMNS = (
    "arrival_seq",
    "session_id",
    "symbol",
    "event_time",
    "last_update_id",
)
_BOOKS_SCHEMA = f"arrival_seq bigint, session_id bigint, symbol string, event_time bigint, last_update_id bigint, {SIDES}"
_SAVED_STATE_SLICE = -1


def publish_books(log: SessionLog, depth: int = PUBLISHED_DEPTH) -> DataFrame:
    """Return one book event per publishing diff, with the uppercase symbol, update id and top ``depth`` levels.

    The full book is maintained, so deeper levels move up after a delete. A stale diff publishes the book unchanged.
    """
    rows = log.rows
    if log.slices.any_cut:
        rows = rows.unionByName(
            _build_slice_start_books(log, depth), allowMissingColumns=True
        )
    updates_book = col("opening") | (col("status") == APPLIED)
    group_cols = [*SESSION_KEY, *log.slices.columns]
    replay_df = (
        log.slices.distribute(
            rows.filter(
                (updates_book | col("publishes"))
                & ~col("slice").eqNullSafe(_SAVED_STATE_SLICE)
            )
        )
        .sortWithinPartitions(*group_cols, desc("opening"), "arrival_seq")
        .withColumn("last_update_id", greatest("id_before", "final_update_id"))
        .select(
            *_HEADER_COLUMNS,
            coalesce("slice", lit(0)).alias("slice"),
            "opening",
            col("publishes").eqNullSafe(True).alias("publishes"),
            *[when(updates_book, col(side)).alias(side) for side in ("bids", "asks")],
        )
    )
    return replay_df.mapInArrow(
        partial(_replay_batches, depth=depth), _BOOKS_SCHEMA
    ).withColumn("symbol", upper("symbol"))


def with_saved_levels(log: SessionLog, levels: DataFrame) -> SessionLog:
    """Add previously saved ``levels`` to the log as the initial state of its sessions.

    For a sliced session, they go into an extra slice that precedes the first and is never replayed. Like any
    other slice, it carries forward only the levels that later slices can publish.
    """
    opening_rows = log.slices.assign(_levels_to_opening_rows(levels), lit(None))
    opening_rows = opening_rows.withColumn(
        "slice", when(col("slice").isNotNull(), _SAVED_STATE_SLICE)
    )
    return SessionLog(
        log.rows.unionByName(opening_rows, allowMissingColumns=True), log.slices
    )


def _levels_to_opening_rows(levels: DataFrame) -> DataFrame:
    """Convert each level to its own opening row, to avoid collecting an entire book into one row."""
    level = array(struct("price", "quantity"))
    sides = {"bids": BID, "asks": ASK}
    side_cols = {
        name: when(col("side") == side, level).otherwise(array())
        for name, side in sides.items()
    }
    opening_rows = levels.withColumns(side_cols).withColumnRenamed(
        "update_id", "final_update_id"
    )
    return opening_rows.withColumn("opening", lit(True)).drop(
        "side", "price", "quantity"
    )


def _build_slice_start_books(log: SessionLog, depth: int) -> DataFrame:
    """Build a pruned initial book for each slice after the first, so that no slice needs the full book.

    A slice's latest update to a level is valid until the level is next updated. The slice containing that next
    update always needs the level. In the slices between, the level is unchanged, and only the top ``depth`` of
    the levels that are unchanged throughout a slice can ever be published.
    """
    updates = explode_level_updates(log.effective().filter(col("slice").isNotNull()))
    next_update_slice = lead("slice").over(
        Window.partitionBy(*LEVEL_KEY).orderBy("slice")
    )
    latest_updates = get_latest_level_updates(
        updates, "slice", "last_slice"
    ).withColumn("next_write", next_update_slice)
    active_levels = checkpoint_df(latest_updates.filter(~col("deletes")))

    overwritten_levels = active_levels.filter(col("next_write").isNotNull()).withColumn(
        "slice", col("next_write")
    )
    validity_ranges = active_levels.withColumn(
        "until", coalesce(col("next_write") - 1, "last_slice")
    )
    top_ranges = top_levels(
        validity_ranges.filter(col("slice") < col("until")), depth, "slice", "until"
    )
    unchanged_levels = top_ranges.withColumn(
        "slice", explode(sequence(col("slice") + 1, "until"))
    )
    columns = [*LEVEL_KEY, "quantity", "slice"]
    initial_levels = overwritten_levels.select(*columns).unionByName(
        top_levels(unchanged_levels, depth, "slice").select(*columns)
    )
    return _levels_to_opening_rows(initial_levels)


def _replay_batches(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    sides = {
        "bids": _BookSide("descending", depth),
        "asks": _BookSide("ascending", depth),
    }
    previous_key = None
    for batch in filter(len, batches):
        group_keys = batch.select([*SESSION_KEY, "slice"])
        reset_flags = np.zeros(len(batch), dtype=bool)
        reset_flags[0] = previous_key is None or not group_keys.slice(0, 1).equals(
            previous_key
        )
        for column in group_keys.columns:
            reset_flags[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        previous_key = group_keys.slice(len(batch) - 1)

        header = batch.select(_HEADER_COLUMNS).filter(batch["publishes"])
        side_arrays = [
            side.advance(
                batch[name],
                batch["opening"],
                reset_flags.tolist(),
                batch["publishes"].to_pylist(),
            )
            for name, side in sides.items()
        ]
        yield pa.RecordBatch.from_arrays(
            [*header.columns, *side_arrays], names=[*_HEADER_COLUMNS, *sides]
        )


class _BookSide:
    """State for one side of the current book. Strings stay in Arrow; the loop operates only on integers."""

    def __init__(self, price_order: str, depth: int):
        self._price_order = price_order
        self._depth = depth
        self._held: pa.Array | None = None

    def advance(
        self,
        level_lists: pa.Array,
        opening_flags: pa.Array,
        reset_flags: list,
        publish_flags: list,
    ) -> pa.Array:
        """Apply each row of ``level_lists`` in order and return the top levels after each publishing row."""
        updates = level_lists.flatten()
        previous_levels = updates[:0] if self._held is None else self._held
        all_entries = pa.concat_arrays([updates, previous_levels])
        entry_ranks = self._price_ranks(all_entries.field("price"))
        counts = pc.list_value_length(level_lists).fill_null(0).to_numpy()
        is_diff_entry = ~np.repeat(opening_flags.to_numpy(zero_copy_only=False), counts)
        is_delete = (
            pc.equal(updates.field("quantity"), TOMBSTONE).to_numpy(
                zero_copy_only=False
            )
            & is_diff_entry
        ).tolist()

        # The book is two parallel lists, best price first: each level's price rank and its index in all_entries.
        ranks = entry_ranks[len(updates) :]
        entry_indices = list(range(len(updates), len(all_entries)))
        output_indices, offsets, start = [], [0], 0
        for end, should_reset, should_publish in zip(
            np.cumsum(counts).tolist(), reset_flags, publish_flags, strict=True
        ):
            if should_reset:
                ranks, entry_indices = [], []
            for entry_index in range(start, end):
                rank = entry_ranks[entry_index]
                position = bisect_left(ranks, rank)
                if position < len(ranks) and ranks[position] == rank:
                    if is_delete[entry_index]:
                        del ranks[position], entry_indices[position]
                    else:
                        entry_indices[position] = entry_index
                elif not is_delete[entry_index]:
                    ranks.insert(position, rank)
                    entry_indices.insert(position, entry_index)
            if should_publish:
                output_indices += entry_indices[: self._depth]
                offsets.append(len(output_indices))
            start = end

        self._held = all_entries.take(np.array(entry_indices, dtype=np.int64))
        return pa.ListArray.from_arrays(
            offsets, all_entries.take(np.array(output_indices, dtype=np.int64))
        )

    def _price_ranks(self, prices: pa.Array) -> list[int]:
        """Return each price string's dense rank, ordered by numeric value (best first) and then by string."""
        encoded = pc.dictionary_encode(prices)
        distinct_prices = pa.table(
            {
                "number": encoded.dictionary.cast(pa.float64()),
                "text": encoded.dictionary,
            }
        )
        sorted_indices = pc.sort_indices(
            distinct_prices, [("number", self._price_order), ("text", "ascending")]
        )
        return np.argsort(sorted_indices.to_numpy())[
            encoded.indices.to_numpy()
        ].tolist()
