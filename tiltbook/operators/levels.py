"""Order books as price-level rows: change data capture keyed by session, side and price string.

The ids of a session's snapshot and applied diffs are strictly increasing, so an entry's ``update_id`` and
its ``position`` within the message define a total order over the updates to a level.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    col,
    concat,
    get,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    struct,
    unix_millis,
    upper,
    when,
    xxhash64,
)

from tiltbook.execution import checkpoint_df
from tiltbook.functions.clock import is_before
from tiltbook.functions.depth import (
    ASK,
    BID,
    PUBLISHED_DEPTH,
    TOMBSTONE,
    best_price_sort_keys,
    collect_side,
)
from tiltbook.operators.joins import skew_safe_join
from tiltbook.operators.sequencing import (
    SessionLog,
    estimate_level_partitions,
    build_session_log,
    snapshots_to_opening_rows,
    filter_well_formed_diffs,
    filter_well_formed_snapshots,
)
from tiltbook.operators.slicing import Slices
from tiltbook.schemas import SESSION_KEY

# Price comes first because sorts compare a prefix of the first key, and price is the most selective column.
LEVEL_KEY = ("price", "side", *SESSION_KEY)


def entries(messages: DataFrame, markers: bool = False) -> DataFrame:
    """Explode ``bids`` and ``asks`` into rows with ``side``, ``position``, ``price`` and ``quantity``.

    If ``markers`` is set, each message gets an extra marker row with a null side. This lets an aggregation
    by level also count messages or find their maximum id without a second pass.
    """
    other_cols = [name for name in messages.columns if name not in ("bids", "asks")]
    levels = (
        array_append(concat("bids", "asks"), lit(None))
        if markers
        else concat("bids", "asks")
    )
    with_bid_count = messages.withColumn("_bids", array_size("bids"))
    exploded_df = with_bid_count.select(
        *other_cols, "_bids", posexplode(levels).alias("position", "level")
    )
    side = when(col("position") < col("_bids"), BID).when(col("level").isNotNull(), ASK)
    return exploded_df.select(
        *other_cols, side.alias("side"), "position", "level.price", "level.quantity"
    )


def explode_level_updates(
    effective_rows: DataFrame, markers: bool = False
) -> DataFrame:
    """Explode opening rows and applied diffs into level updates with an ``update_id`` and a ``deletes`` flag."""
    is_delete = ~col("opening") & col("quantity").eqNullSafe(TOMBSTONE)
    return (
        entries(effective_rows, markers)
        .withColumnRenamed("final_update_id", "update_id")
        .withColumn("deletes", is_delete)
    )


def get_latest_level_updates(updates: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest update to each level within each ``group_cols`` group."""
    return _aggregate_latest_entries(updates, *group_cols).drop("position")


def final_levels(effective_rows: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Return all levels still active after the given opening rows and applied diffs, at full depth.

    If the log's ``slices`` are provided, only the levels of sliced sessions are shuffled.
    """
    active_levels = _get_active_levels(explode_level_updates(effective_rows), slices)
    return active_levels.select(
        "symbol", "session_id", "side", "price", "quantity", "update_id"
    )


def snapshot_levels(snapshots: DataFrame) -> DataFrame:
    """Return the levels of well-formed snapshots, keeping zero quantities and the last entry per duplicate price."""
    # Snapshots are cheaper to shuffle before exploding, and the aggregation then needs no further shuffle.
    session_slices = Slices(
        SESSION_KEY, partitions=estimate_level_partitions(snapshots)
    )
    opening_rows = session_slices.distribute(
        snapshots_to_opening_rows(filter_well_formed_snapshots(snapshots))
    )
    return final_levels(opening_rows.withColumn("opening", lit(True))).drop("update_id")


def top_levels(
    levels: DataFrame, depth: int = PUBLISHED_DEPTH, *group_cols: str
) -> DataFrame:
    """Return the top ``depth`` levels per session, side and ``group_cols``, with a 1-based ``level_rank``."""
    rank = row_number().over(
        Window.partitionBy(*SESSION_KEY, "side", *group_cols).orderBy(
            *best_price_sort_keys()
        )
    )
    return levels.withColumn("level_rank", rank).filter(col("level_rank") <= depth)


def final_books(log: SessionLog, depth: int = PUBLISHED_DEPTH) -> DataFrame:
    """Return each session's final book in the published format: uppercase symbol, update id and top levels."""
    by_session = top_levels(
        _final_levels_with_update_id(log.effective(), log.slices), depth
    ).groupBy(*SESSION_KEY)
    books = by_session.agg(
        F.max("update_id").alias("last_update_id"),
        collect_side(BID).alias("bids"),
        collect_side(ASK).alias("asks"),
    )
    return books.withColumn("symbol", upper("symbol"))


def book_as_of(snapshots: DataFrame, diffs: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the collector's full book for each symbol immediately before ``as_of``.

    Only the session of each symbol's latest snapshot is needed, so the others are filtered out before the shuffle.
    """
    before_cutoff = is_before("received_at", as_of)
    sort_key = struct(unix_millis("received_at"), "session_id")
    latest = max_by(
        struct("session_id", "received_at", "last_update_id", "bids", "asks"), sort_key
    ).alias("latest")
    candidates = filter_well_formed_snapshots(snapshots.filter(before_cutoff))
    latest_snapshots = checkpoint_df(
        candidates.groupBy("symbol").agg(latest).select("symbol", "latest.*")
    )

    log = build_session_log(
        latest_snapshots,
        skew_safe_join(
            diffs,
            latest_snapshots.select(*SESSION_KEY),
            SESSION_KEY,
            "arrival_seq",
            "left_semi",
        ),
    )
    active_levels = checkpoint_df(
        _final_levels_with_update_id(log.effective().filter(before_cutoff), log.slices)
    )
    book_ids = active_levels.filter(col("side").isNull()).select(
        *SESSION_KEY, col("update_id").alias("last_update_id")
    )
    book = skew_safe_join(
        active_levels.filter(col("side").isNotNull()), book_ids, SESSION_KEY, "price"
    )
    return book.select(
        "symbol", "session_id", "last_update_id", "side", "price", "quantity"
    )


def summarize_diffs(diffs: DataFrame) -> DataFrame:
    """Return the entry count per side and the first listed bid for each well-formed diff."""
    return filter_well_formed_diffs(diffs).select(
        "arrival_seq",
        "symbol",
        "event_time",
        array_size("bids").alias("bid_changes"),
        array_size("asks").alias("ask_changes"),
        get("bids.price", 0).alias("first_bid_price"),
        get("bids.quantity", 0).alias("first_bid_quantity"),
    )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the update id and the number of distinct price strings per side for each well-formed snapshot."""
    return filter_well_formed_snapshots(snapshots).select(
        "session_id",
        "symbol",
        "last_update_id",
        array_size(array_distinct("bids.price")).alias("bid_levels"),
        array_size(array_distinct("asks.price")).alias("ask_levels"),
    )


def _final_levels_with_update_id(
    effective_rows: DataFrame, slices: Slices
) -> DataFrame:
    """Return the active levels, plus one marker row per session with a null side and the book's ``update_id``."""
    return _get_active_levels(
        explode_level_updates(effective_rows, markers=True), slices
    )


def _get_active_levels(updates: DataFrame, slices: Slices | None) -> DataFrame:
    """Return the latest update to each level, excluding deleted levels.

    Updates are first aggregated locally within each slice. The results for a long session are then hash-partitioned
    by price into as many buckets as it has slices and merged, so no single task holds its entire book.
    """
    if slices is None or not slices.any_cut:
        return get_latest_level_updates(updates).filter(~col("deletes"))
    latest_per_slice = _aggregate_latest_entries(updates, "slice", "last_slice")
    is_unsliced = col("slice").isNull()
    bucketed_df = latest_per_slice.filter(~is_unsliced).withColumn(
        "slice", pmod(xxhash64("price"), col("last_slice") + 1)
    )
    merged_df = get_latest_level_updates(slices.distribute(bucketed_df), "slice").drop(
        "slice"
    )
    return (
        latest_per_slice.filter(is_unsliced)
        .select(*merged_df.columns)
        .unionByName(merged_df)
        .filter(~col("deletes"))
    )


def _aggregate_latest_entries(updates: DataFrame, *group_cols: str) -> DataFrame:
    latest = F.max(struct("update_id", "position", "quantity", "deletes")).alias("last")
    return (
        updates.groupBy(*LEVEL_KEY, *group_cols)
        .agg(latest)
        .select(*LEVEL_KEY, *group_cols, "last.*")
    )
