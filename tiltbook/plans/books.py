"""Order-book reconstruction from recorded snapshots and diffs."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.execution import new_work_dir
from tiltbook.jobs.book_store import BookStore
from tiltbook.operators import changes, levels, replay, sequencing
from tiltbook.operators.slicing import split_at_median
from tiltbook.plans import inputs
from tiltbook.sources.tables import read_table


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of changed levels and the first listed bid for each well-formed diff."""
    return levels.summarize_diffs(read_table(spark, data_dir, "depth_diffs"))


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update ID and depth of each well-formed snapshot."""
    return levels.summarize_snapshots(read_table(spark, data_dir, "depth_snapshots"))


def snapshot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial price levels of each session."""
    return levels.snapshot_levels(read_table(spark, data_dir, "depth_snapshots"))


def align_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each well-formed diff to its session's snapshot ID."""
    return sequencing.align_diffs(*inputs.depth(spark, data_dir))


def classify_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each diff as applied, stale, a gap or unusable, and flag whether it publishes a book."""
    return inputs.sessions(spark, data_dir, with_levels=False).statuses()


def publishable_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diffs that publish a book, with that book's update ID."""
    return inputs.sessions(spark, data_dir, with_levels=False).publications()


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap position and number of missed updates for each session with a sequence gap."""
    return inputs.sessions(spark, data_dir, with_levels=False).gaps()


def resync_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's publications, end reason and time until its symbol resumed publishing."""
    return sequencing.summarize_sessions(
        inputs.sessions(spark, data_dir, with_levels=False)
    )


def rebuild_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the top 20 levels per side after every publishable diff."""
    return replay.publish_books(inputs.sessions(spark, data_dir))


def book_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's full order book as of the cutoff."""
    return levels.book_as_of(*inputs.depth(spark, data_dir), inputs.CUTOFF)


def top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 levels per side of each session's final book as ranked rows."""
    session_log = inputs.sessions(spark, data_dir)
    top_levels_df = levels.top_levels(
        levels.final_levels(session_log.effective(), session_log.slices)
    )
    return top_levels_df.select(
        "symbol", "session_id", "side", "level_rank", "price", "quantity"
    )


def final_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's final book in the published book format."""
    return levels.final_books(inputs.sessions(spark, data_dir))


def merge_book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current levels by loading the snapshots and merging in two batches of diffs."""
    snapshots_df, diffs_df = inputs.depth(spark, data_dir)
    store = BookStore(spark, new_work_dir(spark, "levels"))
    store.merge(snapshots_df, diffs_df.limit(0))
    for batch_df in split_at_median(diffs_df, "arrival_seq"):
        store.merge(snapshots_df.limit(0), batch_df)
    return store.levels()


def conflate_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflate the applied diffs into one net diff per session and second."""
    return changes.conflate_diffs(inputs.sessions(spark, data_dir))


def level_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price level's quantity history, with the update ID range in which each version was valid."""
    return changes.level_versions(inputs.sessions(spark, data_dir))


def liquidity_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity added and removed per symbol, minute and side."""
    return changes.liquidity_turnover(inputs.sessions(spark, data_dir))


def resync_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's final book with the next session's snapshot."""
    return changes.resync_drift(*inputs.depth(spark, data_dir))
