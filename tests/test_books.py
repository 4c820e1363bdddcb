"""Tests for diff sequencing and order book reconstruction. Those using ``whole_or_sliced`` also run with every session sliced."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from tests import plain
from tests.builders import ZERO_QUANTITY, at, diff, levels, snapshot, table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_duckdb_rows,
)
from tiltbook.execution import session_settings
from tiltbook.jobs.book_store import BookStore
from tiltbook.operators.levels import book_as_of
from tiltbook.operators.replay import publish_books
from tiltbook.operators.sequencing import (
    ENTRIES_PER_TASK,
    build_session_log,
    plan_session_slices,
)
from tiltbook.operators.slicing import MIN_SLICE_ROWS
from tiltbook.plans import books, books_sql
from tiltbook.sources.tables import read_table, table_path


def make_session_log(spark, snapshots, diffs, **options):
    return build_session_log(
        table(spark, "depth_snapshots", snapshots),
        table(spark, "depth_diffs", diffs),
        **options,
    )


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("sessions"))
    snapshots, diffs = plain.random_sessions(seed=1)
    diffs = [
        (*row[:6], None, *row[7:]) if index % 97 == 96 and row[3] else row
        for index, row in enumerate(diffs)
    ]
    for name, rows in [("depth_snapshots", snapshots), ("depth_diffs", diffs)]:
        table(spark, name, rows).write.parquet(table_path(input_dir, name))
    return input_dir


@pytest.fixture
def small_tasks(spark):
    """Limit each task to a few hundred entries so that a small log is split across many tasks, like a large one."""
    with session_settings(spark, {ENTRIES_PER_TASK: "500"}):
        yield


def test_session_replay_matches_hand_computed_results(spark):
    snapshots = [snapshot(100, "100:5 99:3", "101:1 102:4")]
    diffs = [
        diff(1, 95, 100, bids="100:9"),
        diff(2, 99, 102, asks=f"101:{ZERO_QUANTITY}"),
        diff(3, 103, 103, bids=f"98:0 50:{ZERO_QUANTITY}"),
        diff(4, 105, 106, bids="100:1"),
        diff(5, 104, 104, bids="100:2"),
        diff(6, 1, 1, session=2),
    ]
    log = make_session_log(spark, snapshots, diffs, warmup=0)
    assert_same_rows(
        log.statuses().select("arrival_seq", "status", "id_before"),
        [
            (1, "stale", 100),
            (2, "applied", 100),
            (3, "applied", 102),
            (4, "gap", 103),
            (5, "after_gap", None),
            (6, "no_snapshot", None),
        ],
    )
    assert collect_rows(log.gaps()) == [("x", 1, 4, 4000, 104, 105, 1, False)]
    assert_same_rows(
        publish_books(log),
        [
            (1, 1, "X", 1000, 100, levels("100:5 99:3"), levels("101:1 102:4")),
            (2, 1, "X", 2000, 102, levels("100:5 99:3"), levels("102:4")),
            (3, 1, "X", 3000, 103, levels("100:5 99:3 98:0"), levels("102:4")),
        ],
    )
    assert [
        row[0]
        for row in collect_rows(
            publish_books(make_session_log(spark, snapshots, diffs, warmup=2))
        )
    ] == [3]
    assert (
        collect_rows(publish_books(make_session_log(spark, snapshots, diffs, warmup=4)))
        == []
    )


def test_levels_are_keyed_by_price_string_and_sorted_numerically(spark):
    snapshots = [snapshot(1, f"9:1 10:1 10:2 8:{ZERO_QUANTITY} 7:1", "1.00:1")]
    diffs = [
        diff(1, 2, 2, asks="1.0:5 1.0:6"),
        diff(2, 3, 3, bids=f"10:7 10:{ZERO_QUANTITY}", asks=f"2:{ZERO_QUANTITY} 2:1"),
    ]
    published_df = publish_books(
        make_session_log(spark, snapshots, diffs, warmup=0), depth=3
    )
    assert_same_rows(
        published_df.select("arrival_seq", "bids", "asks"),
        [
            (1, levels(f"10:2 9:1 8:{ZERO_QUANTITY}"), levels("1.0:6 1.00:1")),
            (2, levels(f"9:1 8:{ZERO_QUANTITY} 7:1"), levels("1.0:6 1.00:1 2:1")),
        ],
    )


def test_malformed_messages_have_no_effect(spark):
    # These malformed levels are synthetic test data.
    malformed_sides = [
        None,
        [None],
        [("1", None)],
        [("", "")],
        "1;2:3",
        "-1:1",
        "1.:1",
        "1e3:1",
        [("1\n", "1")],
        "１:1",
    ]
    diffs = [diff(seq, 50, 60, bids=side) for seq, side in enumerate(malformed_sides)]
    diffs += [diff(20, None, 60), diff(21, 2, 2), diff(22, 2, 2, session=2)]
    log = make_session_log(
        spark, [snapshot(1), snapshot(1, "x:1", session=2)], diffs, warmup=1
    )
    expected = [(row[0], "malformed", False) for row in diffs[:-2]]
    expected += [(21, "applied", False), (22, "no_snapshot", False)]
    assert_same_rows(
        log.statuses().select("arrival_seq", "status", "publishes"), expected
    )


def test_extreme_ids_do_not_overflow(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    log = make_session_log(
        spark, [snapshot(5)], [diff(1, min_long, max_long), diff(2, max_long, max_long)]
    )
    assert_same_rows(
        log.statuses().select("arrival_seq", "status"), [(1, "applied"), (2, "stale")]
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_random_sessions_match_reference_replay(spark, whole_or_sliced, seed):
    snapshots, diffs = plain.random_sessions(seed)
    expected_statuses, expected_books = plain.replay(snapshots, diffs)
    assert len(set(expected_statuses.values())) == 5
    log = make_session_log(spark, snapshots, diffs)
    assert_same_rows(
        log.statuses().select("arrival_seq", "status"), expected_statuses.items()
    )
    assert_same_rows(publish_books(log), expected_books)


def test_deep_levels_from_earlier_slices_are_published_when_top_levels_are_removed(
    spark, sliced
):
    snapshots = [snapshot(0, " ".join(f"{price}:1" for price in range(1, 101)))]
    diffs = [
        diff(seq, seq, seq, f"{101 - seq}:{ZERO_QUANTITY}", f"{500 - seq * 37 % 101}:1")
        for seq in range(1, 101)
    ]
    published_df = publish_books(make_session_log(spark, snapshots, diffs), depth=3)
    assert_same_rows(published_df, plain.replay(snapshots, diffs, depth=3)[1])


@pytest.mark.parametrize(
    "name",
    [
        "classify_diffs",
        "resync_sessions",
        "final_books",
        "merge_book_levels",
        "conflate_diffs",
        "level_versions",
        "liquidity_turnover",
        "resync_drift",
    ],
)
def test_slicing_does_not_change_results(spark, sliced, random_dir, name):
    assert assert_matches_sql(
        getattr(books, name)(spark, random_dir),
        random_dir,
        getattr(books_sql, name.upper()),
    )


def test_only_hot_session_is_split_into_balanced_slices(spark):
    session_id = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    skewed_seq = (col("id") * col("id")).alias("arrival_seq")
    df = spark.range(600_000).select(
        session_id.alias("session_id"), lit("x").alias("symbol"), skewed_seq
    )
    sliced_df = plan_session_slices(df).assign(df, col("arrival_seq"))
    slice_sizes = collect_rows(
        sliced_df.filter("slice is not null").groupBy("session_id", "slice").count()
    )
    assert {row[0] for row in slice_sizes} == {-1}
    assert sum(row[2] for row in slice_sizes) == 200_000
    assert max(row[2] for row in slice_sizes) < 600_000 / 14


@pytest.mark.parametrize("sessions", [100, 400])
def test_sessions_per_task_stay_bounded_as_log_grows(
    spark, small_tasks, tmp_path, sessions
):
    side = " ".join(f"{price}:1" for price in range(1, 25))
    input_dir = str(tmp_path)
    snapshots = [snapshot(0, bids=side, session=session) for session in range(sessions)]
    diffs = [
        diff(session, 1, 1, asks=side, session=session) for session in range(sessions)
    ]
    for name, rows in [("depth_snapshots", snapshots), ("depth_diffs", diffs)]:
        table(spark, name, rows).write.parquet(table_path(input_dir, name))
    for query in (
        books.final_books,
        books.top_levels,
        books.snapshot_levels,
        books.level_versions,
    ):
        partition_counts_df = (
            query(spark, input_dir)
            .groupBy(spark_partition_id())
            .agg(count_distinct("session_id"))
        )
        session_counts = [count for _, count in collect_rows(partition_counts_df)]
        assert sum(session_counts) == sessions
        assert max(session_counts) <= 40, query.__name__
    for query in (books.final_books, books.rebuild_books):
        assert get_physical_plan(query(spark, input_dir)).count("Exchange ") == 1


def test_slice_size_stays_bounded_for_long_session(spark, small_tasks):
    side = " ".join(f"{price}:1" for price in range(1, 25))
    with session_settings(spark, {MIN_SLICE_ROWS: "3"}):
        log = make_session_log(
            spark, [snapshot(0)], [diff(seq, seq, seq, side) for seq in range(1, 801)]
        )
    slice_sizes = [
        size
        for _, size in collect_rows(
            log.diffs().groupBy("slice").agg(F.sum(array_size("bids")))
        )
    ]
    assert sum(slice_sizes) == 800 * 24
    assert max(slice_sizes) <= 500


@pytest.mark.parametrize(
    "name",
    [
        "final_books",
        "top_levels",
        "book_as_of",
        "rebuild_books",
        "level_versions",
        "merge_book_levels",
    ],
)
def test_small_tasks_do_not_change_results(
    spark, whole_or_sliced, small_tasks, random_dir, name
):
    assert assert_matches_sql(
        getattr(books, name)(spark, random_dir),
        random_dir,
        getattr(books_sql, name.upper()),
    )


def test_book_as_of_uses_latest_session_before_timestamp(spark):
    snapshots = [
        snapshot(1, "5:1", session=1, received=0),
        snapshot(10, "6:1 7:1", session=2, received=1),
        snapshot(20, "8:1", session=3, received=5),
        snapshot(1, "1:1", session=4, symbol="late", received=9),
    ]
    diffs = [
        diff(2, 11, 11, f"7:{ZERO_QUANTITY}", session=2),
        diff(4, 12, 12, session=2),
        diff(5, 13, 13, "9:9", session=2),
    ]
    book_df = book_as_of(
        table(spark, "depth_snapshots", snapshots),
        table(spark, "depth_diffs", diffs),
        at(5),
    )
    assert collect_rows(book_df) == [("x", 2, 12, "bid", "6", "1")]


def test_book_store_merge_is_idempotent_and_independent_of_batch_boundaries(
    spark, random_dir, tmp_path
):
    snapshots_df = read_table(spark, random_dir, "depth_snapshots")
    diffs_df = read_table(spark, random_dir, "depth_diffs")
    store = BookStore(spark, str(tmp_path))
    store.merge(snapshots_df.limit(0), diffs_df.filter("arrival_seq < 50"))
    store.merge(snapshots_df, diffs_df.filter("arrival_seq between 50 and 200"))
    store.merge(snapshots_df, diffs_df.filter("arrival_seq > 150"))
    store.merge(snapshots_df, diffs_df.filter("arrival_seq < 300"))
    assert_same_rows(
        store.levels(), fetch_duckdb_rows(random_dir, books_sql.MERGE_BOOK_LEVELS)
    )
