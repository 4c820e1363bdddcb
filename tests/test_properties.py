"""Property-based tests. Each example is a whole table, to amortize Spark job startup overhead."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tests.builders import ZERO_QUANTITY, diff, make_book_event, snapshot, table
from tests.compare import assert_same_rows, collect_rows
from tiltbook.operators.imbalance import windowed_imbalance
from tiltbook.operators.replay import publish_books
from tiltbook.operators.sequencing import build_session_log
from tiltbook.sources.topic import RECORD_COLUMNS, decode_messages, encode_events

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)
longs = st.integers(-(2**63), 2**63 - 1)


def sides(prices, quantities):
    return st.lists(st.tuples(prices, quantities), max_size=12)


numeric_sides = sides(st.just("1"), st.floats(0, 1e9).map(repr))
text_sides = sides(st.text(max_size=70), st.text(max_size=3))
changes = sides(
    st.sampled_from(["1", "1.0", "2", "10", "9" * 400]),
    st.sampled_from([ZERO_QUANTITY, "0", "5"]),
)


@few_examples
@given(
    books=st.lists(
        st.tuples(
            st.integers(-2000, 2000), st.integers(0, 2), numeric_sides, numeric_sides
        ),
        min_size=5,
        max_size=15,
    )
)
def test_imbalance_is_bounded_antisymmetric_and_independent_of_row_order(spark, books):
    events_df = table(
        spark,
        "book_events",
        [make_book_event(seq, *book) for seq, book in enumerate(books)],
    )
    swapped_df = events_df.withColumns(
        {"bids": events_df["asks"], "asks": events_df["bids"]}
    ).repartition(3)
    windows = collect_rows(windowed_imbalance(events_df))
    assert all(-1 <= row[3] <= 1 for row in windows)
    assert_same_rows(
        windowed_imbalance(swapped_df),
        [(*row[:3], -row[3], row[5], row[4]) for row in windows],
    )


@few_examples
@given(
    books=st.lists(
        st.tuples(longs, longs, text_sides, text_sides, st.text()),
        min_size=3,
        max_size=8,
    )
)
def test_encode_decode_round_trip(spark, books):
    events_df = table(
        spark,
        "book_events",
        [make_book_event(seq, *book) for seq, book in enumerate(books)],
    )
    decoded_df = decode_messages(encode_events(events_df))
    assert_same_rows(
        decoded_df.select("arrival_seq", *RECORD_COLUMNS),
        collect_rows(events_df.drop("received_at")),
    )


@few_examples
@given(
    start=changes,
    steps=st.lists(
        st.tuples(st.integers(-2, 0), changes, changes), min_size=5, max_size=15
    ),
)
def test_replay_matches_applying_diffs_sequentially(spark, start, steps):
    snapshots = [snapshot(0, start, start)]
    diffs = [
        diff(seq, seq - 2, seq + id_offset, bids, asks)
        for seq, (id_offset, bids, asks) in enumerate(steps, start=1)
    ]
    log = build_session_log(
        table(spark, "depth_snapshots", snapshots),
        table(spark, "depth_diffs", diffs),
        warmup=1,
    )
    assert_same_rows(
        publish_books(log, depth=3),
        plain.replay(snapshots, diffs, warmup=1, depth=3)[1],
    )
