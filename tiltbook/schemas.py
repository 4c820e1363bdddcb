"""Fixed schemas for the input tables. Timestamps stored as ``bigint`` are epoch milliseconds."""

LEVELS = "array<struct<price:string,quantity:string>>"
SIDES = f"bids {LEVELS}, asks {LEVELS}"

DEPTH_DIFFS = (
    "arrival_seq bigint, received_at timestamp, symbol string, session_id bigint, event_time bigint, "
    f"first_update_id bigint, final_update_id bigint, {SIDES}"
)
DEPTH_SNAPSHOTS = f"session_id bigint, received_at timestamp, symbol string, last_update_id bigint, {SIDES}"
FEED_CAPTURE = "arrival_seq bigint, received_at timestamp, symbol string, session_id bigint, kind string, payload string"
BOOK_EVENTS = (
    "arrival_seq bigint, received_at timestamp, symbol string, event_time bigint, last_update_id bigint, "
    f"{SIDES}"
)
BOOK_MESSAGES = "topic_offset bigint, topic_partition int, received_at timestamp, msg_key binary, msg_value binary"
WRITER_SCHEMAS = "schema_id bigint, schema_text string"
ARCHIVE_LINES = "line_id bigint, file_path string, line_text string"
LATEST_HASHES = "store_key string, field_name string, field_text string"
LOOKUP_REQUESTS = "request_id bigint, requested_at timestamp, symbol string"
FEED_SUBSCRIPTIONS = (
    "subscription_id bigint, opened_at timestamp, closed_at timestamp, symbol string"
)

TABLES = {
    "depth_diffs": DEPTH_DIFFS,
    "depth_snapshots": DEPTH_SNAPSHOTS,
    "feed_capture": FEED_CAPTURE,
    "book_events": BOOK_EVENTS,
    "book_messages": BOOK_MESSAGES,
    "archive_lines": ARCHIVE_LINES,
    "latest_hashes": LATEST_HASHES,
    "lookup_requests": LOOKUP_REQUESTS,
    "feed_subscriptions": FEED_SUBSCRIPTIONS,
    "versioned_messages": BOOK_MESSAGES,
    "writer_schemas": WRITER_SCHEMAS,
    "watch_diffs": DEPTH_DIFFS,
    "watch_snapshots": DEPTH_SNAPSHOTS,
}

# One result per symbol and window. Shared by the history, the archive and the latest-value table.
WINDOWS = (
    "symbol string, window_start bigint, window_end bigint, "
    "imbalance double, weighted_bids double, weighted_asks double"
)
WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
MEASURE_COLUMNS = ("imbalance", "weighted_bids", "weighted_asks")
WINDOW_COLUMNS = ("symbol", *WINDOW_BOUND_COLUMNS, *MEASURE_COLUMNS)

# Identifies a feed connection, which is initialized from a single snapshot.
SESSION_KEY = ("session_id", "symbol")
# Identifies a message's position in the topic.
MESSAGE_POSITION_COLUMNS = ("topic_partition", "topic_offset")
