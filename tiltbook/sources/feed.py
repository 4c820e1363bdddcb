"""Parsers for the captured exchange feed: one JSON frame per row, either a depth diff or a snapshot response.

Truncated, incomplete or schema-mismatched frames are skipped without failing. ``rejected_frames`` lists them.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    json_array_length,
    json_object_keys,
    lit,
    min_by,
    octet_length,
    replace,
    struct,
    transform,
    trim,
    when,
)

from tiltbook.functions.depth import has_valid_levels
from tiltbook.functions.once import with_columns_once
from tiltbook.operators.sequencing import (
    WARMUP_DIFFS,
    SessionLog,
    estimate_level_partitions,
    sequence_diffs,
    plan_session_slices,
    snapshots_to_opening_rows,
    filter_well_formed_diffs,
    filter_well_formed_snapshots,
)
from tiltbook.schemas import SESSION_KEY

# Map column names to the feed's JSON keys, which are case-sensitive.
DIFF_KEYS = {
    "event_time": "E",
    "first_update_id": "U",
    "final_update_id": "u",
    "bids": "b",
    "asks": "a",
}
SNAPSHOT_KEYS = {"last_update_id": "lastUpdateId", "bids": "bids", "asks": "asks"}

_ENVELOPE_COLUMNS = ("arrival_seq", "received_at", "symbol", "session_id")
_SIDES = ("bids", "asks")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNQUOTED_NUMBER_PATTERN = r"[\[,]\s*[0-9]"


def read_diffs(frames: DataFrame) -> DataFrame:
    """Deduplicate and parse well-formed diff frames, preserving the text and order of their levels."""
    return filter_well_formed_diffs(
        _parse_frames(frames.filter(col("kind") == "diff").distinct(), DIFF_KEYS)
    )


def read_snapshots(frames: DataFrame) -> DataFrame:
    """Parse snapshot frames and return the first well-formed one for each session."""
    snapshots = filter_well_formed_snapshots(
        _parse_frames(frames.filter(col("kind") == "snapshot"), SNAPSHOT_KEYS)
    )
    first_snapshot = min_by(
        struct("arrival_seq", "received_at", *SNAPSHOT_KEYS), "arrival_seq"
    ).alias("first")
    return (
        snapshots.groupBy(*SESSION_KEY)
        .agg(first_snapshot)
        .select("symbol", "session_id", "first.*")
    )


def estimate_frame_entries(frames: DataFrame) -> DataFrame:
    """Return each frame's session key, ``arrival_seq`` and ``entries``, estimated by counting opening brackets."""
    bracket_count = octet_length("payload") - octet_length(replace("payload", lit("[")))
    return frames.select(*SESSION_KEY, "arrival_seq", bracket_count.alias("entries"))


def build_feed_log(frames: DataFrame, warmup: int = WARMUP_DIFFS) -> SessionLog:
    """Build the session log for a full capture. Each session starts from its snapshot, regardless of arrival order."""
    slices = plan_session_slices(
        frames, estimate_level_partitions(estimate_frame_entries(frames))
    )
    return sequence_diffs(
        snapshots_to_opening_rows(read_snapshots(frames)),
        read_diffs(frames),
        slices,
        warmup,
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Return the distinct malformed frames, each with the first ``reason`` that applies.

    The reasons are ``unknown_kind``, ``empty``, ``bad_json`` (not exactly one complete object),
    ``missing_key`` (e.g. notices and error responses) and ``bad_value``.
    """
    keys_by_kind = {"diff": DIFF_KEYS, "snapshot": SNAPSHOT_KEYS}
    kind = col("kind")
    payload = col("payload")
    is_object = json_object_keys(payload).isNotNull() & json_array_length(
        _payload_as_json_array()
    ).eqNullSafe(2)
    classified = frames.withColumn("reason", lit("unknown_kind"))
    # Scan the frames once: each iteration parses one kind and passes the others through unchanged.
    for kind_name, json_keys in keys_by_kind.items():
        is_kind = kind.eqNullSafe(kind_name)
        reason = (
            when(~is_kind, col("reason"))
            .when(
                reduce(
                    and_,
                    map(isnotnull, json_keys),
                    col("is_shaped") & has_valid_levels(),
                ),
                None,
            )
            .when(payload.isNull() | (trim(payload) == ""), "empty")
            .when(~is_object, "bad_json")
            .when(
                array_size(
                    array_except(lit([*json_keys.values()]), json_object_keys(payload))
                )
                > 0,
                "missing_key",
            )
            .otherwise("bad_value")
        )
        parsed = _with_levels(
            _with_payload_fields(
                classified, json_keys, when(is_kind, _payload_as_json_array())
            )
        )
        classified = with_columns_once(parsed, {"reason": reason}).select(
            *classified.columns
        )
    return classified.filter(col("reason").isNotNull()).distinct()


def _parse_frames(frames: DataFrame, json_keys: Mapping[str, str]) -> DataFrame:
    return _with_levels(
        _with_payload_fields(frames, json_keys, _payload_as_json_array())
        .filter("is_shaped")
        .select(*_ENVELOPE_COLUMNS, *json_keys)
    )


def _with_payload_fields(
    frames: DataFrame, json_keys: Mapping[str, str], payload_array: Column
) -> DataFrame:
    """Extract ``json_keys`` as columns. ``is_shaped`` flags single-object payloads whose levels are string pairs."""
    field_types = {
        name: "array<array<string>>" if name in _SIDES else "bigint"
        for name in json_keys
    }
    source_schema = ", ".join(
        f"{json_keys[name]}: {data_type}" for name, data_type in field_types.items()
    )
    target_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    # The cast renames by position, because Spark cannot distinguish the fields U and u by name.
    values = from_json(
        payload_array, f"array<struct<{source_schema}>>", _STRICT_JSON_OPTIONS
    )
    is_single_value = (array_size("values") == 2) & get("values", 1).isNull()
    return (
        with_columns_once(
            frames, {"values": values.cast(f"array<struct<{target_schema}>>")}
        )
        .withColumns({name: get("values", 0)[name] for name in json_keys})
        .withColumn(
            "is_shaped",
            reduce(
                and_,
                [_has_string_pairs(side, json_keys[side]) for side in _SIDES],
                is_single_value,
            ),
        )
        .drop("values")
    )


def _payload_as_json_array() -> Column:
    """Wrap the payload in a JSON array to detect trailing content, which the parser would otherwise ignore."""
    return concat(lit("["), "payload", lit(",null]"))


def _with_levels(parsed: DataFrame) -> DataFrame:
    return with_columns_once(
        parsed, {side: transform(side, _to_level) for side in _SIDES}
    )


def _has_string_pairs(side: str, json_key: str) -> Column:
    """Check that levels are string pairs. The parser coerces numbers to strings, so recheck suspect payloads."""
    payload = col("payload")
    has_unquoted_number = payload.rlike(_UNQUOTED_NUMBER_PATTERN) & get_json_object(
        payload, f"$.{json_key}"
    ).rlike(_UNQUOTED_NUMBER_PATTERN)
    return forall(side, lambda pair: array_size(pair) == 2) & ~has_unquoted_number


def _to_level(pair: Column) -> Column:
    return struct(get(pair, 0).alias("price"), get(pair, 1).alias("quantity"))
