"""Pure-Python reference implementations of order book replay and the wire format, used to verify the Spark jobs."""

import io
import json
import random

from tests.builders import ZERO_QUANTITY, at, diff, snapshot


def replay(snapshots, diffs, warmup=10, depth=20):
    """Replay well-formed diffs onto their snapshots and return each diff's status and the published books."""
    statuses = {row[0]: "no_snapshot" for row in diffs}
    books = []
    for session, _, symbol, last_update_id, bids, asks in snapshots:
        sides, has_gap = [dict(bids), dict(asks)], False
        session_diffs = sorted(
            row for row in diffs if (row[2], row[3]) == (symbol, session)
        )
        for count, (
            seq,
            _,
            _,
            _,
            event_time,
            first_id,
            final_id,
            *changes,
        ) in enumerate(session_diffs, start=1):
            if has_gap or (final_id > last_update_id and first_id > last_update_id + 1):
                statuses[seq], has_gap = "after_gap" if has_gap else "gap", True
                continue
            statuses[seq] = "applied" if final_id > last_update_id else "stale"
            if final_id > last_update_id:
                last_update_id = final_id
                merged = [
                    (side | dict(updates), dict(updates))
                    for side, updates in zip(sides, changes, strict=True)
                ]
                sides = [
                    {p: q for p, q in side.items() if updates.get(p) != ZERO_QUANTITY}
                    for side, updates in merged
                ]
            if count > warmup:
                top_levels = [
                    sorted(
                        side.items(),
                        key=lambda level, sign=sign: (sign * float(level[0]), level[0]),
                    )[:depth]
                    for side, sign in zip(sides, (-1, 1), strict=True)
                ]
                books.append(
                    (
                        seq,
                        session,
                        symbol.upper(),
                        event_time,
                        last_update_id,
                        *top_levels,
                    )
                )
    return statuses, books


def random_sessions(seed, num_sessions=12, hot_session_length=150):
    """Generate well-formed snapshots and diffs, with stale, overlapping, inverted and missing id ranges. Session 0 is the longest."""
    rng = random.Random(seed)

    def random_levels(base_price, max_levels):
        prices = [
            f"{base_price + rng.randrange(30)}.{rng.choice(['0', '00', '5'])}"
            for _ in range(rng.randint(0, max_levels))
        ]
        return [
            (
                price,
                rng.choice(
                    [
                        ZERO_QUANTITY,
                        ZERO_QUANTITY,
                        "0",
                        "1",
                        "2.5",
                        str(rng.randrange(99)),
                    ]
                ),
            )
            for price in prices
        ]

    snapshots, diffs = [], []
    for session in range(num_sessions):
        symbol = rng.choice(["aaa", "bbb", "ccc"])
        last_update_id = 1000
        if session % 5 != 4:
            snapshots.append(
                snapshot(
                    1005,
                    random_levels(80, 40),
                    random_levels(95, 40),
                    session,
                    symbol,
                    received=session * 2_000_000,
                )
            )
        for step in range(rng.randrange(40) if session else hot_session_length):
            first_id = (
                last_update_id
                + 1
                - rng.choice([0, 0, 0, 0, 2, 9])
                + (3 if session % 2 and rng.random() < 0.05 else 0)
            )
            final_id = first_id + rng.choice([0, 1, 3, -2])
            last_update_id = max(last_update_id, final_id)
            seq = step * num_sessions + session
            diffs.append(
                diff(
                    seq,
                    first_id,
                    final_id,
                    random_levels(80, 4),
                    random_levels(95, 4),
                    session,
                    symbol,
                    time=seq * 37,
                )
            )
    return snapshots, diffs


def to_frames(snapshots, diffs):
    """Build feed capture frames. Each snapshot arrives after its session's tenth diff, or the last if there are fewer."""
    frames = [
        (
            2 * seq,
            received_at,
            symbol,
            session,
            "diff",
            json.dumps({"E": event_time, "U": first_id, "u": final_id, "b": b, "a": a}),
        )
        for seq, received_at, symbol, session, event_time, first_id, final_id, b, a in diffs
    ]
    for session, _, symbol, update_id, bids, asks in snapshots:
        seq = max([row[0] for row in diffs if row[3] == session][:10], default=session)
        payload = json.dumps({"lastUpdateId": update_id, "bids": bids, "asks": asks})
        frames.append((2 * seq + 1, at(seq), symbol, session, "snapshot", payload))
    return sorted(frames)


def encode_avro_long(value):
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([remaining])


def encode_avro_string(text):
    raw = text.encode() if isinstance(text, str) else text
    return encode_avro_long(len(raw)) + raw


def encode(
    symbol, event_time, update_id, bids, asks, schema_id=258, block=None, sized=False
):
    """Encode a book event as a framed Avro message, optionally splitting each side into blocks with or without a byte size."""
    body = (
        encode_avro_string(symbol)
        + encode_avro_long(event_time)
        + encode_avro_long(update_id)
    )
    for side in (bids, asks):
        block_size = block or len(side) or 1
        for chunk in (
            side[start : start + block_size]
            for start in range(0, len(side), block_size)
        ):
            items = b"".join(
                encode_avro_string(price) + encode_avro_string(quantity)
                for price, quantity in chunk
            )
            body += (
                encode_avro_long(-len(chunk)) + encode_avro_long(len(items))
                if sized
                else encode_avro_long(len(chunk))
            ) + items
        body += b"\0"
    return b"\0" + schema_id.to_bytes(4) + body


def resolve(value, writer_schemas):
    """Decode a message with its writer schema. Return the schema id and the current schema's fields, or None on failure."""
    stream, named_types = io.BytesIO(value), {}

    def read_bytes(count):
        assert 0 <= count <= len(value or b"") - stream.tell()
        return stream.read(count)

    def read_varint(shift=0):
        (byte,) = read_bytes(1)
        return (byte % 128 << shift) + (read_varint(shift + 7) if byte > 127 else 0)

    def read_datum(schema):
        match schema:
            case "int" | "long":
                return (
                    -(zigzag + 1) // 2 if (zigzag := read_varint()) % 2 else zigzag // 2
                )
            case "string" | "bytes":
                return read_bytes(read_datum("long")).decode()
            case "null" | "boolean" | "double":
                return read_bytes({"null": 0, "boolean": 1, "double": 8}[schema])
            case list():
                return read_datum(dict(enumerate(schema))[read_datum("long")])
            case {"type": "record"}:
                named_types[schema["name"]] = schema
                return {
                    field["name"]: read_datum(field["type"])
                    for field in schema["fields"]
                }
            case {"type": "array", "items": item_schema}:
                named_types.update(
                    {item_schema["name"]: item_schema}
                    if isinstance(item_schema, dict)
                    else {}
                )
                elements = []
                while count := read_datum("long"):
                    if count < 0:
                        read_datum("long")
                    elements += [read_datum(item_schema) for _ in range(abs(count))]
                return elements
            case _:
                return read_datum(
                    schema["type"] if isinstance(schema, dict) else named_types[schema]
                )

    try:
        schema_id = int.from_bytes(read_bytes(5))
        record = read_datum(json.loads(writer_schemas[schema_id]))
        sides = [
            [(level["price"], level["quantity"]) for level in record[side]]
            for side in ("bids", "asks")
        ]
        return (
            schema_id,
            record["symbol"],
            record["event_time"] + 0,
            record["last_update_id"] + 0,
            *sides,
        )
    except (AssertionError, KeyError, TypeError, ValueError):
        return None


def decode(value):
    """Decode a message and return its record, or the rejection reason if it is invalid."""
    if value is None or len(value) < 5:
        return "too_short"
    if value[0]:
        return "bad_magic"
    if int.from_bytes(value[1:5]) != 258:
        return "unknown_schema"
    stream = io.BytesIO(value[5:])

    def read_bytes(count):
        if not 0 <= count <= len(value) or len(raw := stream.read(count)) < count:
            raise ValueError
        return raw

    def read_long():
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            zigzag = (zigzag + (byte % 128 << shift)) % 2**64
            if byte < 128:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError

    def read_levels():
        levels = []
        while count := read_long():
            if count < 0:
                read_long()
            levels += [
                (read_bytes(read_long()).decode(), read_bytes(read_long()).decode())
                for _ in range(abs(count))
            ]
        return levels

    try:
        return (
            read_bytes(read_long()).decode(),
            read_long(),
            read_long(),
            read_levels(),
            read_levels(),
        )
    except ValueError:
        return "bad_record"
