"""Row and DataFrame builders for small, inline test inputs."""

from datetime import UTC, datetime, timedelta

from tiltbook import schemas

ZERO_QUANTITY = "0.00000000"
# 2026-06-02 00:00 UTC, aligned to both an hour and a day boundary.
MIDNIGHT_MS = 1_780_358_400_000


def at(millis):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)


def levels(spec):
    """Parse price levels from ``"price:quantity price:quantity"``. Non-string values are returned unchanged."""
    return (
        [tuple(level.split(":")) for level in spec.split()]
        if isinstance(spec, str)
        else spec
    )


def make_book_event(seq, time, update_id=1, bids="100:1", asks="101:1", symbol="X"):
    return seq, at(seq), symbol, time, update_id, levels(bids), levels(asks)


def leaning(seq, time, imbalance, symbol="X"):
    """Build an order book event with the given imbalance."""
    return make_book_event(
        seq, time, seq, f"100:{1 + imbalance}", f"101:{1 - imbalance}", symbol
    )


def diff(seq, first_id, final_id, bids="", asks="", session=1, symbol="x", time=None):
    return (
        seq,
        at(seq),
        symbol,
        session,
        seq * 1000 if time is None else time,
        first_id,
        final_id,
        levels(bids),
        levels(asks),
    )


def snapshot(update_id, bids="", asks="", session=1, symbol="x", received=0):
    return session, at(received), symbol, update_id, levels(bids), levels(asks)


def window(symbol, start, imbalance, bids=1.0, asks=1.0):
    return symbol, start, start + 1000, float(imbalance), float(bids), float(asks)


def message(offset, value, partition=0, key=b"X"):
    return offset, partition, at(offset), key, value


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def windows(spark, rows):
    return spark.createDataFrame(rows, schemas.WINDOWS)
