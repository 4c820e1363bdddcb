"""Column expressions to encode and decode Avro binary records. Decoding uses spark-avro if it is installed.

Encoding and fallback decoding use vectorized Arrow UDFs that process a batch one field at a time. Schemas
are parsed Avro JSON made of ``int``, ``long``, ``string``, records and arrays. Decoding also supports
``boolean``, ``float``, ``double``, enums and unions of one type with ``null``.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    get,
    is_valid_utf8,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.avro.functions import from_avro

_SPARK_DECODER = "org.apache.spark.sql.avro.AvroDataToCatalyst"
_SCALARS = {
    "boolean": BooleanType(),
    "int": LongType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "enum": StringType(),
}
_FIXED_WIDTH = {
    "boolean": np.dtype("?"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}
_ReadResult = tuple[Callable[[], pa.Array], np.ndarray]


def expand_schema(schema, named_types: dict | None = None) -> dict:
    """Normalize a schema: make every node a dict, inline named types and convert unions to ``optional`` nodes."""
    named_types = {} if named_types is None else named_types
    if isinstance(schema, list):
        if len(schema) != 2 or "null" not in schema:
            raise ValueError(
                f"only unions of null and one type are supported: {schema}"
            )
        branch = 1 - schema.index("null")
        return {
            "type": "optional",
            "branch": branch,
            "value": expand_schema(schema[branch], named_types),
        }
    node = {"type": schema} if isinstance(schema, str) else dict(schema)
    if node["type"] == "array":
        node["items"] = expand_schema(node["items"], named_types)
    elif node["type"] == "record":
        node["fields"] = [
            {**field, "type": expand_schema(field["type"], named_types)}
            for field in node["fields"]
        ]
    elif node["type"] not in _SCALARS:
        node = named_types.get(node["type"].rpartition(".")[2])
        if node is None:
            raise ValueError(f"unsupported Avro type: {schema}")
    if "name" in node:
        named_types[node["name"].rpartition(".")[2]] = node
    return node


def write_record(schema: dict) -> Column:
    """Serialize the schema's columns as one record in the shortest encoding. Return null if any value is null."""
    expanded = expand_schema(schema)

    def write(records: pa.Array) -> pa.Array:
        return _write(expanded, records)

    return _call_nondeterministic_udf(
        write, BinaryType(), struct(*[field["name"] for field in expanded["fields"]])
    )


def read_record(payload: Column, schema: dict) -> Column:
    """Decode the record at the start of ``payload`` into a struct. Return null if it is truncated or malformed."""
    expanded = expand_schema(schema)

    def read(payloads: pa.Array) -> pa.Array:
        return _BatchReader(payloads).records(expanded)

    if not SparkSession.active()._jvm.org.apache.spark.util.Utils.classIsLoadable(
        _SPARK_DECODER
    ):
        return _call_nondeterministic_udf(read, _to_spark_type(expanded), payload)
    # Spark's decoder returns an all-null struct for a malformed record and does not validate UTF-8.
    decoded = array(
        from_avro(payload, json.dumps(schema), {"mode": "PERMISSIVE"}).cast(
            _to_spark_type(expanded)
        )
    )
    all_nulls = struct(*[lit(None) for _ in expanded["fields"]]).cast(
        _to_spark_type(expanded)
    )
    return get(
        F.filter(
            decoded,
            lambda record: (record != all_nulls) & is_valid_utf8(record.cast("string")),
        ),
        0,
    )


def resolve_record(record: Column, writer: dict, reader: dict) -> Column:
    """Convert a record from the ``writer`` schema to the ``reader`` schema using Avro schema resolution.

    Fields match by name or by the reader's aliases, in any order. Extra fields are dropped, and missing
    ones take the reader's default.
    """
    return _resolve(record, expand_schema(writer), expand_schema(reader))


def _call_nondeterministic_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType, column: Column
) -> Column:
    """Call an Arrow UDF, marked non-deterministic only to stop Spark from duplicating it in downstream filters."""
    return arrow_udf(func, return_type).asNondeterministic()(column)


def _resolve(value: Column, writer: dict, reader: dict) -> Column:
    writer, reader = writer.get("value", writer), reader.get("value", reader)
    if _to_spark_type(writer) == _to_spark_type(reader):
        return value
    if writer["type"] in ("int", "long", "float") and reader["type"] in (
        "float",
        "double",
    ):
        return value.cast(reader["type"])
    if writer["type"] != reader["type"]:
        raise ValueError(f"Avro cannot read {writer['type']} as {reader['type']}")
    if reader["type"] == "array":
        return transform(
            value, lambda item: _resolve(item, writer["items"], reader["items"])
        )

    writer_types = {field["name"]: field["type"] for field in writer["fields"]}
    fields = []
    for field in reader["fields"]:
        name = next(
            (
                name
                for name in [field["name"], *field.get("aliases", [])]
                if name in writer_types
            ),
            None,
        )
        if name is not None:
            resolved = _resolve(value[name], writer_types[name], field["type"])
        elif "default" in field:
            resolved = lit(field["default"]).cast(_to_spark_type(field["type"]))
        else:
            raise ValueError(
                f"field {field['name']} was not written and has no default"
            )
        fields.append(resolved.alias(field["name"]))
    return when(value.isNotNull(), struct(*fields))


def _to_spark_type(node: dict) -> DataType:
    if node["type"] == "optional":
        return _to_spark_type(node["value"])
    if node["type"] == "array":
        return ArrayType(_to_spark_type(node["items"]))
    if node["type"] == "record":
        return StructType(
            [
                StructField(field["name"], _to_spark_type(field["type"]))
                for field in node["fields"]
            ]
        )
    return _SCALARS[node["type"]]


def _write(node: dict, values: pa.Array) -> pa.Array:
    """Encode each value as bytes. Arrow's binary joins propagate a null at any depth to the whole value."""
    match node["type"]:
        case "int" | "long":
            return _write_longs(values)
        case "string":
            parts = [_write_longs(pc.binary_length(values)), values.cast(pa.binary())]
        case "record":
            parts = [
                _write(field["type"], pc.struct_field(values, field["name"]))
                for field in node["fields"]
            ]
        case "array":
            sizes = pc.list_value_length(values)
            offsets = np.append(0, np.cumsum(sizes.fill_null(0)))
            items = pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, _write(node["items"], values.flatten())
                ),
                b"",
            )
            parts = [
                _write_longs(sizes),
                items,
                pc.if_else(pc.equal(sizes, 0), b"", b"\0"),
            ]
        case _:
            raise ValueError(f"writing {node['type']} is not supported")
    return pc.binary_join_element_wise(*parts, b"")


def _write_longs(values: pa.Array) -> pa.Array:
    """Encode zigzag varints: seven bits per byte, low bits first, with a continuation bit on all but the last byte."""
    signed = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    raw_bytes = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)[
        byte_mask
    ]
    offsets = np.append(0, np.cumsum(byte_mask.sum(axis=1))).astype(np.int32)
    encoded = pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(raw_bytes)]
    )
    return (
        pc.if_else(values.is_valid(), encoded, None) if values.null_count else encoded
    )


class _BatchReader:
    """Vectorized Avro decoder that reads one field at a time across a batch of records.

    ``pos`` and ``end`` hold each record's position and limit in the batch's shared buffer. A failed read
    moves the position past the limit, where it remains. Reading a value returns a function that builds the
    Arrow array lazily and the next positions, so values can be skipped without copying.
    """

    def __init__(self, payloads: pa.Array):
        # Append a padding byte so that reads past the last record stay within the buffer.
        padding = pa.array([b"\0"], pa.large_binary())
        _, offsets, self._buffer = pa.concat_arrays(
            [payloads.cast(padding.type).fill_null(b""), padding]
        ).buffers()
        self._bounds = np.frombuffer(offsets, np.int64, len(payloads) + 1)
        self._bytes = np.frombuffer(self._buffer, np.uint8)
        self._broken = np.zeros(len(payloads), dtype=bool)

    def records(self, schema: dict) -> pa.Array:
        """Decode each payload into a struct, or null if it is malformed."""
        build, next_pos = self._read(schema, self._bounds[:-1], self._bounds[1:])
        records = build()
        is_malformed = pa.array(self._broken | (next_pos > self._bounds[1:]))
        return pa.StructArray.from_arrays(
            records.flatten(), fields=list(records.type), mask=is_malformed
        )

    def _read(self, node: dict, pos: np.ndarray, end: np.ndarray) -> _ReadResult:
        match node["type"]:
            case "string":
                size, start = self._long(pos, end)
                in_bounds = (size >= 0) & (size <= end - start)
                next_pos = np.where(in_bounds, start + size, end + 1)
                return (
                    lambda: self._texts(
                        np.where(in_bounds, start, end), np.minimum(next_pos, end)
                    ),
                    next_pos,
                )
            case "record":
                builders = {}
                for field in node["fields"]:
                    builders[field["name"]], pos = self._read(field["type"], pos, end)
                return (
                    lambda: pa.StructArray.from_arrays(
                        [build() for build in builders.values()], builders
                    ),
                    pos,
                )
            case "array":
                return self._array(node["items"], pos, end)
            case "optional":
                branch, next_pos = self._long(pos, end)
                next_pos = np.where((branch == 0) | (branch == 1), next_pos, end + 1)
                has_value = branch == node["branch"]
                build, next_pos[has_value] = self._read(
                    node["value"], next_pos[has_value], end[has_value]
                )
                return (
                    lambda: build().take(
                        pa.array(np.cumsum(has_value) - 1, mask=~has_value)
                    ),
                    next_pos,
                )
            case "boolean" | "float" | "double":
                dtype = _FIXED_WIDTH[node["type"]]
                raw_bytes = self._bytes.take(
                    pos[:, None] + np.arange(dtype.itemsize), mode="clip"
                )
                return (
                    lambda: pa.array(raw_bytes.view(dtype).ravel()),
                    pos + dtype.itemsize,
                )
            case "enum":
                index, next_pos = self._long(pos, end)
                is_valid = (index >= 0) & (index < len(node["symbols"]))
                return lambda: pa.array(node["symbols"]).take(
                    index * is_valid
                ), np.where(is_valid, next_pos, end + 1)
            case _:
                values, next_pos = self._long(pos, end)
                return lambda: pa.array(values), next_pos

    def _long(self, pos: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode zigzag varints of up to ten bytes and return the values and next positions."""
        byte = self._bytes.take(pos, mode="clip")
        bits = (byte & 127).astype(np.uint64)
        next_pos = pos + 1
        pending = (byte > 127).nonzero()[0]
        for shift in range(7, 64, 7):
            if not pending.size:
                break
            byte = self._bytes.take(next_pos[pending], mode="clip")
            bits[pending] |= (byte & 127).astype(np.uint64) << shift
            next_pos[pending] += 1
            pending = pending[byte > 127]
        else:
            next_pos[pending] = end[pending] + 1
        return ((bits >> 1) ^ -(bits & 1)).view(np.int64), next_pos

    def _array(
        self, item_schema: dict, pos: np.ndarray, end: np.ndarray
    ) -> _ReadResult:
        """Scan the array blocks for each item's start position, so that all items can be built in one read."""
        next_pos, pos, limit = pos.copy(), pos.copy(), end
        rows = np.arange(len(pos))
        remaining = np.zeros(len(pos), dtype=np.int64)
        item_starts, item_rows = [rows[:0]], [rows[:0]]
        while rows.size:
            at_header = remaining == 0
            if at_header.any() or (pos > limit).any():
                remaining[at_header], pos[at_header] = self._block_header(
                    pos[at_header], limit[at_header]
                )
                # Every item takes at least one byte, so reject counts that exceed the remaining bytes early.
                next_pos[rows] = pos = np.where(
                    (remaining < 0) | (remaining > limit - pos), limit + 1, pos
                )
                active = (remaining > 0) & (pos <= limit)
                rows = rows[active]
                pos = pos[active]
                limit = limit[active]
                remaining = remaining[active]
            item_starts.append(pos)
            item_rows.append(rows)
            _, pos = self._read(item_schema, pos, limit)
            remaining -= 1

        def build() -> pa.Array:
            sizes = np.bincount(np.concatenate(item_rows), minlength=len(end))
            build_items, _ = self._read(
                item_schema, np.sort(np.concatenate(item_starts)), np.repeat(end, sizes)
            )
            return pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes)), build_items()
            )

        return build, next_pos

    def _block_header(
        self, pos: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Read a block's item count. A negative count is followed by the block's byte size, which is skipped."""
        count, next_pos = self._long(pos, end)
        has_size = count < 0
        _, next_pos[has_size] = self._long(next_pos[has_size], end[has_size])
        return np.abs(count), next_pos

    def _texts(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Decode strings from ascending byte ranges. Invalid UTF-8 marks the containing record as malformed."""
        offsets = pa.py_buffer(np.append(0, np.column_stack([start, stop])))
        segments = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(start), [None, offsets, self._buffer]
        )
        raw = segments.take(np.arange(1, len(segments), 2))
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            invalid = np.zeros(len(raw), dtype=bool)
            non_ascii_indices = pc.indices_nonzero(
                pc.invert(pc.string_is_ascii(raw.view(pa.large_string())))
            )
            for index, text in zip(
                non_ascii_indices.to_pylist(),
                raw.take(non_ascii_indices).to_pylist(),
                strict=True,
            ):
                invalid[index] = text.decode(errors="ignore").encode() != text
            self._broken[
                np.searchsorted(self._bounds, start[invalid], side="right") - 1
            ] = True
            return raw.take(pa.array(np.arange(len(raw)), mask=invalid)).cast(
                pa.string()
            )
