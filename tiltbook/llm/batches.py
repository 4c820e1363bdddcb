"""Arrow UDF helpers that apply Python functions to size-limited batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 4 << 20


def slices[T: (pa.Array, pa.RecordBatch)](
    batch: T, max_bytes: int = _SLICE_BYTES
) -> Iterator[T]:
    """Split ``batch`` into slices of at most ``max_bytes``. A single-row slice may exceed the limit."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        yield from slices(batch.slice(0, len(batch) // 2), max_bytes)
        yield from slices(batch.slice(len(batch) // 2), max_bytes)


def map_batches(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, one size-limited slice at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch))

    return arrow_udf(process_batches, return_type)(column)


def map_values(column: Column, func: Callable, return_type: str) -> Column:
    """Apply ``func`` to each value of ``column``, transferring inputs and results as Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in batch.to_pylist()], arrow_type)

    return map_batches(column, process_batch, return_type)
