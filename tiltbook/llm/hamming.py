"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing (Norouzi et al., CVPR 2012).

Fingerprints that differ in at most d bits differ in at most d // 2 bits in one of their halves. Each half is therefore
used as a hash table key, and each key probes its Hamming ball. Full distances are verified only within a *cell*: the
entries under one key plus the probes that hit it. Near-duplicates can make a cell arbitrarily large, so oversized cells
are re-indexed on the halves of their remaining bits, using the remaining distance budget. This bounds the group size in
each task without losing any links.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lit,
    size,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.llm.batches import slices
from tiltbook.llm.columns import array_literal
from tiltbook.operators.joins import skew_safe_join

# Only 8 bits remain after the last segment width, so a cell then has at most 256 entries.
_KEY_BIT_WIDTHS = (32, 16, 8)
# Buckets are grouped by the offset of the lowest unindexed bit, the accumulated key, and the number of flipped bits.
_BUCKET_KEYS = ["free", "key", "flipped"]
_CELL_KEYS = ["free", "cell"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = 4096
) -> DataFrame:
    """Return (``left``, ``right``) edges that link distinct ``fingerprint`` values into connected components.

    Each cell emits a spanning forest, which gives the same components as emitting all pairs within ``max_distance``.
    ``max_cell_size`` affects the query plan but not the components.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7; beyond that the Hamming balls are too large to list"
        )
    members = fingerprints.selectExpr(
        "fingerprint", "0 AS free", "0L AS cell", "0 AS flipped"
    )
    cells_to_verify = []
    for width in _KEY_BIT_WIDTHS:
        members = checkpoint_df(_assign_to_cells(members, width, max_distance))
        is_oversized = (col("size") > max_cell_size) & lit(width != _KEY_BIT_WIDTHS[-1])
        cells_to_verify.append(_collect_cell_members(members.filter(~is_oversized)))
        members = members.filter(is_oversized)
        if members.isEmpty():
            break
    cells = reduce(DataFrame.union, cells_to_verify)
    return cells.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance),
        "left long, right long",
    )


def _assign_to_cells(members: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Key ``members`` by each half of their unindexed bits and assign them to the cells that their probes hit."""

    def shift_to_segment(bits: Column) -> Column:
        return call_function("shiftleft", bits, col("free").bitwiseXOR(width))

    segment = col("fingerprint").bitwiseAND(
        shift_to_segment(lit((1 << width) - 1).cast("long"))
    )
    halves = members.withColumn("free", explode(array("free", col("free") + width)))
    keyed = halves.select(
        "fingerprint", "free", col("cell").bitwiseOR(segment).alias("key"), "flipped"
    )
    buckets = checkpoint_df(keyed.groupBy(*_BUCKET_KEYS).count())
    index = buckets.filter(col("flipped") == 0).select("free", col("key").alias("cell"))

    probes = (
        buckets.withColumn(
            "flips",
            explode(array_literal(_hamming_ball(width, max_distance // 2), "long")),
        )
        .filter(2 * bit_count("flips") <= max_distance - col("flipped"))
        .withColumn("cell", col("key").bitwiseXOR(shift_to_segment(col("flips"))))
        # Matches between entries are symmetric, so probe only from the higher key.
        .filter((col("flipped") > 0) | (col("cell") <= col("key")))
    )
    hits = probes.join(index, _CELL_KEYS, "left_semi").withColumn(
        "size", F.sum("count").over(Window.partitionBy(*_CELL_KEYS))
    )
    assignments = hits.filter(col("size") > 1).select(*_BUCKET_KEYS, "cell", "size")
    flip_count = col("flipped") + bit_count(col("key").bitwiseXOR(col("cell")))
    assigned_members = skew_safe_join(keyed, assignments, _BUCKET_KEYS, "fingerprint")
    return assigned_members.select(
        "fingerprint", *_CELL_KEYS, flip_count.alias("flipped"), "size"
    )


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]


def _collect_cell_members(members: DataFrame) -> DataFrame:
    """Collect each cell's ``members`` into one row, with exact key matches first and their count in ``entries``."""
    entries = collect_list(when(col("flipped") == 0, col("fingerprint")))
    probes = collect_list(when(col("flipped") > 0, col("fingerprint")))
    cells = members.groupBy(*_CELL_KEYS).agg(
        concat(entries, probes).alias("members"), size(entries).alias("entries")
    )
    return cells.select("members", "entries")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each entry with later cell members, vectorized across cells, and emit a star graph per component."""
    for cells in (chunk for batch in batches for chunk in slices(batch)):
        values = cells["members"].flatten().to_numpy()
        sizes = cells["members"].value_lengths().to_numpy()
        bits = values.view(np.uint64)
        ends = np.cumsum(sizes)
        entries = np.flatnonzero(
            np.arange(len(values))
            < np.repeat(ends - sizes + cells["entries"].to_numpy(), sizes)
        )
        cell_ends = np.repeat(ends, sizes)
        unique_values, nodes = np.unique(values, return_inverse=True)
        parents = np.arange(len(unique_values))
        for offset in range(1, sizes.max(initial=0)):
            entries = entries[entries + offset < cell_ends[entries]]
            matches = entries[
                np.bitwise_count(bits[entries] ^ bits[entries + offset]) <= max_distance
            ]
            _union_sets(parents, nodes[matches], nodes[matches + offset])
        roots = unique_values[_find_roots(parents, np.arange(len(unique_values)))]
        yield pa.record_batch(
            {
                "left": unique_values[roots != unique_values],
                "right": roots[roots != unique_values],
            }
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        roots = parents[nodes] = parents[roots]
    return roots
