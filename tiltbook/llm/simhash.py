"""Near-duplicate document detection using SimHash (Charikar, STOC 2002).

Texts are read once to compute fingerprints, which are then deduplicated so that identical copies become a single row.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from tiltbook.execution import checkpoint_df
from tiltbook.llm.batches import map_values
from tiltbook.llm.columns import sanitize_text
from tiltbook.llm.hamming import find_hamming_edges
from tiltbook.operators.components import connected_components
from tiltbook.operators.joins import skew_safe_join

_SEED = 42
_SHINGLES_PER_STEP = 32_768


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash from the XXH64 hashes of a text's word shingles, including duplicates.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace, and only A to Z are
    lowercased. Text with fewer than ``shingle_words`` words forms one shingle, and text with no words has fingerprint 0.
    """
    return map_values(
        text.cast("binary"),
        partial(_compute_simhash, shingle_words=shingle_words),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null, empty and blank texts share fingerprint 0. Duplicate rows are
    preserved. Null IDs sort last, so ``component_id`` is null only if all IDs in the group are null. Other columns are
    ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    representatives_df = _find_group_representatives(
        fingerprints_df, max_distance
    ).select("fingerprint", col("leader.doc_id").alias("component_id"))
    groups_df = skew_safe_join(
        fingerprints_df, representatives_df, ["fingerprint"], "identity"
    )
    return groups_df.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Ties are broken by text hash, then arbitrarily.
    """
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys_df = representatives_df.filter(
        col("identity") == col("leader")
    ).select("identity")
    keyed_df = docs.select(_row_identity(), struct("*").alias("row"))
    # Partial aggregation drops duplicates before the only shuffle of the texts, and the join reuses its partitioning.
    return (
        keyed_df.dropDuplicates(["identity"])
        .join(retained_keys_df.hint("merge"), "identity", "left_semi")
        .select("row.*")
    )


def _row_identity() -> Column:
    """Build a sortable row key. The smallest key in a group identifies its representative."""
    is_id_null = col("doc_id").isNull().alias("unnamed")
    return struct(
        is_id_null, col("doc_id").alias("doc_id"), xxhash64("text").alias("hash")
    ).alias("identity")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return checkpoint_df(
        docs.select(
            _row_identity(),
            fingerprint(sanitize_text(), shingle_words).alias("fingerprint"),
        )
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``identity`` and its group representative (``leader``)."""
    distinct_df = checkpoint_df(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance), "left", "right"
    )
    members_df = checkpoint_df(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("identity").alias("leader")
    )
    mapping_df = skew_safe_join(
        members_df, representatives_df, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    return distinct_df.join(mapping_df, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "identity")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
