import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_paragraph,
    read_column_by_key,
    make_sentences,
)
from tiltbook.llm import queries
from tiltbook.llm.hamming import find_hamming_edges
from tiltbook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if (x ^ y).bit_count() <= distance
    ]


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        i: plain_fingerprint(text)
        for i, text in read_column_by_key(
            data_dir, "documents", "doc_id", "text"
        ).items()
    }
    groups = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    assert len(set(groups.values())) < len(groups)
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        [(i, f"{fingerprints[i]:016x}", groups[i]) for i in fingerprints],
    )


def test_near_duplicates_are_grouped_transitively(spark):
    sentences = make_sentences(1, 400)
    texts = [" ".join(sentences[start : start + 200]) for start in range(200)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    assert any(
        (fingerprints[i] ^ fingerprints[group]).bit_count() > 6
        for i, group in groups.items()
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)).drop("fingerprint"),
        groups.items(),
    )


@pytest.mark.parametrize(("distance", "max_cell_size"), [(3, 4096), (3, 1), (4, 6)])
def test_reindexing_oversized_cells_preserves_connected_components(
    spark, distance, max_cell_size
):
    rng = random.Random(distance)
    fingerprints = set()
    for cluster_size in [2] * 250 + [5] * 20 + [150]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), 14)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(signed_df, distance, max_cell_size).collect()
    ]
    expected_edges = find_close_pairs(
        {value: value for value in fingerprints}, distance
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_handles_edge_case_rows(spark, salted):
    long_text = make_paragraph(1, 8000)
    texts = [
        None,
        "",
        " ",
        "Two Words",
        "two\twords",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        "same",
        "same",
        "anon",
    ]
    ids = [3, 2, None, 5, 4, 6, 7, 9, 8, 10, 10, None]
    docs_df = documents(spark, texts, ids, fingerprint="old", identity=1, row=2)
    expected_groups = [2, 2, 2, 4, 4, 6, 7, 8, 8, 10, 10, None]
    actual = [
        (i, value % 2**64, group)
        for i, value, group in find_near_duplicate_groups(docs_df).collect()
    ]
    assert_same_rows(
        actual, zip(ids, map(plain_fingerprint, texts), expected_groups, strict=True)
    )
    representatives = {
        (i, text, "old", 1, 2)
        for i, text, group in zip(ids, texts, expected_groups, strict=True)
        if i == group
    }
    assert_same_rows(drop_near_duplicates(docs_df), representatives)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
