import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_paragraph,
    read_column_by_key,
    make_sentences,
)
from tiltbook.llm import queries
from tiltbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tiltbook.llm.tiling import SeedIndex, Words


def reference_tiles(doc, item, min_match):
    doc, item, tiles = list(doc), list(item), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (
                    i + n < len(item)
                    and d + n < len(doc)
                    and item[i + n] is not None
                    and item[i + n] == doc[d + n]
                ):
                    n += 1
                longest_match = (d, i, n) if n > longest_match[2] else longest_match
        d, i, n = longest_match
        if n < min_match:
            return tiles
        tiles.append(longest_match)
        doc[d : d + n] = item[i : i + n] = [None] * n


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids, seed=1).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(1, 4),
)
def test_tiling_matches_naive_greedy_search(doc, item, min_match):
    for word_ids in (doc, doc[:9] + item + doc[9:15] + item):
        index = SeedIndex(
            Words(np.array(word_ids, np.int64), np.arange(len(word_ids))), min_match
        )
        assert index.tiles(np.array(item, np.int64)) == reference_tiles(
            word_ids, item, min_match
        )


def test_tiles_do_not_span_gaps_in_excerpt():
    index = SeedIndex(Words(np.arange(6), np.array([0, 1, 2, 7, 8, 9])), 2)
    assert index.tiles(np.arange(6)) == [(0, 0, 3), (7, 3, 3)]


def test_finds_longest_match_after_many_partial_seed_matches():
    word_ids = [0, 1, 8, 1, 2, 9] * 500 + [0, 1, 2]
    assert SeedIndex(Words(np.array(word_ids), np.arange(len(word_ids))), 2).tiles(
        np.arange(3)
    ) == [(3000, 0, 3)]


def test_partial_matches_do_not_scan_every_template_occurrence(monkeypatch):
    items = np.column_stack(
        [np.tile(np.arange(6), (20_000, 1)), 6 + np.arange(400_000).reshape(-1, 20)]
    )
    quoted_words = np.delete(items, [6, 20], axis=1).ravel()
    index = SeedIndex(Words(quoted_words, np.arange(len(quoted_words))), 4)
    candidate_counts = []
    original_with_hash = Words.with_hash

    def spy_with_hash(words, starts, *args):
        candidate_counts.append(len(starts))
        return original_with_hash(words, starts, *args)

    monkeypatch.setattr(Words, "with_hash", spy_with_hash)
    assert index.tiles(items[1000]) == [(24_006, 7, 13), (0, 0, 6), (24_019, 21, 5)]
    assert 0 < sum(candidate_counts) < 200


def test_candidate_filter_and_shared_templates_cause_no_false_negatives(spark, salted):
    rng = random.Random(1)
    template = list("abcdeab")
    items = [
        template[: rng.randint(0, 7)] + rng.choices("abcde", k=rng.randint(2, 14))
        for _ in range(25)
    ]
    docs = [
        rng.choices("abcde", k=60) + template + rng.choice(items)[rng.randint(0, 12) :]
        for _ in range(40)
    ]
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = reference_tiles(doc, item, 4)
            covered_words = sum(tile[2] for tile in tiles)
            if covered_words >= max(math.ceil(len(item) / 2), min(8, len(item))):
                expected.append((doc_id, item_id, covered_words / len(item), tiles))
    assert len(expected) > 40
    texts = [[" ".join(words) for words in word_lists] for word_lists in (docs, items)]
    assert_same_rows(
        find_leaks(documents(spark, texts[0]), benchmark(spark, texts[1])), expected
    )


def test_detects_reordered_and_interleaved_passages(spark):
    item = make_sentences(1, 6, words=5)
    texts = [
        " ".join(
            f"{sentence.upper()} {make_paragraph(i + 2, 1)}"
            for i, sentence in enumerate(reversed(item))
        ),
        f"{make_paragraph(10)} {item[4]} {item[0]} {item[2]}",
        f"{make_paragraph(11)} {item[0]} {item[1]} " * 5,
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, [" ".join(item)])
    )
    assert_same_rows(
        flagged_df,
        [(0, True, 1, 0, 1.0), (1, True, 1, 0, 0.5), (2, False, 0, None, None)],
    )


def test_document_containing_entire_benchmark_leaks_every_item(spark):
    items = [f"Which of these is true? {make_paragraph(i, 3)}" for i in range(2500)]
    leaks_df = find_leaks(documents(spark, ["\n".join(items)]), benchmark(spark, items))
    assert_same_rows(
        leaks_df, [(0, i, 1.0, [(32 * i, 0, 32)]) for i in range(len(items))]
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        " ".join(text.split())
        for text in read_column_by_key(
            data_dir, "benchmark", "item_id", "text"
        ).values()
    ]
    texts = {
        i: " ".join(text.split())
        for i, text in read_column_by_key(
            data_dir, "documents", "doc_id", "text"
        ).items()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = collect_by_id(queries.benchmark_contamination(spark, data_dir))
    flagged_ids = {doc_id for doc_id, row in rows.items() if row["contaminated"]}
    assert rows.keys() == texts.keys()
    assert set() < exact_match_ids <= flagged_ids
    assert len(flagged_ids) < 2 * len(exact_match_ids)


def test_handles_edge_case_rows(spark):
    item = make_paragraph(1, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        item,
        item,
        f"{make_paragraph(2, 20_000)} {item}",
        "la " * 100_000,
    ]
    docs_df = documents(
        spark,
        texts,
        [None, *range(4), None, None, 4, 5],
        digest=1,
        row=2,
        coverage="old",
    )
    benchmark_df = benchmark(
        spark,
        [*EDGE_CASE_TEXTS, item, item, item, "la " * 30],
        [0, 1, 2, 3, 4, 7, 6, 6, None],
    )
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (None, *range(4))]
    contaminated_rows = [
        *[(doc_id, True, 2, 6, 1.0) for doc_id in (None, None, 4)],
        (5, True, 1, None, 1.0),
    ]
    assert_same_rows(
        flag_contaminated(docs_df, benchmark_df), clean_rows + contaminated_rows
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [tuple(row) for row in docs_df.collect()[:5]],
    )


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [make_paragraph(1)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [make_paragraph(1)]), benchmark(spark, []).drop("seed")
        ).count()
        == 1
    )
