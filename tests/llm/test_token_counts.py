import math

from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, read_column_by_key
from tiltbook.llm import queries
from tiltbook.llm.token_counts import (
    histogram_of_lengths,
    length_histogram,
    length_quantiles,
    truncated_totals,
)


def reference_histogram(lengths):
    for n in set(lengths):
        lengths_at_least_n = [length for length in lengths if length >= n]
        cumulative_fraction = sum(length <= n for length in lengths) / len(lengths)
        retained_tokens = sum(min(length, n) for length in lengths)
        yield n, lengths.count(n), len(lengths_at_least_n), sum(
            lengths_at_least_n
        ), len(lengths), sum(lengths), cumulative_fraction, retained_tokens


def test_token_counts_query_matches_tokenizer(spark, data_dir):
    texts = [
        text or ""
        for text in read_column_by_key(data_dir, "documents", "doc_id", "text").values()
    ]
    encodings = Tokenizer.from_file(queries.tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        reference_histogram([len(encoding.ids) for encoding in encodings]),
    )


def test_quantiles_and_truncated_totals_across_length_buckets(spark):
    lengths = [0, 0, 3, 3, 3, 65_535, 65_536, 70_000, 70_000, 2_000_000_000]
    histogram_df = histogram_of_lengths(
        spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    )
    assert_same_rows(histogram_df, reference_histogram(lengths))
    probabilities = [0.0, 0.2, 0.25, 0.5, 0.9, 1.0]
    limits = [0, 1, 3, 4, 66_000, 3_000_000_000]
    expected_quantiles = [
        (p, lengths[max(math.ceil(p * 10) - 1, 0)]) for p in probabilities
    ]
    assert_same_rows(length_quantiles(histogram_df, probabilities), expected_quantiles)
    expected_totals = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram_df, limits), expected_totals)


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [None, "", "a b", "a b", "a " * 100_000],
        [None, 1, 2, 2, 3],
        n_tokens="old",
        n_docs=0,
    )
    assert_same_rows(
        length_histogram(docs_df, queries.tokenizer_path()),
        reference_histogram([0, 0, 2, 2, 100_000]),
    )
    assert length_histogram(documents(spark, []), queries.tokenizer_path()).count() == 0
