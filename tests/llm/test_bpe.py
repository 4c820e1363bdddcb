import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    read_column_by_key,
    sha256,
)
from tiltbook.llm import bpe, queries
from tiltbook.llm.transducer import MergeTransducer, compute_lookahead_bound

TOKENIZER_EDGE_CASES = [
    "It's <|endoftext|>they'LL<|startoftext|> <|ENDOFTEXT|> <|endoftext| >",
    "ΟΔΟΣ İstanbul ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 12½ 日本語のテキスト。한글",
    "a\N{NO-BREAK SPACE}  b\N{IDEOGRAPHIC SPACE}\n\n c\x85 \x1c d \r\n\t e  ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    path = os.path.join(os.path.dirname(queries.tokenizer_path()), request.param)
    return Tokenizer.from_file(path), bpe.Encoder(path), bpe.Decoder(path)


def assert_matches_reference_tokenizer(tokenizer, texts):
    reference, encoder, decoder = tokenizer
    ids = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


def test_special_tokens_casing_and_whitespace_match_reference(tokenizer):
    assert_matches_reference_tokenizer(
        tokenizer, [*TOKENIZER_EDGE_CASES, *EDGE_CASE_TEXTS[1:]]
    )
    assert_matches_reference_tokenizer(tokenizer, ["", ""])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'stA\xa0")),
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference(tokenizer, texts):
    assert_matches_reference_tokenizer(tokenizer, texts)


def test_words_longer_than_window_match_reference(tokenizer):
    rng = random.Random(1)
    length = 5 * tokenizer[1].transducer.window
    letters = "".join(rng.choices("etaoinshr", k=length))
    assert_matches_reference_tokenizer(
        tokenizer,
        ["a" * length + "b", f"x {letters} y", "!" * (length + 1), "é日" * length],
    )


def test_long_text_without_whitespace_is_split_into_short_chunks(
    tokenizer, monkeypatch
):
    rng = random.Random(4)
    encoder = tokenizer[1]
    chunk_sizes = []
    original_words = encoder._words
    monkeypatch.setattr(
        encoder,
        "_words",
        lambda chunk: chunk_sizes.append(len(chunk)) or original_words(chunk),
    )
    cjk_text = "".join(rng.choices("天地玄黄宇宙洪荒の，。、", k=30_000))
    assert_matches_reference_tokenizer(
        tokenizer, [base64.b64encode(rng.randbytes(60_000)).decode(), cjk_text]
    )
    assert max(chunk_sizes) < 2000


def test_chunk_boundaries_do_not_change_tokens(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_LONG_CHUNK_BYTES", 1)
    monkeypatch.setattr(bpe, "_NEW_BYTES_PER_STEP", 4096)
    rng = random.Random(5)
    fragments = [
        *"aZst'19½<|>=.é五の。，Σİ \xa0\u0301\u0338\u3099",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    assert_matches_reference_tokenizer(
        tokenizer, ["".join(rng.choices(fragments, k=200)) for _ in range(300)]
    )


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(2)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 12:
            left = rng.choice(tokens)
            right = rng.choice(tokens)
            if left + right not in tokens and len(left + right) < 6:
                merges.append((left, right))
                tokens.append(left + right)
        word = rng.choices("abc", k=300)
        expected = f" {'  '.join(word)} "
        for left, right in merges:
            expected = expected.replace(f" {left}  {right} ", f" {left}{right} ")
        transducer = MergeTransducer(
            merges, {token: i for i, token in enumerate(tokens)}, stride=1
        )
        ids, _ = transducer.encode(
            np.array([tokens.index(letter) for letter in word], np.int32),
            np.array([300]),
        )
        assert [tokens[i] for i in ids] == expected.split()


def test_lookahead_only_follows_merge_chains_of_increasing_rank():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_lookahead_bound(chain) == 4
    assert compute_lookahead_bound(chain[::-1]) == 1
    with pytest.raises(ValueError, match="used before"):
        compute_lookahead_bound([("ab", "c"), ("a", "b")])


def test_streaming_decode_of_arbitrary_ids_matches_reference(tokenizer):
    reference, _, decoder = tokenizer
    rng = random.Random(3)
    ids = [
        99_999,
        *rng.choices(range(400), k=500),
        *reference.encode(TOKENIZER_EDGE_CASES[1]).ids,
        160,
    ]
    assert "".join(decoder.stream(np.array([i]) for i in ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_readable_round_trip_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "Twice Über", "Twice Über", "word " * 200_000]
    path = queries.tokenizer_path()
    encoded_df = bpe.encode(
        documents(spark, texts, [None, *range(5), 4, 5], N_TOKENS="old", fields=1), path
    )
    rows = bpe.decode(encoded_df, path, readable=True).toArrow().to_pylist()
    assert sorted(rows[0]) == [
        "decoded_text",
        "doc_id",
        "fields",
        "n_tokens",
        "text",
        "token_ids",
    ]
    assert [row["n_tokens"] for row in (*rows[:4], rows[-1])] == [0, 0, 0, 1, 200_000]
    assert [row["decoded_text"] for row in (rows[0], *rows[5:7])] == [
        "",
        "twice über ",
        "twice über ",
    ]
    assert bpe.encode(documents(spark, []), path).count() == 0
    ids_df = spark.createDataFrame([(None,), ([None, -5],)], "token_ids array<int>")
    assert [row.decoded_text for row in bpe.decode(ids_df, path).collect()] == ["", ""]


def test_query_matches_reference_without_shuffle(spark, data_dir):
    reference = Tokenizer.from_file(queries.tokenizer_path())
    result_df = queries.token_round_trip(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = collect_by_id(result_df)
    for doc_id, text in read_column_by_key(
        data_dir, "documents", "doc_id", "text"
    ).items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        digests = sha256(" ".join(map(str, ids))), sha256(
            reference.decode(ids, skip_special_tokens=False)
        )
        assert tuple(rows[doc_id].values()) == (doc_id, len(ids), *digests)
