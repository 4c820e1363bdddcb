"""Tests for personal data (PII) detection. All addresses and numbers here are synthetic."""

import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    format_spans,
    get_physical_plan,
    read_column_by_key,
    sha256,
)
from tiltbook.llm import queries
from tiltbook.llm.personal_data import find_personal_data


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_rule_spans(row):
    return sorted(
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["by_rule"]
    )


def get_learned_matches(result, texts):
    return {
        (doc_id, span["kind"], texts[doc_id][span["start"] : span["end"]])
        for doc_id, row in collect_by_id(result.documents).items()
        for span in row["spans"]
        if not span["by_rule"]
    }


def test_query_returns_all_rule_spans_without_python_udfs(spark, data_dir):
    result_df = queries.personal_data_spans(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    rows = collect_by_id(result_df)
    for doc_id, text in read_column_by_key(
        data_dir, "documents", "doc_id", "text"
    ).items():
        spans, row = reference_spans(text), rows[doc_id]
        assert row["base_sha256"] == sha256(format_spans(spans))
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert {format_spans([span]) for span in spans} <= set(row["spans"].split(","))
    assert sum(row["n_email"] for row in rows.values()) > 0


def test_rule_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "10.0.0.255",
        "0000000000001",
        "256",
    ]
    fragments += "@.-_+() é😀x7\n"
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ] + ["a@b.c_d@e.f"]
    rows = collect_by_id(find_personal_data(documents(spark, texts)).documents)
    assert [get_rule_spans(rows[i]) for i in range(len(texts))] == [
        sorted(reference_spans(text)) for text in texts
    ]


def test_bootstraps_new_patterns_from_discovered_identifiers(spark):
    seed_texts = [f"Please phone +1 202 555 01{i:02} soon." for i in range(60)]
    local_numbers = [f"(202) 555-02{i:02}" for i in range(12)]
    phone_texts = [f"Just phone {number}." for number in local_numbers]
    pager_texts = [
        f"Their pager: {number}"
        for number in [*local_numbers, *[f"+1 202 555 010{i}" for i in range(3)]]
    ]
    texts = [
        "Night pager: 555-0999, thanks",
        "Seen 555-0999 again",
        "Order 20260601 shipped",
        *phone_texts,
        *pager_texts,
        *seed_texts,
    ]
    result = find_personal_data(documents(spark, texts))
    expected = {(3 + i, "phone", number) for i, number in enumerate(local_numbers * 2)}
    assert get_learned_matches(result, texts) == expected | {
        (0, "phone", "555-0999"),
        (1, "phone", "555-0999"),
    }
    assert {"phone <number>", "pager: <number>"} <= {
        row.pattern for row in result.patterns.collect()
    }


def test_learns_new_kind_from_custom_seeds_and_ignores_duplicates(spark, salted):
    badges = [f"QX-90000{i}" for i in range(9)]
    texts = [
        *[f"badge {badge}" for badge in badges],
        "host 123456789",
        *["host 10.0.0.1"] * 50,
    ]
    seeds = [(None, None), *[(badge, "badge") for badge in badges[1:]]]
    result = find_personal_data(
        documents(spark, texts),
        spark.createDataFrame(seeds, "value string, kind string"),
    )
    assert get_learned_matches(result, texts) == {
        (i, "badge", badge) for i, badge in enumerate(badges)
    }


def test_handles_edge_case_rows(spark):
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + "1",
        "1." * 100_000 + "999",
        "é a@b.co " * 20_000,
    ]
    texts = [*EDGE_CASE_TEXTS, "a@b.co", "a@b.co", *long_texts]
    docs_df = documents(
        spark,
        texts,
        [None, None, 1, 2, 3, 4, 4, 5, 6, 7, 8],
        spans="old",
        row=1,
        value=2,
    )
    rows = find_personal_data(docs_df).documents.toArrow().to_pylist()
    span_counts = sorted((row["doc_id"] or 0, len(row["spans"])) for row in rows)
    assert [count for _, count in span_counts] == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        0,
        0,
        25_000,
        20_000,
    ]
    assert get_rule_spans(next(row for row in rows if row["doc_id"] == 8)) == sorted(
        reference_spans(texts[-1])
    )
    assert find_personal_data(documents(spark, [])).documents.count() == 0
