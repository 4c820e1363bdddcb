import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    make_paragraph,
    read_column_by_key,
)
from tiltbook.llm import queries
from tiltbook.llm.quality import assess_quality, filter_by_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = (text or "").split("\n")
    trigram_starts = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(" ".join(words[i : i + 3]), []).append(i)
    n_repeat_words = len(
        {
            i + k
            for starts in trigram_starts.values()
            if len(starts) > 1
            for i in starts
            for k in range(3)
        }
    )
    n_dup_lines = sum(
        bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    ]


def test_query_matches_reference_counts_and_quality_labels(spark, data_dir):
    rows = collect_by_id(queries.quality_verdicts(spark, data_dir))
    for doc_id, text in read_column_by_key(
        data_dir, "documents", "doc_id", "text"
    ).items():
        assert [rows[doc_id][name] for name in COUNTS] == plain_counts(text)
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())
    labels = read_column_by_key(data_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        predictions = [
            rows[i]["kept"]
            for i, label in labels.items()
            if label == quality and not rows[i]["base_failed"]
        ]
        assert predictions.count(bool(quality)) >= 0.97 * len(predictions) > 0


def test_removes_low_quality_lines_and_preserves_remaining_text(spark):
    first = make_paragraph(1)
    second = make_paragraph(2) + " It even uses cookies, they say. trailing"
    noise_lines = [
        "Home | News | Help",
        "Read more",
        "a heading",
        "Buy $$$ now!!!",
        "All rights reserved.",
        "WE ARE BIG.",
    ]
    text = "\n".join(
        [
            *noise_lines[:3],
            first,
            "",
            "Yes.",
            "",
            " ",
            second,
            "Yes.",
            *noise_lines[3:],
            "",
        ]
    )
    row = assess_quality(documents(spark, [text])).first()
    assert row.clean_text == f"{first}\n\nYes.\n\n \n{second}\n"
    assert (
        row.n_navigation_lines,
        row.n_punctuation_lines,
        row.n_boilerplate_lines,
        row.n_dup_lines,
    ) == (2, 2, 2, 1)
    assert row.kept


def test_keeps_document_exactly_at_removed_text_threshold(spark):
    clean_text = make_paragraph(1, 20)[:599] + "."
    rows = assess_quality(
        documents(
            spark,
            [f"{clean_text}\n{'x' * noise_length}" for noise_length in (399, 400)],
        )
    ).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_handles_edge_case_rows(spark):
    unicode_whitespace_text = "a\N{NO-BREAK SPACE}b\x1c\n\x1c\n\x1c\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_whitespace_text,
        "a b c " * 30,
        make_paragraph(1),
        make_paragraph(1),
        make_paragraph(2, 20_000),
    ]
    docs_df = documents(
        spark,
        texts,
        [None, *range(7), 6, 7],
        kept="old",
        n_chars=0,
        row=1,
        clean_text=2,
    )
    assert [
        [row[name] for name in COUNTS] for row in assess_quality(docs_df).collect()
    ] == list(map(plain_counts, texts))
    filtered_df = filter_by_quality(docs_df)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.dtypes == docs_df.dtypes
    assert [tuple(row)[1:] for row in filtered_df.collect()] == [
        (text, "old", len(text), 1, 2) for text in texts[-3:]
    ]
    assert assess_quality(documents(spark, [])).count() == 0
