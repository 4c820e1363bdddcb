"""Test every corpus query on stored tables that are empty or contain nulls, duplicate rows and extra columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_paragraph
from tiltbook.llm import queries
from tiltbook.sources.tables import table_path

PER_ROW_QUERIES = [
    queries.personal_data_spans,
    queries.page_texts,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.token_round_trip,
    queries.secret_spans,
    queries.shard_assignment,
    queries.quality_verdicts,
    queries.benchmark_contamination,
]


def write_tables(output_dir, ids, texts):
    ids = pa.array(ids, pa.int64())
    texts = pa.array(texts, pa.string())
    extra_columns = dict.fromkeys(
        ["size", "spans", "host", "kept", "n_chars", "a.b"], ids
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "url": texts, "html": texts, "text": ids},
        "benchmark": {"item_id": ids, "text": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns | extra_columns), table_path(output_dir, name))
    return str(output_dir)


@pytest.mark.parametrize("query", [*PER_ROW_QUERIES, queries.token_counts])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, [], [])).collect() == []


@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_returns_one_row_per_edge_case_input_row(spark, tmp_path, query):
    input_dir = write_tables(
        tmp_path,
        [None, None, 1, 1, 1],
        [None, "", make_paragraph(1), make_paragraph(1), None],
    )
    assert sorted(row[0] or 0 for row in query(spark, input_dir).collect()) == [
        0,
        0,
        1,
        1,
        1,
    ]
