from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, make_paragraph
from tiltbook.llm.queries import tokenizer_path
from tiltbook.sources.tables import table_path


def write_tables(spark, output_dir, docs_df):
    docs_df.write.parquet(table_path(output_dir, "documents"))
    benchmark_df = documents(spark, [make_paragraph(99, 3), None]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(table_path(output_dir, "benchmark"))
    return str(output_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    long_text = make_paragraph(2, 5000)
    texts = {
        1: make_paragraph(1),
        2: f"Home | News | About us\n{long_text}",
        3: f"{long_text} Again.",
        4: f"{make_paragraph(4)} {make_paragraph(99, 3)}",
        # Dummy token, not a real credential.
        5: f"{make_paragraph(5)} token = 0123456789abcdef0123 {make_paragraph(6)}",
        6: make_paragraph(7).replace(" ", " | "),
        None: make_paragraph(8),
    }
    ids = [*texts, 1, *range(10, 10 + len(EDGE_CASE_TEXTS))]
    docs_df = documents(
        spark,
        [*texts.values(), make_paragraph(1), *EDGE_CASE_TEXTS],
        ids,
        n_chars=0,
        kept="extra",
        row=1,
        spans=2,
    )
    rows = collect_by_id(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs_df))
    )

    expected = {
        1: texts[1],
        2: long_text,
        5: f"{make_paragraph(5)} token = [REDACTED] {make_paragraph(6)}",
        None: texts[None],
    }
    reference = Tokenizer.from_file(tokenizer_path())
    assert {i: row["token_ids"] for i, row in rows.items()} == {
        i: reference.encode(t).ids for i, t in expected.items()
    }
    assert all(
        (row["n_chars"], row["kept"], row["spans"]) == (len(expected[i]), "extra", 2)
        for i, row in rows.items()
    )


def test_empty_input_preserves_schema_until_last_stage(spark, tmp_path):
    docs_df = documents(spark, ["gone"], lang="en", n_chars=4).limit(0)
    input_dir = write_tables(spark, tmp_path, docs_df)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, spark.read.parquet(table_path(input_dir, "documents")), input_dir
        )
        assert result_df.count() == 0
        assert (
            result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
