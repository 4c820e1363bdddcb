from tests.llm.corpus import make_paragraph
from tiltbook.llm import cli
from tiltbook.llm.queries import tokenizer_path


def test_chained_jobs_convert_pages_to_sharded_token_ids(spark, tmp_path):
    pages = [
        (1, "https://good.example/a", f"<p>{make_paragraph(1)}"),
        (2, "https://www.bad.example/b", f"<p>{make_paragraph(2)}"),
        (3, "https://good.example/c", "<p>Too short."),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/0"
    )
    (tmp_path / "rules.csv").write_text("bad.example,/,block\n")
    jobs = [
        "extract",
        f"filter-urls --rules {tmp_path}/rules.csv",
        "clean --min-words 20",
        "shard --shards 2",
    ]
    jobs += [f"{job} --tokenizer {tokenizer_path()}" for job in ("encode", "decode")]
    for step, job in enumerate(jobs):
        command = f"{job} --input {tmp_path}/{step} --output {tmp_path}/{step + 1}"
        cli.run_job(spark, cli.build_parser().parse_args(command.split()))
    (row,) = spark.read.parquet(f"{tmp_path}/{len(jobs)}").collect()
    assert (row.doc_id, row.slot, row.decoded_text) == (
        1,
        0,
        make_paragraph(1).lower().replace(".", " .") + " ",
    )
