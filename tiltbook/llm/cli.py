"""Command-line interface for the corpus operators. Each job reads one Parquet table and writes a new one."""

import argparse
from collections.abc import Sequence
from inspect import Parameter, signature

from pyspark.sql import DataFrame, SparkSession

from tiltbook.llm import bpe, secret_scan
from tiltbook.llm.decontamination import drop_contaminated
from tiltbook.llm.html_text import extract_main_text
from tiltbook.llm.personal_data import find_personal_data
from tiltbook.llm.quality import filter_by_quality
from tiltbook.llm.sharding import assign_shards, write_shards
from tiltbook.llm.simhash import drop_near_duplicates
from tiltbook.llm.token_counts import length_histogram
from tiltbook.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tiltbook.session import build_session


def extract(pages: DataFrame) -> DataFrame:
    """Extract the main text of each HTML page as a document."""
    return (
        extract_main_text(pages)
        .drop("html", "doc_id")
        .withColumnRenamed("page_id", "doc_id")
    )


def filter_urls(rows: DataFrame, rules: str) -> DataFrame:
    """Drop rows whose URL is blocked by the rules in a CSV file (host, path, verdict)."""
    rows_with_verdict = apply_url_rules(
        rows, rows.sparkSession.read.csv(rules, RULE_SCHEMA)
    )
    return rows_with_verdict.filter("verdict != 'block'").drop("rule", "verdict")


def clean(
    docs: DataFrame, max_lost_share: float = 0.4, min_words: int = 50
) -> DataFrame:
    """Remove non-prose lines, and drop documents that are short, repetitive or lose too much text in cleaning."""
    return filter_by_quality(docs, max_lost_share=max_lost_share, min_words=min_words)


def deduplicate(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words, max_distance)


def decontaminate(
    docs: DataFrame, benchmark: str, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop documents that contain an item from a benchmark Parquet table (item_id, text)."""
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(benchmark), min_match, min_coverage
    )


def find_personal(docs: DataFrame, min_confidence: float = 0.7) -> DataFrame:
    """List the spans of personal data (PII) in each document."""
    return find_personal_data(docs, min_confidence=min_confidence).documents


def redact(docs: DataFrame, samples: str = "") -> DataFrame:
    """Redact secrets using a model trained on a Parquet table (token, is_random) or, by default, on the corpus."""
    labelled_samples = (
        docs.sparkSession.read.parquet(samples)
        if samples
        else secret_scan.generate_labelled_samples(docs)
    )
    return secret_scan.redact_secrets(docs, secret_scan.train_model(labelled_samples))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Compute a histogram of document token counts."""
    return length_histogram(docs, tokenizer)


def shard(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Partition documents into shards of nearly equal byte size, with one folder per shard."""
    return assign_shards(docs, shards, tolerance=tolerance)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace each document's text with its token ids."""
    return bpe.encode(docs, tokenizer).drop("text")


def decode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Replace token ids with readable text."""
    return bpe.decode(rows, tokenizer, readable=True).drop("token_ids")


_CURATION_JOBS = (
    extract,
    filter_urls,
    clean,
    deduplicate,
    decontaminate,
    find_personal,
    redact,
)
JOBS = {
    job.__name__.replace("_", "-"): job
    for job in (*_CURATION_JOBS, count_tokens, shard, encode, decode)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="tiltbook.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the Parquet table to read"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for param in list(signature(job).parameters.values())[1:]:
            flag = f"--{param.name.replace('_', '-')}"
            required = param.default is Parameter.empty
            subparser.add_argument(
                flag, type=param.annotation, required=required, default=param.default
            )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments in the given Spark session."""
    options = dict(vars(args))
    job = JOBS[options.pop("job")]
    input_path = options.pop("input")
    output_path = options.pop("output")
    result = job(spark.read.parquet(input_path), **options)
    if job is shard:
        write_shards(result, output_path)
    else:
        result.write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job on the cluster configured by ``spark-submit``."""
    args = build_parser().parse_args(argv)
    run_job(build_session(f"tiltbook {args.job}"), args)
