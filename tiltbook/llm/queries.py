"""Queries that run each corpus operator on a full table in a directory, reducing texts and token IDs to digests."""

import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from tiltbook.llm import bpe, personal_data, secret_scan
from tiltbook.llm.decontamination import flag_contaminated
from tiltbook.llm.html_text import extract_main_text
from tiltbook.llm.quality import assess_quality
from tiltbook.llm.sharding import assign_shards
from tiltbook.llm.simhash import find_near_duplicate_groups
from tiltbook.llm.spans import kind_rank, sort_spans
from tiltbook.llm.token_counts import length_histogram
from tiltbook.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tiltbook.sources.tables import table_path

NUM_SHARDS = 16
URL_RULES = [
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the corpus tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths in tokens, with the quantile and truncated total at each length."""
    return length_histogram(_texts(spark, data_dir), tokenizer_path())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers and phone numbers in each document."""
    spans_df = personal_data.find_personal_data(_texts(spark, data_dir)).documents
    sorted_spans = sort_spans(
        col("spans"),
        lambda span: struct(kind_rank(span, personal_data.KINDS), span["start"]),
    )
    spans_df = spans_df.withColumn("spans", sorted_spans).withColumn(
        "base", F.filter("spans", lambda span: span["by_rule"])
    )
    return _build_span_report(spans_df, personal_data.KINDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    urls_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules_df = spark.createDataFrame(pa.Table.from_pylist(URL_RULES), RULE_SCHEMA)
    return apply_url_rules(urls_df, rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance up to 3)."""
    groups_df = find_near_duplicate_groups(
        _texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    encoded_df = with_token_digests(
        bpe.encode(_texts(spark, data_dir), tokenizer_path(), decoded=True)
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the space-separated ``token_ids`` and of ``decoded_text``."""
    joined_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded_df.withColumns(
        {
            "ids_sha256": sha2(joined_ids, 256),
            "decoded_sha256": sha2("decoded_text", 256),
        }
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret assignments, access keys, long hex strings and other random-looking tokens in each document."""
    docs = _texts(spark, data_dir)
    spans_df = secret_scan.find_secrets(
        docs, secret_scan.train_model(secret_scan.generate_labelled_samples(docs))
    )
    rule_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.RULE_KINDS)
    )
    return _build_span_report(
        spans_df.withColumn("base", rule_spans), secret_scan.RULE_KINDS
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across ``NUM_SHARDS`` shards of roughly equal byte size."""
    docs = _texts(spark, data_dir).withColumn("text_crc32", zeroifnull(crc32("text")))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, ``kept`` flag and line removal metrics."""
    quality_df = assess_quality(_texts(spark, data_dir)).drop("text", "clean_text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    return flag_contaminated(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of the rule-based ``base`` spans, plus all ``spans`` as a string."""

    def serialize_spans(col_name: str) -> Column:
        return array_join(
            transform(
                col_name, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(serialize_spans("base"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialize_spans("spans").alias("spans"),
    )
