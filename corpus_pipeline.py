"""From raw documents to token ids: clean, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the output of the previous stage and the input table directory. All but the last
preserve the schema of ``documents``. The first stage drops documents with null or empty text, and the second drops
duplicate rows. Extra columns pass through every stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.execution import new_work_dir
from tiltbook.llm import bpe, secret_scan
from tiltbook.llm.decontamination import drop_contaminated
from tiltbook.llm.quality import filter_by_quality
from tiltbook.llm.queries import read_corpus_table, tokenizer_path, with_token_digests
from tiltbook.llm.simhash import drop_near_duplicates
from tiltbook.sources.files import Folder


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped, and text without secrets is unchanged."""
    return secret_scan.redact_secrets(
        docs, secret_scan.train_model(secret_scan.generate_labelled_samples(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and digests of the ids and decoded text. Null text yields no tokens."""
    return with_token_digests(bpe.encode(docs, tokenizer_path(), decoded=True)).drop(
        "text", "decoded_text"
    )


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared work directory for the next stage.

    Each intermediate table is deleted once the next is written, so at most two copies of the corpus exist besides
    the input.
    """
    work_dir = new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        if previous_name:
            Folder(spark, work_dir).remove(previous_name)
        docs = spark.read.parquet(f"{work_dir}/{name}")
        previous_name = name
    return docs
