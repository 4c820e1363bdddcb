"""Helpers for building and checking small synthetic corpora."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tiltbook.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\N{GRINNING FACE} caf\N{LATIN SMALL LETTER E WITH ACUTE}\x00",
]


def documents(spark, texts, ids=None, **extra_columns):
    """Build a DataFrame of ``texts``, numbered from 0 unless ``ids`` is given. Each extra column holds a constant."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            columns
            | {name: [value] * len(texts) for name, value in extra_columns.items()}
        )
    )


def read_column_by_key(data_dir, table_name, key_column, value_column):
    """Read a stored table and return a dict mapping ``key_column`` to ``value_column``."""
    columns = pq.read_table(table_path(data_dir, table_name)).to_pydict()
    return dict(zip(columns[key_column], columns[value_column], strict=True))


def collect_by_id(df, key_column="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key_column] for row in rows}) == len(rows)
    return {row[key_column]: row for row in rows}


def make_sentences(seed, num_sentences, words=9):
    """Generate sentences of random pseudo-words. Different seeds produce different sentences."""
    rng = random.Random(seed)

    def make_word():
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return [
        " ".join(make_word() for _ in range(words)).capitalize() + "."
        for _ in range(num_sentences)
    ]


def make_paragraph(seed, num_sentences=10):
    return " ".join(make_sentences(seed, num_sentences))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
