"""Readers for the recorded input tables, each a Parquet file or folder named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tiltbook.schemas import TABLES
from tiltbook.sources.files import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in struct_type]
        )
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the ``schema`` columns from a job's output table, or return an empty DataFrame if it has no data yet."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not Folder(spark, path).has_data():
        return create_empty_df(spark, struct_type)
    return spark.read.load(path, file_format, struct_type).select(*struct_type.names)


def append_and_stream(rows: DataFrame, source_dir: str) -> DataFrame:
    """Replay recorded rows by appending them to ``source_dir`` and reading that folder as a stream."""
    rows.write.mode("append").parquet(source_dir)
    return stream_parquet(rows.sparkSession, source_dir, rows.schema)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet folder or a single ``.parquet`` file.

    Without ``files_per_batch``, all files present at startup form one micro-batch, so none of their rows are late.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file through a glob pattern.
    return reader.parquet(re.sub(r"\.parquet$", ".{parquet}", path))
