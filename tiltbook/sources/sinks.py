"""Idempotent file sinks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, concat, concat_ws, lit

from tiltbook.execution import cached
from tiltbook.sources.files import Folder


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    **options: str | int,
) -> None:
    """Write ``rows`` with dynamic partition overwrite, leaving other partitions unchanged."""
    # Overwrite mode moves every partition again at commit. Use append for a new table to avoid that cost.
    mode = "overwrite" if Folder(rows.sparkSession, path).has_data() else "append"
    rows.write.save(
        path,
        file_format,
        mode,
        list(partition_by),
        partitionOverwriteMode="dynamic",
        **options,
    )


def append_new_rows(
    rows: DataFrame, path: str, key_columns: Sequence[str], *partition_by: str
) -> None:
    """Append rows whose key is not yet in the Parquet table. ``rows`` must already be deduplicated.

    Only the affected partitions are listed, and only the key range of the incoming rows is read.
    Partition values must not need escaping (e.g. numbers or hour labels). Each task writes its own files,
    sorted by key, so writes to a hot partition are distributed across tasks.
    """
    folder = Folder(rows.sparkSession, path)
    join_keys = list(dict.fromkeys([*partition_by, *key_columns]))

    def append(new_rows: DataFrame) -> None:
        new_rows.sortWithinPartitions(*join_keys).write.mode("append").partitionBy(
            *partition_by
        ).parquet(path)

    if not folder.has_data():
        append(rows)
        return
    with cached(rows):
        partition_path = concat_ws(
            "/", lit("."), *[concat(lit(f"{name}="), name) for name in partition_by]
        )
        key_ranges = [array(F.min(name), F.max(name)) for name in key_columns]
        affected_partitions, *key_bounds = rows.agg(
            collect_set(partition_path), *key_ranges
        ).first()
        existing_paths = [
            f"{path}/{name}" for name in affected_partitions if folder.holds(name)
        ]
        existing = (
            rows.sparkSession.read.schema(rows.schema)
            .option("basePath", path)
            .parquet(*existing_paths)
        )
        for name, (low, high) in zip(key_columns, key_bounds, strict=True):
            existing = existing.filter(col(name).between(low, high))
        append(rows.join(existing, join_keys, "left_anti").select(*rows.columns))


def deliver_batch(
    rows: DataFrame, path: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Commit a micro-batch to a table as the partition ``batch_id``, atomically and exactly once.

    Retries leave committed files unchanged, so downstream streaming readers see no duplicates.
    """
    folder = Folder(rows.sparkSession, path)
    partition_dir = f"batch_id={batch_id}"
    if not folder.holds(partition_dir):
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        rows.write.save(f"{path}/{staging_dir}", file_format)
        folder.rename(staging_dir, partition_dir)
