"""A versioned Parquet table with atomic full overwrites, so readers never see a partial write."""

import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tiltbook.sources.files import Folder, ManagedFolders
from tiltbook.sources.tables import create_empty_df

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class VersionedTable:
    """A table with one folder per numbered version. A version is committed once Spark writes its ``_SUCCESS`` marker.

    Every attempt writes to a new folder, so a crash needs no recovery. Only one writer at a time is supported.
    It deletes its own versions a few minutes after superseding them, and retains those of earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = Folder(spark, path)
        self._own = ManagedFolders(spark, path)

    def newest(self, before: float = math.inf) -> int | None:
        """Return the latest committed version below ``before``, or None if there is none."""
        return self._last_complete(before)[0]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, by default the latest. A table that was never written reads as empty."""
        found_version, folder_name = self._last_complete(
            math.inf if version is None else version + 1
        )
        if version is not None and found_version != version:
            raise FileNotFoundError(f"{self._path} has no complete version {version}")
        if found_version is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._path}/{folder_name}"
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version, unless that version is already committed."""
        if self.newest(before=version + 1) == version:
            return
        folder_name = f"v{version:010d}-{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._path}/{folder_name}")
        self._own.advance([folder_name], [folder_name])

    def _last_complete(self, before: float) -> tuple[int, str] | tuple[None, None]:
        """Return the latest committed version below ``before`` and its folder name.

        Searches newest first to avoid extra filesystem requests for the folders of earlier runs.
        """
        for match in filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, reversed(self._folder.names()))
        ):
            if int(match[1]) < before and self._folder.holds(f"{match[0]}/_SUCCESS"):
                return int(match[1]), match[0]
        return None, None
