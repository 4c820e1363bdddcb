"""Match URLs against host and path rules with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, e.g. ``org.example.`` and ``org.example.www.``.
Each rule therefore covers an interval of sorted keys, and these intervals nest. Rules and URLs are range-partitioned
by key in one shuffle, then each partition is scanned once with a stack of active hosts. Neither table is broadcast.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    overlay,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    to_json,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from tiltbook.execution import get_shuffle_partitions
from tiltbook.llm.columns import find_range_index, unique_column_name, sanitize_text

RULE_SCHEMA = "host string, path string, verdict string"

_SAMPLES_PER_RANGE = 40


def apply_url_rules(
    df: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the best matching ``rule`` and its ``verdict`` to ``df``.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is null
    and the verdict is ``default``. Rules without a host or verdict are ignored, and a null path is treated as empty.

    A URL that is null or lacks ``://`` has an empty host and path. All rows are kept, including duplicates, and
    existing columns with the output names are overwritten. All columns are shuffled, so drop unneeded ones first.
    """
    df = df.withColumns(
        {
            "host": _extract_host(sanitize_text("url")),
            "path": _extract_url_path(sanitize_text("url")),
        }
    )
    df = df.drop("rule", "verdict")
    row_col = unique_column_name(df, "row")
    urls = df.select(
        _reversed_host_key(col("host")), "path", struct("*").alias(row_col)
    )
    urls = urls.withColumn(
        "position", _salted_sort_key(col("key"), F.hex(F.hash(to_json(row_col))))
    )
    rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    rules = rules.select(
        _reversed_host_key(host),
        path.alias("path"),
        concat(host, path).alias("rule"),
        "verdict",
    )

    # Every key ends in "." and "/" is the next ASCII character, so substituting it gives the interval's upper bound.
    start = _salted_sort_key(col("key"), lit(""))
    end = _salted_sort_key(overlay("key", lit("/"), F.length("key")), lit(""))
    bounds = _sample_range_bounds(urls.select("position").union(rules.select(start)))
    overlapping_ranges = sequence(
        find_range_index(start, bounds, "string"),
        find_range_index(end, bounds, "string"),
    )
    combined_df = urls.withColumn(
        "range", find_range_index(col("position"), bounds, "string")
    ).unionByName(
        rules.withColumn("range", explode(overlapping_ranges)), allowMissingColumns=True
    )

    sorted_df = combined_df.repartitionById(
        len(bounds) + 1, "range"
    ).sortWithinPartitions(
        "key", col("rule").isNull(), col("verdict") == "block", "verdict"
    )
    schema = StructType(
        [combined_df.schema[name] for name in (row_col, "rule", "verdict")]
    )
    result_df = sorted_df.select("key", "path", *schema.names).mapInArrow(
        _match_sorted_urls, schema
    )
    return result_df.select(
        f"{row_col}.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def _extract_host(url: Column) -> Column:
    return _lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def _extract_url_path(url: Column) -> Column:
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).alias("key")


def _salted_sort_key(key: Column, salt: Column) -> Column:
    """Build a string that sorts by key, then by a salt that spreads a skewed host's URLs across partitions."""
    return concat_ws("-", F.hex(key), salt)


def _sample_range_bounds(positions: DataFrame) -> list[str]:
    """Sample boundaries for range partitions of roughly equal size. The boundaries do not affect the join result."""
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(positions.sparkSession)
    sample_modulus = max(1, math.ceil(positions.count() / sample_size))
    sample = (
        positions.filter(xxhash64("position") % sample_modulus == 0)
        .distinct()
        .collect()
    )
    return sorted(row.position for row in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


class _ActiveHostRules:
    """Rules for a host whose key interval contains the current scan position."""

    def __init__(self, key: str):
        self.key = key
        self._by_path: dict[str, tuple[str, str]] = {}
        self._path_lengths: set[int] = set()

    def add(self, path: str, rule: str, verdict: str) -> None:
        self._by_path[path] = rule, verdict
        self._path_lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        return [
            self._by_path[path[:length]]
            for length in self._path_lengths
            if path[:length] in self._by_path
        ]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each URL in a sorted partition, keeping only rules for the current host and its parents in memory."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        best_matches = []
        columns = [
            batch[name].to_pylist() for name in ("key", "path", "rule", "verdict")
        ]
        for key, path, rule, verdict in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                matches = [
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                ]
                best_matches.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key))
            stack[-1].add(path, rule, verdict)
        if best_matches:
            urls = batch.filter(batch["rule"].is_null()).drop_columns(
                ["key", "path", "rule", "verdict"]
            )
            rules, verdicts = (
                pa.array(values, pa.string())
                for values in zip(*best_matches, strict=True)
            )
            yield urls.append_column("rule", rules).append_column("verdict", verdicts)
