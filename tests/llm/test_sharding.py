import zlib
from collections import defaultdict

from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    read_column_by_key,
)
from tiltbook.llm import queries
from tiltbook.llm.sharding import assign_shards, write_shards


def get_shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_query_balances_shard_sizes_with_single_shuffle(spark, data_dir):
    result_df = queries.shard_assignment(spark, data_dir)
    assert get_physical_plan(result_df).count("Exchange") == 1
    rows = collect_by_id(result_df)
    texts = {
        i: (text or "").encode()
        for i, text in read_column_by_key(
            data_dir, "documents", "doc_id", "text"
        ).items()
    }
    expected = {
        i: (len(text) + 1, zlib.crc32(text), "bytes", None) for i, text in texts.items()
    }
    assert {
        i: (r["size"], r["text_crc32"], r["law"], r["grown_shard"])
        for i, r in rows.items()
    } == expected
    sizes = get_shard_sizes(rows.values())
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max(map(len, texts.values()))
        for size in sizes.values()
    )


def test_shard_sizes_stay_within_tolerance_with_many_duplicates(spark, sliced):
    text_col = when(col("id") % 3 == 0, "a common text").otherwise(
        col("id").cast("string")
    )
    sharded_df = assign_shards(
        spark.range(60_000).select(col("id").alias("doc_id"), text_col.alias("text")), 8
    )
    rows = sharded_df.withColumn("task", spark_partition_id()).toArrow().to_pylist()
    sizes = get_shard_sizes(rows).values()
    assert all(abs(8 * size / sum(sizes) - 1) <= 0.002 for size in sizes)
    assert len({row["task"] for row in rows}) == 64


def test_written_shards_are_ordered_by_custom_sort_key(spark, tmp_path):
    ids = [-(2**63), *range(-40, 58), 2**63 - 1]
    write_shards(
        assign_shards(documents(spark, ["abc"] * 100, ids[::-1]), 2, col("doc_id")),
        f"{tmp_path}/shards",
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        written_rows = [
            (row.doc_id, row.slot)
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert written_rows == [
            (doc_id, slot) for slot, doc_id in enumerate(ids[50 * shard :][:50])
        ]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "long" * 500_000]
    docs_df = documents(
        spark,
        texts,
        [None, None, 1, 2, 3, 4, 4, 5],
        size="old",
        shard=-1,
        key=7,
        range=8,
    )
    rows = assign_shards(docs_df, 16).toArrow().to_pylist()
    assert sum(get_shard_sizes(rows).values()) == sum(
        len((text or "").encode()) + 1 for text in texts
    )
    assert [(row["key"], row["range"], 0 <= row["shard"] < 16) for row in rows] == [
        (7, 8, True)
    ] * len(texts)
    assert assign_shards(documents(spark, []), 16).count() == 0
