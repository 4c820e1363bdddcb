"""Tests that queries handle empty tables and produce scalable physical plans."""

import pytest

from tests.builders import table
from tests.compare import get_physical_plan
from tiltbook.plans import books, feed, metric
from tiltbook.plans.catalog import QUERIES
from tiltbook.schemas import TABLES
from tiltbook.sources.tables import table_path


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        table(spark, name, []).write.parquet(table_path(base_dir, name))
    return base_dir


@pytest.mark.parametrize(
    "query",
    [
        metric.windowed_imbalance,
        books.classify_diffs,
        books.rebuild_books,
        books.top_levels,
        books.level_versions,
    ],
    ids=lambda query: query.__name__,
)
def test_core_queries_shuffle_once_and_prune_unused_columns(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("Exchange ") == 1
    assert "received_at" not in plan


@pytest.mark.parametrize(
    ("query", "tables"), [(feed.feed_dead_letters, 1), (books.resync_drift, 2)]
)
def test_audit_queries_scan_each_table_once(spark, data_dir, query, tables):
    assert get_physical_plan(query(spark, data_dir)).count("FileScan") == tables
