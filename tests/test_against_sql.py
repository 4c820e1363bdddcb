"""Check that every query with a reference SQL version returns the same rows as that SQL on the recorded tables."""

import importlib
import pkgutil

import pytest

from tests.compare import assert_scalable_plan, assert_matches_sql, get_physical_plan
from tiltbook import plans


def _cases():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            queries = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if isinstance(sql, str) and sql.lstrip().startswith(("WITH", "SELECT")):
                    yield pytest.param(
                        getattr(queries, name.lower()), sql, id=name.lower()
                    )


@pytest.fixture
def inner_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during the test, including in micro-batches."""
    dataframe_cls = type(spark.range(0))
    captured_plans = []

    def with_plan_capture(method):
        def wrapper(df):
            captured_plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return captured_plans


@pytest.mark.parametrize(("query", "sql"), list(_cases()))
def test_query_matches_reference_sql_and_has_scalable_plans(
    spark, data_dir, inner_plans, query, sql
):
    result_df = query(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, sql)
    for plan in (*inner_plans, get_physical_plan(result_df)):
        assert_scalable_plan(plan)
