"""Helper for evaluating expensive column expressions exactly once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but place them last and prevent their re-evaluation downstream.

    Predicate pushdown inlines projected expressions into filters, so a string that is parsed and then
    validated would be parsed again for every check. Filters on a generator's output are not pushed down.
    A generator also starts a new method in the generated code, and the JVM JIT-compiles several small methods
    much sooner than one with many loops.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols,
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()])))
    )
