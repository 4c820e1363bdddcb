"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    split,
    transform,
    when,
)


def sanitize_text(col_name: str = "text") -> Column:
    """Sanitize operator input text by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name)), lit(""))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    docs = with_struct_fields(docs, F.struct(text.alias("text")))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length(sanitize_text()).cast(docs.schema["n_chars"].dataType)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting existing columns with the same names.

    The struct is wrapped in a generator so that a downstream filter on a field does not re-evaluate it.
    """
    tmp_col = unique_column_name(df, "fields")
    df = df.select("*", explode(array(struct)).alias(tmp_col))
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of numbers or comma-free strings, sending all values to the JVM in a single call."""
    string_array = split(lit(",".join(map(str, values))), ",") if values else array()
    return string_array.cast(f"array<{element_type}>")


def find_range_index(key: Column, bounds: Sequence, key_type: str) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = array_literal(bounds, key_type)
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance_index)
