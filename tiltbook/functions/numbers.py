"""Column expressions for numeric parsing, validation and safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

INFINITY = float("inf")


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as ``bigint``. Return null for other input or on 64-bit overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal, ``NaN`` or ``Infinity`` as ``double``, ignoring padding. Return null for other input."""
    return text.try_cast("double")


def is_finite(number: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(number) < INFINITY


def has_no_nulls(array_col: Column | str, probe_value: float | str = 0.0) -> Column:
    """Check that an array is non-null and has no null elements. ``probe_value`` is any value of the element type.

    When the search value is absent, ``array_contains`` returns null if and only if the array contains a null.
    Unlike ``forall``, this keeps the scan inside whole-stage code generation.
    """
    return array_contains(array_remove(array_col, probe_value), probe_value).isNotNull()


def correlation(left: Column | str, right: Column | str) -> Column:
    """Compute the Pearson correlation as an aggregate. Return null instead of failing if either input is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        has_variance,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )
