"""Null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit


def present(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, allows Parquet predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
