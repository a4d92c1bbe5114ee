"""A predicate pushdown barrier that keeps an expensive expression to one evaluation per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters read instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per
    reference. It cannot do so through a generator, so the value is wrapped in a single-element
    array and exploded. Filters on other columns are still pushed down to the scan.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
