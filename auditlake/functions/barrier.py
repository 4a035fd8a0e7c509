"""Evaluate expensive derived columns exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it tests, inlining
their expressions, and collapses stacked projections the same way. For a JSON parse or a
chain of regexes that means evaluating the work again for every reference. A one-row
``inline`` (a Generate) is an evaluation boundary: everything below it is computed once,
and filters or projections above it only read its output columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once below an evaluation boundary."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def settled_column(value: Column, name: str) -> Column:
    """A single computed value behind an evaluation boundary (use in a ``select``)."""
    return F.explode(F.array(value)).alias(name)
