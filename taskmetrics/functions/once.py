"""Columns that are computed once, however often later expressions use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row.

    The optimizer copies a plain column into every expression that reads it, and
    a costly one (a parsed body, a regular expression over a long text) then runs
    many times. It does not look through a generator, so the values come from
    one that gives exactly one row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
