"""Completion-rate rounding to four decimal places.

Two rules are in use and they disagree on about one ratio in three thousand:

* ``grouped_rate`` (the per-group reports): scale the double quotient by
  10000 in double arithmetic, round half to even, scale back.
* ``overall_rate`` (the summary): round the *exact decimal value* of the
  double quotient to four places, half to even. Multiplying by 10000 first
  loses that exactness: ``1/160`` is stored just above 0.00625, yet
  ``1/160 * 10000`` rounds to exactly 62.5. The product's rounding error is
  recovered with Dekker's exact multiplication (split the quotient into a
  high half of 26 bits and a low remainder; both halves times 10000 are
  exact) and decides the apparent ties.

Both give null for a zero or null total. Everything stays in JVM-side
expressions, so the rates are computed inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 10000.0
# 2**27 + 1, the splitting constant of Dekker's algorithm for doubles.
SPLITTER = 134217729.0


def _ratio(completed: Column, total: Column) -> Column:
    return completed.cast("double") / total.cast("double")


def grouped_rate(completed: Column, total: Column) -> Column:
    """completed / total to 4 places: rint(q * 10000) / 10000."""
    return F.when(total > 0, F.rint(_ratio(completed, total) * F.lit(SCALE)) / F.lit(SCALE))


def overall_rate(completed: Column, total: Column) -> Column:
    """completed / total, its exact decimal value rounded to 4 places, ties to even."""
    q = _ratio(completed, total)
    y = q * F.lit(SCALE)
    t = q * F.lit(SPLITTER)
    hi = t - (t - q)
    lo = q - hi
    err = (hi * F.lit(SCALE) - y) + lo * F.lit(SCALE)
    low = F.floor(y).cast("double")
    at_half = (y - low) == F.lit(0.5)
    rounded = (F.when(at_half & (err > 0), low + F.lit(1.0))
               .when(at_half & (err < 0), low)
               .otherwise(F.rint(y)))
    return F.when(total > 0, rounded / F.lit(SCALE))


# The same two rules for DuckDB, used to cross-check the Spark expressions.
GROUPED_RATE_SQL = (
    "CASE WHEN {total} > 0 THEN round_even(CAST({completed} AS DOUBLE) / "
    "CAST({total} AS DOUBLE) * 10000.0, 0) / 10000.0 END")
OVERALL_RATE_SQL = (
    "CASE WHEN {total} > 0 THEN CAST(printf('%.4f', CAST({completed} AS DOUBLE) / "
    "CAST({total} AS DOUBLE)) AS DOUBLE) END")
