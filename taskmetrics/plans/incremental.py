"""Incremental refresh of the per-user completion report after an ingest.

Per-owner counts (merged rows, non-null todo ids, done flags) are kept as signed
changes, one folder per ingest. The first holds the counts of the layer it began
with. A later ingest changes only the records it fetched; each changed record
removes its old contribution from its old owner and adds its new one to its new
owner (a record can move between owners). So an ingest writes one row for each
owner whose todos changed and leaves all others alone. The report is the sum of
the changes joined to the users, with rates and positions computed afresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskmetrics.functions.ordering import with_position
from taskmetrics.functions.rounding import grouped_rate
from taskmetrics.operators import reports
from taskmetrics.operators.join import check_many_to_one

MEASURES = ["rows", "total_todos", "completed_todos"]

COUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total_todos", T.LongType()),
    T.StructField("completed_todos", T.LongType()),
])


def _contribution(user: Column, todo_id: Column, completed: Column, sign: int) -> list[Column]:
    return [user.alias("user_id"),
            F.lit(sign).cast("long").alias("rows"),
            (todo_id.isNotNull().cast("long") * sign).alias("total_todos"),
            (F.coalesce(completed, F.lit(False)).cast("long") * sign).alias("completed_todos")]


def owner_counts_of_layer(layer: DataFrame) -> DataFrame:
    """Counts per owner id (null owner is a group) of a raw todo layer."""
    return (layer.select(*_contribution(F.col("userId"), F.col("id"), F.col("completed"), 1))
            .groupBy("user_id").agg(*[F.sum(m).alias(m) for m in MEASURES]))


def record_deltas(old_layer: DataFrame, fetched: DataFrame) -> DataFrame:
    """Signed count changes per owner caused by the ``fetched`` records.

    ``fetched`` are the rows of the new layer written by the ingest, keyed by
    requested id; ``old_layer`` is the layer they replaced. A record whose
    owner, id presence and done flag are unchanged contributes nothing.
    """
    old = old_layer.select("requested_id", F.col("userId").alias("_old_user"),
                           F.col("id").alias("_old_id"), F.col("completed").alias("_old_done"),
                           F.lit(True).alias("_had"))
    pairs = fetched.select("requested_id", "userId", "id", "completed").join(
        old, "requested_id", "left")
    unchanged = (F.col("_had").isNotNull()
                 & F.col("userId").eqNullSafe(F.col("_old_user"))
                 & (F.col("id").isNull() == F.col("_old_id").isNull())
                 & (F.coalesce(F.col("completed"), F.lit(False))
                    == F.coalesce(F.col("_old_done"), F.lit(False))))
    changed = pairs.where(~unchanged)
    added = changed.select(*_contribution(F.col("userId"), F.col("id"), F.col("completed"), 1))
    removed = changed.where(F.col("_had").isNotNull()).select(
        *_contribution(F.col("_old_user"), F.col("_old_id"), F.col("_old_done"), -1))
    return (added.unionByName(removed).groupBy("user_id")
            .agg(*[F.sum(m).alias(m) for m in MEASURES])
            .where(" OR ".join(f"{m} != 0" for m in MEASURES)))


def write_changes(changes: DataFrame, root: str, ingest: int) -> None:
    """Store the count changes of one ingest below ``root``; running it again
    replaces them, so nothing counts twice."""
    changes.write.mode("overwrite").parquet(f"{root}/ingest={ingest}")


def read_owner_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current counts of every owner that has todos: all changes, summed."""
    return (spark.read.schema(COUNTS).parquet(root).groupBy("user_id")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]).where(F.col("rows") > 0))


def completion_rate_report(counts: DataFrame, users: DataFrame) -> DataFrame:
    """``completion_rate_by_user`` from per-owner counts and cleaned users."""
    check_many_to_one(users)
    named = users.where(F.col("user_id").isNotNull() & F.col("user_name").isNotNull()) \
        .select("user_id", "user_name")
    rows = (counts.where(F.col("user_id").isNotNull()).join(named, "user_id")
            .select("user_id", "user_name", "total_todos", "completed_todos",
                    grouped_rate(F.col("completed_todos"), F.col("total_todos"))
                    .alias("completion_rate")))
    order = [F.col("completion_rate").desc_nulls_last(), F.col("completed_todos").desc(),
             F.col("user_id").asc(), F.col("user_name").asc()]
    return with_position(rows, order)


def global_totals(counts: DataFrame, users: DataFrame) -> DataFrame:
    """``reports.global_totals`` from per-owner counts and cleaned users. An owner who
    lost the last todo has no counts left, so distinct users stay exact, which
    merged sketches or bitmaps of earlier ingests could not ensure."""
    return reports.global_totals(reports.rollup_from_counts(counts, users))


def _refreshed_merge_sql() -> str:
    from taskmetrics.operators.clean import CLEAN_USERS_SQL, clean_todos_sql
    from taskmetrics.operators.join import merge_sql
    from taskmetrics.operators.upsert import RAW_UPSERT_BY_KEY_SQL
    return merge_sql(clean_todos_sql(RAW_UPSERT_BY_KEY_SQL), CLEAN_USERS_SQL)


# DuckDB cross-checks: the reports recomputed from scratch on the new layer.
INCREMENTAL_REPORT_REFRESH_SQL = reports.completion_rate_by_user_sql(_refreshed_merge_sql())
INCREMENTAL_GLOBAL_TOTALS_SQL = reports.global_totals_sql(_refreshed_merge_sql())
