"""Results as they stood at past instants, and the versions of every record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskmetrics import schemas
from taskmetrics.functions.rounding import GROUPED_RATE_SQL, grouped_rate
from taskmetrics.operators import clean, join, reports
from taskmetrics.sources import raw_todos, raw_users


def summary_report_as_of(landings: DataFrame, snapshots: DataFrame,
                         instant: dt.datetime) -> DataFrame:
    """The summary from the raw todo layer and the users set in force at
    ``instant``; the many-to-one check applies as usual."""
    layer = raw_todos.raw_layer_as_of(landings, instant, clean.COUNT_COLUMNS)
    users = raw_users.snapshot_as_of(snapshots, instant)
    return reports.summary_report(
        reports.rollup_from_todos(clean.todo_counts_input(layer), clean.clean_users(users)))


def todo_history(landings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every version of each raw todo record with the time it was valid.

    Consecutive landings with equal payload are one version; a value that
    returns later is a new one. ``valid_to`` is null for the version in force.
    ``columns`` limits the payload that is compared and kept. All steps after
    the first shuffle share its partitioning by requested id.
    """
    fields = [f.name for f in schemas.TODO_RECORD.fields if columns is None or f.name in columns]
    real = landings.where(raw_todos.is_record_file(F.col("file_name"), F.col("requested_id")))
    by_time = Window.partitionBy("requested_id").orderBy("landed_at")
    at_once = Window.partitionBy("requested_id").orderBy("landed_at", F.desc("landing_id"))
    # Of landings at the same instant, copies included, the first by this order counts.
    landed = (real.select("requested_id", "landed_at", "landing_id", F.struct(*fields).alias("_now"))
              .withColumn("_last", F.lag("landed_at").over(at_once))
              .where("_last IS NULL OR _last < landed_at"))
    before = F.lag("_now").over(by_time)
    steps = (landed.withColumn("_new", F.when(before.isNull() | ~before.eqNullSafe(F.col("_now")), 1).otherwise(0))
             .withColumn("version", F.sum("_new").over(by_time)))
    versions = steps.groupBy("requested_id", "version").agg(
        F.min("landed_at").alias("valid_from"), F.count("*").alias("landings"), F.min_by("_now", "landed_at").alias("_now"))
    until = F.lead("valid_from").over(Window.partitionBy("requested_id").orderBy("version"))
    return versions.select("requested_id", "version", "valid_from", until.alias("valid_to"), "landings", "_now.*")


def completion_trend_by_company(landings: DataFrame, users: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """Each company's todo totals and completion rate as they stood at each of
    ``instants``, with the owners of the cleaned ``users``.

    The versions of all todos are read once: a version adds to its owner's
    counts at the first instant that sees it and takes away at the first that
    no longer does. Only these sums meet the users.
    """
    versions = todo_history(landings, clean.COUNT_COLUMNS)
    times = F.array(*[F.lit(t) for t in instants])

    def first_seen(column: str):
        return F.size(F.filter(times, lambda t: t < F.col(column)))

    end = F.when(F.col("valid_to").isNull(), len(instants)).otherwise(first_seen("valid_to"))
    seen = versions.select("userId", "id", "completed", first_seen("valid_from").alias("begin"), end.alias("end")).where("begin < end")
    changes = seen.select("userId", "id", "completed", F.inline(F.array(
        F.struct(F.col("begin").alias("step"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("step"), F.lit(-1).alias("sign")))))
    moved = changes.groupBy("userId", "step").agg(
        F.sum("sign").alias("rows"), F.sum(F.when(F.col("id").isNotNull(), F.col("sign")).otherwise(0)).alias("todos"),
        F.sum(F.when(F.col("completed"), F.col("sign")).otherwise(0)).alias("done"))
    join.check_many_to_one(users)
    owners = users.where("company_name IS NOT NULL").select("user_id", "company_name")
    owned = moved.join(owners, moved["userId"].eqNullSafe(owners["user_id"]))
    totals = owned.groupBy("company_name").agg(F.array(*[
        F.struct(F.lit(t).alias("as_of"), *[F.sum(F.when(F.col("step") <= i, F.col(c)).otherwise(0)).alias(c) for c in ("rows", "todos", "done")])
        for i, t in enumerate(instants)]).alias("at"))
    return totals.select("company_name", F.inline("at")).where("rows > 0").select(
        "as_of", "company_name", F.col("todos").alias("total_todos"), F.col("done").alias("completed_todos"),
        grouped_rate(F.col("done"), F.col("todos")).alias("completion_rate"))


def _as_of_sql() -> str:
    from taskmetrics.operators.clean import clean_todos_sql, clean_users_sql
    from taskmetrics.operators.join import merge_sql
    from taskmetrics.operators.reports import summary_report_sql
    return summary_report_sql(merge_sql(clean_todos_sql(raw_todos.RAW_LAYER_AS_OF_SQL),
                                        clean_users_sql(raw_users.SNAPSHOT_AS_OF_SQL)))


# DuckDB cross-check at 2026-05-01 00:00 UTC.
SUMMARY_REPORT_AS_OF_SQL = _as_of_sql()


TODO_HISTORY_SQL = """
WITH landed AS (
  SELECT requested_id, landed_at, userId, id, title, completed
  FROM todo_records WHERE file_name = 'todo_' || CAST(requested_id AS VARCHAR) || '.json'
  QUALIFY row_number() OVER (PARTITION BY requested_id, landed_at ORDER BY landing_id DESC) = 1),
steps AS (
  SELECT *, lag({'u': userId, 'i': id, 't': title, 'c': completed}) OVER w
            IS DISTINCT FROM {'u': userId, 'i': id, 't': title, 'c': completed} AS changed
  FROM landed WINDOW w AS (PARTITION BY requested_id ORDER BY landed_at)),
numbered AS (
  SELECT *, CAST(sum(CAST(changed AS INT)) OVER (PARTITION BY requested_id ORDER BY landed_at) AS BIGINT) AS version
  FROM steps)
SELECT requested_id, version, min(landed_at) AS valid_from,
       lead(min(landed_at)) OVER (PARTITION BY requested_id ORDER BY version) AS valid_to,
       count(*) AS landings, userId, id, title, completed
FROM numbered GROUP BY requested_id, version, userId, id, title, completed
"""


def _trend_sql() -> str:
    from taskmetrics.operators.clean import CLEAN_USERS_SQL
    rate = GROUPED_RATE_SQL.format(completed="completed_todos", total="total_todos")
    return f"""
SELECT as_of, company_name, total_todos, completed_todos, {rate} AS completion_rate
FROM (SELECT m.as_of, u.company_name, count(h.id) AS total_todos,
             count(CASE WHEN h.completed THEN 1 END) AS completed_todos
      FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00',
                                          TIMESTAMPTZ '2027-01-01 00:00:00+00', INTERVAL 1 MONTH)) AS as_of) AS m
      JOIN ({TODO_HISTORY_SQL}) AS h
        ON h.valid_from <= m.as_of AND (h.valid_to IS NULL OR h.valid_to > m.as_of)
      LEFT JOIN ({CLEAN_USERS_SQL}) AS u ON h.userId IS NOT DISTINCT FROM u.user_id
      WHERE u.company_name IS NOT NULL GROUP BY m.as_of, u.company_name) AS g
"""


# DuckDB cross-check at the first instant of each month from February 2026 on.
COMPLETION_TREND_BY_COMPANY_SQL = _trend_sql()
