"""Reports over the merged todo/user table.

Every report groups by some of ``(user_id, user_name, city, company_name)``
and only adds counts, so all of them follow from one aggregate of the merged
table by those four keys (``rollup_by_owner``, null keys kept). That rollup is
a hash aggregation with a map-side partial step, so an owner holding a large
share of all todos is combined inside each task before the shuffle, and the
rollup has one row per owner. The reports re-aggregate this small table.

Shared measures: ``total_todos`` counts non-null todo ids, ``completed_todos``
counts true flags (a null flag counts in the total only). Each grouped report
leaves out groups with a null key; the global totals do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmetrics.functions.ordering import ranked, ranked_within
from taskmetrics.functions.rounding import (GROUPED_RATE_SQL, OVERALL_RATE_SQL,
                                            grouped_rate, overall_rate)
from taskmetrics.operators.join import MERGE_TODOS_USERS_SQL, check_many_to_one

OWNER_KEYS = ["user_id", "user_name", "city", "company_name"]

# Grouping keys of each report; a null in any of them keeps a row out.
REPORT_KEYS = {
    "todo_count_by_user": ["user_id", "user_name"],
    "todo_count_by_city": ["city"],
    "completion_rate_by_user": ["user_id", "user_name"],
    "completion_rate_by_company": ["company_name"],
    "final_user_summary": ["user_id", "user_name", "city", "company_name"],
    "top_user": ["user_name"],
    "top_city": ["city"],
}


def rollup_by_owner(merged: DataFrame) -> DataFrame:
    """One row per distinct owner key tuple (null equals null) with its counts."""
    return merged.groupBy(*OWNER_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("todo_id").alias("total_todos"),
        F.count_if(F.col("completed")).alias("completed_todos"),
    )


def rollup_from_todos(todos: DataFrame, users: DataFrame) -> DataFrame:
    """The same rollup without materializing the merged table.

    Todos are first reduced to counts per owner id (a map-side combined
    aggregation, so a hot owner is one row per task before the shuffle), and
    only those counts are joined to the users. Because the user id is checked
    unique, each owner id carries one name, city and company, which makes this
    equal to ``rollup_by_owner(merge_todos_users(todos, users))``. The join
    input shrinks from one row per todo to one row per owner.
    """
    counts = todos.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("todo_id").alias("total_todos"),
        F.count_if(F.col("completed")).alias("completed_todos"))
    return rollup_from_counts(counts, users)


def rollup_from_counts(counts: DataFrame, users: DataFrame) -> DataFrame:
    """The rollup from counts per owner id (``user_id, rows, total_todos,
    completed_todos``) and the cleaned users, checked unique first; empty
    when there are no users, as the merged table would be."""
    keys = check_many_to_one(users)
    attrs = users.select(F.col("user_id").alias("_owner_id"), "user_name", "city", "company_name")
    rollup = (counts.join(attrs, counts["user_id"].eqNullSafe(attrs["_owner_id"]), "left")
              .select(*OWNER_KEYS, "rows", "total_todos", "completed_todos"))
    return rollup if keys else rollup.where(F.lit(False))


def _all_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    return cond


def _grouped(rollup: DataFrame, keys: list[str]) -> DataFrame:
    return (rollup.where(_all_present(keys)).groupBy(*keys)
            .agg(F.sum("total_todos").alias("total_todos"),
                 F.sum("completed_todos").alias("completed_todos")))


def _rate_rows(rollup: DataFrame, keys: list[str]) -> tuple[DataFrame, list[Column]]:
    grouped = _grouped(rollup, keys).withColumn(
        "completion_rate", grouped_rate(F.col("completed_todos"), F.col("total_todos")))
    order = [F.col("completion_rate").desc_nulls_last(), F.col("completed_todos").desc(),
             *[F.col(k).asc() for k in keys]]
    return grouped.select(*keys, "total_todos", "completed_todos", "completion_rate"), order


def _report_rows(name: str, rollup: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The unranked rows of a ranked report and the order of its positions."""
    if name == "todo_count_by_user":
        counts = _grouped(rollup, REPORT_KEYS[name]).select(
            "user_id", "user_name", F.col("total_todos").alias("todo_count"))
        return counts, [F.col("todo_count").desc(), F.col("user_id").asc(),
                        F.col("user_name").asc()]
    if name == "todo_count_by_city":
        counts = _grouped(rollup, ["city"]).select("city", F.col("total_todos").alias("todo_count"))
        return counts, [F.col("todo_count").desc(), F.col("city").asc()]
    return _rate_rows(rollup, REPORT_KEYS[name])


def ranked_report(name: str, rollup: DataFrame) -> tuple[DataFrame, int]:
    """A ranked report with its row count (known from ranking, no extra job)."""
    rows, order = _report_rows(name, rollup)
    return ranked(rows, order)


RANKED_REPORTS = ["todo_count_by_user", "todo_count_by_city", "completion_rate_by_user",
                  "completion_rate_by_company", "final_user_summary"]


def ranked_reports(rollup: DataFrame) -> dict[str, tuple[DataFrame, int]]:
    """All ranked reports with their row counts, from one aggregation over the
    different groupings and one sort, whose first key is the report.

    Reports of counts sort by the count, those of rates by rate, then completed
    todos; the grouping keys break ties in all of them.
    """
    groupings = {tuple(REPORT_KEYS[name]) for name in RANKED_REPORTS}
    grouped = rollup.groupingSets(sorted(groupings), *OWNER_KEYS).agg(
        F.sum("total_todos").alias("total_todos"), F.sum("completed_todos").alias("completed_todos"),
        F.grouping_id().alias("left_out"))
    places = []
    for place, name in enumerate(RANKED_REPORTS):
        keys = REPORT_KEYS[name]
        left_out = sum(1 << i for i, key in enumerate(reversed(OWNER_KEYS)) if key not in keys)
        places.append(F.when((F.col("left_out") == left_out) & _all_present(keys), F.lit(place)))
    is_count = F.col("report").isin([i for i, name in enumerate(RANKED_REPORTS) if name.startswith("todo_count")])
    rate = grouped_rate(F.col("completed_todos"), F.col("total_todos"))
    rows = (grouped.withColumn("report", F.explode(F.array_compact(F.array(*places)))).drop("left_out")
            .withColumn("completion_rate", F.when(~is_count, rate)))
    measure = F.when(is_count, F.col("total_todos")).otherwise(F.col("completed_todos"))
    placed, totals = ranked_within(rows, "report", [
        F.col("completion_rate").desc_nulls_last(), measure.desc(), *[F.col(k).asc() for k in OWNER_KEYS]])
    found = {}
    for place, name in enumerate(RANKED_REPORTS):
        measures = ([F.col("total_todos").alias("todo_count")] if name.startswith("todo_count")
                    else ["total_todos", "completed_todos", "completion_rate"])
        found[name] = placed.where(F.col("report") == place).select("position", *REPORT_KEYS[name], *measures), totals.get(place, 0)
    return found


def todo_count_by_user(rollup: DataFrame) -> DataFrame:
    return ranked_report("todo_count_by_user", rollup)[0]


def todo_count_by_city(rollup: DataFrame) -> DataFrame:
    return ranked_report("todo_count_by_city", rollup)[0]


def completion_rate_by_user(rollup: DataFrame) -> DataFrame:
    return ranked_report("completion_rate_by_user", rollup)[0]


def completion_rate_by_company(rollup: DataFrame) -> DataFrame:
    return ranked_report("completion_rate_by_company", rollup)[0]


def final_user_summary(rollup: DataFrame) -> DataFrame:
    return ranked_report("final_user_summary", rollup)[0]


def top_user(rollup: DataFrame) -> DataFrame:
    """The name with most todos, namesakes pooled; ties to the smallest name."""
    return (_grouped(rollup, ["user_name"])
            .select("user_name", F.col("total_todos").alias("todo_count"))
            .orderBy(F.col("todo_count").desc(), F.col("user_name").asc()).limit(1))


def top_city(rollup: DataFrame) -> DataFrame:
    """The city with most todos; ties to the smallest city."""
    return (_grouped(rollup, ["city"])
            .select("city", F.col("total_todos").alias("todo_count"))
            .orderBy(F.col("todo_count").desc(), F.col("city").asc()).limit(1))


def _totals(rollup: DataFrame) -> DataFrame:
    # A global aggregate always yields a row; an empty merged table yields none.
    return (rollup.agg(
        F.sum("total_todos").alias("total_todos"),
        F.sum("completed_todos").alias("completed_todos"),
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct("city").alias("total_cities"),
        F.count_distinct("company_name").alias("total_companies"),
        F.sum("rows").alias("_rows"))
        .where(F.col("_rows") > 0))


def global_totals(rollup: DataFrame) -> DataFrame:
    return _totals(rollup).select("total_todos", "completed_todos", "total_users",
                                  "total_cities", "total_companies")


def summary_report(rollup: DataFrame) -> DataFrame:
    """The one-record summary; the two top entries are scalar subqueries,
    null when their report is empty."""
    best_user = top_user(rollup).select(F.struct("user_name", "todo_count")).scalar()
    best_city = top_city(rollup).select(F.struct("city", "todo_count")).scalar()
    return _totals(rollup).select(
        "total_todos", "total_users", "total_cities", "total_companies", "completed_todos",
        overall_rate(F.col("completed_todos"), F.col("total_todos")).alias("overall_completion_rate"),
        best_user.alias("top_user_by_todo_count"),
        best_city.alias("top_city_by_todo_count"))


def approx_distinct(column: str, lg_config_k: int = 14) -> Column:
    """Distinct count estimated with a DataSketches HLL sketch (2**lg_config_k
    buckets; about 0.8% relative standard error at 14). Sketches are merged
    across partitions, so no distinct values are shuffled."""
    # The sketch leaves out empty strings, so each value gets a character in front.
    value = F.concat(F.lit("="), F.col(column).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k))


def approx_global_totals(merged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Global totals with estimated distinct users, cities and companies in
    one pass over the merged table; todo totals stay exact."""
    return (merged.agg(
        F.count("todo_id").alias("total_todos"),
        F.count_if(F.col("completed")).alias("completed_todos"),
        approx_distinct("user_id", lg_config_k).alias("total_users"),
        approx_distinct("city", lg_config_k).alias("total_cities"),
        approx_distinct("company_name", lg_config_k).alias("total_companies"),
        F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 0).drop("_rows"))


def drop_null_group_keys(rollup: DataFrame) -> DataFrame:
    """Per report, merged rows kept and rows left out by a null grouping key."""
    sums = []
    for i, keys in enumerate(REPORT_KEYS.values()):
        present = _all_present(keys)
        sums.append(F.coalesce(F.sum(F.when(present, F.col("rows"))), F.lit(0)).alias(f"kept{i}"))
        sums.append(F.coalesce(F.sum(F.when(~present, F.col("rows"))), F.lit(0)).alias(f"dropped{i}"))
    entries = [F.struct(F.lit(name).alias("report"), F.col(f"kept{i}").cast("long").alias("kept"),
                        F.col(f"dropped{i}").cast("long").alias("dropped"))
               for i, name in enumerate(REPORT_KEYS)]
    return rollup.agg(*sums).select(F.inline(F.array(*entries)))


# DuckDB cross-checks, written from the merged table independently of the rollup.
def _rate_sql(merged: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    rate = GROUPED_RATE_SQL.format(completed="completed_todos", total="total_todos")
    return f"""
SELECT row_number() OVER (ORDER BY completion_rate DESC NULLS LAST, completed_todos DESC,
                          {key_list}) AS position, *
FROM (SELECT {key_list}, total_todos, completed_todos, {rate} AS completion_rate
      FROM (SELECT {key_list}, count(todo_id) AS total_todos,
                   count(CASE WHEN completed THEN 1 END) AS completed_todos
            FROM ({merged}) AS m WHERE {not_null} GROUP BY {key_list}) AS g) AS r
"""


def rollup_by_owner_sql(merged: str) -> str:
    return f"""
SELECT user_id, user_name, city, company_name, count(*) AS "rows",
       count(todo_id) AS total_todos, count(CASE WHEN completed THEN 1 END) AS completed_todos
FROM ({merged}) AS m
GROUP BY user_id, user_name, city, company_name
"""


def todo_count_by_user_sql(merged: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY todo_count DESC, user_id, user_name) AS position, *
FROM (SELECT user_id, user_name, count(todo_id) AS todo_count
      FROM ({merged}) AS m
      WHERE user_id IS NOT NULL AND user_name IS NOT NULL GROUP BY user_id, user_name) AS g
"""


def todo_count_by_city_sql(merged: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY todo_count DESC, city) AS position, *
FROM (SELECT city, count(todo_id) AS todo_count
      FROM ({merged}) AS m WHERE city IS NOT NULL GROUP BY city) AS g
"""


def completion_rate_by_user_sql(merged: str) -> str:
    return _rate_sql(merged, ["user_id", "user_name"])


def top_user_sql(merged: str) -> str:
    return f"""
SELECT user_name, count(todo_id) AS todo_count
FROM ({merged}) AS m WHERE user_name IS NOT NULL
GROUP BY user_name ORDER BY todo_count DESC, user_name LIMIT 1
"""


def top_city_sql(merged: str) -> str:
    return f"""
SELECT city, count(todo_id) AS todo_count
FROM ({merged}) AS m WHERE city IS NOT NULL
GROUP BY city ORDER BY todo_count DESC, city LIMIT 1
"""


def global_totals_sql(merged: str) -> str:
    return f"""
SELECT count(todo_id) AS total_todos, count(CASE WHEN completed THEN 1 END) AS completed_todos,
       count(DISTINCT user_id) AS total_users, count(DISTINCT city) AS total_cities,
       count(DISTINCT company_name) AS total_companies
FROM ({merged}) AS m
HAVING count(*) > 0
"""


def summary_report_sql(merged: str) -> str:
    rate = OVERALL_RATE_SQL.format(completed="g.completed_todos", total="g.total_todos")
    return f"""
SELECT g.total_todos, g.total_users, g.total_cities, g.total_companies, g.completed_todos,
       {rate} AS overall_completion_rate,
       (SELECT {{'user_name': user_name, 'todo_count': todo_count}}
        FROM ({top_user_sql(merged)}) AS u) AS top_user_by_todo_count,
       (SELECT {{'city': city, 'todo_count': todo_count}}
        FROM ({top_city_sql(merged)}) AS c) AS top_city_by_todo_count
FROM ({global_totals_sql(merged)}) AS g
"""


def drop_null_group_keys_sql(merged: str) -> str:
    parts = []
    for name, keys in REPORT_KEYS.items():
        present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"""SELECT '{name}' AS report,
       count(CASE WHEN {present} THEN 1 END) AS kept,
       count(CASE WHEN NOT ({present}) THEN 1 END) AS dropped
FROM ({merged}) AS m""")
    return "\nUNION ALL\n".join(parts)


ROLLUP_BY_OWNER_SQL = rollup_by_owner_sql(MERGE_TODOS_USERS_SQL)
TODO_COUNT_BY_USER_SQL = todo_count_by_user_sql(MERGE_TODOS_USERS_SQL)
TODO_COUNT_BY_CITY_SQL = todo_count_by_city_sql(MERGE_TODOS_USERS_SQL)
COMPLETION_RATE_BY_USER_SQL = completion_rate_by_user_sql(MERGE_TODOS_USERS_SQL)
COMPLETION_RATE_BY_COMPANY_SQL = _rate_sql(MERGE_TODOS_USERS_SQL, ["company_name"])
FINAL_USER_SUMMARY_SQL = _rate_sql(MERGE_TODOS_USERS_SQL,
                                   ["user_id", "user_name", "city", "company_name"])
TOP_USER_SQL = top_user_sql(MERGE_TODOS_USERS_SQL)
TOP_CITY_SQL = top_city_sql(MERGE_TODOS_USERS_SQL)
GLOBAL_TOTALS_SQL = global_totals_sql(MERGE_TODOS_USERS_SQL)
SUMMARY_REPORT_SQL = summary_report_sql(MERGE_TODOS_USERS_SQL)
DROP_NULL_GROUP_KEYS_SQL = drop_null_group_keys_sql(MERGE_TODOS_USERS_SQL)
