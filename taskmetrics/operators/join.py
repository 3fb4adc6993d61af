"""The many-to-one join of todos to their owners, and its checks.

The join is a left equi-join on ``user_id`` with null-safe equality (a null
owner id matches a user with a null id). Catalyst turns ``<=>`` into plain
equi-join keys, so the physical join is still a hash or sort-merge join:
broadcast when the users side is measured small, otherwise sort-merge, where
adaptive execution splits the partitions of a hot owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskmetrics import schemas
from taskmetrics.operators.clean import CLEAN_TODOS_SQL, CLEAN_USERS_SQL


class DuplicateUserKeyError(ValueError):
    """The users table repeats a user id, so the many-to-one join may not run."""


def validate_many_to_one(users: DataFrame) -> DataFrame:
    """Every user id held by more than one user row (null counts as one key)."""
    return (users.groupBy("user_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def check_many_to_one(users: DataFrame) -> int:
    """Raise ``DuplicateUserKeyError`` when ``validate_many_to_one`` has rows;
    otherwise return the number of user keys (0 for an empty users table).

    Both facts come from one aggregation job: keys per user id, then the key
    count and the largest number of copies.
    """
    stats = (users.groupBy("user_id").agg(F.count(F.lit(1)).alias("copies"))
             .agg(F.count(F.lit(1)).alias("keys"), F.max("copies").alias("most")).first())
    if stats["most"] is not None and stats["most"] > 1:
        sample = validate_many_to_one(users).limit(5).collect()
        keys = ", ".join(f"{r['user_id']} x{r['copies']}" for r in sample)
        raise DuplicateUserKeyError(f"user_id is not unique in the users table: {keys}")
    return int(stats["keys"])


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def merge_todos_users(todos: DataFrame, users: DataFrame, validate: bool = True) -> DataFrame:
    """Attach owner attributes to every todo (left join, many-to-one).

    The uniqueness check runs first as its own job and raises on a repeated
    key. An empty users table gives an empty result, not todos with null
    attributes. The output has the todo columns then the ten user columns,
    and always one row per todo.
    """
    empty = (check_many_to_one(users) == 0) if validate else users.isEmpty()
    return join_owners(todos, users, users_empty=empty)


def join_owners(todos: DataFrame, users: DataFrame, users_empty: bool) -> DataFrame:
    """The left join itself, for callers that already checked the users."""
    right = users.select(F.col("user_id").alias("_owner_id"), *schemas.USER_COLUMNS)
    todo_columns = [f.name for f in schemas.TODOS_CLEANED.fields if f.name in todos.columns]
    merged = (todos.join(right, todos["user_id"].eqNullSafe(right["_owner_id"]), "left")
              .select(*[todos[c] for c in todo_columns], *schemas.USER_COLUMNS))
    return _empty_like(merged) if users_empty else merged


def unmatched_todos(todos: DataFrame, users: DataFrame) -> DataFrame:
    """Per owner id (null included), the todos whose owner is not a known user.

    Todos are counted per owner first, so the anti-join sees one row per owner.
    """
    per_owner = todos.groupBy("user_id").agg(F.count(F.lit(1)).alias("todos"))
    if users.isEmpty():
        return _empty_like(per_owner)
    known = users.select("user_id")
    return per_owner.join(known, per_owner["user_id"].eqNullSafe(known["user_id"]), "left_anti")


def users_without_todos(todos: DataFrame, users: DataFrame) -> DataFrame:
    """Users that own no todo, so they appear in no report and no total.

    The owner ids of the todos are reduced to distinct values before the
    anti-join, combined map-side.
    """
    owners = todos.select("user_id").distinct()
    return (users.join(owners, users["user_id"].eqNullSafe(owners["user_id"]), "left_anti")
            .select("user_id", "user_name", "city", "company_name"))


VALIDATE_MANY_TO_ONE_SQL = f"""
SELECT user_id, count(*) AS copies FROM ({CLEAN_USERS_SQL}) AS users
GROUP BY user_id HAVING count(*) > 1
"""

def merge_sql(todos: str, users: str) -> str:
    """Merged table SQL from cleaned todos and cleaned users SQL."""
    return f"""
SELECT t.todo_id, t.user_id, t.title, t.completed, t.title_length, t.completed_text,
       u.user_name, u.username, u.email, u.phone, u.website, u.company_name, u.city,
       u.zipcode, u.geo_lat, u.geo_lng
FROM ({todos}) AS t
LEFT JOIN ({users}) AS u ON t.user_id IS NOT DISTINCT FROM u.user_id
WHERE EXISTS (SELECT 1 FROM ({users}) AS any_user)
"""


MERGE_TODOS_USERS_SQL = merge_sql(CLEAN_TODOS_SQL, CLEAN_USERS_SQL)

UNMATCHED_TODOS_SQL = f"""
SELECT t.user_id, count(*) AS todos
FROM ({CLEAN_TODOS_SQL}) AS t
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_USERS_SQL}) AS u
                  WHERE t.user_id IS NOT DISTINCT FROM u.user_id)
  AND EXISTS (SELECT 1 FROM ({CLEAN_USERS_SQL}) AS any_user)
GROUP BY t.user_id
"""

USERS_WITHOUT_TODOS_SQL = f"""
SELECT u.user_id, u.user_name, u.city, u.company_name
FROM ({CLEAN_USERS_SQL}) AS u
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_TODOS_SQL}) AS t
                  WHERE t.user_id IS NOT DISTINCT FROM u.user_id)
"""
