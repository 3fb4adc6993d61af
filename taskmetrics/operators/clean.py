"""Cleaning: raw layers to the typed, flat processed tables.

Cleaning renames and derives columns only. Nothing is trimmed, filtered or
deduplicated: two todos may share an id and null ids stay, and names keep
their case and spaces. Both are narrow projections, so they fuse into the
scan stage and Parquet reads only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskmetrics.functions.text import completed_text, title_length
from taskmetrics.sources.raw_todos import RAW_LAYER_CURRENT_SQL
from taskmetrics.sources.raw_users import RAW_SNAPSHOT_REPLACE_SQL


# Layer payload columns the owner counts of the reports need.
COUNT_COLUMNS = ["userId", "id", "completed"]


def todo_counts_input(layer: DataFrame) -> DataFrame:
    """The cleaned columns the per-owner counts read: todo id, owner, done flag
    (from a layer built with ``COUNT_COLUMNS``)."""
    return layer.select(F.col("id").alias("todo_id"), F.col("userId").alias("user_id"),
                        F.col("completed"))


def clean_todos(layer: DataFrame, keep_requested_id: bool = False) -> DataFrame:
    """Raw todo layer rows to ``todos_cleaned`` (payload id, not requested id)."""
    extra = [F.col("requested_id")] if keep_requested_id else []
    return layer.select(
        *extra,
        F.col("id").alias("todo_id"),
        F.col("userId").alias("user_id"),
        F.col("title"),
        F.col("completed"),
        title_length(F.col("title")).alias("title_length"),
        completed_text(F.col("completed")).alias("completed_text"),
    )


def clean_users(raw_users: DataFrame) -> DataFrame:
    """Raw users set to ``users_cleaned``; a null parent struct gives null leaves."""
    return raw_users.select(
        F.col("id").alias("user_id"),
        F.col("name").alias("user_name"),
        "username", "email", "phone", "website",
        F.col("company.name").alias("company_name"),
        F.col("address.city").alias("city"),
        F.col("address.zipcode").alias("zipcode"),
        F.col("address.geo.lat").alias("geo_lat"),
        F.col("address.geo.lng").alias("geo_lng"),
    )


def title_lengths(layer: DataFrame) -> DataFrame:
    return layer.select("requested_id", title_length(F.col("title")).alias("title_length"))


def completed_texts(layer: DataFrame) -> DataFrame:
    return layer.select("requested_id", completed_text(F.col("completed")).alias("completed_text"))


def clean_todos_sql(layer: str) -> str:
    return f"""
SELECT id AS todo_id, userId AS user_id, title, completed,
       CAST(length(title) AS BIGINT) AS title_length,
       CASE WHEN completed THEN 'done' WHEN NOT completed THEN 'not_done' END AS completed_text
FROM ({layer}) AS layer
"""


def clean_users_sql(raw_users: str) -> str:
    return f"""
SELECT id AS user_id, name AS user_name, username, email, phone, website,
       company.name AS company_name, address.city AS city, address.zipcode AS zipcode,
       address.geo.lat AS geo_lat, address.geo.lng AS geo_lng
FROM ({raw_users}) AS users
"""


CLEAN_TODOS_SQL = clean_todos_sql(RAW_LAYER_CURRENT_SQL)
CLEAN_USERS_SQL = clean_users_sql(RAW_SNAPSHOT_REPLACE_SQL)

TITLE_LENGTH_SQL = f"""
SELECT requested_id, CAST(length(title) AS BIGINT) AS title_length
FROM ({RAW_LAYER_CURRENT_SQL}) AS layer
"""

COMPLETED_TEXT_SQL = f"""
SELECT requested_id,
       CASE WHEN completed THEN 'done' WHEN NOT completed THEN 'not_done' END AS completed_text
FROM ({RAW_LAYER_CURRENT_SQL}) AS layer
"""

SORT_BY_ID_SQL = f"""
SELECT row_number() OVER (ORDER BY todo_id ASC NULLS LAST) AS position, todo_id
FROM ({CLEAN_TODOS_SQL}) AS todos
"""

SORT_USERS_BY_ID_SQL = f"""
SELECT row_number() OVER (ORDER BY user_id ASC NULLS LAST) AS position, user_id
FROM ({CLEAN_USERS_SQL}) AS users
"""
