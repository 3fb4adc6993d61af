"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: the landing log
``todo_records``, the users snapshots ``user_records``, the requested fetch
runs ``fetch_runs`` and the recorded endpoint responses
``todo_fetch_attempts``. Each query reads whole tables; nothing is sampled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics import schemas
from taskmetrics.operators import clean, fetch, join, rates, reports
from taskmetrics.plans import history, incremental
from taskmetrics.session import scratch_dir
from taskmetrics.sources import raw_todos, raw_users, tables, user_collections

# The past instant that the as-of queries reconstruct.
AS_OF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

# How often the resumed ingest is stopped at most.
STOPS = 8

# The first instant of each month over which the company trend is shown.
MONTHS = [dt.datetime(2026 + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in range(1, 13)]


# ---- raw layers -------------------------------------------------------------

def raw_layer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed record per requested todo id."""
    return raw_todos.raw_layer_from_landings(tables.todo_landings(spark, data_dir))


def raw_layer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw todo layer as it stood at ``AS_OF``."""
    return raw_todos.raw_layer_as_of(tables.todo_landings(spark, data_dir), AS_OF)


def _layer(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The current raw layer carrying only ``columns`` of the payload."""
    return raw_todos.raw_layer_from_landings(tables.todo_landings(spark, data_dir), columns)


def payload_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose payload id is missing or differs from the requested id."""
    return raw_todos.payload_id_mismatch(_layer(spark, data_dir, ["run_id", "id"]))


def landing_summary_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: landings, requested ids, record and other files, repeated rows,
    first and last landing time; for monitoring what each run wrote."""
    return raw_todos.landing_summary_by_run(tables.todo_landings(spark, data_dir))


def raw_snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users set in force: the latest non-empty snapshot."""
    return raw_users.raw_snapshot_replace(tables.user_snapshots(spark, data_dir))


def users_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users added, removed and changed by each snapshot against the one before."""
    return raw_users.users_snapshot_changes(tables.user_snapshots(spark, data_dir))


def duplicate_user_keys_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated user ids per snapshot, with copies and distinct versions."""
    return raw_users.duplicate_user_keys_by_snapshot(tables.user_snapshots(spark, data_dir))


# ---- cleaning and joining ---------------------------------------------------

def clean_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned todos table of the current raw layer."""
    return clean.clean_todos(raw_layer_current(spark, data_dir))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned users table of the current users set."""
    return clean.clean_users(raw_snapshot_replace(spark, data_dir))


def title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title length in code points per requested id."""
    return clean.title_lengths(_layer(spark, data_dir, ["title"]))


def completed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The done label per requested id."""
    return clean.completed_texts(_layer(spark, data_dir, ["completed"]))


def validate_many_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated user ids of the cleaned users; any row blocks the join."""
    return join.validate_many_to_one(clean_users(spark, data_dir))


def merge_todos_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned todos with their owner's attributes: the table every report reads."""
    return join.merge_todos_users(clean_todos(spark, data_dir), clean_users(spark, data_dir))


def _owner_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.todo_counts_input(_layer(spark, data_dir, clean.COUNT_COLUMNS))


def unmatched_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Todos per owner id that matches no user."""
    return join.unmatched_todos(_owner_todos(spark, data_dir), clean_users(spark, data_dir))


def users_without_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that own no todo."""
    return join.users_without_todos(_owner_todos(spark, data_dir), clean_users(spark, data_dir))


# ---- reports ----------------------------------------------------------------

def todo_rollup_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (user_id, user_name, city, company_name), null keys kept:
    the merged table's groups, computed from per-owner counts of the todos."""
    return reports.rollup_from_todos(_owner_todos(spark, data_dir), clean_users(spark, data_dir))


def todo_count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.todo_count_by_user(todo_rollup_by_owner(spark, data_dir))


def todo_count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.todo_count_by_city(todo_rollup_by_owner(spark, data_dir))


def completion_rate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.completion_rate_by_user(todo_rollup_by_owner(spark, data_dir))


def completion_rate_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.completion_rate_by_company(todo_rollup_by_owner(spark, data_dir))


def final_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.final_user_summary(todo_rollup_by_owner(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.global_totals(todo_rollup_by_owner(spark, data_dir))


def approx_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = join.merge_todos_users(_owner_todos(spark, data_dir), clean_users(spark, data_dir))  # no titles
    return reports.approx_global_totals(merged)


def top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_user(todo_rollup_by_owner(spark, data_dir))


def top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_city(todo_rollup_by_owner(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_report(todo_rollup_by_owner(spark, data_dir))


def drop_null_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drop_null_group_keys(todo_rollup_by_owner(spark, data_dir))


# ---- fetching ---------------------------------------------------------------

def validate_run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: valid or why not, and whether it is still pending."""
    return fetch.validate_run_arguments(tables.fetch_runs(spark, data_dir),
                                        tables.todo_landings(spark, data_dir))


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid runs that have landed nothing yet: a small control table,
    checkpointed so the landing log is scanned for it only once."""
    runs = fetch.valid_pending_runs(tables.fetch_runs(spark, data_dir),
                                    tables.todo_landings(spark, data_dir))
    return runs.checkpoint(eager=True)


def fetch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First response of every id requested by the pending runs."""
    return fetch.fetch_by_key(pending_runs(spark, data_dir), tables.fetch_attempts(spark, data_dir))


def _outcomes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = pending_runs(spark, data_dir)
    return runs, fetch.fetch_outcomes(runs, tables.fetch_attempts(spark, data_dir))


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the retry policy for every id requested by the pending runs."""
    return _outcomes(spark, data_dir)[1].select(*fetch.OUTCOME_COLUMNS)


def drop_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that may land: successes with a non-empty JSON object."""
    return fetch.drop_failed_fetches(_outcomes(spark, data_dir)[1])


def parse_todo_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed todo records parsed from the kept bodies."""
    return _landed(spark, data_dir)[1]


def _landed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The pending runs and the typed records they land."""
    runs, outcomes = _outcomes(spark, data_dir)
    return runs, fetch.landed_records(fetch.payload_intake(outcomes))


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """2xx responses that cannot become raw records, with the reason."""
    return fetch.quarantine_bad_payloads(_outcomes(spark, data_dir)[1])


def attempts_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids per (outcome, attempts used), with their total wait."""
    return fetch.attempts_histogram(fetch_with_retry(spark, data_dir))


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped-report rounding rule over small count pairs and owner counts."""
    pairs = rates.count_pairs(spark, tables.todo_landings(spark, data_dir))
    return rates.completion_rate_table(pairs)


def overall_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary rounding rule over small count pairs and owner counts."""
    pairs = rates.count_pairs(spark, tables.todo_landings(spark, data_dir))
    return rates.overall_completion_rate_table(pairs)


# ---- jobs that write layers -------------------------------------------------


def summary_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary as it would have been at ``AS_OF``."""
    return history.summary_report_as_of(tables.todo_landings(spark, data_dir),
                                        tables.user_snapshots(spark, data_dir), AS_OF)


def todo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each raw todo record with the time it was valid."""
    return history.todo_history(tables.todo_landings(spark, data_dir))


def completion_trend_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Todo totals and completion rate of each company, month by month."""
    return history.completion_trend_by_company(
        tables.todo_landings(spark, data_dir), clean_users(spark, data_dir), MONTHS)


def land_users_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful users fetch landed as a raw snapshot, one row per user."""
    root = scratch_dir(spark, "users-collections")
    return user_collections.land_users_collections(fetch_collection_with_retry(spark, data_dir), root)


def fetch_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed users collection: one row per snapshot with the number of
    user elements it returned, those with an id and the distinct ids."""
    snaps = tables.user_snapshots(spark, data_dir)
    return (snaps.groupBy("snapshot_id")
            .agg(F.min("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("elements"),
                 F.count("id").alias("with_id"),
                 F.count_distinct("id").alias("distinct_ids"))
            .select("snapshot_id", "fetched_at", "elements", "with_id", "distinct_ids"))


def fetch_collection_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each recorded fetch of the users collection ended under the retry policy."""
    return fetch.collection_outcomes(spark.read.parquet(f"{data_dir}/user_fetch_attempts.parquet"))


FETCH_COLLECTION_SQL = """
SELECT snapshot_id, min(fetched_at) AS fetched_at,
       count(*) AS elements, count(id) AS with_id, count(DISTINCT id) AS distinct_ids
FROM user_records GROUP BY snapshot_id
"""
