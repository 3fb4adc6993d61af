"""Fetching todos by id with a retry policy, as Spark jobs.

A fetch run asks for every todo id of an inclusive range. Each id is requested
up to ``max_retries`` times in total; attempt ``k`` gets one response (or none
on a network error). The policy, per attempt in order:

* 2xx whose body parses as JSON: ``success``, stop;
* 4xx (408 and 429 included): ``gave_up``, stop;
* no response, 3xx (redirects are not followed) or 5xx: retry;
* anything else, a 2xx with a body that is not JSON included: ``gave_up``.

Running out of attempts is ``exhausted``. The wait after attempt ``k`` is
``retry_delay_s * 2**(k-1)``, with none after the last attempt used.

The responses come as a table of attempts keyed by (run, request id,
attempt); ``sources.http_fetch`` produces the same table from a live
endpoint. Deciding outcomes is then one aggregation per (run, request id):
the first terminal attempt is a ``min_by`` over the attempts, and the ids
with no response at all come from a left join against the requested ids.
Requested ids are generated on executors from the run ranges in bounded
chunks, so a run of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskmetrics import schemas
from taskmetrics.functions import json_checks
from taskmetrics.functions.once import with_computed
from taskmetrics.functions.sizing import broadcast_if_small

# Ids generated per row before they are exploded; bounds the array built in
# one task whatever the size of a run's range.
ID_CHUNK = 8192


def validate_run_arguments(runs: DataFrame, landings: DataFrame) -> DataFrame:
    """Per run: valid or the first failed check, and whether it is pending.

    A run is pending when it has landed nothing yet. The landed run ids are a
    distinct aggregate (one row per run), reduced map-side before the shuffle.
    """
    reason = (F.when(F.col("start_id") > F.col("end_id"), F.lit("start_after_end"))
              .when(F.col("concurrency") <= 0, F.lit("bad_concurrency"))
              .when(F.col("max_retries") <= 0, F.lit("bad_max_retries")))
    landed = landings.select("run_id").distinct().withColumn("_landed", F.lit(True))
    return (runs.join(landed, "run_id", "left")
            .select("run_id", reason.isNull().alias("valid"), reason.alias("reason"),
                    F.col("_landed").isNull().alias("pending")))


def valid_pending_runs(runs: DataFrame, landings: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """The runs an ingest executes (its full argument rows). A caller that has
    checked the runs already passes the result, which saves reading the landings."""
    status = validate_run_arguments(runs, landings) if checked is None else checked
    return runs.join(status.where("valid AND pending").select("run_id"), "run_id", "left_semi")


def requested_ids(runs: DataFrame) -> DataFrame:
    """One row per (run, id) of each run's inclusive range, with its arguments.

    Ranges are first cut into chunks of ``ID_CHUNK`` ids (a small array per
    run), the chunk rows are spread over tasks, and each task expands its own
    chunks, so generating the ids is parallel even for a single huge run.
    """
    spark = runs.sparkSession
    args = ["run_id", "started_at", "max_retries", "retry_delay_s"]
    chunks = (runs.where(F.col("start_id") <= F.col("end_id"))
              .select(*args, "end_id", F.explode(F.sequence(
                  F.col("start_id"), F.col("end_id"), F.lit(ID_CHUNK).cast("long"))).alias("_from")))
    spread = max(1, spark.sparkContext.defaultParallelism)
    chunks = chunks.repartition(spread, "run_id", "_from")
    last = F.least(F.col("_from") + F.lit(ID_CHUNK - 1), F.col("end_id"))
    return chunks.select(*args, F.explode(F.sequence(F.col("_from"), last)).alias("request_id"))


def _run_arguments(runs: DataFrame) -> DataFrame:
    return broadcast_if_small(runs.select("run_id", "max_retries", "retry_delay_s"))


def fetch_by_key(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """The first response of every requested id (no retries); 'no_response'
    when the first attempt got nothing. ``runs`` are the runs to execute."""
    first = (attempts.where(F.col("attempt") == 1)
             .join(runs.select("run_id"), "run_id", "left_semi")
             .groupBy("run_id", "request_id")
             .agg(F.max(F.struct("status", "failure", "body", "elapsed_ms")).alias("_r")))
    ids = requested_ids(runs).select("run_id", "request_id")
    return (ids.join(first, ["run_id", "request_id"], "left")
            .select("run_id", "request_id",
                    F.col("_r.status").alias("status"),
                    F.when(F.col("_r").isNull(), F.lit("no_response"))
                    .otherwise(F.col("_r.failure")).alias("failure"),
                    F.col("_r.body").alias("body"),
                    F.col("_r.elapsed_ms").alias("elapsed_ms")))


OUTCOME_COLUMNS = ["run_id", "request_id", "outcome", "attempts", "last_status", "body", "wait_s"]


def _is_final(status: Column) -> Column:
    """False for responses that are tried again: none at all, redirects, server errors."""
    return ~(status.isNull() | status.between(300, 399) | status.between(500, 599))


def fetch_outcomes(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """``fetch_with_retry`` plus ``response_body``, the body of the terminal
    attempt (kept for the quarantine, which needs non-JSON 2xx bodies too), and
    ``payload``, that body parsed if it is one JSON value.

    The status alone says which attempt ends a request, so only the body of that
    attempt is parsed, once.
    """
    used = (attempts.join(_run_arguments(runs), "run_id")
            .where(F.col("attempt").between(1, F.col("max_retries"))))
    decided = used.groupBy("run_id", "request_id").agg(*ending_attempts())
    return outcomes_of_endings(requested_ids(runs).join(decided, ["run_id", "request_id"], "left"))


def ending_attempts() -> list[Column]:
    """Aggregates over the attempts of one request: ``_end``, the first that is not
    tried again, and ``_last``, the one after which the policy gives up."""
    return [F.min_by(F.struct("attempt", "status", "body"), F.when(_is_final(F.col("status")), F.col("attempt"))).alias("_end"),
            F.max(F.when(F.col("attempt") == F.col("max_retries"), F.struct(F.col("status")))).alias("_last")]


def outcomes_of_endings(requests: DataFrame) -> DataFrame:
    """Outcomes of requests that have their run's arguments and ``ending_attempts``."""
    ended = F.col("_end.attempt").isNotNull()
    used_attempts = F.when(ended, F.col("_end.attempt")).otherwise(F.col("max_retries"))
    last = requests.select("run_id", "request_id", ended.alias("_ended"),
                           used_attempts.cast("int").alias("attempts"),
                           F.when(ended, F.col("_end.status")).otherwise(F.col("_last.status")).alias("last_status"),
                           (F.col("retry_delay_s") * (F.pow(F.lit(2.0), used_attempts - 1) - 1)).alias("wait_s"),
                           F.col("_end.body").alias("response_body"))
    succeeded = F.col("last_status").between(200, 299)
    parsed = with_computed(last, payload=F.when(succeeded, json_checks.parse(F.col("response_body"))))
    outcome = (F.when(~F.col("_ended"), F.lit("exhausted"))
               .when(F.col("payload").isNotNull(), F.lit("success")).otherwise(F.lit("gave_up")))
    return parsed.select("run_id", "request_id", outcome.alias("outcome"), "attempts", "last_status",
                         F.when(F.col("payload").isNotNull(), F.col("response_body")).alias("body"),
                         "wait_s", "response_body", "payload")


def fetch_with_retry(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Outcome, attempts used, last status, success body and total wait per
    requested id of each run in ``runs``. Failed ids stay as rows."""
    return fetch_outcomes(runs, attempts).select(*OUTCOME_COLUMNS)


def collection_outcomes(attempts: DataFrame, max_attempts: int = 3,
                        retry_delay_s: float = 1.0) -> DataFrame:
    """The retry policy applied to each recorded fetch of the whole users
    collection: outcome, attempts used, last status, success body and total wait.

    Copies of an attempt count once; an attempt without a row got no response.
    A fetch that fails stays as a row.
    """
    in_time = F.col("attempt").between(1, max_attempts)
    decided = attempts.groupBy("fetch_id").agg(
        F.min_by(F.struct("attempt", "status", "body"),
                 F.when(in_time & _is_final(F.col("status")), F.col("attempt"))).alias("_end"),
        F.max(F.when(F.col("attempt") == max_attempts, F.col("status"))).alias("_last"))
    used = F.coalesce("_end.attempt", F.lit(max_attempts))
    is_json = F.col("_end.status").between(200, 299) & json_checks.is_json(F.col("_end.body"))
    outcome = (F.when(F.col("_end").isNull(), F.lit("exhausted"))
               .when(is_json, F.lit("success")).otherwise(F.lit("gave_up")))
    return with_computed(decided, outcome=outcome).select(
        "fetch_id", "outcome",
        used.cast("int").alias("attempts"),
        F.when(F.col("_end").isNotNull(), F.col("_end.status")).otherwise(F.col("_last")).alias("last_status"),
        F.when(F.col("outcome") == "success", F.col("_end.body")).alias("body"),
        (F.lit(retry_delay_s) * (F.pow(F.lit(2.0), used - 1) - 1)).alias("wait_s"))


def _payloads(df: DataFrame, body: str) -> DataFrame:
    """``df`` with ``payload``, its ``body`` parsed, unless it has it already, and
    ``_kind``, the JSON type of the payload."""
    if "payload" not in df.columns:
        df = with_computed(df, payload=json_checks.parse(F.col(body)))
    return with_computed(df, _kind=json_checks.json_type(F.col("payload")))


def _non_empty_object() -> Column:
    kind = F.col("_kind")
    return json_checks.is_object_type(kind) & ~json_checks.is_empty_object_type(kind)


def drop_failed_fetches(outcomes: DataFrame) -> DataFrame:
    """Successful fetches whose body is a JSON object with at least one key."""
    return (_payloads(outcomes.where(F.col("outcome") == "success"), "body")
            .where(_non_empty_object())
            .select("run_id", "request_id", "body"))


def parse_todo_payloads(kept: DataFrame) -> DataFrame:
    """Typed todo records from kept bodies; a value of the wrong JSON type
    (a quoted number, a string flag) sends the row to quarantine instead."""
    return (_payloads(kept, "body").where(json_checks.todo_types_ok(F.col("payload")))
            .select("run_id", "request_id", *json_checks.todo_fields(F.col("payload"))))


INTAKE = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
    *schemas.TODO_RECORD.fields,
    T.StructField("landed", T.BooleanType()),
])


def _with_reason(outcomes: DataFrame) -> DataFrame:
    """Add ``reason``: why a response cannot become a raw record, null if it can."""
    typed = _payloads(outcomes, "response_body")
    return with_computed(typed, reason=(
        F.when(F.col("payload").isNull(), F.lit("invalid_json"))
        .when(~json_checks.is_object_type(F.col("_kind")), F.lit("not_object"))
        .when(json_checks.is_empty_object_type(F.col("_kind")), F.lit("empty_object"))
        .when(~json_checks.todo_types_ok(F.col("payload")), F.lit("bad_type"))))


def payload_intake(outcomes: DataFrame) -> DataFrame:
    """Every 2xx response of ``fetch_outcomes`` parsed once: either a typed
    record that lands (``landed``, no reason) or a quarantined body with its
    reason: 'invalid_json', 'not_object', 'empty_object' or 'bad_type'.

    Its landed rows are ``parse_todo_payloads`` and the others
    ``quarantine_bad_payloads``, from a single parse of each body.
    """
    fields = json_checks.todo_fields(F.col("payload"))
    return (_with_reason(outcomes.where(F.col("last_status").between(200, 299)))
            .select("run_id", "request_id", F.col("reason").isNull().alias("landed"), "reason",
                    F.col("response_body").alias("body"),
                    *[F.when(F.col("reason").isNull(), f).alias(name)
                      for f, name in zip(fields, [x.name for x in schemas.TODO_RECORD.fields])]))


def final_outcomes(outcomes: DataFrame) -> DataFrame:
    """``(run_id, request_id, outcome)`` after the payload checks: a success that
    gives no record is 'quarantined', one that does is 'landed'."""
    outcome = (F.when(F.col("outcome") != "success", F.col("outcome"))
               .when(F.col("reason").isNull(), F.lit("landed")).otherwise(F.lit("quarantined")))
    return _with_reason(outcomes).select("run_id", "request_id", outcome.alias("outcome"))


def landed_records(intake: DataFrame) -> DataFrame:
    return intake.where(F.col("landed")).select(
        "run_id", "request_id", *[f.name for f in schemas.TODO_RECORD.fields])


def quarantined(intake: DataFrame) -> DataFrame:
    return intake.where(~F.col("landed")).select("run_id", "request_id", "reason", "body")


def quarantine_bad_payloads(outcomes: DataFrame) -> DataFrame:
    """2xx responses that cannot become raw records, with the reason.

    ``outcomes`` are rows of ``fetch_outcomes`` (with the terminal body)."""
    return quarantined(payload_intake(outcomes))


def attempts_histogram(outcomes: DataFrame) -> DataFrame:
    """Requested ids and total wait per (outcome, attempts used)."""
    return (outcomes.groupBy("outcome", "attempts")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("wait_s").alias("total_wait_s")))


def ingest_report(runs: DataFrame, outcomes: DataFrame, parsed: DataFrame,
                  quarantined: DataFrame) -> DataFrame:
    """Per run: ids requested, outcomes, records landed and quarantined,
    attempts and waits."""
    per_run = outcomes.groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "success").alias("succeeded"),
        F.count_if(F.col("outcome") == "gave_up").alias("gave_up"),
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("wait_s").alias("wait_s"))
    landed = parsed.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed"))
    held = quarantined.groupBy("run_id").agg(F.count(F.lit(1)).alias("quarantined"))
    zero = F.lit(0).cast("long")
    return (runs.select("run_id", (F.col("end_id") - F.col("start_id") + 1).alias("requested"))
            .join(per_run, "run_id", "left").join(landed, "run_id", "left")
            .join(held, "run_id", "left")
            .select("run_id", "requested",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ["succeeded", "gave_up", "exhausted", "landed", "quarantined",
                                "attempts"]],
                    F.coalesce(F.col("wait_s"), F.lit(0.0)).alias("wait_s")))


# DuckDB cross-checks over fetch_runs, todo_records and todo_fetch_attempts.
PENDING_RUNS_SQL = """
SELECT * FROM fetch_runs r
WHERE start_id <= end_id AND concurrency > 0 AND max_retries > 0
  AND NOT EXISTS (SELECT 1 FROM todo_records t WHERE t.run_id = r.run_id)
"""

VALIDATE_RUN_ARGUMENTS_SQL = """
SELECT run_id, reason IS NULL AS valid, reason,
       NOT EXISTS (SELECT 1 FROM todo_records t WHERE t.run_id = r.run_id) AS pending
FROM (SELECT *, CASE WHEN start_id > end_id THEN 'start_after_end'
                     WHEN concurrency <= 0 THEN 'bad_concurrency'
                     WHEN max_retries <= 0 THEN 'bad_max_retries' END AS reason
      FROM fetch_runs) AS r
"""

REQUESTS_SQL = f"""
SELECT run_id, started_at, max_retries, retry_delay_s,
       unnest(generate_series(start_id, end_id)) AS request_id
FROM ({PENDING_RUNS_SQL}) AS runs
"""

FETCH_BY_KEY_SQL = f"""
SELECT q.run_id, q.request_id, a.status,
       CASE WHEN a.run_id IS NULL THEN 'no_response' ELSE a.failure END AS failure,
       a.body, a.elapsed_ms
FROM ({REQUESTS_SQL}) AS q
LEFT JOIN (SELECT DISTINCT * FROM todo_fetch_attempts WHERE attempt = 1) AS a
  ON a.run_id = q.run_id AND a.request_id = q.request_id
"""

_CLASSIFIED_SQL = f"""
SELECT a.run_id, a.request_id, a.attempt, a.status, a.body,
       CASE WHEN a.status BETWEEN 200 AND 299 AND coalesce(json_valid(a.body), false) THEN 'success'
            WHEN a.status BETWEEN 400 AND 499 THEN 'gave_up'
            WHEN a.status IS NULL OR a.status BETWEEN 300 AND 399
                 OR a.status BETWEEN 500 AND 599 THEN 'retry'
            ELSE 'gave_up' END AS cls
FROM (SELECT DISTINCT * FROM todo_fetch_attempts) AS a
JOIN ({PENDING_RUNS_SQL}) AS r ON r.run_id = a.run_id
WHERE a.attempt BETWEEN 1 AND r.max_retries
"""

FETCH_OUTCOMES_SQL = f"""
SELECT q.run_id, q.request_id, coalesce(c.cls, 'exhausted') AS outcome,
       CAST(coalesce(f.k, q.max_retries) AS INTEGER) AS attempts,
       CASE WHEN f.k IS NOT NULL THEN c.status ELSE l.status END AS last_status,
       CASE WHEN c.cls = 'success' THEN c.body END AS body,
       q.retry_delay_s * (pow(2, coalesce(f.k, q.max_retries) - 1) - 1) AS wait_s,
       c.body AS response_body
FROM ({REQUESTS_SQL}) AS q
LEFT JOIN (SELECT run_id, request_id, min(attempt) AS k FROM ({_CLASSIFIED_SQL}) AS x
           WHERE cls <> 'retry' GROUP BY run_id, request_id) AS f
  ON f.run_id = q.run_id AND f.request_id = q.request_id
LEFT JOIN ({_CLASSIFIED_SQL}) AS c
  ON c.run_id = f.run_id AND c.request_id = f.request_id AND c.attempt = f.k
LEFT JOIN (SELECT DISTINCT run_id, request_id, attempt, status FROM todo_fetch_attempts) AS l
  ON l.run_id = q.run_id AND l.request_id = q.request_id AND l.attempt = q.max_retries
"""

FETCH_WITH_RETRY_SQL = f"""
SELECT run_id, request_id, outcome, attempts, last_status, body, wait_s
FROM ({FETCH_OUTCOMES_SQL}) AS o
"""

_OBJECT_SQL = ("coalesce(json_valid({b}), false) AND json_type({b}) = 'OBJECT' "
               "AND len(json_keys({b})) > 0")

DROP_FAILED_FETCHES_SQL = f"""
SELECT run_id, request_id, body FROM ({FETCH_WITH_RETRY_SQL}) AS o
WHERE outcome = 'success' AND {_OBJECT_SQL.format(b="body")}
"""

_TYPES_OK_SQL = """(
  coalesce(json_type({b}, '$.userId'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND (json_type({b}, '$.userId') IS DISTINCT FROM 'UBIGINT'
       OR TRY_CAST(json_extract_string({b}, '$.userId') AS BIGINT) IS NOT NULL)
  AND coalesce(json_type({b}, '$.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND (json_type({b}, '$.id') IS DISTINCT FROM 'UBIGINT'
       OR TRY_CAST(json_extract_string({b}, '$.id') AS BIGINT) IS NOT NULL)
  AND coalesce(json_type({b}, '$.title'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type({b}, '$.completed'), 'NULL') IN ('NULL', 'BOOLEAN'))"""

PARSE_TODO_PAYLOADS_SQL = f"""
SELECT run_id, request_id,
       CAST(json_extract_string(body, '$.userId') AS BIGINT) AS userId,
       CAST(json_extract_string(body, '$.id') AS BIGINT) AS id,
       json_extract_string(body, '$.title') AS title,
       CAST(json_extract_string(body, '$.completed') AS BOOLEAN) AS completed
FROM ({DROP_FAILED_FETCHES_SQL}) AS k
WHERE {_TYPES_OK_SQL.format(b="body")}
"""

QUARANTINE_BAD_PAYLOADS_SQL = f"""
SELECT run_id, request_id,
       CASE WHEN NOT coalesce(json_valid(response_body), false) THEN 'invalid_json'
            WHEN json_type(response_body) <> 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(response_body)) = 0 THEN 'empty_object'
            ELSE 'bad_type' END AS reason,
       response_body AS body
FROM ({FETCH_OUTCOMES_SQL}) AS o
WHERE last_status BETWEEN 200 AND 299
  AND NOT EXISTS (SELECT 1 FROM ({PARSE_TODO_PAYLOADS_SQL}) AS p
                  WHERE p.run_id = o.run_id AND p.request_id = o.request_id)
"""

ATTEMPTS_HISTOGRAM_SQL = f"""
SELECT outcome, attempts, count(*) AS requests, sum(wait_s) AS total_wait_s
FROM ({FETCH_WITH_RETRY_SQL}) AS o GROUP BY outcome, attempts
"""

INGEST_TODO_RUN_SQL = f"""
SELECT r.run_id, r.end_id - r.start_id + 1 AS requested,
       (SELECT count(*) FROM ({FETCH_WITH_RETRY_SQL}) o
        WHERE o.run_id = r.run_id AND outcome = 'success') AS succeeded,
       (SELECT count(*) FROM ({FETCH_WITH_RETRY_SQL}) o
        WHERE o.run_id = r.run_id AND outcome = 'gave_up') AS gave_up,
       (SELECT count(*) FROM ({FETCH_WITH_RETRY_SQL}) o
        WHERE o.run_id = r.run_id AND outcome = 'exhausted') AS exhausted,
       (SELECT count(*) FROM ({PARSE_TODO_PAYLOADS_SQL}) p WHERE p.run_id = r.run_id) AS landed,
       (SELECT count(*) FROM ({QUARANTINE_BAD_PAYLOADS_SQL}) x
        WHERE x.run_id = r.run_id) AS quarantined,
       (SELECT CAST(coalesce(sum(attempts), 0) AS BIGINT) FROM ({FETCH_WITH_RETRY_SQL}) o
        WHERE o.run_id = r.run_id) AS attempts,
       (SELECT coalesce(sum(wait_s), 0.0) FROM ({FETCH_WITH_RETRY_SQL}) o
        WHERE o.run_id = r.run_id) AS wait_s
FROM ({PENDING_RUNS_SQL}) AS r
"""
