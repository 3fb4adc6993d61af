"""The retry policy, payload checks and quarantine, with scripted responses."""

import datetime as dt

import pytest

from taskmetrics import schemas
from taskmetrics.operators import fetch
from tests.helpers import landings, ts, tuples

UTC = dt.timezone.utc
GOOD = '{"userId": 1, "id": %d, "title": "t", "completed": true}'


def _runs(spark, rows):
    return spark.createDataFrame(rows, schemas.FETCH_RUNS)


def _attempts(spark, rows):
    """(run_id, request_id, attempt, status, failure, body)"""
    return spark.createDataFrame(
        [(r[0], r[1], r[2], ts(1), r[3], r[4], r[5], 10) for r in rows], schemas.FETCH_ATTEMPTS)


@pytest.fixture
def scripted(spark):
    runs = _runs(spark, [(1, ts(1), 1, 9, 5, 3, 1.0)])
    attempts = _attempts(spark, [
        (1, 1, 1, 503, None, "busy"), (1, 1, 2, None, "timeout", None), (1, 1, 3, 200, None, GOOD % 1),
        (1, 2, 1, 404, None, "missing"),
        (1, 3, 1, 429, None, "slow down"),
        (1, 4, 1, 500, None, "x"), (1, 4, 2, 500, None, "x"), (1, 4, 3, 500, None, "x"),
        (1, 4, 4, 200, None, GOOD % 4),
        (1, 5, 1, 200, None, "{}"),
        (1, 6, 1, 200, None, '{"userId": 1, "id": '),
        (1, 7, 1, 301, None, "moved"), (1, 7, 2, 200, None, '[{"id": 7}]'),
        (1, 8, 1, 200, None, '{"userId": "12", "id": 8, "title": "t", "completed": "yes"}'),
        (1, 8, 1, 200, None, '{"userId": "12", "id": 8, "title": "t", "completed": "yes"}'),
    ])
    return runs, attempts


def test_outcomes(spark, scripted):
    runs, attempts = scripted
    got = tuples(fetch.fetch_with_retry(runs, attempts).select(
        "request_id", "outcome", "attempts", "last_status", "wait_s"), "request_id")
    assert got == [
        (1, "success", 3, 200, 3.0),
        (2, "gave_up", 1, 404, 0.0),
        (3, "gave_up", 1, 429, 0.0),
        (4, "exhausted", 3, 500, 3.0),
        (5, "success", 1, 200, 0.0),
        (6, "gave_up", 1, 200, 0.0),
        (7, "success", 2, 200, 1.0),
        (8, "success", 1, 200, 0.0),
        (9, "exhausted", 3, None, 3.0),
    ]


def test_first_response_without_retries(spark, scripted):
    runs, attempts = scripted
    got = dict((r.request_id, (r.status, r.failure))
               for r in fetch.fetch_by_key(runs, attempts).collect())
    assert got[1] == (503, None) and got[9] == (None, "no_response") and len(got) == 9


def test_payloads_and_quarantine(spark, scripted):
    runs, attempts = scripted
    outcomes = fetch.fetch_outcomes(runs, attempts)
    kept = fetch.drop_failed_fetches(outcomes)
    assert sorted(r.request_id for r in kept.collect()) == [1, 8]
    parsed = tuples(fetch.parse_todo_payloads(kept).select("request_id", "userId", "completed"),
                    "request_id")
    assert parsed == [(1, 1, True)]
    reasons = tuples(fetch.quarantine_bad_payloads(outcomes).select("request_id", "reason"),
                     "request_id")
    assert reasons == [(5, "empty_object"), (6, "invalid_json"), (7, "not_object"),
                       (8, "bad_type")]


def test_run_validation_and_pending(spark):
    runs = _runs(spark, [(1, ts(1), 5, 1, 1, 1, 1.0), (2, ts(2), 1, 5, 0, 0, 1.0),
                         (3, ts(3), 1, 5, 1, 0, 1.0), (4, ts(4), 1, 5, 1, 1, 1.0),
                         (5, ts(5), 1, 5, 1, 1, 1.0)])
    log = landings(spark, [(1, 4, 1, ts(4), None, 1, 1, "t", True)])
    got = tuples(fetch.validate_run_arguments(runs, log), "run_id")
    assert got == [(1, False, "start_after_end", True), (2, False, "bad_concurrency", True),
                   (3, False, "bad_max_retries", True), (4, True, None, False),
                   (5, True, None, True)]


def test_requested_ids_cover_large_ranges_exactly(spark):
    runs = _runs(spark, [(1, ts(1), 1, 50_000, 5, 3, 1.0), (2, ts(2), 49_999, 50_001, 5, 3, 1.0)])
    ids = fetch.requested_ids(runs)
    stats = ids.groupBy("run_id").agg({"request_id": "count"}).collect()
    assert sorted(tuple(r) for r in stats) == [(1, 50_000), (2, 3)]
    assert ids.distinct().count() == 50_003
