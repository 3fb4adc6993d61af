"""Operators against plain-Python brute force on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taskmetrics import schemas
from taskmetrics.operators import fetch
from taskmetrics.sources.raw_todos import raw_layer_from_landings
from tests.helpers import landings, rows_of, ts

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

landing_rows = st.lists(st.tuples(
    st.integers(1, 40),                                   # landing id
    st.integers(1, 5),                                    # requested id
    st.integers(1, 6),                                    # landed day
    st.sampled_from([None, "part", "hidden"]),            # file name kind
    st.one_of(st.none(), st.integers(1, 3)),              # userId
    st.one_of(st.none(), st.booleans()),                  # completed
), max_size=25)


def _landing_table(rows):
    # Rows with one landing id are copies of each other, as in the landing log.
    first = {}
    for landing_id, req, day, kind, user, done in rows:
        first.setdefault(landing_id, (landing_id, req, day, kind, user, done))
    out = []
    for landing_id, req, day, kind, user, done in (first[r[0]] for r in rows):
        name = {None: None, "part": f"todo_{req}.json.part", "hidden": f"_todo_{req}.json"}[kind]
        out.append((landing_id, 1, req, ts(day), name, user, req, f"t{landing_id}", done))
    return out


@SETTINGS
@given(rows=landing_rows)
def test_raw_layer_is_latest_real_landing(spark, rows):
    table = _landing_table(rows)
    best = {}
    for row in table:
        if row[4] is not None:
            continue
        key = (row[3], row[0])
        if row[2] not in best or key > best[row[2]][0]:
            best[row[2]] = (key, row)
    expected = [(r[2], r[0], r[1], r[3], r[5], r[6], r[7], r[8]) for _, r in best.values()]
    got = raw_layer_from_landings(landings(spark, table))
    want = spark.createDataFrame(expected, schemas.RAW_TODO_LAYER)
    assert rows_of(got) == rows_of(want)


statuses = st.sampled_from([None, 200, 200, 301, 404, 408, 429, 500, 503, 100])
bodies = st.sampled_from(['{"id": 1}', "{}", "[1]", "oops", None])
attempt_scripts = st.dictionaries(
    st.integers(1, 4),
    st.lists(st.tuples(st.integers(1, 5), statuses, bodies), max_size=4, unique_by=lambda t: t[0]),
    max_size=4)


def _policy(script, max_retries, delay):
    import json
    responses = {k: (s, b) for k, s, b in script}
    for k in range(1, max_retries + 1):
        status, body = responses.get(k, (None, None))
        if status is not None and 200 <= status <= 299:
            try:
                json.loads(body)
                return "success", k, status, body, delay * (2 ** (k - 1) - 1)
            except (TypeError, ValueError):
                return "gave_up", k, status, None, delay * (2 ** (k - 1) - 1)
        if status is None or 300 <= status <= 399 or 500 <= status <= 599:
            continue
        return "gave_up", k, status, None, delay * (2 ** (k - 1) - 1)
    last = responses.get(max_retries, (None, None))[0]
    return "exhausted", max_retries, last, None, delay * (2 ** (max_retries - 1) - 1)


@SETTINGS
@given(scripts=attempt_scripts, max_retries=st.integers(1, 4))
def test_retry_policy_matches_brute_force(spark, scripts, max_retries):
    runs = spark.createDataFrame([(1, ts(1), 1, 4, 1, max_retries, 0.5)], schemas.FETCH_RUNS)
    rows = [(1, rid, k, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), s, None, b, 1)
            for rid, script in scripts.items() for k, s, b in script]
    attempts = spark.createDataFrame(rows + rows[:2], schemas.FETCH_ATTEMPTS)
    got = {r.request_id: (r.outcome, r.attempts, r.last_status, r.body, r.wait_s)
           for r in fetch.fetch_with_retry(runs, attempts).collect()}
    want = {rid: _policy(scripts.get(rid, []), max_retries, 0.5) for rid in range(1, 5)}
    assert got == want


# Fetched records (run, requested id, done); a run fetches an id at most once.
records = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6), st.booleans()), max_size=10,
                   unique_by=lambda t: (t[0], t[1]))
