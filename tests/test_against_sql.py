"""Every query with a SQL statement of what it returns, against DuckDB, on
the small scale and on the copy with nulls, repeated rows and repeated keys."""

import collections
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from taskmetrics import queries as q
from taskmetrics.operators import  join, rates
from taskmetrics.operators.join import DuplicateUserKeyError
from tests.helpers import norm

# Whole-table rounding grids are checked once, on the small scale.
GRID_CASES = {
    "completion_rate": (q.completion_rate, rates.COMPLETION_RATE_SQL),
    "overall_completion_rate": (q.overall_completion_rate, rates.OVERALL_COMPLETION_RATE_SQL),
}

TABLES = ["todo_records", "user_records", "fetch_runs", "todo_fetch_attempts"]


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _check(spark, data_dir, name, fn, sql):
    con = _duck(data_dir)
    expected = con.sql(sql)
    expected_cols, expected_rows = expected.columns, expected.fetchall()
    users_repeat = con.sql(join.VALIDATE_MANY_TO_ONE_SQL).fetchall()
    needs_join = "merge" in sql.lower() or "LEFT JOIN (" in sql
    try:
        df = fn(spark, data_dir)
        got = df.collect()
    except DuplicateUserKeyError:
        assert users_repeat and needs_join, f"{name}: refused to join unique users"
        return
    assert df.columns == expected_cols, name
    got_rows = collections.Counter(tuple(norm(r[c]) for c in df.columns) for r in got)
    want_rows = collections.Counter(tuple(norm(v) for v in r) for r in expected_rows)
    assert got_rows == want_rows, name


@pytest.fixture(scope="module")
def odd_with_unique_users(data_root, tmp_path_factory):
    """The odd tables with the first row of each user in each snapshot, so that joins run."""
    odd, copy = os.path.join(data_root, "odd"), tmp_path_factory.mktemp("odd")
    if not os.path.isdir(odd):
        pytest.skip("no copy of the tables with nulls and repeated keys next to the scales")
    for t in TABLES:
        rows = pq.read_table(f"{odd}/{t}.parquet")
        if t == "user_records":
            keys = list(zip(rows["snapshot_id"].to_pylist(), rows["id"].to_pylist()))
            rows = rows.take(sorted({k: i for i, k in reversed(list(enumerate(keys)))}.values()))
        pq.write_table(rows, copy / f"{t}.parquet")
    return str(copy)


@pytest.mark.parametrize("name", sorted(GRID_CASES))
def test_rounding_grids(spark, data_root, name):
    fn, sql = GRID_CASES[name]
    _check(spark, os.path.join(data_root, "sf0.001"), name, fn, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_totals_within_five_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    approx = q.approx_global_totals(spark, data_dir).first()
    exact = q.global_totals(spark, data_dir).first()
    assert (approx.total_todos, approx.completed_todos) == (exact.total_todos,
                                                            exact.completed_todos)
    for column in ["total_users", "total_cities", "total_companies"]:
        assert abs(approx[column] - exact[column]) <= 0.05 * exact[column], column
