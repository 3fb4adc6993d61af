"""Response bodies are parsed once, however many columns read the parsed value."""

import pytest

from taskmetrics import queries as q


@pytest.mark.parametrize("query", [q.fetch_with_retry, q.drop_failed_fetches, q.parse_todo_payloads, q.quarantine_bad_payloads,
                                   q.attempts_histogram])
def test_plan_holds_one_parse(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(") == 1
