"""The endpoints read as data sources, with scripted responses: no network."""

import pytest
from taskmetrics.sources import endpoint

ATTEMPT = ["attempt", "status", "failure", "body", "elapsed_ms"]


def scripted(url, timeout_s):
    """Made-up answers that depend on the id alone."""
    last = url.rsplit("/", 1)[1]
    if last == "users":
        return 200, None, '[{"id": 1, "name": "é"}]', 4
    return [(200, None, f'{{"id": {last}}}', 1), (404, None, "missing", 2), (503, None, None, 3), (None, "timeout", None, 9)][int(last) % 4]


class ScriptedTodos(endpoint.TodoEndpoint):
    transport, sleep = staticmethod(scripted), staticmethod(lambda seconds: None)


class ScriptedUsers(endpoint.UsersEndpoint):
    transport, sleep = staticmethod(scripted), staticmethod(lambda seconds: None)


def test_users_are_one_request(spark):
    spark.dataSource.register(ScriptedUsers)
    found = spark.read.format("users_endpoint").options(url="http://users.invalid", fetchId=5).load()
    assert [tuple(r) for r in found.select("fetch_id", *ATTEMPT).collect()] == [(5, 1, 200, None, '[{"id": 1, "name": "é"}]', 4)]


@pytest.mark.parametrize("options", [{"startId": 1, "endId": 2}, {"url": "http://x.invalid", "startId": 3, "endId": 2},
                                     {"url": "http://x.invalid", "endId": 2, "maxRetries": 0}])
def test_unusable_options_fail(spark, options):
    spark.dataSource.register(ScriptedTodos)
    with pytest.raises(Exception, match="url is missing|must"):
        spark.read.format("todo_endpoint").options(**options).load().collect()
