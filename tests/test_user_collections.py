"""Landing fetched users collections."""

import json

from taskmetrics.sources.user_collections import land_users_collections
from tests.helpers import tuples


def test_malformed_elements_are_set_aside(spark, out_dir):
    # Bodies made up for the test.
    good = {"id": 1, "name": " Ana ", "company": None, "address": {"city": "X", "geo": {"lat": "1.50"}}, "extra": 5}
    body = json.dumps([good, None, {"id": "2"}, {"id": 3, "address": "street"}, 7, {"ID": 4}, good,
                       {"id": 1.5}, {"address": {"geo": {"lat": 1}}}])
    outcomes = spark.createDataFrame(
        [(1, "success", body), (2, "success", "[]"), (3, "success", "null"), (4, "gave_up", None),
         (5, "success", '{"id": 1}'), (6, "success", '[{"id": 1, "id": 2, "company": {}}]')],
        "fetch_id long, outcome string, body string")
    users = land_users_collections(outcomes, out_dir)
    assert tuples(users.selectExpr("fetch_id", "position", "id", "name", "company IS NULL", "address.geo.lat")
                  .orderBy("fetch_id", "position")) == [
        (1, 1, 1, " Ana ", True, "1.50"), (1, 6, None, None, True, None), (1, 7, 1, " Ana ", True, "1.50"),
        (6, 1, 2, None, False, None)]
    aside = spark.read.parquet(f"{out_dir}/quarantine")
    assert [r[0] for r in tuples(aside.select("position"), "position")] == [2, 3, 4, 5, 8, 9]
    again = land_users_collections(outcomes.union(spark.createDataFrame([(9, "success", '[{"id": 9}, 5]')], outcomes.schema)), out_dir)
    assert [r[0] for r in tuples(again.select("fetch_id"), "fetch_id")] == [1, 1, 1, 6, 9]
    assert [r[0] for r in tuples(spark.read.parquet(f"{out_dir}/quarantine").select("fetch_id"), "fetch_id")] == [1] * 6 + [9]
