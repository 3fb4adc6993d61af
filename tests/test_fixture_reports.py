"""The five-todo, two-user example: cleaning, join and all six reports."""

import pytest

from taskmetrics.operators import clean, join, reports
from tests.helpers import layer_from_todos, snapshots, tuples, user

TODOS = [(1, 1, "buy milk", True), (2, 1, "write tests", False), (3, 2, "review pr", True),
         (4, 2, "fix bug", True), (5, 2, "deploy app", False)]


@pytest.fixture
def merged(spark):
    layer = layer_from_todos(spark, TODOS)
    users = snapshots(spark, [
        user(1, "Alice Chen", "Taipei", "Acme Labs", username="alice", lat="25.03"),
        user(2, "Bob Lin", "Taichung", "Beta Works", username="bob", lat="24.15")])
    return join.merge_todos_users(clean.clean_todos(layer), clean.clean_users(users))


def test_clean_todos_labels_and_lengths(spark):
    todos = clean.clean_todos(layer_from_todos(spark, TODOS))
    assert todos.columns == ["todo_id", "user_id", "title", "completed", "title_length",
                             "completed_text"]
    rows = tuples(todos, "todo_id")
    assert [r[4] for r in rows] == [8, 11, 9, 7, 10]
    assert [r[5] for r in rows] == ["done", "not_done", "done", "done", "not_done"]


def test_clean_users_keeps_coordinates_as_text(spark):
    users = clean.clean_users(snapshots(spark, [user(1, "Alice Chen", "Taipei", "Acme Labs",
                                                     lat="25.0300")]))
    row = users.first()
    assert row["geo_lat"] == "25.0300" and row["city"] == "Taipei"
    assert row["company_name"] == "Acme Labs"


def test_merge_attaches_owner(merged):
    assert merged.count() == 5
    names = dict((r["todo_id"], r["user_name"]) for r in merged.collect())
    assert names == {1: "Alice Chen", 2: "Alice Chen", 3: "Bob Lin", 4: "Bob Lin", 5: "Bob Lin"}


def test_reports(merged):
    rollup = reports.rollup_by_owner(merged)
    assert tuples(reports.todo_count_by_user(rollup), "position") == [
        (1, 2, "Bob Lin", 3), (2, 1, "Alice Chen", 2)]
    assert tuples(reports.todo_count_by_city(rollup), "position") == [
        (1, "Taichung", 3), (2, "Taipei", 2)]
    assert tuples(reports.completion_rate_by_user(rollup), "position") == [
        (1, 2, "Bob Lin", 3, 2, 0.6667), (2, 1, "Alice Chen", 2, 1, 0.5)]
    assert tuples(reports.completion_rate_by_company(rollup), "position") == [
        (1, "Beta Works", 3, 2, 0.6667), (2, "Acme Labs", 2, 1, 0.5)]
    assert tuples(reports.final_user_summary(rollup), "position") == [
        (1, 2, "Bob Lin", "Taichung", "Beta Works", 3, 2, 0.6667),
        (2, 1, "Alice Chen", "Taipei", "Acme Labs", 2, 1, 0.5)]


def test_summary(merged):
    row = reports.summary_report(reports.rollup_by_owner(merged)).collect()
    assert len(row) == 1
    s = row[0]
    assert (s.total_todos, s.total_users, s.total_cities, s.total_companies,
            s.completed_todos, s.overall_completion_rate) == (5, 2, 2, 2, 3, 0.6)
    assert tuple(s.top_user_by_todo_count) == ("Bob Lin", 3)
    assert tuple(s.top_city_by_todo_count) == ("Taichung", 3)


def test_duplicate_user_key_blocks_join(spark):
    layer = layer_from_todos(spark, TODOS[:2])
    users = snapshots(spark, [user(1, "A"), user(1, "A again"), user(2, "B")])
    with pytest.raises(join.DuplicateUserKeyError):
        join.merge_todos_users(clean.clean_todos(layer), clean.clean_users(users))
