"""Nulls, unmatched keys, namesakes, ties and empty inputs."""

from taskmetrics.operators import clean, join, reports
from tests.helpers import layer_from_todos, snapshots, tuples, user


def _merged(spark, todos, users):
    return join.merge_todos_users(clean.clean_todos(layer_from_todos(spark, todos)),
                                  clean.clean_users(snapshots(spark, users)))


def test_unknown_owner_kept_in_join_and_totals_only(spark):
    merged = _merged(spark, [(1, 1, "a", True), (2, 99, "b", True)], [user(1, "A", "X", "C")])
    assert merged.count() == 2
    rollup = reports.rollup_by_owner(merged)
    assert tuples(reports.todo_count_by_user(rollup)) == [(1, 1, "A", 1)]
    totals = reports.global_totals(rollup).first()
    assert (totals.total_todos, totals.total_users) == (2, 2)
    unmatched = join.unmatched_todos(clean.clean_todos(layer_from_todos(
        spark, [(1, 1, "a", True), (2, 99, "b", True)])), clean.clean_users(
        snapshots(spark, [user(1, "A", "X", "C")])))
    assert tuples(unmatched) == [(99, 1)]


def test_null_address_user_left_out_of_city_reports(spark):
    merged = _merged(spark, [(1, 1, "a", True)], [user(1, "A", None, "C")])
    rollup = reports.rollup_by_owner(merged)
    assert reports.todo_count_by_city(rollup).count() == 0
    assert reports.final_user_summary(rollup).count() == 0
    assert reports.completion_rate_by_user(rollup).count() == 1
    assert reports.completion_rate_by_company(rollup).count() == 1


def test_user_without_todos_not_counted(spark):
    todos = layer_from_todos(spark, [(1, 1, "a", True)])
    users = snapshots(spark, [user(1, "A", "X", "C"), user(2, "B", "Y", "D")])
    merged = join.merge_todos_users(clean.clean_todos(todos), clean.clean_users(users))
    assert reports.global_totals(reports.rollup_by_owner(merged)).first().total_users == 1
    idle = join.users_without_todos(clean.clean_todos(todos), clean.clean_users(users))
    assert tuples(idle) == [(2, "B", "Y", "D")]


def test_null_owner_matches_null_user_id(spark):
    merged = _merged(spark, [(1, None, "a", True)], [user(None, "Nobody", "X", "C")])
    assert merged.first().user_name == "Nobody"


def test_two_null_user_ids_are_a_repeated_key(spark):
    users = clean.clean_users(snapshots(spark, [user(None, "A"), user(None, "B")]))
    assert tuples(join.validate_many_to_one(users)) == [(None, 2)]


def test_null_done_flag_counts_in_total_only(spark):
    merged = _merged(spark, [(1, 1, "a", None), (2, 1, "b", True)], [user(1, "A", "X", "C")])
    row = reports.completion_rate_by_user(reports.rollup_by_owner(merged)).first()
    assert (row.total_todos, row.completed_todos, row.completion_rate) == (2, 1, 0.5)


def test_group_of_null_todo_ids_has_null_rate(spark):
    merged = _merged(spark, [(None, 1, "a", True)], [user(1, "A", "X", "C")])
    row = reports.completion_rate_by_user(reports.rollup_by_owner(merged)).first()
    assert (row.total_todos, row.completed_todos, row.completion_rate) == (0, 1, None)


def test_title_length_counts_code_points(spark):
    todos = clean.clean_todos(layer_from_todos(
        spark, [(1, 1, "é😀 ", True), (2, 1, "é", True), (3, 1, "", True),
                (4, 1, None, True), (5, 1, "a\tb\nc\u200b", False)]))
    assert [r[4] for r in tuples(todos, "todo_id")] == [3, 2, 0, None, 6]


def test_rate_rounding_rules(spark):
    def rates(done, total):
        todos = [(i, 1, "t", i <= done) for i in range(1, total + 1)]
        rollup = reports.rollup_by_owner(_merged(spark, todos, [user(1, "A", "X", "C")]))
        grouped = reports.completion_rate_by_user(rollup).first().completion_rate
        overall = reports.summary_report(rollup).first().overall_completion_rate
        return grouped, overall
    assert rates(1, 32) == (0.0312, 0.0312)
    assert rates(1, 160) == (0.0062, 0.0063)
    assert rates(17, 800) == (0.0213, 0.0213)


def test_ties_break_by_ascending_key(spark):
    todos = [(1, 2, "a", True), (2, 1, "b", True), (3, 3, "c", False)]
    users = [user(1, "Zed", "B", "C"), user(2, "Amy", "A", "C"), user(3, "Amy", "A", "C")]
    rollup = reports.rollup_by_owner(_merged(spark, todos, users))
    assert tuples(reports.todo_count_by_user(rollup), "position") == [
        (1, 1, "Zed", 1), (2, 2, "Amy", 1), (3, 3, "Amy", 1)]
    assert tuples(reports.completion_rate_by_user(rollup), "position") == [
        (1, 1, "Zed", 1, 1, 1.0), (2, 2, "Amy", 1, 1, 1.0), (3, 3, "Amy", 1, 0, 0.0)]
    assert tuples(reports.top_city(rollup)) == [("A", 2)]


def test_namesakes_pooled_in_top_user(spark):
    todos = [(1, 1, "a", True), (2, 2, "b", True), (3, 3, "c", True), (4, 3, "d", True)]
    users = [user(1, "Shared", "X", "C"), user(2, "Shared", "X", "C"), user(3, "Solo", "X", "C")]
    rollup = reports.rollup_by_owner(_merged(spark, todos, users))
    assert tuples(reports.top_user(rollup)) == [("Shared", 2)]
    assert tuples(reports.todo_count_by_user(rollup), "position")[0] == (1, 3, "Solo", 2)


def test_empty_users_gives_empty_join_and_no_summary(spark):
    todos = clean.clean_todos(layer_from_todos(spark, [(1, 1, "a", True)]))
    users = clean.clean_users(snapshots(spark, []))
    merged = join.merge_todos_users(todos, users)
    assert merged.count() == 0
    rollup = reports.rollup_by_owner(merged)
    assert reports.summary_report(rollup).count() == 0
    assert reports.global_totals(rollup).count() == 0


def test_summary_top_entries_null_when_no_names(spark):
    merged = _merged(spark, [(1, 1, "a", True)], [user(1, None, None, "C")])
    s = reports.summary_report(reports.rollup_by_owner(merged)).first()
    assert s.top_user_by_todo_count is None and s.top_city_by_todo_count is None
    assert s.total_todos == 1


def test_drop_null_group_keys_counts_rows(spark):
    merged = _merged(spark, [(1, 1, "a", True), (2, 9, "b", True)], [user(1, "A", None, "C")])
    got = dict((r.report, (r.kept, r.dropped))
               for r in reports.drop_null_group_keys(reports.rollup_by_owner(merged)).collect())
    assert got["todo_count_by_user"] == (1, 1)
    assert got["todo_count_by_city"] == (0, 2)
    assert got["completion_rate_by_company"] == (1, 1)


def test_results_do_not_depend_on_partitioning(spark):
    todos = [(i, i % 7, f"t{i}", i % 3 == 0) for i in range(1, 400)]
    users = [user(u, f"U{u}", f"C{u % 3}", f"K{u % 2}") for u in range(0, 7)]
    layer = layer_from_todos(spark, todos)
    base = clean.clean_users(snapshots(spark, users))
    one = reports.completion_rate_by_user(reports.rollup_by_owner(
        join.merge_todos_users(clean.clean_todos(layer.coalesce(1)), base)))
    many = reports.completion_rate_by_user(reports.rollup_by_owner(
        join.merge_todos_users(clean.clean_todos(layer.repartition(13)), base)))
    assert tuples(one, "position") == tuples(many, "position")
