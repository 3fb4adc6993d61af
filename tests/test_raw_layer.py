"""Raw layers: latest landing per requested id, as-of, user snapshots."""

import datetime as dt

from taskmetrics.sources import raw_todos, raw_users
from tests.helpers import landings, snapshots, ts, tuples, user

UTC = dt.timezone.utc


def test_latest_landing_wins_and_temporary_files_are_ignored(spark):
    log = landings(spark, [
        (1, 1, 10, ts(1), None, 1, 10, "first", False),
        (2, 2, 10, ts(5), None, 1, 10, "refetched", True),
        (3, 2, 10, ts(9), "todo_10.json.part", 1, 10, "partial", False),
        (4, 2, 10, ts(9), "_todo_10.json", 1, 10, "hidden", False),
        (5, 1, 11, ts(3), None, 2, 99, "mismatch", None),
        (5, 1, 11, ts(3), None, 2, 99, "mismatch", None),
        # A late row: written last to the log, but older than the current record.
        (6, 3, 10, ts(2), None, 1, 10, "late and old", False),
    ])
    layer = raw_todos.raw_layer_from_landings(log)
    assert tuples(layer.select("requested_id", "landing_id", "title"), "requested_id") == [
        (10, 2, "refetched"), (11, 5, "mismatch")]
    mismatch = raw_todos.payload_id_mismatch(layer)
    assert tuples(mismatch) == [(11, 99, 5, 1)]


def test_equal_landed_at_breaks_ties_by_landing_id(spark):
    log = landings(spark, [(7, 1, 1, ts(1), None, 1, 1, "seven", True),
                           (8, 1, 1, ts(1), None, 1, 1, "eight", True)])
    assert raw_todos.raw_layer_from_landings(log).first().title == "eight"


def test_as_of_ignores_later_landings(spark):
    log = landings(spark, [(1, 1, 1, ts(1), None, 1, 1, "old", True),
                           (2, 2, 1, ts(20), None, 1, 1, "new", True),
                           (3, 2, 2, ts(20), None, 1, 2, "born later", True)])
    layer = raw_todos.raw_layer_as_of(log, dt.datetime(2026, 3, 10, tzinfo=UTC))
    assert tuples(layer.select("requested_id", "title")) == [(1, "old")]


def test_latest_nonempty_snapshot_replaces_whole_set(spark):
    snaps = snapshots(spark, [user(1, "A", snapshot=1), user(2, "B", snapshot=1),
                              user(1, "A2", snapshot=2)])
    current = raw_users.raw_snapshot_replace(snaps)
    assert tuples(current.select("id", "name")) == [(1, "A2")]
    assert raw_users.raw_snapshot_replace(snapshots(spark, [])).count() == 0


def test_duplicate_keys_by_snapshot_counts_versions(spark):
    snaps = snapshots(spark, [user(1, "A"), user(1, "A"), user(2, "B", phone="1"),
                              user(2, "B", phone="2"), user(2, "B", phone="2"),
                              user(None, "X"), user(None, "Y"), user(3, "C")])
    got = tuples(raw_users.duplicate_user_keys_by_snapshot(snaps), "id")
    assert got == [(1, None, 2, 2), (1, 1, 2, 1), (1, 2, 3, 2)]
