"""Streams over landing files arriving in batches, with restarts."""

import os

import pytest

from taskmetrics.operators import clean, join, reports
from taskmetrics.sources.raw_todos import raw_layer_from_landings
from taskmetrics.streaming import layer
from tests.helpers import landings, rows_of, snapshots, ts, user

# Landing-log batches: refetches flipping the done flag and moving owners,
# an exact copy, a late and older landing, and a temporary file.
BATCHES = [
    [(1, 1, 1, ts(1), None, 1, 1, "a", False), (2, 1, 2, ts(1), None, 2, 2, "b", True)],
    [(3, 2, 1, ts(3), None, 1, 1, "a", True), (4, 2, 2, ts(3), None, 1, 2, "b", True),
     (4, 2, 2, ts(3), None, 1, 2, "b", True)],
    [(5, 3, 1, ts(2), None, 2, 1, "late", False), (6, 3, 3, ts(4), "todo_3.json.part", 1, 3, "x", True),
     (7, 3, 3, ts(4), None, None, None, None, None)],
]


def _feed(spark, root, start):
    for batch in BATCHES:
        landings(spark, batch).write.mode("append").parquet(f"{root}/source")
        start(layer.landing_stream(spark, f"{root}/source")).awaitTermination()


def _all_landings(spark):
    return landings(spark, [row for batch in BATCHES for row in batch])


def test_stream_layer_equals_batch_layer(spark, out_dir):
    _feed(spark, out_dir, lambda s: layer.start_layer_stream(
        s, f"{out_dir}/layer", f"{out_dir}/checkpoint"))
    streamed = layer.read_layer(spark, f"{out_dir}/layer")
    assert rows_of(streamed) == rows_of(raw_layer_from_landings(_all_landings(spark)))
    cleaned = layer.read_clean_todos(spark, f"{out_dir}/layer")
    assert cleaned.count() == 3


def test_stream_reports_retract_replaced_records(spark, out_dir):
    _feed(spark, out_dir, lambda s: layer.start_owner_delta_stream(
        s, f"{out_dir}/deltas", f"{out_dir}/checkpoint"))
    users = clean.clean_users(snapshots(spark, [user(1, "A", "X", "C"), user(2, "B", "Y", "D")]))
    batch = reports.rollup_by_owner(join.merge_todos_users(
        clean.clean_todos(raw_layer_from_landings(_all_landings(spark))), users))
    for name, report in layer.REPORTS.items():
        got = layer.streamed_report(spark, f"{out_dir}/deltas", users, report)
        assert rows_of(got) == rows_of(report(batch)), name


def test_owner_counts_stream_without_python_per_todo(spark, out_dir):
    landings(spark, BATCHES[0]).write.parquet(f"{out_dir}/source")
    stream = layer.start_owner_delta_stream(layer.landing_stream(spark, f"{out_dir}/source"), f"{out_dir}/deltas", f"{out_dir}/checkpoint")
    stream.awaitTermination()
    plan = stream._jsq.explainInternal(True)
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan


def test_stream_state_has_no_more_parts_than_the_cores_need(spark, out_dir):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _feed(spark, out_dir, lambda s: layer.start_owner_delta_stream(s, f"{out_dir}/deltas", f"{out_dir}/checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [p for p in os.listdir(f"{out_dir}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
    assert rows_of(layer.read_owner_counts(spark, f"{out_dir}/deltas")) == {(1, 2, 2, 2): 1, (None, 1, 0, 0): 1}
