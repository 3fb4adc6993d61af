"""Counts per owner, kept current by what each ingest changed."""

from taskmetrics.plans import incremental
from tests.helpers import tuples

LAYER = "requested_id long, userId long, id long, completed boolean"


def test_an_ingest_writes_only_owners_whose_todos_changed(spark, out_dir):
    before = spark.createDataFrame([(1, 1, 1, True), (2, 1, 2, False), (3, 2, 3, None), (4, None, None, True), (5, 3, 5, True)], LAYER)
    fetched = spark.createDataFrame([(1, 1, 1, True), (3, 4, 3, True), (4, None, 4, True), (6, 3, 6, False)], LAYER)
    incremental.write_changes(incremental.owner_counts_of_layer(before), out_dir, 0)
    for _ in range(2):  # a repeated ingest replaces its own changes
        incremental.write_changes(incremental.record_deltas(before, fetched), out_dir, 1)
    touched = {r[0] for r in tuples(spark.read.parquet(f"{out_dir}/ingest=1").select("user_id"))}
    assert touched == {2, 3, 4, None}
    kept = before.join(fetched, "requested_id", "left_anti").union(fetched)
    fresh = incremental.owner_counts_of_layer(kept)
    assert set(tuples(incremental.read_owner_counts(spark, out_dir))) == set(tuples(fresh))
