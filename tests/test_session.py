"""Session helpers: the checkpoint root, scratch folders, sized broadcasts."""
from taskmetrics.session import checkpoint_root, scratch_dir


def test_scratch_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
