"""Bounded samples for training, the same on every run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those with the lowest hashes of ``key``.

    Rows are cut by hash where they are read, so about ``size`` of them leave
    the tasks, however many there are. Small enough to be broadcast.
    """
    place = F.xxhash64(key).cast("double") / 2.0**64 + 0.5
    near = rows.where(place <= 1.3 * size / max(1, rows.count()) + 1e-9)
    return F.broadcast(near.orderBy(place, *near.columns).limit(size))
