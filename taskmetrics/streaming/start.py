"""Starting streams that keep state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taskmetrics.session import setting

PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_state(spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None) -> StreamingQuery:
    """Start a stream whose state is cut into ``partitions`` parts, by default two
    for each core, but no more than the session's shuffle partitions.

    Every batch loads and commits each part in files of its own, however few rows it
    has, so many small parts cost far more time than their rows. The first start
    settles the number; later ones take it from the checkpoint. A stream that will
    move to a much larger cluster can ask for more.
    """
    parts = partitions or min(int(spark.conf.get(PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    with setting(spark, PARTITIONS, str(parts)):
        return writer.start()  # the stream works on a copy of the settings from here on
