"""Tables of the two rounding rules over (completed, total) count pairs.

The pairs are every pair with ``1 <= total <= max_total`` plus the pair of
each owner id in the landing log (null owner is one group), deduplicated.
They document and test the rules of ``functions.rounding`` on all small
ratios and on the counts the data actually produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.functions.rounding import grouped_rate, overall_rate


def count_pairs(spark: SparkSession, landings: DataFrame, max_total: int = 2000) -> DataFrame:
    grid = (spark.range(1, max_total + 1)
            .select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("id"))).alias("completed"),
                    F.col("id").alias("total")))
    owners = (landings.groupBy("userId")
              .agg(F.count_if(F.col("completed")).alias("completed"), F.count("id").alias("total"))
              .where(F.col("total") > 0).select("completed", "total"))
    return grid.unionByName(owners).distinct()


def completion_rate_table(pairs: DataFrame) -> DataFrame:
    return pairs.select("completed", "total",
                        grouped_rate(F.col("completed"), F.col("total")).alias("completion_rate"))


def overall_completion_rate_table(pairs: DataFrame) -> DataFrame:
    return pairs.select("completed", "total",
                        overall_rate(F.col("completed"), F.col("total"))
                        .alias("overall_completion_rate"))


_PAIRS_SQL = """
SELECT DISTINCT completed, total FROM (
  SELECT unnest(range(0, t + 1)) AS completed, t AS total FROM range(1, 2001) AS g(t)
  UNION ALL
  SELECT count(CASE WHEN completed THEN 1 END) AS completed, count(id) AS total
  FROM todo_records GROUP BY userId HAVING count(id) > 0) AS p
"""


def _rates_sql() -> tuple[str, str]:
    from taskmetrics.functions.rounding import GROUPED_RATE_SQL, OVERALL_RATE_SQL
    grouped = GROUPED_RATE_SQL.format(completed="completed", total="total")
    overall = OVERALL_RATE_SQL.format(completed="completed", total="total")
    return (f"SELECT completed, total, {grouped} AS completion_rate FROM ({_PAIRS_SQL}) AS p",
            f"SELECT completed, total, {overall} AS overall_completion_rate FROM ({_PAIRS_SQL}) AS p")


COMPLETION_RATE_SQL, OVERALL_COMPLETION_RATE_SQL = _rates_sql()
