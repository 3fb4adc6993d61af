"""Both rounding rules against brute force over every ratio c/n, n <= 2000."""

import numpy as np
from pyspark.sql import functions as F

from taskmetrics.functions.rounding import grouped_rate, overall_rate


def test_rules_match_numpy_and_python_on_all_small_ratios(spark):
    n_max = 2000
    pairs = (spark.range(1, n_max + 1)
             .select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("id"))).alias("c"),
                     F.col("id").alias("n")))
    got = (pairs.select("c", "n", grouped_rate(F.col("c"), F.col("n")).alias("g"),
                        overall_rate(F.col("c"), F.col("n")).alias("o"))
           .toPandas().sort_values(["n", "c"]))
    q = got["c"].to_numpy() / got["n"].to_numpy()
    expected_grouped = np.round(q, 4)
    expected_overall = np.array([round(float(x), 4) for x in q])
    assert (got["g"].to_numpy() == expected_grouped).all()
    assert (got["o"].to_numpy() == expected_overall).all()


def test_zero_total_gives_null(spark):
    row = spark.range(1).select(grouped_rate(F.lit(0), F.lit(0)).alias("g"),
                                overall_rate(F.lit(0), F.lit(0)).alias("o")).first()
    assert row.g is None and row.o is None
