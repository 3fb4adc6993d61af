"""Odd vectors in the search for the highest inner products."""

import numpy as np
from pyspark.sql import functions as F

from taskmetrics.llm.topk import top_products


def test_repeated_rows_and_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=rng.integers(1, 7)).tolist()) for i in range(60)]
    rows += [rows[0]] * 4 + [rows[7], (90, []), (91, None), (92, [1.0, None]), (None, [1.0])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, block=20, query_block=3)
    whole = [(i, np.pad(np.floor(256 * np.array(v)), (0, 6 - len(v))).astype(int)) for i, v in rows if i is not None and i < 91]
    expected = []
    for query, q in dict((i, v) for i, v in whole if i % 10 == 0).items():
        best = sorted((-int(q @ v), i) for i, v in whole if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_scores_beyond_the_whole_numbers_of_a_double(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=16) * 1e6).tolist()) for i in range(80)]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, block=30)
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    expected = []
    for query in range(0, 80, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert max(score for *_, score in expected) > 2 ** 53
    assert sorted(map(tuple, found.collect())) == sorted(expected)
