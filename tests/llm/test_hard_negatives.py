"""Exact products and mined negatives against plain versions, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskmetrics.llm.hard_negatives import exact_products, hard_negatives, moduli


@pytest.mark.parametrize("width, size", [(1, 1 << 30), (7, 200), (64, 256), (300, 1 << 20), (5000, 40)])
def test_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size, (n, width), endpoint=True) for n in (5, 8))
    a[0] = b[0] = -size
    assert (exact_products(a, b) == a @ b.T).all()


def test_moduli_are_coprime_and_suffice():
    primes = moduli(64, 10**12)
    assert len(set(primes)) == len(primes) and np.prod([float(p) for p in primes]) > 2e12
    assert 64 * (max(primes) // 2) ** 2 < 1 << 24


def plain(rows, k=5):
    whole = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows}
    out = set()
    for a in (i for i in whole if i % 10 == 0):
        score = {i: int(v @ whole[a][1]) for i, (_, v) in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:k]:
            fits = [i for i in ranked if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(fits[:k], 1)}
    return out


def test_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (4, 6))
    rows = [(i, [float(x) for x in np.round(centres[i % 4] + rng.normal(0, 0.1, 6), 1)], int(rng.integers(0, 3))) for i in range(200)]
    odd = [(300, None, 1), (301, [0.1] * 6, None), (None, [0.1] * 6, 1), (310, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1),
           (320, [float("nan")] * 6, 2), (330, [float("inf")] * 6, 2), rows[20], rows[21]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, part int")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, block=64, anchor_block=8)
    got = [tuple(r) for r in found.collect()]
    assert got and set(got) == plain(rows) and len(got) == len(set(got))
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    mixed = spark.createDataFrame([(1, [1.0, 1.0], 0), (2, [1.0], 0), (3, [0.9, 0.0, 5.0], 1)], "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives(mixed, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 65536, 58880)]
