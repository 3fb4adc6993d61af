"""Hard negatives: rows of other labels that score almost as high as a positive."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskmetrics.llm.topk import usable

EXACT = 1 << 24  # whole numbers below this are exact in float32


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def moduli(width: int, bound: int) -> list[int]:
    """The largest primes whose residue products over ``width`` columns stay exact
    in float32, as many as tell all numbers from ``-bound`` to ``bound`` apart."""
    prime, found, product = 2 * int((EXACT / max(width, 1)) ** 0.5) - 1, [], 1
    while product <= 2 * bound:
        while not _is_prime(prime):
            prime -= 1
        found.append(prime)
        product *= prime
        prime -= 1
    return found


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues around zero, at most half the prime in size."""
    rest = np.mod(x, prime)
    return rest - prime * (rest > prime // 2)


def exact_products(a: np.ndarray, b: np.ndarray, columns: int = 4096) -> np.ndarray:
    """``a @ b.T`` of whole numbers, exact while the results fit 63 bits.

    For each prime the residues are multiplied as float32 matrices. The results
    are put together digit by digit by Chinese remaindering: each prime adds the
    digit that makes the number so far right for it too.
    """
    longest = [float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for m in (a, b)]
    total, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in moduli(min(columns, a.shape[1]), int(longest[0] * longest[1] * 1.001) + 1):
        rest = np.zeros(total.shape, np.int64)
        for begin in range(0, a.shape[1], columns):
            one, two = (_balanced(m[:, begin:begin + columns], prime).astype(np.float32) for m in (a, b))
            rest += (one @ two.T).astype(np.int64)
        digit = _balanced((rest - total) % prime * pow(product, -1, prime), prime)
        total += digit * product
        product *= prime
    return total


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing components count as 0."""
    if (vectors.map(len) == width).all():
        return np.stack(vectors)
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= -np.partition(-scores, k - 1)[k - 1])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _search(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], pick: Callable, schema: str) -> DataFrame:
    """``pick`` on the scores of every anchor with all rows, one block of each per task.

    ``pick(anchor, scores, ids, labels)`` gives a frame of the rows found in a block.
    """
    parts, anchor_parts = sizes

    def run(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            width = max(block["v"].map(len).max(), asked["v"].map(len).max(), 1)
            ids, labels, vectors = block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["v"], width)
            for begin in range(0, len(asked), 256):
                some = asked.iloc[begin:begin + 256]
                for anchor, scores in zip(some.itertuples(), exact_products(_matrix(some["v"], width), vectors)):
                    found += pick(anchor, scores, ids, labels)
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    own_anchor = F.pmod(F.xxhash64("vec_id", F.lit("anchor")), F.lit(anchor_parts))
    dealt = rows.withColumn("part", own).withColumn("anchor_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_parts - 1).cast("long"))))
    asked = anchors.withColumn("anchor_part", own_anchor).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    keys = ["part", "anchor_part"]
    return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80,
                   highest: int = 100, scale: int = 256, block: int = 4096, anchor_block: int = 2048) -> DataFrame:
    """The highest-scoring rows of other labels for each anchor and positive.

    ``vectors`` has ``vec_id, embedding, label``; other columns are left out.
    Components become ``floor(scale * x)``; a score is the whole-number inner
    product with the anchor. An anchor's positives are its ``positives`` best
    other rows of the same label. Negatives have another label and score from
    ``lowest`` to ``highest`` percent of the positive. Ties go to the smaller id.

    Rows with a null id, label or vector, or null or non-finite components, take
    no part. A ``vec_id`` that repeats counts once, with its smallest label and
    vector. In vectors of different lengths missing components count as 0.
    Fewer candidates give fewer rows, an empty table none.

    Rows and anchors are dealt into blocks of bounded size; only the best of
    each block leave a task.
    """
    whole = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
             .select("vec_id", F.struct("label", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale)).alias("v")).alias("row"))
             .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint())
    anchors = whole.where(is_anchor).toDF(*whole.columns)
    sizes = whole.count() // block + 1, anchors.count() // anchor_block + 1

    def same_label(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        some = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
        best = some[best_rows(scores[some], ids[some], positives)]
        return [(anchor.vec_id, ids[i], scores[i]) for i in best]

    def in_window(anchor, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        found, other = [], np.flatnonzero(labels != anchor.label)
        for positive in anchor.positives:
            score, bar = 100 * scores[other], positive["positive_score"]
            some = other[(score >= lowest * bar) & (score <= highest * bar)]
            found += [(anchor.vec_id, positive["positive_id"], bar, ids[i], scores[i])
                      for i in some[best_rows(scores[some], ids[some], negatives)]]
        return found

    def first(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = _search(whole, anchors, sizes, same_label, "anchor_id long, positive_id long, positive_score long")
    chosen = first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _search(whole, anchors.join(chosen, "vec_id"), sizes, in_window,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
