"""Exact top-k inner products from an impact-ordered index."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEVELS = 8
LONGEST = np.iinfo(np.int64).max  # the largest score there is room for


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of 64-bit integers; one beyond 64 bits becomes the nearest
    number that fits. Sums that overflow on the way come out right again."""
    size = vectors.astype(np.float64) @ query.astype(np.float64)
    return np.where(np.abs(size) < LONGEST, vectors @ query, np.where(size > 0, LONGEST, -LONGEST))


class ImpactIndex:
    """Postings of integer vectors, grouped by dimension and by quantised impact.

    A posting is one component of one vector; its impact is the component's
    size, put into ``LEVELS`` steps. Segments of high impact are read first,
    for a whole batch of queries at a time. What a vector still has unread is
    known as a length, so ``|rest| * |query|`` bounds what any query can gain.
    """

    def __init__(self, vectors: np.ndarray):
        self.whole, self.vectors = vectors, vectors.astype(np.float64)
        size = np.abs(self.vectors)
        step = max(float(size.max(initial=0)), 1.0) / LEVELS
        level = np.minimum((size / step).astype(np.int64), LEVELS - 1)
        self.segments, self.rest = [], []
        for impact in range(LEVELS - 1, -1, -1):
            found = [(d, np.flatnonzero((level[:, d] == impact) & (size[:, d] > 0)))
                     for d in range(vectors.shape[1])]
            self.segments.append([(d, rows, self.vectors[rows, d]) for d, rows in found if len(rows)])
            self.rest.append(np.sqrt(np.where(level < impact, self.vectors, 0) ** 2 @ np.ones(vectors.shape[1])))
        # What rounding may add to a score in floating point, for a query of length 1.
        self.rounding = np.sqrt((self.vectors ** 2).sum(axis=1)) * (vectors.shape[1] + 4) * np.finfo(np.float64).eps

    def search(self, queries: np.ndarray, k: int, enough: float = 0.02) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(query, rows, exact scores)``: for each query all rows that may be
        among its k best; ties at the k-th score are all there.

        After each impact level, a row is out once its upper bound lies below
        the k-th best lower bound. Reading stops when the bounds leave a share
        of ``enough`` of all rows at most, and these are scored exactly.
        """
        whole, queries = queries, queries.astype(np.float64)
        scores = np.zeros((len(self.vectors), len(queries)))
        length, k = np.sqrt((queries ** 2).sum(axis=1)), min(k, len(self.vectors))
        for segments, rest in zip(self.segments, self.rest):
            for d, rows, values in segments:
                scores[rows] += values[:, None] * queries[:, d]
            margin = (rest * (1 + 1e-9) + self.rounding)[:, None] * length
            bar = -np.partition(-(scores - margin), k - 1, axis=0)[k - 1]
            possible = scores + margin >= bar
            if possible.mean() <= enough:
                break
        for q in range(len(queries)):
            rows = np.flatnonzero(possible[:, q])
            yield q, rows, exact_products(self.whole[rows], whole[q])


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one array, shorter ones followed by zeros."""
    return np.stack([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                 block: int = 8192, query_block: int = 2048) -> DataFrame:
    """The k highest inner products of each query with all other rows.

    ``vectors(vec_id, embedding)`` are scaled to integers ``floor(scale * x)``;
    scores are exact as far as 64 bits hold them, and end there. A query is never its own
    candidate (rows of the same id are left out); ties go to the smaller
    ``vec_id``. Vectors that are null, or hold null or non-finite components,
    take no part; fewer candidates give fewer rows, an empty table none.
    Components that a shorter vector lacks count as zero. A query that is there
    twice is asked once; a candidate that is there twice is found twice.

    Rows and queries are dealt into blocks of bounded size, and each task
    scores one block of queries against one block of rows.
    """
    whole = vectors.select("vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale)).alias("v"),
                           is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows, queries = whole.agg(F.count("*"), F.count_if("is_query")).first()
    parts, query_parts = rows // block + 1, queries // query_block + 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    own_query = F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(query_parts))
    candidates = whole.select("vec_id", "v", own.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"))
    asked = whole.where("is_query").dropDuplicates(["vec_id", "v"]).select("vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), own_query.alias("query_part"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids = left["vec_id"].to_numpy()
            width = max(left["v"].map(len).max(), right["v"].map(len).max())
            index, asked_ids = ImpactIndex(stacked(left["v"], width)), right["vec_id"].to_numpy()
            own = left["vec_id"].value_counts().reindex(asked_ids, fill_value=0).to_numpy()
            for first in range(0, len(right), 256):
                batch = stacked(right["v"][first:first + 256], width)
                for q, members, scores in index.search(batch, k + int(own[first:first + 256].max())):
                    query = asked_ids[first + q]
                    other = ids[members] != query
                    members, scores = ids[members][other], scores[other]
                    best = np.lexsort((members, -scores))[:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": members[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["part", F.col("query_part").cast("long").alias("query_part")]
    near = (candidates.groupBy(*keys).cogroup(asked.groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 50 == 0)
