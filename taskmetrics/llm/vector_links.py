"""Near-duplicate vectors by product quantisation with exact cosine checks."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.llm.components import connected_components
from taskmetrics.llm.topk import usable


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((x ** 2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(axis=1), 0)


def _centres(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """k-means; an empty cluster keeps its centre."""
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        near = _distances(x, centres).argmin(axis=1)
        for c in np.unique(near):
            centres[c] = x[near == c].mean(axis=0)
    return centres


class ResidualCodes:
    """Coarse lists, and codes of what is left of a vector in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int = 32, parts: int = 8, codes: int = 64, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.lists = _centres(sample, lists, rng)
        rest = sample - self.lists[_distances(sample, self.lists).argmin(axis=1)]
        self.columns = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        self.books = [_centres(rest[:, c], codes, rng) for c in self.columns]

    def encode(self, x: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of a list's members, and how far each lies from its decoded form."""
        rest = x - self.lists[cell]
        codes = np.stack([_distances(rest[:, c], b).argmin(axis=1) for c, b in zip(self.columns, self.books)])
        return codes, np.sqrt(sum(((rest[:, c] - b[k]) ** 2).sum(axis=1) for c, b, k in zip(self.columns, self.books, codes)))

    def estimate(self, queries: np.ndarray, codes: np.ndarray, cell: int) -> np.ndarray:
        """Distances of exact queries to coded members, from tables by subspace."""
        rest = queries - self.lists[cell]
        return np.sqrt(sum(_distances(rest[:, c], b)[:, k] for c, b, k in zip(self.columns, self.books, codes)))

    def probes(self, x: np.ndarray, radius: float) -> np.ndarray:
        """Which lists can hold anything within ``radius``: those whose border
        with the own list is no further away than that."""
        near = _distances(x, self.lists)
        gap = np.sqrt(_distances(self.lists, self.lists))[near.argmin(axis=1)]
        return near - near.min(axis=1, keepdims=True) <= 2 * radius * gap + 1e-9


def _joined(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of each row and column to the smallest id of its component."""
    a, b, most = left.copy(), right.copy(), np.iinfo(np.int64).max
    while True:
        b2 = np.minimum(b, np.where(linked, a[:, None], most).min(axis=0, initial=most))
        a2 = np.minimum(a, np.where(linked, b2, most).min(axis=1, initial=most))
        if (a2 == a).all() and (b2 == b).all():
            yield from zip(left[a != left].tolist(), a[a != left].tolist())
            yield from zip(right[b != right].tolist(), b[b != right].tolist())
            return
        a, b = a2, b2


def link_vectors(vectors: DataFrame, threshold: float = 0.93, sample: int = 4096, block: int = 4096) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label)``.

    Two vectors with the same label are linked when their cosine, in double
    precision, reaches ``threshold``. The index is fitted on ``sample`` vectors
    chosen by a hash of their id; all rows are indexed. Lists are probed, and
    coded distances cut off, by bounds that no link can break, so what is
    found is complete; each link is checked exactly.

    Equal vectors are searched once and counted as often as they occur. Large
    lists are split into blocks of about ``block`` vectors. Vectors or labels
    that are null, zero vectors, and null or non-finite components link with
    nothing. Repeated rows stay and link with each other.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", vector.alias("v"))
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("v")) & F.exists("v", lambda x: x != 0))
    unique = valid.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).checkpoint()
    some = unique.orderBy(F.xxhash64("id")).limit(sample).select("v").toPandas()["v"]
    none = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(some):
        return none

    def unit(x: pd.Series) -> np.ndarray:
        x = np.stack(x)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))

    codes, radius = ResidualCodes(unit(some)), float(np.sqrt(2 - 2 * threshold))

    @F.pandas_udf("own int, probes array<int>")
    def placed(v: pd.Series) -> pd.DataFrame:
        x = unit(v)
        return pd.DataFrame({"own": _distances(x, codes.lists).argmin(axis=1), "probes": [np.flatnonzero(p) for p in codes.probes(x, radius)]})

    dealt = unique.withColumn("p", placed("v")).select("label", "v", "id", "n", "p.own", "p.probes").checkpoint()
    # How many blocks each list's members and each list's queries need.
    members = dealt.groupBy("label", F.col("own").alias("cell")).agg(F.floor(F.count("*") / block + 1).alias("blocks"))
    asking = dealt.select("label", F.explode("probes").alias("cell")).groupBy("label", "cell").agg(F.floor(F.count("*") / block + 1).alias("query_blocks"))
    sizes = members.join(asking, ["label", "cell"])
    own_block, every = F.pmod(F.xxhash64("id"), F.col("blocks")), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    keys = ["label", "cell", "block", "query_block"]
    stored = dealt.withColumn("cell", F.col("own")).join(sizes, ["label", "cell"]).select("label", "cell", own_block.alias("block"), every("query_blocks").alias("query_block"), "id", "n", "v")
    asked = dealt.withColumn("cell", F.explode("probes")).join(sizes, ["label", "cell"]).select(
        "label", "cell", every("blocks").alias("block"), F.pmod(F.xxhash64("id"), F.col("query_blocks")).alias("query_block"), "id", "v")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [(0, 0, 0)][:0]
        if len(left) and len(right):
            cell, x, ids, counts = int(left["cell"].iloc[0]), unit(left["v"]), left["id"].to_numpy(), left["n"].to_numpy()
            coded, error = codes.encode(x, cell)
            queries, asked_ids = unit(right["v"]), right["id"].to_numpy()
            for first in range(0, len(queries), 256):
                y, y_ids = queries[first:first + 256], asked_ids[first:first + 256]
                q, m = np.nonzero(codes.estimate(y, coded, cell) <= radius + error + 1e-9)
                linked = np.zeros((len(x), len(y)), bool)
                for i in range(0, len(q), 1 << 17):
                    a, b = m[i:i + (1 << 17)], q[i:i + (1 << 17)]
                    linked[a, b] = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
                linked[ids[:, None] == y_ids] = False
                out += [(i, n, i) for i, n in zip(y_ids.tolist(), (counts @ linked).tolist()) if n]
                out += [(a, 0, b) for a, b in _joined(linked, ids, y_ids)]
        return pd.DataFrame(out, columns=["id", "n_links", "other"], dtype="int64")

    # New names for the columns, as both sides come from one table.
    asked = asked.toDF(*asked.columns)
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "id long, n_links long, other long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("n_links").alias("more"))
    parts = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (unique.join(counts, "id", "left").join(parts, "id", "left")
               .select("label", "v", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(classes, ["label", "v"]).select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = rows.where(~F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("v")) & F.exists("v", lambda x: x != 0), F.lit(False)))
    return linked.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True)))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors, within each label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
