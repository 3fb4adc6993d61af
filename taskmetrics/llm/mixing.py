"""Mixing sources to target weights by Sainte-Laguë apportionment of text blocks."""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Integer quotas that sum to ``seats``, by the highest quotients
    weight / (2 * quota + 1); ties go to the earlier party."""
    weights = np.asarray(weights, float)
    if seats <= 0 or weights.sum() <= 0:
        return np.zeros(len(weights), np.int64)
    low, high = 0.0, 2 * seats / weights.sum() + 1 / weights[weights > 0].min()
    for _ in range(200):  # the largest factor whose rounded shares don't exceed the seats
        middle = (low + high) / 2
        low, high = (middle, high) if np.floor(weights * middle + 0.5).sum() <= seats else (low, middle)
    quotas = np.floor(weights * low + 0.5).astype(np.int64)
    for _ in range(seats - int(quotas.sum())):  # only parties tied at the last quotient
        quotas[np.argmax(weights / (2 * quotas + 1))] += 1
    return quotas


def capped_targets(sizes: np.ndarray, weights: np.ndarray, share: float, cap: float) -> np.ndarray:
    """Split ``share`` of all sizes by weight; a target stops at ``cap`` times its
    size, and the excess is shared again among the others."""
    targets, is_open = np.zeros(len(sizes)), np.asarray(sizes) > 0
    left = share * sizes.sum()
    while is_open.any():
        tried = np.where(is_open, left * weights / weights[is_open].sum(), 0)
        over = is_open & (tried > cap * sizes)
        if not over.any():
            return np.where(is_open, tried, targets)
        targets[over] = cap * sizes[over]
        left -= targets[over].sum()
        is_open &= ~over
    return targets


def mix(docs: DataFrame, share: float = 1.5, cap: int = 2, cycle: tuple[int, ...] = (3, 1, 2), block: int = 4096,
        shard: int = 1 << 20, seed: int = 11) -> DataFrame:
    """``docs`` with the words that the mix takes from each document.

    Sources, ordered by code point with null last, weigh as ``cycle`` repeats.
    Added columns (any of these names are replaced): ``size`` (words),
    ``source_size``, ``target`` (of the source), ``taken`` and ``picks``, the
    taken word ranges as ``array<struct<start,end,times>>``. Other columns stay.

    All words the mix takes are dealt as blocks of one width, ``block`` words at
    most and at least 64 for the smallest target. The highest quotients of the
    targets give each source its blocks; those of its shards (about ``shard``
    words each, dealt by id) give each shard its own. A shard whose quota is more
    than its words is taken whole, ``cap`` times at most; the rest of its blocks
    are one run from a seeded start, in a seeded order of documents.

    Texts without words and null texts take nothing. The source table alone
    passes through the driver: a mix names its sources, and more than
    ``MAX_SOURCES`` raise an error.
    """
    added = ["size", "source_size", "target", "taken", "picks"]
    sized = docs.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["n"] for r in totals], float)
    targets = capped_targets(sizes, np.resize(np.array(cycle, float), len(totals)), share, cap)
    width = int(max(1, min(block, min(targets[targets > 0], default=1) // 64)))
    quotas = apportion(targets, round(targets.sum() / width))
    sources = docs.sparkSession.createDataFrame(
        [(r["source"], int(n), float(t), int(-(-n // shard)) or 1, int(q)) for r, n, t, q in zip(totals, sizes, targets, quotas)],
        "_mix_source string, source_size long, target double, _mix_shards long, _mix_quota long")
    dealt = (sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_mix_source")))
             .withColumn("_mix_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_mix_shards"))))

    def runs(group: pd.DataFrame) -> pd.DataFrame:
        """What each shard of one source takes; a row per shard, not per document.

        Words from ``low`` to ``high`` are taken ``inner`` times, all others ``outer`` times.
        """
        words = group["words"].to_numpy()
        whole, extra = np.divmod(np.minimum(apportion(words, int(group["quota"].iloc[0])) * width, cap * words), words)
        start = np.array([zlib.crc32(f"{seed}:{s}".encode()) for s in group["shard"]]) % -(-words // width) * width
        past = start + extra > words  # a run that goes on at the first word
        return group[["source", "shard"]].assign(
            low=np.where(past, start + extra - words, start), high=np.where(past, start, start + extra),
            inner=whole + ~past, outer=whole + past)

    shards = dealt.where("size > 0").groupBy("source", F.col("_mix_shard").alias("shard")).agg(
        F.sum("size").alias("words"), F.first("_mix_quota").alias("quota"))
    taken_runs = shards.groupBy("source").applyInPandas(runs, "source string, shard long, low long, high long, inner long, outer long").select(
        F.struct("*").alias("_mix_run"))
    order = Window.partitionBy("source", "_mix_shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = dealt.withColumn("_mix_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    run = F.col("_mix_run")
    joined = placed.join(taken_runs, F.col("source").eqNullSafe(run["source"]) & (F.col("_mix_shard") == run["shard"]), "left")
    begin, end = F.col("_mix_end") - F.col("size"), F.col("_mix_end")

    def part(low: Column, high: Column, times: Column) -> Column:
        return F.struct((F.greatest(low, begin) - begin).alias("start"), (F.least(high, end) - begin).alias("end"), times.alias("times"))

    parts = F.array(part(F.lit(0).cast("long"), run["low"], run["outer"]), part(run["low"], run["high"], run["inner"]), part(run["high"], end, run["outer"]))
    picks = F.when(F.col("size") > 0, F.filter(parts, lambda p: (p["end"] > p["start"]) & (p["times"] > 0))).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,times:bigint>>"))
    taken = F.aggregate("picks", F.lit(0).cast("long"), lambda a, p: a + (p["end"] - p["start"]) * p["times"])
    return joined.withColumn("picks", picks).withColumn("taken", taken).select(*[c for c in docs.columns if c not in added], *added)


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix written out: each document once per time it is taken, with the
    words taken that time and the white space between them; ``text`` and
    ``n_chars`` follow, the other columns stay."""
    rest = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken", "picks")]

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, picks: pd.Series) -> pd.Series:
        def copies(text: str | None, ranges: np.ndarray) -> Iterator[str]:
            starts = [m.start() for m in re.finditer(WORD, text)] + [len(text)] if len(ranges) else []
            for time in range(1, max((r["times"] for r in ranges), default=0) + 1):
                yield "".join(text[starts[r["start"]] if r["start"] else 0:starts[r["end"]]] for r in ranges if r["times"] >= time)
        return pd.Series([list(copies(t, p)) for t, p in zip(texts, picks)])

    copies = mixed.withColumn("text", F.explode(cut("text", "picks")))
    return copies.withColumn("n_chars", F.length("text").cast("long")).select(rest)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 150 % mix of all sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
