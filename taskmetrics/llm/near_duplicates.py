"""Near-duplicate documents by BagMinHash signatures over word shingles."""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.llm.components import connected_components
from taskmetrics.llm.workers import frees_memory
from taskmetrics.session import setting

WORD = re.compile(r"\w+")
MAX_WORDS = 200_000


class WordHashes(dict):
    """64-bit hashes of words, each computed once per worker."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def forget_words() -> None:
    HASHES.clear()


def scrambled(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Different runs of ``size`` words with their counts; a shorter text is one run."""
    words = np.array([HASHES[w] for w in WORD.findall((text or "").lower())], np.uint64)
    if not len(words):
        return words, np.zeros(0, np.int64)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = scrambled(runs + words[i:len(words) - size + 1 + i])
    return np.unique(runs, return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """BagMinHash: two bags agree in each register with the probability of their
    weighted Jaccard similarity.

    A run of words that occurs w times owns the weights from 0 to w. They are
    cut into dyadic stretches, and each stretch sends out points as a Poisson
    process of its width; a point beyond w is thinned out. Every point hits one
    register, which keeps the earliest. As points come in time order, a bag can
    stop once all registers are hit; the few that miss one go on.
    """
    sizes = [len(b[0]) for b in bags]
    owner, items, counts = np.repeat(np.arange(len(bags)), sizes), *(np.concatenate(x) for x in zip(*bags))
    parts = []
    for level in range(int(counts.max(initial=1) - 1).bit_length() + 1):
        low, width = (0, 1) if level == 0 else (1 << level - 1, 1 << level - 1)
        some = np.flatnonzero(counts > low)
        parts.append((owner[some], scrambled(items[some] + np.uint64(level)), counts[some], np.full(len(some), low), np.full(len(some), width)))
    owner, seeds, counts, low, width = (np.concatenate(x) for x in zip(*parts))
    weight = np.bincount(owner, counts, len(bags))
    limit = registers * (np.log(registers) + 3) / np.maximum(weight, 1)
    first = np.full(len(bags) * registers, np.inf)
    time, alive = np.zeros(len(owner)), np.arange(len(owner))
    while len(alive):
        going = alive
        while len(going):
            seeds[going] = value = scrambled(seeds[going] + np.uint64(0x9E3779B97F4A7C15))
            time[going] += -np.log(((value >> np.uint64(11)).astype(float) + 0.5) / 2**53) / width[going]
            value = scrambled(value)
            place = low[going] + (value >> np.uint64(32)).astype(float) / 2**32 * width[going]
            hit = going[place < counts[going]]
            register = (value[place < counts[going]] & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            np.minimum.at(first, owner[hit] * registers + register.astype(np.int64), time[hit])
            going = going[time[going] < limit[owner[going]]]
        missing = np.isinf(first.reshape(len(bags), registers)).any(axis=1)
        limit *= 2
        alive = alive[missing[owner[alive]]]
    return first.reshape(len(bags), registers)


def similarity(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, a, b = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][a], two[1][b]).sum()
    return shared / max(1, one[1].sum() + two[1].sum() - shared)


def _digests(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """A hash of each text's words, its number of words and its band values."""
    @frees_memory(forget_words)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 512):
                part = batch.iloc[begin:begin + 512]
                bags = [shingles(t) for t in part["text"]]
                full = [i for i, b in enumerate(bags) if len(b[0])]
                if not full:
                    continue
                part, bags = part.iloc[full], [bags[i] for i in full]
                times = signatures(bags, bands * rows).view(np.uint64).reshape(-1, bands, rows)
                values = np.broadcast_to(np.arange(bands, dtype=np.uint64), times.shape[:2])
                for r in range(rows):
                    values = scrambled(values + times[:, :, r])
                same = [xxhash.xxh3_128_digest(" ".join(WORD.findall(t.lower()))) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "same": same, "words": [int(b[1].sum()) for b in bags],
                                    "bands": list(values.view(np.int64))})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, same binary, words long, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose bags of shingles overlap enough."""
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        bags: dict[str, tuple] = {}
        out = []
        for one, two in zip(a, b):
            if one not in bags:
                bags = {one: shingles(one)}
            out.append(similarity(bags[one], shingles(two)) >= threshold)
        return pd.Series(out)

    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").where(close("text_a", "text_b")).select("a", "b")


def linked_in_block(texts: list[str], parts: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join the same ``parts`` as all pairs of at least ``threshold`` do.

    A run of words that occurs w times counts as w different items, so the
    overlaps of all bags are products of 0/1 rows, taken some columns at a time.
    """
    bags = [shingles(t) for t in texts]
    owner, runs, counts = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags]), *(np.concatenate(x) for x in zip(*bags))
    owner, runs = np.repeat(owner, counts), np.repeat(runs, counts)
    runs = runs + scrambled((np.arange(len(runs)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint64))
    _, column, times = np.unique(runs, return_inverse=True, return_counts=True)
    sizes = np.bincount(owner, minlength=len(bags))
    place = np.cumsum(times > 1) - 1  # items of one text alone overlap with nothing
    owner, column = owner[times[column] > 1], place[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(bags), len(bags)))
    for begin in range(0, int(column.max(initial=-1)) + 1, 4096):
        some = slice(*np.searchsorted(column, [begin, begin + 4096]))
        grid = np.zeros((len(bags), 4096), np.float32)
        grid[owner[some], column[some] - begin] = 1
        overlap += grid @ grid.T
    close = overlap >= threshold * (sizes[:, None] + sizes - overlap)
    links, waiting = [], np.ones(len(bags), bool)
    for start in range(len(bags)):
        reached = np.flatnonzero(waiting & (parts == parts[start])).tolist()
        waiting[reached] = False
        while reached:
            at = reached.pop()
            for found in np.flatnonzero(close[at] & waiting):
                if waiting[found]:
                    links.append((at, int(found)))
                    whole = np.flatnonzero(parts == parts[found])
                    waiting[whole] = False
                    reached += whole.tolist()
    return links


def _linked_in_buckets(members: DataFrame, texts: DataFrame, threshold: float, most_texts: int = 500, most_words: int = 500_000) -> DataFrame:
    """Links among all texts that share a bucket in ``members(band, id, words, part)``.

    A bucket is cut into blocks of bounded size, and each task gets two blocks
    at a time, so a large bucket spreads over many tasks and only links leave them.
    """
    blocks = members.groupBy("band").agg(F.ceil(F.greatest(F.count("*") / most_texts, F.sum("words") / most_words)).cast("int").alias("blocks"))
    dealt = members.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.select("band", "id", "part", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in linked_in_block(list(group["text"]), group["part"].to_numpy(), threshold)], columns=["a", "b"])

    return dealt.join(texts.withColumnRenamed("doc_id", "id"), "id").select(
        "band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "part", "text",
    ).groupBy("band", "one", "two").applyInPandas(run, "a long, b long").distinct()


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a checkpoint, computed with few texts at a time in Python.

    A batch is held several times over, by the executor and by its Python worker;
    the usual 10,000 texts take hundreds of megabytes there.
    """
    with setting(rows.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "512"):
        return rows.checkpoint()


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs``; classes are named by their smallest id.

    Texts with the same words form one class from the start and are searched
    once. The others meet where a band of their signatures is equal. In each
    such bucket all texts are compared with the first one; buckets that are
    still apart after that are compared in full, in blocks inside tasks, so no
    link between different texts is lost.
    Texts without words (null, empty, signs only) are classes of their own.
    Repeated rows stay; a null ``doc_id`` has a null class.
    """
    digests = _stored(_digests(docs.where(F.col("doc_id").isNotNull()), bands, rows))
    unique = digests.groupBy("same").agg(F.min("doc_id").alias("id"), F.min("words").alias("words"), F.min("bands").alias("bands"))
    buckets = unique.select("id", "words", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("first"), F.min_by("words", "id").alias("first_words"), F.count("*").alias("n")).where("n > 1")
    shared = buckets.join(shared, "band").checkpoint()
    texts = docs.select("doc_id", "text").join(shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])

    def alike(a: str, b: str) -> str:  # bags of more different sizes can't overlap enough
        return f"least({a}, {b}) >= {threshold} * greatest({a}, {b})"

    stars = shared.where("id != first").where(alike("words", "first_words")).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = _stored(_verified(stars, texts, threshold))
    parts = shared.join(connected_components(links).withColumnRenamed("component", "part"), "id", "left").select(
        "band", "id", "words", F.coalesce("part", "id").alias("part"))
    split = parts.groupBy("band").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("band")
    apart = _stored(_linked_in_buckets(parts.join(split, "band"), texts, threshold))
    classes = connected_components(links.union(apart))
    members = digests.join(unique.select("same", "id"), "same").join(classes, "id", "left").select("doc_id", F.coalesce("component", "id").alias("class_id")).distinct()
    return docs.select("doc_id").join(members, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
