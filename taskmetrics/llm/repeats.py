"""Passages that occur more than once, byte for byte, found by sorting suffixes at shared anchors."""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskmetrics.llm.near_duplicates import scrambled
from taskmetrics.llm.workers import frees_memory
from taskmetrics.session import scratch_dir

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
GRAM = 50
PLACE = "key long, at int, left int, right int"


@functools.cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    def powers(x: int) -> np.ndarray:
        return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, x, np.uint64)])
    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window of ``length`` bytes is anchored at the first of its 50-byte strings
    with the lowest hash, so equal windows have equal anchors at equal places.

    Returns the anchors' positions and hashes, and how many bytes the windows
    anchored there reach to the left and to the right of that position.
    """
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none
    up, inverse = _powers(1 << (len(data) + 1).bit_length())
    # Sums of byte * base^position, from which any substring's hash follows.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    grams = scrambled((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    # The lower half of each value is its position: the first of equals is the lowest.
    placed = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    at = (_lowest(placed, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    at = at[first]
    return at, grams[at], at - first, last + length - at


def common(a: bytes, b: bytes) -> int:
    """Length of the common start."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def repeated(before: list[bytes], after: list[bytes], length: int) -> tuple[list[int], list[int]]:
    """How far the repeated strings of ``length`` bytes around an anchor reach to
    the left and to the right of each of its places (0, 0: there are none).

    In sorted order, places that agree on d bytes to the right stand together.
    Within each such run, the neighbours in the order of the left sides give the
    longest common left side; both must add up to ``length``.
    """
    places, before = range(len(after)), [b[::-1] for b in before]
    by_right = sorted(places, key=after.__getitem__)
    rank = {p: i for i, p in enumerate(sorted(places, key=before.__getitem__))}
    shared = [common(after[p], after[q]) for p, q in itertools.pairwise(by_right)]
    left, right = [0] * len(after), [0] * len(after)
    runs = [(0, len(by_right))]
    while runs:
        first, end = runs.pop()
        if end - first < 2:
            continue
        depth = min(shared[first:end - 1])
        members = sorted(by_right[first:end], key=rank.__getitem__)
        for p, q in itertools.pairwise(members):
            n = common(before[p], before[q])
            if n + depth >= length:
                for x in (p, q):
                    left[x], right[x] = max(left[x], n), max(right[x], depth)
        cuts = [first, *(i + 1 for i in range(first, end - 1) if shared[i] == depth), end]
        if depth < length:
            runs += itertools.pairwise(cuts)
    return left, right


def repeated_windows(around: DataFrame, length: int, most: int) -> DataFrame:
    """``(key, at, left, right)`` as ``repeated`` finds them, for anchors with too many
    different surroundings for one task.

    Each string of ``length`` bytes that holds the anchor is counted by its place
    in it and its 128-bit hash. Strings found more than ``most`` times are few and
    go to all tasks, so no task gets all places of one string.
    """
    key = ["gram", "offset", "window"]
    size = F.length("before")
    offsets = F.sequence(F.greatest(F.lit(0), length - F.length("after")), size)
    windows = (around.select("gram", "key", "at", "single", size.alias("size"), F.concat("before", "after").alias("bytes"), F.explode(offsets).alias("offset"))
               .select("gram", "key", "at", "single", "offset", F.unhex(F.md5(F.substring("bytes", F.col("size") - F.col("offset") + 1, F.lit(length)))).alias("window")))
    counts = windows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    frequent = F.broadcast(counts.where(F.col("n") > most).select(key))
    rare = counts.where(F.col("n") <= most).select(key)
    windows = windows.where("single")
    found = windows.join(frequent, key).union(windows.join(frequent, key, "left_anti").join(rare, key).select(*key, "key", "at", "single"))
    return found.groupBy("key", "at").agg(F.max("offset").alias("left"), (length - F.min("offset")).alias("right"))


def shared_places(texts: DataFrame, length: int) -> DataFrame:
    """The places of all anchors that ``texts(key, text)`` hold more than once.

    ``copy`` numbers the places with equal surroundings, ``single`` tells that there
    is only one; ``kinds`` and ``singles`` count them for the anchor.
    """
    names = ["key", "at", "left", "right", "gram", "near"]

    @frees_memory(_powers.cache_clear)
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = []
                for row in batch.slice(start, 500).to_pylist():
                    raw = (row["text"] or "").encode()
                    at, grams, left, right = anchors(np.frombuffer(raw, np.uint8), length)
                    near = [xxhash.xxh3_64_intdigest(raw[a - x:a + y], x) for a, x, y in zip(at.tolist(), left.tolist(), right.tolist())]
                    found.append((np.full(len(at), row["key"]), at.astype(np.int32), left.astype(np.int32), right.astype(np.int32),
                                  grams.view(np.int64), np.array(near, np.uint64).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], names)

    places = texts.select("key", "text").mapInArrow(find, f"{PLACE}, gram long, near long").repartition("gram")
    equal, anchor = Window.partitionBy("gram", "near").orderBy("key", "at"), Window.partitionBy("gram")
    numbered = places.select(*names, F.row_number().over(equal).alias("copy"), F.lead("at").over(equal).isNull().alias("last"))
    single = (F.col("copy") == 1) & F.col("last")
    counted = numbered.select("key", "at", "left", "right", "gram", "copy", single.alias("single"), F.count("*").over(anchor).alias("places"),
                              F.count_if(F.col("copy") == 1).over(anchor).alias("kinds"), F.count_if(single).over(anchor).alias("singles"))
    return counted.where("places > 1").drop("places")


def repeated_spans(docs: DataFrame, length: int = 200, most_sorted: int = 4000) -> DataFrame:
    """``docs(doc_id, text)`` with ``spans``, the byte ranges covered by strings of
    ``length`` bytes that also start elsewhere in the same or any other text.

    Equal strings share an anchor, so only places with equal anchors can
    match. Places whose whole surroundings are equal are repeated as a whole; of these
    one is compared with the others of its anchor. An anchor with more than
    ``most_sorted`` different surroundings is left to ``repeated_windows``. Null and
    short texts have no spans. Repeated rows count as repeats of each other.
    """
    spark, root = docs.sparkSession, scratch_dir(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    shared_places(texts, length).write.parquet(f"{root}/shared")
    shared = spark.read.parquet(f"{root}/shared")
    compared, wide = shared.where("copy = 1 AND kinds > 1 AND singles > 0"), F.col("kinds") > most_sorted

    around = pa.schema({"gram": pa.int64(), "key": pa.int64(), "at": pa.int32(), "single": pa.bool_(), "before": pa.binary(), "after": pa.binary()})
    place = pa.schema({"key": pa.int64(), "at": pa.int32(), "left": pa.int32(), "right": pa.int32()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                found = []
                for row in batch.slice(start, 100).to_pylist():
                    raw = row["text"].encode()
                    found += [{"gram": w["gram"], "key": row["key"], "at": w["at"], "single": w["single"],
                               "before": raw[w["at"] - w["left"]:w["at"]], "after": raw[w["at"]:w["at"] + w["right"]]} for w in row["wanted"]]
                yield pa.RecordBatch.from_pylist(found, around)

    def surroundings(places: DataFrame) -> DataFrame:
        wanted = places.groupBy("key").agg(F.collect_list(F.struct("gram", "at", "left", "right", "single")).alias("wanted"))
        # All columns of the texts, as in the last join: they are dealt by key only once.
        return (texts.join(wanted, "key").select("doc_id", "text", "key", "wanted")
                .mapInArrow(cut, "gram long, key long, at int, single boolean, before binary, after binary"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(place.names, row)) for row in out], place)

        for _, group in itertools.groupby(rows, key=lambda row: row[0]):
            _, keys, at, single, before, after = zip(*group)
            out += [row for row, alone in zip(zip(keys, at, *repeated(before, after, length)), single) if alone and row[3]]
            if len(out) >= 10_000:
                yield flushed()
                out = []
        yield flushed()

    partly = surroundings(compared.where(~wide)).repartition("gram").sortWithinPartitions("gram").mapInArrow(sort, PLACE)
    if not compared.where(wide).isEmpty():
        # Dealt out, as they are read several times; all of it is one plan, so the texts are not dealt again.
        partly = partly.union(repeated_windows(surroundings(compared.where(wide)).repartition("key", "at"), length, most_sorted))
    whole = shared.where("NOT single").select("key", "at", "left", "right")
    found = whole.union(partly).select("key", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))
    # Spans that touch become one.
    order = Window.partitionBy("key").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (found.repartition("key").select("*", apart.alias("apart")).select("*", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
             .groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    return texts.join(spans, "key", "left").select("doc_id", "text", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once repeated passages of 200 bytes are gone."""
    found = repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    data = F.coalesce("text", F.lit("")).cast("binary")
    ends = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    starts = F.concat(F.col("spans.start"), F.array(F.length(data)))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: F.hex(F.substring(data, a + 1, b - a))), "")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.length(data).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2(F.unhex(kept), 256).alias("kept_sha256"))
