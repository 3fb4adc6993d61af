"""Cost-balanced packing of tokenised documents into training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.llm.tokens import word_tokenizer
from taskmetrics.llm.workers import frees_memory

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")


def capacities(total: int, size: int) -> np.ndarray:
    """Sequence lengths that hold ``total`` tokens exactly: full ones, then
    powers of two, which need no padding."""
    tail = [1 << b for b in range(size.bit_length() - 1, -1, -1) if (total % size) >> b & 1]
    return np.array([size] * (total // size) + tail, dtype=np.int64)


def assign(lengths: np.ndarray, size: int, linear: float = 1.0,
           quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int, int]]:
    """Place documents into sequences: ``(document, start, length, sequence, offset)``.

    A piece of n tokens costs ``linear * n + quadratic * n * n``, as attention
    within a document does. Documents go in descending order to the cheapest
    sequence that has room for them whole. One that fits nowhere is cut: the
    roomiest sequence takes what it can, and the rest is placed the same way.
    """
    room = capacities(int(lengths.sum()), size)
    cost, used, placed = np.zeros(len(room)), np.zeros(len(room), np.int64), []
    for d in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[d])
        while left:
            free = room - used
            s = int(np.argmin(np.where(free >= left, cost, np.inf)))
            if free[s] < left:
                s = int(np.argmax(free))
            n = min(left, int(free[s]))
            placed.append((int(d), start, n, s, int(used[s])))
            used[s] += n
            cost[s] += linear * n + quadratic * n * n
            start, left = start + n, left - n
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2,
                   block_tokens: int = 1 << 21) -> DataFrame:
    """Tokenise and pack ``docs(doc_id, text)``; one row per piece of a document.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    the layout of memory-mapped token files; each document ends with
    ``end_id``. ``size`` is a power of two. Each task packs its documents in
    blocks of about ``block_tokens``, so nothing is shuffled and memory stays
    bounded by a block and the longest text. A null or empty text is the end id
    alone; repeated rows and null ids are packed like any other.
    """
    @frees_memory(lambda: word_tokenizer(tokenizer_file).known.clear())
    def pack(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyspark import TaskContext
        encode, end = word_tokenizer(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 32

        def packed(keys: list, ids: list[np.ndarray]) -> pd.DataFrame:
            nonlocal next_sequence
            placed = assign(np.array([len(x) for x in ids]), size)
            rows = [(keys[d], start, n, ids[d][start:start + n].tobytes(), len(ids[d]),
                     next_sequence + s, offset) for d, start, n, s, offset in placed]
            next_sequence += max(p[3] for p in placed) + 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "tokens", "doc_tokens",
                                              "sequence_id", "offset"])
            return out.astype({"doc_id": "Int64"})

        keys, ids, tokens = [], [], 0
        for batch in batches:
            for key, text in zip(batch["doc_id"].array, batch["text"]):
                keys.append(None if pd.isna(key) else int(key))
                ids.append(np.frombuffer(encode(text or "") + end, "<u4"))
                tokens += len(ids[-1])
                if tokens >= block_tokens:
                    yield packed(keys, ids)
                    keys, ids, tokens = [], [], 0
        if ids:
            yield packed(keys, ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each piece with its checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
