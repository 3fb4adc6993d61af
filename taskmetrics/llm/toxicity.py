"""Toxicity scores from a small recurrent network, trained and run in numpy."""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.llm.sampling import hashed_sample
from taskmetrics.llm.workers import frees_memory

WORD = re.compile(r"\w+")
WORD_ROWS, CHAR_ROWS, WIDTH, HIDDEN = 1 << 14, 1 << 12, 8, 8
MAX_WORDS = 150_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's row of the word table, the rows of all character trigrams in
    turn, and how many of these each word has."""
    marked = [f"<{w}>".encode() for w in words]
    sizes = np.array([len(m) for m in marked])
    codes = np.frombuffer(b"".join(marked), np.uint8).astype(np.int64)
    trigrams = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 2654435761 >> 16
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(sizes)
    inside[ends - 1] = inside[ends - 2] = False
    return (np.array([zlib.crc32(m) for m in marked]) % WORD_ROWS,
            trigrams[inside[:-2]] % CHAR_ROWS, sizes - 2)


def _sum_rows(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of ``values`` by row number."""
    return np.stack([np.bincount(rows, column, count) for column in values.T], axis=1).astype(np.float32)


def windows(ids: np.ndarray, size: int, step: int) -> np.ndarray:
    """All overlapping windows over a text's word ids, the last padded with 0."""
    count = max(1, -(-max(0, len(ids) - size) // step) + 1)
    padded = np.zeros((count - 1) * step + size, np.int32)
    padded[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, size)[::step]


class WindowNetwork:
    """Bidirectional gated recurrent network with attention pooling.

    Each word enters as its own hashed vector beside the mean vector of its
    character trigrams, so misspelt words share what their parts have learned.
    Both directions read the window; a softmax over the positions weighs their
    states into one vector, and a logistic output scores it. A text's score is
    that of its highest window.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def start(*shape: int, scale: float = 0.3) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.w = {"word": start(WORD_ROWS, WIDTH, scale=0.05),
                  "char": start(CHAR_ROWS, WIDTH, scale=0.05),
                  "attend": start(2 * HIDDEN), "out": start(2 * HIDDEN),
                  "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.w |= {f"in_{d}": start(2 * WIDTH, 3 * HIDDEN), f"u_{d}": start(HIDDEN, 3 * HIDDEN),
                       f"b_{d}": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, words: np.ndarray, trigrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One input vector per word: its own beside the mean of its trigrams'."""
        starts = np.cumsum(sizes) - sizes
        chars = np.add.reduceat(self.w["char"][trigrams], starts, axis=0) / sizes[:, None]
        return np.hstack([self.w["word"][words], chars]).astype(np.float32)

    def gates(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates, computed once per word."""
        return {d: inputs @ self.w[f"in_{d}"] + self.w[f"b_{d}"] for d in "fb"}

    def _read(self, gates: np.ndarray, ids: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        h, u, k = np.zeros((len(ids), HIDDEN), np.float32), self.w[f"u_{d}"], HIDDEN
        states = np.empty((ids.shape[1], len(ids), k), np.float32)
        for t in range(ids.shape[1]) if d == "f" else range(ids.shape[1] - 1, -1, -1):
            x, a = gates[ids[:, t]], h @ u
            zr = _sigmoid(x[:, :2 * k] + a[:, :2 * k])
            z, r = zr[:, :k], zr[:, k:]
            n = np.tanh(x[:, 2 * k:] + r * a[:, 2 * k:])
            if keep is not None:
                keep.append((t, h, z, r, n, a[:, 2 * k:]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def forward(self, gates: dict, ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows of word ids (0: padding)."""
        h = np.concatenate([self._read(gates[d], ids, d, None if keep is None else
                                       keep.setdefault(d, [])) for d in "fb"], axis=2)
        score = np.where(ids.T > 0, h @ self.w["attend"], -1e4)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, h)
        if keep is not None:
            keep |= {"h": h, "share": share, "pooled": pooled}
        return pooled @ self.w["out"] + self.w["bias"]

    def backward(self, keep: dict, ids: np.ndarray, dlogit: np.ndarray) -> tuple[dict, dict]:
        """Gradients of the weights, and of the gates of each window position."""
        h, share, k = keep["h"], keep["share"], HIDDEN
        grad = {"out": dlogit @ keep["pooled"], "bias": dlogit.sum(keepdims=True)}
        dpooled = dlogit[:, None] * self.w["out"]
        dshare = np.einsum("bh,tbh->tb", dpooled, h)
        dscore = share * (dshare - (share * dshare).sum(axis=0)) * (ids.T > 0)
        grad["attend"] = np.einsum("tb,tbh->h", dscore, h)
        dh_all = share[:, :, None] * dpooled + dscore[:, :, None] * self.w["attend"]
        dgates = {}
        for i, d in enumerate("fb"):
            u, du = self.w[f"u_{d}"], np.zeros_like(self.w[f"u_{d}"])
            dx_all, dh = np.zeros((*ids.shape, 3 * k), np.float32), 0
            for t, before, z, r, n, a in reversed(keep[d]):
                dh = dh + dh_all[t, :, i * k:(i + 1) * k]
                dn = dh * (1 - z) * (1 - n * n)
                dz = dh * (before - n) * z * (1 - z)
                dr = dn * a * r * (1 - r)
                dx_all[:, t] = np.hstack([dz, dr, dn])
                da = np.hstack([dz, dr, dn * r])
                du += before.T @ da
                dh = dh * z + da @ u.T
            grad[f"u_{d}"], dgates[d] = du, dx_all
        return grad, dgates

    def fit(self, texts: list[str], labels: np.ndarray, size: int, step: int,
            rounds: int = 300, batch: int = 32, rate: float = 0.015, seed: int = 7) -> None:
        """Adam on the highest window of each text, against the text's label."""
        known: dict[str, int] = {}
        docs = []
        for text in texts:
            ids = [known.setdefault(w, len(known) + 1) for w in WORD.findall(text.lower())]
            docs.append(windows(np.array(ids, np.int32), size, step))
        words = list(known)
        rng, moments = np.random.default_rng(seed), {k: [0.0, 0.0] for k in self.w}
        for turn in range(1, rounds + 1):
            picked = rng.choice(len(docs), min(batch, len(docs)), replace=False)
            all_ids, local = np.unique(np.vstack([docs[i] for i in picked]), return_inverse=True)
            if all_ids[0] != 0:  # padding keeps number 0
                all_ids, local = np.r_[0, all_ids], local + 1
            local = local.reshape(-1, size)
            used = word_features([words[i - 1] for i in all_ids[1:]] or ["-"])
            inputs = np.vstack([np.zeros((1, 2 * WIDTH), np.float32), self.inputs(*used)])
            gates = self.gates(inputs)
            ends = np.cumsum([len(docs[i]) for i in picked])
            logits = self.forward(gates, local)
            best = np.array([a + np.argmax(logits[a:b]) for a, b in zip(np.r_[0, ends[:-1]], ends)])
            keep: dict = {}
            ids = local[best]
            dlogit = (_sigmoid(self.forward(gates, ids, keep)) - labels[picked]) / len(picked)
            grad, dgates = self.backward(keep, ids, dlogit.astype(np.float32))
            dinputs = np.zeros_like(inputs)
            for d in "fb":
                dx = _sum_rows(ids.ravel(), dgates[d].reshape(-1, 3 * HIDDEN), len(inputs))
                grad[f"in_{d}"], grad[f"b_{d}"] = inputs.T @ dx, dx.sum(axis=0)
                dinputs += dx @ self.w[f"in_{d}"].T
            own, trigrams, sizes = used
            grad["word"] = _sum_rows(own, dinputs[1:, :WIDTH], WORD_ROWS)
            per_char = dinputs[1:, WIDTH:] / sizes[:, None]
            grad["char"] = _sum_rows(trigrams, np.repeat(per_char, sizes, axis=0), CHAR_ROWS)
            for k, g in grad.items():
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                self.w[k] -= rate * (m[0] / (1 - 0.9 ** turn)) / (np.sqrt(m[1] / (1 - 0.99 ** turn)) + 1e-6)

    def scorer(self, size: int, step: int, chunk: int = 2048):
        """A function from texts to scores; it keeps the gates of words it has seen."""
        known: dict[str, int] = {}
        table = {d: np.zeros((MAX_WORDS + 1, 3 * HIDDEN), np.float32) for d in "fb"}
        for d, g in self.gates(np.zeros((1, 2 * WIDTH), np.float32)).items():
            table[d][0] = g[0]

        def score(texts: list[str]) -> np.ndarray:
            out = np.full(len(texts), -np.inf)
            waiting, owners, count = [], [], 0

            def flush() -> None:
                nonlocal waiting, owners, count
                if waiting:
                    ids, own = np.vstack(waiting), np.repeat(owners, [len(w) for w in waiting])
                    for i in range(0, len(ids), chunk):
                        np.maximum.at(out, own[i:i + chunk], self.forward(table, ids[i:i + chunk]))
                waiting, owners, count = [], [], 0

            for i, text in enumerate(texts):
                words = WORD.findall(text.lower())
                fresh = list({w for w in words if w not in known})
                if len(known) + len(fresh) > MAX_WORDS:
                    flush()
                    known.clear()
                    fresh = list(set(words))
                    if len(fresh) > MAX_WORDS:  # a text with more different words is read in parts
                        half = len(words) // 2
                        parts = [" ".join(words[:half + size]), " ".join(words[half:])]
                        p = score(parts).max()
                        out[i] = np.log(p / (1 - p)) if p < 1 else 30.0
                        continue
                if fresh:
                    first = len(known) + 1
                    known.update(zip(fresh, range(first, first + len(fresh))))
                    for d, g in self.gates(self.inputs(*word_features(fresh))).items():
                        table[d][first:first + len(fresh)] = g
                found = windows(np.fromiter(map(known.__getitem__, words), np.int32, len(words)), size, step)
                waiting.append(found)
                owners.append(i)
                count += len(found)
                if count >= 8 * chunk:
                    flush()
            flush()
            return _sigmoid(out)

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 4000,
                 longest: int = 8_000, size: int = 32, step: int = 16) -> WindowNetwork:
    """Train on ``sample`` labelled texts at most, leaving out those of more than
    ``longest`` characters.

    The sample is drawn by a hash of ``doc_id``, so reruns agree, and only its
    texts are read into the driver. ``usable`` says which ids may teach. Without
    any labelled text the network stays as it started.
    """
    some = hashed_sample(labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id", sample)
    rows = docs.select("doc_id", "text").where(F.length("text") <= longest).join(some, "doc_id").toPandas()
    order = rows.assign(turn=[zlib.crc32(str(i).encode()) for i in rows["doc_id"]])
    rows = order.sort_values(["turn", "doc_id", "text", "toxic"], ignore_index=True)
    network = WindowNetwork()
    if len(rows):
        network.fit(rows["text"].tolist(), rows["toxic"].to_numpy(np.float32), size, step)
    return network


def score_toxicity(docs: DataFrame, network: WindowNetwork, size: int = 32,
                   step: int = 16) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) for each whole text, all windows of it read.

    A null or empty text scores as one window of padding. Columns named
    ``score`` are replaced; all others, repeats and nulls stay.
    """
    @frees_memory()
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = network.scorer(size, step)
        for texts in batches:
            yield pd.Series(score([t or "" for t in texts]))

    return docs.withColumn("score", F.pandas_udf("double")(run)("text"))


def held_out() -> Column:
    """One fifth of the ids, by checksum; their labels never teach."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the other four fifths."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
