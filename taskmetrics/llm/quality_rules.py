"""Text quality from a few weighted rules over plain statistics of each text."""

import dataclasses
import functools
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.llm.sampling import hashed_sample

SIGNS = {"symbols": b"#$%&*+/<=>@\\^_`{|}~[]", "digits": b"0123456789", "exclamations": b"!?", "stops": b".,;:",
         "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
STATISTICS = ["characters", "word_length", *SIGNS, "stutters", "line_length", "repeated_lines"]
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
MIX = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)


def _keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each stretch of values from one start to the next; zeros at its end count nothing."""
    place = np.arange(len(values)) - np.repeat(starts, np.diff(np.r_[starts, len(values)]))
    return np.add.reduceat(values * (2 * place + 1).astype(np.uint64), starts)


def _statistics(texts: list[str]) -> np.ndarray:
    parts = [t.encode(errors="replace") + b"\n" for t in texts]
    codes = np.frombuffer(b"".join(parts), np.uint8)
    begins = np.cumsum([0, *map(len, parts)])[:-1]

    def count(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), begins)

    def starts(inside: np.ndarray) -> np.ndarray:
        return np.flatnonzero(inside & np.r_[True, ~inside[:-1]])

    size = count(codes & 0xC0 != 0x80) - 1
    space = SPACE[codes]
    words = starts(~space)
    owner = np.searchsorted(begins, words, side="right")
    n_words = np.bincount(owner, minlength=len(texts) + 1)[1:]
    letters = size + 1 - count(space)
    found = {name: count(np.isin(np.arange(256), list(signs))[codes]) for name, signs in SIGNS.items()}
    whole = np.maximum(size, 1), np.maximum(n_words, 1)
    stutters = np.zeros(len(texts), np.int64)
    if len(words):
        keys = _keys(np.where(space, np.uint64(0), MIX[codes])[words[0]:], words - words[0])
        same = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
        stutters = np.bincount(owner[1:][same], minlength=len(texts) + 1)[1:]
    lines = np.r_[0, np.flatnonzero(codes == 10)[:-1] + 1]
    line_keys, of = _keys(MIX[codes], lines), np.searchsorted(begins, lines, side="right") - 1
    order = np.lexsort((line_keys, of))
    again = (line_keys[order][1:] == line_keys[order][:-1]) & (of[order][1:] == of[order][:-1])
    n_lines = np.bincount(of, minlength=len(texts))
    return np.stack([size, letters / whole[1], *[found[n] / whole[n in ("exclamations", "stops")] for n in SIGNS], stutters / whole[1],
                     n_words / n_lines, np.bincount(of[order][1:][again], minlength=len(texts)) / n_lines], axis=1)


def text_statistics(texts: list[str], together: int = 1 << 20) -> np.ndarray:
    """One row of ``STATISTICS`` per text: shares and means that tell prose from junk.

    Counts are taken over the bytes of many texts at a time, about ``together``
    characters. Signs are counted by character or by word; stutters are words
    that repeat the one before.
    """
    rows, waiting, size = [np.zeros((0, len(STATISTICS)))], [], 0
    for text in texts:
        waiting.append(text)
        size += len(text)
        if size >= together:
            rows.append(_statistics(waiting))
            waiting, size = [], 0
    return np.vstack([*rows, _statistics(waiting)] if waiting else rows)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each of ``STATISTICS``; a null text counts as empty."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(text_statistics([t or "" for t in texts]), columns=STATISTICS)

    found = F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))(run)
    return docs.withColumn("_found", found("text")).select(*docs.columns, "_found.*")


@dataclasses.dataclass(frozen=True)
class Rule:
    """All of its tests hold: (statistic, is above, bound)."""

    tests: frozenset[tuple[str, bool, float]]

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return functools.reduce(operator.and_, [(values[name] > bound) == above for name, above, bound in self.tests])

    def column(self) -> Column:
        tests = [F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in sorted(self.tests)]
        return functools.reduce(operator.and_, tests)


def tree_paths(values: dict[str, np.ndarray], target: np.ndarray, rows: np.ndarray, depth: int,
               path: frozenset = frozenset(), least: int = 20) -> list[tuple[Rule, float]]:
    """Every path of a regression tree as a rule, with the mean target at its end.

    Each split is the bound, out of 32 quantiles of each statistic, that leaves
    the least squared error.
    """
    here = [(Rule(path), float(target[rows].mean()))] if path else []
    best, goal = (1e-9 + target[rows].sum() ** 2 / len(rows), None), target[rows]
    for name in values if depth else ():
        x = values[name][rows]
        order = np.argsort(x, kind="stable")
        sums = np.cumsum(goal[order])
        for bound in np.unique(np.quantile(x, np.linspace(0, 1, 33)[1:-1], method="lower")):
            n = int(np.searchsorted(x[order], bound, side="right"))
            if least <= n <= len(rows) - least:
                gain = sums[n - 1] ** 2 / n + (sums[-1] - sums[n - 1]) ** 2 / (len(rows) - n)
                if gain > best[0] * (1 + 1e-9):
                    best = gain, (name, float(bound))
    if best[1]:
        name, bound = best[1]
        for above in (False, True):
            some = rows[(values[name][rows] > bound) == above]
            here += tree_paths(values, target, some, depth - 1, path | {(name, above, bound)}, least)
    return here


def _share(logit: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * logit) + 0.5


def grow_rules(values: dict[str, np.ndarray], labels: np.ndarray, trees: int = 30, depth: int = 3, seed: int = 7) -> list[Rule]:
    """The paths of boosted trees, each grown on half of the rows and statistics."""
    rng, logit, found = np.random.default_rng(seed), np.zeros(len(labels)), {}
    for _ in range(trees):
        rows = rng.permutation(len(labels))[:max(1, len(labels) // 2)]
        some = {name: values[name] for name in rng.permutation(list(values))[:(len(values) + 1) // 2].tolist()}
        error = labels - _share(logit)
        for rule, mean in tree_paths(some, error, rows, depth):
            found[rule] = None
            logit += np.where(rule.holds(values), mean, 0)
    return list(found)


def lasso_weights(holds: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 500) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic model whose weights cost ``penalty`` each by size.

    Accelerated proximal gradient steps; weights that do not pay end at exactly 0.
    """
    x = np.hstack([np.ones((len(holds), 1)), holds])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights, ahead, pace = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0
    for _ in range(steps):
        moved = ahead - rate * x.T @ (_share(x @ ahead) - labels) / len(x)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    return float(weights[0]), weights[1:]


@dataclasses.dataclass
class RuleEnsemble:
    """Rules with their weights; the score of a text is the logistic share of their sum."""

    bias: float = 0.0
    weights: dict[Rule, float] = dataclasses.field(default_factory=dict)

    @classmethod
    def fit(cls, values: dict[str, np.ndarray], labels: np.ndarray, penalty: float = 0.002) -> "RuleEnsemble":
        if len(set(labels.tolist())) < 2:  # nothing to tell apart: the share of ones, never quite 0 or 1
            return cls(float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
        rules = grow_rules(values, labels)
        if not rules:
            return cls(float(np.log(labels.mean() / (1 - labels.mean()))))
        bias, weights = lasso_weights(np.stack([r.holds(values) for r in rules], axis=1).astype(float), labels, penalty)
        return cls(bias, {r: float(w) for r, w in zip(rules, weights) if w})

    def column(self) -> Column:
        """The score as an expression over columns named like the statistics."""
        terms = [F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-functools.reduce(operator.add, terms, F.lit(self.bias))))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 20_000) -> RuleEnsemble:
    """Learn from at most ``sample`` labelled texts, of which only the statistics
    reach the driver. ``usable`` says which ids may teach; without any labelled
    text every score is one half."""
    some = hashed_sample(labels.where(usable & F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id", sample)
    found = with_statistics(docs.select("doc_id", "text").join(some, "doc_id")).drop("text").toPandas()
    found = found.sort_values(["doc_id", "quality", *STATISTICS], ignore_index=True)
    return RuleEnsemble.fit({name: found[name].to_numpy(float) for name in STATISTICS}, found["quality"].to_numpy(float))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, read as a whole text (null: empty)."""
    return with_statistics(docs.select("doc_id", "text")).select("doc_id", ensemble.column().alias("score"))


def held_out() -> Column:
    """One third of the ids, by checksum; their labels never teach."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of the other two thirds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, fit_quality(docs, labels, ~held_out())).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
