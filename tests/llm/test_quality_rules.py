"""Text statistics and rule ensembles against plain versions, on made-up texts."""

import re

import numpy as np
from pyspark.sql import functions as F

from taskmetrics.llm.quality_rules import (SIGNS, STATISTICS, Rule, RuleEnsemble, fit_quality, lasso_weights, score_quality,
                                           text_statistics)
from taskmetrics.llm.sampling import hashed_sample

TEXTS = ["The the cat! sat cat. 12\nA a a b\nA a a b", "", " ", "\n\n", "é É x x\tx", "a", "#$ {b}", "one\ntwo\none\n", "x " * 500]


def plain(text: str) -> list[float]:
    words, lines = re.findall(r"[^ \t\n\v\f\r]+", text), text.split("\n")
    n = len(words) or 1
    signs = [sum(text.count(chr(c)) for c in s) / (n if name in ("exclamations", "stops") else len(text) or 1) for name, s in SIGNS.items()]
    return [len(text), sum(map(len, words)) / n, *signs, sum(a == b for a, b in zip(words, words[1:])) / n,
            len(words) / len(lines), 1 - len(set(lines)) / len(lines)]


def test_statistics_equal_plain_counts():
    want = np.array([plain(t) for t in TEXTS])
    assert np.allclose(text_statistics(TEXTS), want)
    assert np.allclose(text_statistics(TEXTS, together=1), want)
    assert text_statistics([]).shape == (0, len(STATISTICS))


def test_lasso_keeps_only_what_tells_the_classes_apart():
    rng = np.random.default_rng(1)
    holds = rng.integers(0, 2, (2000, 12)).astype(float)
    labels = (holds[:, 3] + holds[:, 7] + rng.normal(0, 0.3, 2000) > 1.2).astype(float)
    bias, weights = lasso_weights(holds, labels, 0.02)
    assert set(np.flatnonzero(weights)) == {3, 7} and bias < 0 < weights.min() + weights.max()


def test_column_scores_as_the_model(spark):
    ensemble = RuleEnsemble(0.5, {Rule(frozenset({("symbols", True, 0.1), ("characters", False, 8.0)})): -2.0,
                                  Rule(frozenset({("stutters", True, 0.2)})): -1.0})
    docs = spark.createDataFrame([*enumerate(TEXTS), (90, None)], "doc_id long, text string")
    values = dict(zip(STATISTICS, text_statistics([*TEXTS, ""]).T))
    logit = 0.5 + sum(w * r.holds(values) for r, w in ensemble.weights.items())
    got = [r["score"] for r in score_quality(docs, ensemble).orderBy("doc_id").collect()]
    assert np.allclose(got, 1 / (1 + np.exp(-logit)))


def test_learned_rules_find_junk_they_have_not_seen(spark):
    rng = np.random.default_rng(2)

    def text(junk: bool) -> str:
        words = ["".join(rng.choice(list("abcde"), rng.integers(2, 8))) + "##" * junk for _ in range(rng.integers(5, 60))]
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), "x") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None), (401, None, None)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    known = F.col("doc_id") < 300
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs.drop("quality"), labels, known)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(300, 400))
    untaught = fit_quality(docs.drop("quality"), labels.limit(0), known)
    assert {r["score"] for r in score_quality(docs, untaught).collect()} == {0.5}
    assert score_quality(docs.limit(0), untaught).count() == 0


def test_sample_is_bounded_and_stable(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    some = {r[0] for r in hashed_sample(rows, "doc_id", 300).collect()}
    assert len(some) == 300 and some == {r[0] for r in hashed_sample(rows.repartition(7), "doc_id", 300).collect()}
    assert hashed_sample(rows.limit(0), "doc_id", 300).count() == 0 and hashed_sample(rows, "doc_id", 9000).count() == 5000
