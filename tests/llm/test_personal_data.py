"""Spans in order, and identifiers found by context; all personal data here are made up for the test."""

import numpy as np
import pytest

from taskmetrics.llm.personal_data import find_personal_data


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


def spans(found, name="spans"):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r[name]] for r in found.collect()}


def test_spans_are_sorted_by_start_then_kind(spark):
    docs = spark.createDataFrame([(1, "1.2.3.4@example.com")], "doc_id long, text string")
    assert spans(find_personal_data(docs), "base") == {1: [("email", 0, 19), ("ip", 0, 7)]}


@pytest.mark.parametrize("around", ["member {} wrote", "member ({}) wrote", "member id={} wrote", 'member "{}" wrote'])
def test_context_of_addresses_without_digits_reveals_identifiers(spark, around):
    rng = np.random.default_rng(4)
    rows = [(i, f"{words(rng, 9)} {around.format(words(rng, 1) + '@mail.example')} {words(rng, 9)}") for i in range(60)]
    ids = {100 + i: f"QX{rng.integers(100000, 999999)}" for i in range(40)}
    rows += [(i, f"{words(rng, 9)} {around.format(v)} {words(rng, 9)}") for i, v in ids.items()]
    rows += [(200 + i, f"{words(rng, 9)} room{rng.integers(100, 999)} {words(rng, 9)}") for i in range(40)]
    texts = dict(rows)
    found = spans(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i] == [("id", texts[i].index(v), texts[i].index(v) + 8)] for i, v in ids.items())
    assert not any(found[200 + i] for i in range(40))
