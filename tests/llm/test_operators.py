"""Each operator against a plain version of itself, on small made-up rows with odd ones among them."""

import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, mask_identifiers, mix_sources
from taskmetrics.llm import near_duplicates
from taskmetrics.llm.licences import find_licences
from taskmetrics.llm.mixing import apportion, mix, mixed_texts
from taskmetrics.llm.near_duplicates import linked_in_block, near_duplicate_classes, shingles, signatures, similarity
from taskmetrics.llm.packing import assign, pack_documents
from taskmetrics.llm.personal_data import find_personal_data, mask_personal_data
from taskmetrics.llm.preferences import format_preferences
from taskmetrics.llm.repeats import repeated_spans
from taskmetrics.llm.topk import top_products
from taskmetrics.llm.toxicity import WindowNetwork
from taskmetrics.llm.vector_links import link_vectors
from taskmetrics.session import setting

DOCS = "doc_id long, text string, source string, n_chars long"


def made_up_text(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéü"), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    one, two = made_up_text(1, 120), made_up_text(2, 300)
    texts = [one, one, one.replace(" ", " x ", 1), two, made_up_text(3, 60) + two[100:500], None, "", "a", made_up_text(4, 9000)]
    rows = [(i, t, None if i == 3 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).cache()


def test_preferences_share_one_prompt(spark):
    turns = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "q"), ("assistant", "yes"), ("assistant", None)
    pairs = spark.createDataFrame([(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask])],
                                  f"id long, chosen {turns}, rejected {turns}")
    out = {r["id"]: r for r in format_preferences(pairs, "id").collect()}
    assert out[1]["prompt"] == "<|user|>\nq<|end|>\n"
    assert [s["text"] for s in out[1]["chosen"] if s["trained"]] == ["yes<|end|>\n"]
    assert [s["text"] for s in out[1]["rejected"] if s["trained"]] == ["<|end|>\n"]
    assert out[2]["chosen"] == [] == out[2]["rejected"]
    assert out[3]["prompt_turns"] == 0 and not any(s["trained"] for s in out[3]["rejected"])


def test_assignment_fills_sequences_without_gaps():
    lengths = np.array([1, 5, 40, 7, 3, 16, 16, 2])
    pieces = assign(lengths, 16)
    for d, n in enumerate(lengths):
        assert sum(p[2] for p in pieces if p[0] == d) == n
    ends = {s: sum(p[2] for p in pieces if p[3] == s) for s in {p[3] for p in pieces}}
    assert all(n <= 16 and n & (n - 1) == 0 for n in ends.values())


def test_packed_ids_are_the_tokenizers(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in pack_documents(docs, path).collect():
        ids = np.array([*plain.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2], "<u4")
        assert ids[r["start"]:r["start"] + r["length"]].tobytes() == bytes(r["tokens"])


def test_network_learns_a_word_and_reads_whole_texts():
    texts = [made_up_text(i, 40) + (" vilest" if i % 2 else "") for i in range(80)]
    network = WindowNetwork()
    network.fit(texts, np.arange(80, dtype=np.float32) % 2, 32, 16, rounds=120)
    score = network.scorer(32, 16)([made_up_text(500, 700) + " vilest " + made_up_text(501, 700), made_up_text(502, 50), ""])
    assert score[0] > 0.5 > score[1] and 0 <= score[2] <= 1


def test_top_products_match_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(60, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (105, [float("nan")] * 6)]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, block=16, query_block=5)
    whole = np.floor(256 * x).astype(int)
    expected = [(q, r + 1, i, int(whole[q] @ whole[i])) for q in range(0, 60, 5)
                for r, i in enumerate(sorted((i for i in range(60) if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:5])]
    assert sorted(map(tuple, found.collect())) == expected


def test_personal_data_is_found_and_masked(spark):
    # Made-up identifiers.
    values = {"email": "me@mail.example.com", "ip": "10.0.0.1", "card": "4111 1111 1111 1111"}
    text = "😀 {email}, {ip} and {card}".format(**values)
    docs = spark.createDataFrame([(1, text, "s", 0), (2, None, None, 0), (3, "x" * 50_000, "s", 0)], DOCS)
    found = find_personal_data(docs)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["base"]] for r in found.collect()}
    assert spans == {1: [(k, text.index(v), text.index(v) + len(v)) for k, v in values.items()], 2: [], 3: []}
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(found).collect()}
    assert masked[1] == "😀 <email>, <ip> and <card>" and masked[2] is None


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12, 8)).repeat(5, axis=0) + rng.normal(scale=0.15, size=(60, 8))
    x[7] = x[6]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(90, [0.0] * 8, 1), (91, None, 1), (92, x[0].tolist(), None)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=7).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2) & ~np.eye(60, dtype=bool)
    assert [found[i]["n_links"] for i in range(60)] == linked.sum(axis=1).tolist()
    assert all(found[i]["component_id"] == found[j]["component_id"] for i, j in np.argwhere(linked))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (90, 91, 92))


def test_signatures_estimate_weighted_similarity():
    keys = np.arange(60, dtype=np.uint64) * np.uint64(7919)
    one, two = (keys, np.arange(60) % 5 + 1), (keys[15:], np.arange(45) % 3 + 1)
    first, second = signatures([one, two], 8000)
    assert abs((first == second).mean() - similarity(one, two)) < 0.03


def test_near_duplicates_share_a_class(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    for a, b in itertools.combinations(texts, 2):
        if texts[a] and texts[b]:
            assert (classes[a] == classes[b]) == (similarity(shingles(texts[a]), shingles(texts[b])) >= 0.8)
    assert classes[5] == 5 and classes[6] == 6


def test_one_row_of_each_class_of_near_copies_stays(spark):
    one, two, three = (made_up_text(i, 60) for i in (1, 2, 3))
    rows = [(None, one, "s", 0), (None, two, "s", 0), (7, two, "s", 0), (4, three, "s", 0), (4, three, "s", 0), (3, three + " x", "s", 0),
            (5, None, "s", 0), (5, None, "s", 0), (6, None, "s", 0), (None, "", None, None)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[i] for i in (0, 2, 5, 6, 8, 9)], key=str)


def test_licence_notices_are_found(spark):
    rows = [(i, made_up_text(i, 30), "s", 0) for i in range(40)]
    rows += [(50, "intro\nReleased under the MIT License.\nend", "s", 0), (51, "the license of the poet is great", "s", 0), (52, None, "s", 0)]
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in find_licences(spark.createDataFrame(rows, DOCS)).collect()] == [(50, 1, "mit")]


@pytest.mark.parametrize("bounds", [{}, {"most_sorted": 1}, {"most_sorted": 3}])
def test_repeated_bytes_match_brute_force(spark, docs, bounds):
    # Made-up texts: one passage with other words around it each time.
    passage = made_up_text(20, 70)
    docs = docs.union(spark.createDataFrame([(20 + i, made_up_text(30 + i // 2, 40) + passage[i % 3:] + made_up_text(50 + i, 40), "s", 0) for i in range(12)], DOCS))
    rows = docs.select("doc_id", "text").collect()
    data = [(r["text"] or "").encode() for r in rows]
    counts: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            counts[d[i:i + 200]] = counts.get(d[i:i + 200], 0) + 1
    expected = sorted((r["doc_id"], zlib.crc32(bytes(any(counts[d[j:j + 200]] > 1 for j in range(max(0, i - 199), min(i, len(d) - 200) + 1)) for i in range(len(d)))))
                      for r, d in zip(rows, data))
    found = []
    for r in repeated_spans(docs, **bounds).collect():
        mask = bytearray(len((r["text"] or "").encode()))
        for s in r["spans"]:
            mask[s["start"]:s["end"]] = b"\1" * (s["end"] - s["start"])
        found.append((r["doc_id"], zlib.crc32(bytes(mask))))
    assert sorted(found) == expected


@pytest.mark.parametrize("most_sorted, again", [(4000, 1), (1, 2)])
def test_repeats_deal_the_texts_by_key_once(spark, out_dir, most_sorted, again):
    # Made-up texts: one passage with other words around it each time.
    passage = made_up_text(20, 70)
    spark.createDataFrame([(20 + i, made_up_text(30 + i, 40) + passage + made_up_text(50 + i, 40), "s", 0) for i in range(4)], DOCS).write.parquet(f"{out_dir}/documents")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        spans = repeated_spans(spark.read.parquet(f"{out_dir}/documents"), most_sorted=most_sorted)
        spans.collect()
    plan = spans._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\w+, text#", plan)) >= again, plan


def test_quotas_follow_the_highest_quotients():
    weights, seats = np.array([53, 24, 23, 7, 0]), 21
    quotas = np.zeros(5, int)
    for _ in range(seats):
        quotas[np.argmax(weights / (2 * quotas + 1))] += 1
    assert apportion(weights, seats).tolist() == quotas.tolist()


def test_mix_takes_its_targets(docs):
    mixed = mix(docs)
    rows = mixed.collect()
    assert all(r["taken"] <= 2 * r["size"] for r in rows) and len(rows) == docs.count()
    sources = {r["source"]: r["target"] for r in rows}
    width = int(min(t for t in sources.values() if t) // 64)
    quotas = dict.fromkeys(sources, 0)
    for _ in range(round(sum(sources.values()) / width)):
        quotas[max(sources, key=lambda s: sources[s] / (2 * quotas[s] + 1))] += 1
    for source, quota in quotas.items():
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == min(quota * width, 2 * own[0]["source_size"])
    assert sum(len(r["text"].split()) for r in mixed_texts(mixed).collect()) == sum(r["taken"] for r in rows)


def test_mix_over_many_shards(docs):
    for r in mix(docs, shard=500).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 0.02 * r["target"] + 2


def test_other_columns_pass_through_the_stages(spark):
    names = ["words", "_row", "score", "base", "size", "spans"]
    rows = [(i, made_up_text(i, 30), "en", f"s{i % 2}", 0, *range(len(names))) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    for stage in (drop_near_duplicates, mask_identifiers, mix_sources):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and {tuple(r[n] for n in names) for r in out.collect()} == {tuple(range(len(names)))}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicate_classes(none).count() == 0 == repeated_spans(none).count()
    assert find_personal_data(none).count() == 0 == mix(none).count() == find_licences(none).count()


def test_blocks_join_the_same_texts_as_all_pairs():
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    # Texts made up for the test: the same words with some of them replaced or repeated.
    texts = [" ".join(w if rng.random() > 0.03 else f"x{rng.integers(9)} x x" for w in base) for _ in range(40)]
    bags = [shingles(t) for t in texts]

    def groups(links):
        root = list(range(len(texts)))
        for a, b in links:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        return root

    pairs = [(a, b) for a in range(40) for b in range(a) if similarity(bags[a], bags[b]) >= 0.8]
    found = linked_in_block(texts, np.arange(40), 0.8)
    assert pairs and {(max(p), min(p)) for p in found} <= set(pairs)
    assert groups(found) == groups(pairs)
    parts = np.arange(40) // 2
    joined = [(2 * i, 2 * i + 1) for i in range(20)]
    assert groups(joined + linked_in_block(texts, parts, 0.8)) == groups(joined + pairs)


def test_near_duplicates_hand_few_texts_at_a_time_to_python(spark, monkeypatch):
    digests = near_duplicates._digests

    def sized(docs, bands, rows):
        def count(batches):
            for batch in batches:
                assert len(batch) <= 512, len(batch)
                yield batch
        return digests(docs.select("doc_id", "text").mapInPandas(count, "doc_id long, text string"), bands, rows)

    monkeypatch.setattr(near_duplicates, "_digests", sized)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = spark.range(0, 1500, 1, 1).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    assert near_duplicates.near_duplicate_classes(docs).where("doc_id = class_id").count() == 1500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
