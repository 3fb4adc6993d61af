"""What Python workers keep once their tasks are done."""

import gc
import os

import pandas as pd

from taskmetrics.llm import near_duplicates
from taskmetrics.llm.packing import pack_documents
from taskmetrics.llm.tokens import word_tokenizer
from taskmetrics.llm.toxicity import WindowNetwork, score_toxicity


def test_workers_keep_no_words_or_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "concat('text number ', id) AS text")

    def kept(batches):
        for _ in batches:
            tables = [x for x in gc.get_objects() if getattr(x, "__qualname__", "") == "WindowNetwork.scorer.<locals>.score"]
            yield pd.DataFrame({"kept": [len(word_tokenizer(path).known), len(near_duplicates.HASHES), len(tables)]})

    for work in (pack_documents(docs, path), near_duplicates._digests(docs, 20, 5), score_toxicity(docs, WindowNetwork())):
        assert work.count() >= 400 and len(work.collect()) >= 400
        assert {r.kept for r in docs.mapInPandas(kept, "kept long").collect()} == {0}
