"""Licence notices in texts: a trained classifier of paragraphs, confirmed by templates."""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.llm.sampling import hashed_sample

WORD = re.compile(r"\w+")
FEATURES = 1 << 15

# Usual notices of each licence family; the classifier learns from variants of them.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.", "SPDX-License-Identifier: Apache-2.0",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements."],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.", "SPDX-License-Identifier: MIT", "License: MIT",
            "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL v2.", "SPDX-License-Identifier: GPL-2.0-only",
            "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPLv3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["Licensed under the GNU Lesser General Public License v2.1.", "SPDX-License-Identifier: LGPL-2.1-or-later", "Licensed under the LGPL.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "agpl": ["Licensed under the GNU Affero General Public License v3.", "SPDX-License-Identifier: AGPL-3.0-only", "Licensed under the AGPL.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause", "Released under the BSD license.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0",
            "Licensed under the Mozilla Public License 2.0."],
    "isc": ["Licensed under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "epl": ["SPDX-License-Identifier: EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"],
    "boost": ["SPDX-License-Identifier: BSL-1.0", "Distributed under the Boost Software License, Version 1.0."],
    "unlicense": ["SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain."],
    "creative-commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0", "SPDX-License-Identifier: CC0-1.0",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}

# Words that name a family; a notice with one of them is met only by texts with one.
NAMES = {"apache": {"apache"}, "mit": {"mit"}, "gpl": {"gnu", "gpl", "gplv2", "gplv3"}, "lgpl": {"lesser", "lgpl"}, "agpl": {"affero", "agpl"},
         "bsd": {"bsd"}, "mpl": {"mozilla", "mpl"}, "isc": {"isc"}, "epl": {"eclipse", "epl"}, "boost": {"boost", "bsl"},
         "unlicense": {"unlicense"}, "creative-commons": {"cc", "cc0", "creative"}}


def features(words: list[str]) -> np.ndarray:
    """Hashed single words and word pairs, each once."""
    return np.unique([zlib.crc32(g.encode()) % FEATURES for g in [*words, *map(" ".join, zip(words, words[1:]))]]).astype(np.int64)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


class ParagraphClassifier:
    """Multinomial logistic regression over sparse features; class 0 is unknown.

    A held-out half of the background paragraphs calibrates the unknown class:
    its bias rises until at most one in a thousand of them is taken for a licence.
    """

    def __init__(self, background: list[list[str]], rounds: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.families = ["unknown", *TEMPLATES]
        notices = [(words_of(t), self.families.index(f)) for f, ts in TEMPLATES.items() for t in ts]
        filler = np.array([w for p in background for w in p[:20]] or ["text"], dtype=object)
        rows = []
        for words, y in notices:
            for _ in range(40):  # words lost, others around
                kept = [w for w in words if rng.random() > 0.1]
                rows.append((list(rng.choice(filler, rng.integers(0, 4))) + kept + list(rng.choice(filler, rng.integers(0, 4))), y))
        rows += [(p, 0) for p in background[::2]] + [(list(rng.permutation(w)[:3]), 0) for w, _ in notices for _ in range(5)]
        data = [(features(w), y) for w, y in rows if w]
        self.weights, self.bias = np.zeros((FEATURES, len(self.families))), np.zeros(len(self.families))
        for turn in range(rounds):
            for i in rng.permutation(len(data)):
                x, y = data[i]
                step = self.probabilities(x)
                step[y] -= 1
                self.weights[x] -= 0.5 / (1 + turn) / np.sqrt(len(x)) * step
                self.bias -= 0.05 / (1 + turn) * step
        held = [self.logits(features(p)) for p in background[1::2] if p]
        if held:
            over = np.sort([z[1:].max() - z[0] for z in held])
            self.bias[0] += max(0.0, over[int(len(over) * 0.999)])

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.weights[x].sum(axis=0) / np.sqrt(max(len(x), 1)) + self.bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = self.logits(x)
        z = np.exp(z - z.max())
        return z / z.sum()


def word_pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


NOTICES = {family: [(word_pairs(words), NAMES[family].intersection(words)) for words in map(words_of, notices)] for family, notices in TEMPLATES.items()}
NOTICE_PAIRS = set().union(*(pairs for notices in NOTICES.values() for pairs, _ in notices))


def template_share(words: list[str], family: str) -> float:
    """The largest share of a notice's word pairs that the paragraph has."""
    own, named = word_pairs(words), not NAMES[family].isdisjoint(words)
    return max(len(own & pairs) / len(pairs) if named or not names else 0.0 for pairs, names in NOTICES[family])


def notices_in(text: str, known: ParagraphClassifier, confidence: float, agreement: float, most_lines: int = 4) -> list[tuple]:
    """``(first line, family, probability, share, text)`` of each notice, in order.

    Notices are often wrapped, so up to ``most_lines`` neighbouring lines are
    also scored as one paragraph. Of overlapping finds, the one closest to a known
    notice stays, then the shortest, then the first.
    """
    lines = text.split("\n")
    words = {}
    for n, line in enumerate(lines):
        found = words_of(line)
        if not NOTICE_PAIRS.isdisjoint(zip(found, found[1:])):  # else the line adds nothing to a notice
            words[n] = found
    finds = []
    for n in words:
        paragraph = []
        for end in range(n, n + most_lines):
            if end not in words:
                break
            paragraph = paragraph + words[end]
            p = known.probabilities(features(paragraph))
            best = int(p.argmax())
            if best and p[best] >= confidence and (share := template_share(paragraph, known.families[best])) >= agreement:
                finds.append((-share, end - n, n, known.families[best], float(p[best])))
    taken, out = set(), []
    for share, more, n, family, probability in sorted(finds):
        if taken.isdisjoint(range(n, n + more + 1)):
            taken.update(range(n, n + more + 1))
            out.append((n, family, probability, -share, "\n".join(lines[n:n + more + 1])))
    return sorted(out)


def trained_classifier(docs: DataFrame, sample: int = 2000, paragraphs: int = 8000) -> ParagraphClassifier:
    """A classifier fitted on variants of the known notices against other text: at most
    ``paragraphs`` lines of at most ``sample`` texts of up to 10,000 characters, chosen
    by hash, without those that resemble a notice."""
    chosen = hashed_sample(docs.where(F.length("text") <= 10_000).select("doc_id"), "doc_id", sample).distinct()
    texts = docs.select("doc_id", "text").where(F.length("text") <= 10_000).join(F.broadcast(chosen), "doc_id").limit(sample).toPandas()
    lines = [words_of(line) for text in texts.sort_values(["doc_id", "text"])["text"] for line in text.split("\n")]
    order = np.random.default_rng(5).permutation(len(lines))[:paragraphs]
    return ParagraphClassifier([lines[i] for i in order if lines[i] and all(template_share(lines[i], f) < 0.3 for f in TEMPLATES)])


def find_licences(docs: DataFrame, confidence: float = 0.5, agreement: float = 0.6) -> DataFrame:
    """One row per notice that states a licence: ``doc_id, paragraph`` (its first
    line, from 0), ``family, probability, template_share, text``.

    Every line of every whole text is scored, alone and with its neighbours; a
    prediction counts when the best notice of its family agrees. Null and empty
    texts have no rows; repeated rows are all reported.
    """
    known = trained_classifier(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(doc, *notice) for doc, text in zip(batch["doc_id"], batch["text"]) for notice in notices_in(text or "", known, confidence, agreement)]
            yield pd.DataFrame(out, columns=["doc_id", "paragraph", "family", "probability", "template_share", "text"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, paragraph int, family string, probability double, template_share double, text string")


def licence_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
