"""Licence notices as source files state them: wrapped, commented, shortened."""

import numpy as np
import pytest

from taskmetrics.llm.licences import ParagraphClassifier, find_licences, notices_in

HEADERS = [
    ("gpl", "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."),
    ("gpl", " * This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU General Public License\n * as published by the Free Software Foundation; either version 2"),
    ("gpl", "// SPDX-License-Identifier: GPL-2.0"), ("gpl", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    ("gpl", "This file is licensed under the GNU General Public License version 2."),
    ("lgpl", " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License v3.0"), ("lgpl", "# SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("agpl", "// This program is free software: you can redistribute it and/or modify\n// it under the terms of the GNU Affero General Public License as\n// published by the Free Software Foundation"),
    ("apache", " * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance with the License.\n * You may obtain a copy of the License at"),
    ("apache", "# Licensed to the Apache Software Foundation (ASF) under one or more\n# contributor license agreements.  See the NOTICE file distributed with"),
    ("apache", "Released under the Apache License 2.0"), ("apache", "// SPDX-License-Identifier: Apache-2.0"), ("apache", "This project is released under the Apache License, version 2.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"),
    ("bsd", "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."), ("bsd", "# SPDX-License-Identifier: BSD-3-Clause"),
    ("bsd", "Distributed under the BSD 3-Clause License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"),
    ("mit", "This software is released under the MIT License."), ("mit", "Licensed under the MIT license."), ("mit", "; SPDX-License-Identifier: MIT"),
    ("mpl", " - This Source Code Form is subject to the terms of the Mozilla Public\n - License, v. 2.0. If a copy of the MPL was not distributed with this"), ("mpl", "# SPDX-License-Identifier: MPL-2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"),
    ("epl", "* This program and the accompanying materials are made\n* available under the terms of the Eclipse Public License 2.0"),
    ("boost", "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("creative-commons", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."), ("creative-commons", "Text licensed under CC BY-SA 4.0"),
]
# Sentences made up for the test: near the wording of notices, but none of them.
OTHERS = ["The driver's license was issued under the terms of the old rules.", "This program is about free time and public libraries in the city.",
          "You may use this file or that one in source and binary forms.", "Permission to enter the building was hereby refused.",
          "He studied at MIT and was released early.", "SPDX-License-Identifier: LicenseRef-Acme-1.0", "Licensed under the terms of our company agreement.", ""]


@pytest.fixture(scope="module")
def known():
    rng = np.random.default_rng(2)
    words = "the of and a to in is was for on that with as it by this from at be which city old small water under terms time use".split()
    return ParagraphClassifier([list(rng.choice(words, 15)) for _ in range(2000)])


def test_most_headers_are_found_with_their_family(known):
    found = [{n[1] for n in notices_in(f"import x\n\n{text}\n\nother text\n", known, 0.5, 0.6)} for _, text in HEADERS]
    missed = [(family, got, text) for (family, text), got in zip(HEADERS, found) if family not in got]
    assert len(missed) <= 0.1 * len(HEADERS), missed


def test_other_sentences_are_left_alone(known):
    assert [t for t in OTHERS if notices_in(t, known, 0.5, 0.6)] == []


def test_notices_are_reported_once_by_their_first_line(spark):
    wrapped = HEADERS[14][1]
    rows = [(1, f"a b\n{wrapped}\nLicensed under the MIT license."), (2, None), (3, ""), (None, "Licensed under the MIT license."), (4, "plain words\n" * 50), (4, "plain words")]
    out = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["paragraph"], r["family"]) for r in out) == [(0, 0, "mit"), (1, 1, "bsd"), (1, 4, "mit")]
