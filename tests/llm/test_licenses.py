"""Licence notices as they stand in source files, and notices with changed words."""

from silverline.llm import licenses

# File headers written for this test, in the usual wordings with the usual small changes.
HEADERS = {
    "GPL-3.0 (header)": """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version.""",
    "LGPL-2.1 (header)": """ * FFthing is free software; you can redistribute it and/or
        * modify it under the terms of the GNU Lesser General Public
        * License as published by the Free Software Foundation; either
        * version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0 (header)": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version.""",
    "MPL-2.0 (header)": """/* This Source Code Form is subject to the terms of the Mozilla Public
        * License, v. 2.0. If a copy of the MPL was not distributed with this
        * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
    "BSD (reference)": """// Copyright 2015 The Thing Authors. All rights reserved.
        // Use of this source code is governed by a BSD-style
        // license that can be found in the LICENSE file.""",
}


def test_usual_headers(spark):
    docs = spark.createDataFrame([(k, f"int a;\n{v}\nint b;") for k, v in HEADERS.items()], "doc_id string, text string")
    found = licenses.find_licenses(docs).collect()
    assert sorted((r.id, r.license) for r in found) == sorted((k, k) for k in HEADERS)


def test_full_text(spark):
    text = licenses.standard_templates()["MPL-2.0 (text)"].replace("Contributor", "Author")
    docs = spark.createDataFrame([(1, f"Terms of use. {text}")], "doc_id long, text string")
    assert "MPL-2.0 (text)" in {r.license for r in licenses.find_licenses(docs).collect()}


def test_any_changed_word_that_leaves_a_triple(spark):
    words = "released under the mit license".split()
    changed = [" ".join([*words[:i], "other", *words[i + 1:]]) for i in (0, 1, 3, 4)]
    docs = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    found = licenses.find_licenses(docs, {"MIT": " ".join(words)}).collect()
    assert {r.id for r in found} == {0, 1, 2, 3}
