"""License notices in small made-up texts, whole, changed, repeated and absent."""

import random

from tripyard.llm import licenses


def found(text):
    return [(x["license"], text[x["start"] : x["stop"]]) for x in licenses.scan(text.encode(), licenses.index_templates())]


def test_notices_are_found_with_their_place():
    for name, wordings in licenses.TEMPLATES.items():
        for wording in wordings:
            text = f"Été, some words before.\n{wording}. And some after."
            assert (name, wording) in found(text), wording


def test_changed_and_wrapped_notices():
    wording = licenses.TEMPLATES["MIT"][1]
    changed = wording.replace("free of charge", "free of any charge").replace("software", "program").replace(" ", "\n * ")
    assert found(f"/* {changed} */") == [("MIT", changed)]
    assert found("It is licensed under the terms of the contract.") == []
    assert found(f"{licenses.TEMPLATES['Apache-2.0'][0]} or {licenses.TEMPLATES['Apache-2.0'][0]}")[1][0] == "Apache-2.0"


def test_column_on_odd_rows(spark):
    wording = licenses.TEMPLATES["CC-BY-NC-4.0"][0]
    rows = [(1, None), (2, ""), (3, wording), (3, wording), (None, "the " * 50_000 + wording), (5, "no notice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r.n for r in docs.select(licenses.notices(docs.text).alias("n")).collect()]
    assert [len(n) for n in got] == [0, 0, 1, 1, 1, 0] and got[4][0].start == 200_000 and got[2][0].coverage == 1
    assert docs.limit(0).select(licenses.notices(docs.text)).count() == 0


def test_near_miss_notices_name_the_right_license():
    for text, names in {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "This work is licensed under the GNU General Public License, version 9.": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "Licensed under the MIT License or the Apache License, Version 2.0": ["MIT", "Apache-2.0"],
    }.items():
        assert [name for name, _ in found(text)] == names, text


def test_whole_texts_and_tags():
    for name, whole in licenses.whole_texts().items():
        got = licenses.scan(f"Some words.\n\n{whole}\n\nOther words.".encode(), licenses.index_templates())
        assert [(x["license"], x["coverage"]) for x in got] == [(name, 1)], name
        assert got[0]["stop"] - got[0]["start"] > 0.95 * len(whole.strip())
    assert found("# SPDX-License-Identifier: (ISC OR GPL-2.0-only WITH Classpath-exception-2.0)") == [("ISC", "ISC"), ("GPL-2.0", "GPL-2.0-only")]


def test_names_alone():
    for text, names in {
        "MIT License": ["MIT"],
        "License: MIT": ["MIT"],
        "Licensed under MIT": ["MIT"],
        "BSD 3-Clause License": ["BSD-3-Clause"],
        "Mozilla Public License 2.0": ["MPL-2.0"],
        "GNU Affero General Public License v3.0": ["AGPL-3.0"],
        "GPLv3": ["GPL-3.0"],
        "LGPL-2.1 or later": ["LGPL-2.1"],
        "CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "released under the GNU GPL version 3": ["GPL-3.0"],
        "Licensed under the Apache License, Version 2.0 or the MIT license": ["Apache-2.0", "MIT"],
        "He left MIT in 2019; Apache 2019 and GPL 12 are no licenses, nor is CC BY-SA 4.05.": [],
    }.items():
        assert [name for name, _ in found(text)] == names, text


def test_changed_whole_text():
    whole = licenses.whole_texts()["BSD-3-Clause"]
    words = whole.split(" ")
    changed = " ".join("altered" if i % 23 == 11 else w for i, w in enumerate(words) if i % 41 != 7)
    got = licenses.scan(f"Some words.\n\n{changed}\n\nOther words.".encode(), licenses.index_templates())
    assert [x["license"] for x in got] == ["BSD-3-Clause"] and 0.85 < got[0]["coverage"] < 1


def test_common_words_against_a_plain_version():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(7))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        matches, start, stop = licenses._common(a, b)
        assert matches == longest[-1][-1] and (not matches or 0 <= start < stop <= len(b))
