import random

from auditlake.llm import licences

GPL = "This work is licensed under the GNU General Public License, version 3."


def index(documents=1000):
    return licences.LicenceIndex(documents, {b"the": documents, b"of": documents, b"license": 20})


def test_base_phrases_equal_a_look_at_every_place():
    draw = random.Random(6)
    parts = ["cc", "by", "CC-by", "all", "rights", "reserved.", "general", "public", "License", "x", "é"]
    scan = index()
    for _ in range(1500):
        text = " ".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        words = licences.licence_words(text)
        places = [
            (i, label)
            for phrase, label in licences.BASE_PHRASES.items()
            for i in range(len(words))
            if b" ".join(words[i : i + len(phrase.split())]) == phrase.encode()
        ]
        found = scan.scan(text)
        assert found["n_base"] == len(places)
        assert found["first_word"] == min((i for i, _ in places), default=None)
        assert found["last_word"] == max((i for i, _ in places), default=None)
        assert found["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_notices_are_found_anywhere_and_need_their_phrase():
    scan = index()
    found = scan.scan(f"{'filler text of any kind ' * 5000}\n{GPL}\nReleased under the MIT License.")
    assert found["labels"] == "gpl,gpl-3.0,mit" and 0 < found["score"] <= 1
    assert scan.scan("Licensed under the Apache License, Version 2.0")["labels"] == "apache-2.0"
    assert scan.scan("the licensed public version of the general terms, 2 0")["labels"] == ""
    assert scan.scan(None) == scan.scan("") and scan.scan("")["n_words"] == 0


def test_rarities_come_from_all_documents(spark):
    rows = [(1, GPL), (1, GPL), (2, None), (3, ""), (4, "the end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scan = licences.corpus_index(docs)
    assert scan.rarity[b"gnu"] > scan.rarity[b"the"]
    labels = docs.select("doc_id", licences.licence_scan(docs["text"], scan).alias("f")).select("doc_id", "f.labels")
    assert sorted(map(tuple, labels.collect())) == [(1, "gpl,gpl-3.0")] * 2 + [(2, ""), (3, ""), (4, "")]
    assert licences.corpus_index(docs.limit(0)).scan(GPL)["labels"] == "gpl,gpl-3.0"


def test_usual_headers_and_identifiers_are_known():
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = {
        gnu.format(2): "gpl,gpl-2.0", gnu.format(3): "gpl,gpl-3.0", "# SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "Distributed under the Boost Software License, Version 1.0.": "bsl-1.0", "a fair copy of the license": "",
    }
    index = licences.LicenceIndex(100, {})
    assert {text: index.scan(text)["labels"] for text in cases} == cases
