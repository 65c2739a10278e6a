"""License scans against plain containment of word shingles, and how much of a text the bands keep."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from airlag.llm import licenses


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [w for w in re.split(r"[\x00-/:-@\[-`{-\x7f]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def contained(text: str | None, templates) -> set[str]:
    held, found = shingles(text), set()
    for name, some in templates.items():
        for template in map(shingles, some):
            share = len(template & held) / len(template)
            if share == 1 or len(template) > 60 and share >= 0.9:
                found.add(name)
    return found


def scan(spark, texts, **more) -> dict[int, set[str]]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string").repartition(4)
    found: dict[int, set[str]] = {}
    for r in licenses.find_licenses(docs, **more).collect():
        found.setdefault(r["doc_id"], set()).add(r["license"])
    return found


def test_notices_headers_identifiers_and_full_texts(spark):
    mit = licenses.TEMPLATES["MIT"][-1]
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU{} General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
    texts = [None, "", "MIT", "x RELEASED!! UNDER!! THE!! MIT!! LICENSE.!! y", "a " * 5000 + "Licensed under CC BY-NC 4.0.",
             "This work is licensed under the GNU General Public License, version 3.", "released under the moon",
             "// SPDX-License-Identifier: MIT\nint x;", "SPDX-License-Identifier: Apache-2.0", "The MIT License (MIT)",
             gpl.format("", 3), gpl.format("", 2), gpl.format(" Lesser", 3), f"Copyright (c) 2029 A. Writer\n\n{mit}\n\nTHE SOFTWARE IS PROVIDED",
             mit.replace("without limitation", "with no limit"), mit[: len(mit) // 2]]
    assert scan(spark, texts) == {3: {"MIT"}, 4: {"CC-BY-NC-4.0"}, 5: {"GPL-3.0"}, 7: {"MIT"}, 8: {"Apache-2.0"}, 9: {"MIT"},
                                  10: {"GPL-3.0"}, 11: {"GPL-2.0"}, 12: {"LGPL-3.0"}, 13: {"MIT"}, 14: {"MIT"}}


def test_results_match_plain_containment(spark):
    pick = random.Random(6)
    all_templates = [(name, text) for name, some in licenses.TEMPLATES.items() for text in some]
    texts = []
    for _ in range(400):
        words = pick.choice(all_templates)[1].split() + pick.choice(all_templates)[1].split() * pick.randrange(2)
        for _ in range(pick.choice([0, 0, 1, 2, len(words) // 20])):
            words[pick.randrange(len(words))] = pick.choice(["the", "License", "3", "other"])
        texts.append(" ".join(["some text"] * pick.randrange(3) + words + ["more"] * pick.randrange(3)))
    found = scan(spark, texts)
    expected = {i: names for i, t in enumerate(texts) if (names := contained(t, licenses.TEMPLATES))}
    assert found == expected and 100 < len(expected) < 400


def test_bands_keep_a_small_share_of_ordinary_text(spark, sf001):
    def bands(texts):
        hashes = texts.select(licenses.shingles("text").alias("hashes"))
        return hashes.select(F.explode(licenses.window_values("hashes")).alias("value")).select(licenses.band(F.col("value")).alias("band"))

    known = bands(spark.createDataFrame([(t,) for some in licenses.TEMPLATES.values() for t in some], "text string")).distinct()
    text = bands(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert text.join(known, "band", "left_semi").count() < 0.02 * text.count()


def test_own_templates_and_empty_tables(spark):
    templates = {"House": ["For use inside the house only"]}
    assert scan(spark, ["x for use inside the house only y", "for use inside the garden only"], templates=templates) == {0: {"House"}}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(empty).count() == 0
