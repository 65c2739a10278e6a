"""License notices in texts, found with DataFrame operations alone.

Texts and license templates are cut into windows of four words that overlap in three. Each window is
represented by its MinHash, the smaller hash of its two three-word shingles. The range of hashes is
divided into bands, and a text only keeps values from bands in which a template has one: fewer than one in
fifty for the templates below. A template is a candidate where at least half of its values are found.

A notice that stands whole in a text shares all of its windows, so it is always a candidate. A full license text of which a
tenth of the shingles is missing still is one: each missing shingle changes the values of two windows at most, a fifth in all.
Candidates are then verified by the share of their shingles that the whole text contains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.tables import written

SHINGLE = 3
WINDOW = 4
BANDS = 1 << 16
#: Notices and file headers must be whole: one word tells one license, or version, from another.
WHOLE_SHINGLES = 60
#: Full license texts have longer templates, and may differ a little: share of their shingles that must be found.
LEAST_CONTAINED = 0.9
LEAST_VALUES = 0.5

#: SPDX identifiers of common licenses and their usual notices, file headers and short full texts.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software."""],
    "ISC": [
        "Licensed under the ISC License", "SPDX-License-Identifier: ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause",
        """contributors may be used to endorse or promote products derived from this software without specific prior
        written permission"""],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    **{f"{short}GPL-{version}.0": [
        f"licensed under the GNU {name}General Public License, version {version}",
        f"SPDX-License-Identifier: {short}GPL-{version}.0",
        f"""under the terms of the GNU {name}General Public License as published by the Free Software Foundation, either
        version {version} of the License, or (at your option) any later version"""]
       for short, name, version in (("", "", 2), ("", "", 3), ("L", "Lesser ", 3), ("A", "Affero ", 3))},
    **{f"CC-{kind}-4.0": [f"Licensed under CC {kind} 4.0", f"SPDX-License-Identifier: CC-{kind}-4.0"]
       for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    "CC0-1.0": ["Released under CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
}


def shingles(text: Column | str) -> Column:
    """Hashes of every three consecutive words without case and ASCII punctuation; none for shorter texts."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-@\[-`{-\x7f]+"), lambda word: word != "")

    def of(words: Column) -> Column:
        hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(0)))

    return F.flatten(F.transform(F.array(words), of))  # names the words, so that they are split once


def window_values(hashes: str) -> Column:
    """The MinHash of every window of a text or template: the smaller of two neighbouring shingle hashes."""
    values = F.transform(hashes, lambda own, i: F.least(own, F.get(hashes, i + 1)))
    return F.slice(values, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - SHINGLE), F.least(F.size(hashes), F.lit(1))))


def band(value: Column) -> Column:
    return F.pmod(value, F.lit(BANDS)).cast("int")


def find_licenses(texts: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, license, contained) for each license of which a text contains a template.

    `contained` is the share of the best template's shingles in the text: 1, or at least 0.9 for
    templates of more than 60 shingles. Null and empty texts, and texts of fewer than three words,
    have no license. Repeated ids count as one text. Other columns are ignored. `templates` gives
    texts of at least four words by license; they are broadcast.
    """
    spark = texts.sparkSession
    rows = [(name, i, text) for name, some in templates.items() for i, text in enumerate(some)]
    known = (spark.createDataFrame(rows, "license string, number int, template string").withColumn("hashes", shingles("template"))
             .select("license", "number", F.array_distinct("hashes").alias("template_hashes"),
                     F.array_distinct(window_values("hashes")).alias("values")))
    known = written(known, "templates")
    used = np.zeros(BANDS, dtype=np.uint8)
    used[[r[0] for r in known.select(F.explode("values").alias("value")).select(band(F.col("value"))).collect()]] = 1
    in_use = F.lit(used.tobytes())

    docs = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    values = F.filter(window_values("hashes"), lambda value: F.substring(in_use, band(value) + 1, F.lit(1)) == F.lit(b"\x01"))
    shared = (docs.select("id", shingles("text").alias("hashes")).select("id", F.explode(F.array_distinct(values)).alias("value"))
              .join(F.broadcast(known.select("license", "number", F.size("values").alias("n"), F.explode("values").alias("value"))), "value"))
    found = (shared.groupBy("id", "license", "number", "n").agg(F.count_distinct("value").alias("found"))
             .where(F.col("found") >= LEAST_VALUES * F.col("n")).groupBy("id").agg(F.collect_list(F.struct("license", "number")).alias("candidates")))
    # Texts are chosen before they are cut into shingles again: few have a candidate.
    chosen = docs.join(written(found, "candidates"), "id").select("id", "candidates", shingles("text").alias("hashes"))
    contained = F.size(F.array_intersect("template_hashes", "hashes")) / F.size("template_hashes")
    least = F.when(F.size("template_hashes") > WHOLE_SHINGLES, LEAST_CONTAINED).otherwise(1.0)
    return (chosen.select("id", "hashes", F.inline("candidates")).join(F.broadcast(known), ["license", "number"])
            .withColumn("contained", contained).where(F.col("contained") >= least)
            .groupBy(F.col("id").alias(id_col), "license").agg(F.max("contained").alias("contained")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or contains."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
