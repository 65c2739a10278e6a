"""Ranked search against scoring every document for every query. Texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airlag.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_score(docs: list[tuple], queries: list[tuple], limit: int) -> dict[int, list[tuple[int, int]]]:
    held = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in held]
    documents, length = sum(n > 0 for n in sizes), sum(sizes)
    frequency = Counter(term for _, c in held for term in c)
    best = {}
    for key, text in queries:
        scores = []
        for (i, counts), n in zip(held, sizes):
            score = 0
            for term in terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[term] + 1)))
                    damping = 75 + 25 * n * documents // length
                    score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * damping))
            if score:
                scores.append((-score, i))
        best[key] = [(i, -score) for score, i in sorted(scores)[:limit]]
    return {key: found for key, found in best.items() if found}


def ranked(df, key: str = "item_id") -> dict[int, list[tuple[int, int]]]:
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r[key], r["rank"])):
        found.setdefault(r[key], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(found[r[key]])
    return found


@pytest.mark.parametrize("limit,batch", [(20, 10_000), (3, 40)])
def test_results_match_scores_of_every_document(spark, limit, batch):
    pick = random.Random(limit)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "日本", "x9"]
    odds = [1 / (i + 1) for i in range(len(vocabulary))]  # few words are very common
    docs = [(i, "".join(w + pick.choice([" ", ", ", "\n", "_"]) for w in pick.choices(vocabulary, odds, k=pick.choice([1, 5, 50, 400]))))
            for i in range(600)]
    docs += [(1000 + i, docs[i][1]) for i in range(100)]  # ties
    docs += [(2000, None), (2001, ""), (2002, " .,\x7f"), (2003, "w1 " * 50_000)]
    queries = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 2, 9, 30])))) for i in range(40)]
    queries += [(50, "w1 W1 w1 w2"), (51, None), (52, "unknown"), (53, ""), (50, "w1 W1 w1 w2")]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
        found = ranked(search.search(rows, spark.createDataFrame(queries, "item_id long, text string"), limit))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == every_score(docs, queries, limit)


def test_queries_in_several_passes_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red stone"), (2, "blue stone"), (3, "green")], "doc_id long, text string")
    queries = spark.createDataFrame([(i, ("red", "blue", "stone")[i % 3]) for i in range(9)], "item_id long, text string")
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 4)
    found = ranked(search.search(docs, queries))
    assert {i: [d for d, _ in rows] for i, rows in found.items()} == {i: ([1], [2], [1, 2])[i % 3] for i in range(9)}
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0


def test_joint_bounds_are_tighter_than_separate_ones():
    pick = np.random.default_rng(4)
    held = [pick.choice(2, 1 + (i % 2), replace=False) for i in range(500)]
    counts = [pick.integers(1, 9, len(terms)) for terms in held]
    index = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(500)), pa.array([int(c.sum()) for c in counts]), pa.array(held, pa.list_(pa.int32())),
         pa.array(counts, pa.list_(pa.int32()))], names=["id", "size", "terms", "counts"])
    block = search.Block(index, np.array([900, 1000]), 500, 2000, {(0, 1)})
    scores = {(times, others): max(
        sum(int(n) * int(block.postings(t)[1][block.postings(t)[0] == i].sum()) for t, n in ((0, times), (1, others)))
        for i in range(500)) for times, others in ((1, 1), (3, 1))}
    assert block.bound((0, 1, 1, 1)) == scores[1, 1] < block.most[0] + block.most[1]
    assert scores[3, 1] <= block.bound((0, 3, 1, 1)) < 3 * block.most[0] + block.most[1]
