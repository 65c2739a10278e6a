"""Document quality: held-out accuracy, the statistics against a plain count, and odd rows. Texts are made up."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airlag.llm import quality


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert len(found) > 50
    for label in (0, 1):
        rows = [r["predicted"] == label for r in found if r["quality"] == label]
        assert sum(rows) >= 0.95 * len(rows)


def test_statistics_match_a_plain_count():
    texts = [None, "", "a b a a\nTen 10!! é,", "one"]
    found = np.exp(quality.text_statistics(pa.array(texts * 3)))
    named = dict(zip(quality.STATISTICS, found[2]))
    size = len(texts[2].encode())
    expected = {"length": size + 10, "letters": 9.5 / (size + 10), "capitals": 1.5 / (size + 10), "digits": 2.5 / (size + 10),
                "white_space": 6.5 / (size + 10), "lines": 1.5 / (size + 10), "sentence_marks": 3.5 / (size + 10),
                "other_marks": 0.5 / (size + 10), "repeated_bytes": 1.5 / (size + 10),
                "word_length": (size - 6 + 5) / 8, "distinct_words": math.log(6) / math.log(9), "repeated_words": 1.5 / 17}
    assert set(expected) == set(named)
    assert all(math.isclose(named[k], v, rel_tol=1e-6) for k, v in expected.items()), (named, expected)
    assert np.allclose(found[0], found[1]) and np.allclose(found[:4], found[4:8])


def test_scores_follow_the_normal_densities():
    random_ = np.random.default_rng(3)
    rows = [random_.normal(size=(400, 4)) @ random_.normal(size=(4, 4)) + k for k in (0, 2)]
    whole = [np.hstack([np.ones((400, 1)), r]) for r in rows]
    total = np.array([r.T @ r for r in whole])
    model = quality.fit(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:], to_pooled=0, to_diagonal=0)
    point, logs = rows[0][:5], []
    for r in rows:
        covariance, away = np.cov(r.T, bias=True), point - r.mean(axis=0)
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away) - 0.5 * np.linalg.slogdet(covariance)[1])
    assert np.allclose(model.scores(point), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_odd_rows_and_missing_labels(spark):
    texts = [None, "", " \n ", "word", "word", "long text. " * 20_000, "größer 日本語 \x00 🎉"]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, statistics string, score double")
    statistics = quality.document_statistics(docs)
    none = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    ones = none.withColumn("quality", F.lit(1)).union(none)
    for labels, low, high in ((none, 0.5, 0.5), (ones, 0.9, 1.0), (ones.limit(0), 0.5, 0.5)):
        scores = [r["score"] for r in quality.score_quality(statistics, quality.learn_quality(statistics, labels)).collect()]
        assert len(scores) == 7 and all(low <= s <= high for s in scores)
    assert quality.document_statistics(docs.limit(0)).count() == 0
