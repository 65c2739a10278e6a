"""Toxicity scores: subword embeddings averaged over a text into a linear softmax.

Every character n-gram of a word has an embedding (shared by hash buckets), so a misspelt or
inflected insult that was never seen still shares most of its embeddings with known ones. The
embeddings and the softmax layer are trained together in numpy. As the layer is linear, the
trained model folds into one weight per bucket, which is all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.grams import code_point_chunks, gram_buckets, sums_by_text
from airlag.llm.tables import bounded_sample

SIZES = (3, 4, 5, 6)
BITS = 18
THRESHOLD = 0.7
#: Texts trained on, of each label: training runs in one task, so its input has a fixed bound.
TEXTS_PER_LABEL = 2500
DIMENSIONS = 4
EPOCHS = 12
BATCH_TEXTS = 64
LEARNING_RATE = 3.0
#: N-grams in fewer texts of the sample say nothing that carries over, and get no weight.
LEAST_TEXTS = 5
#: Insults are a small part of a text, so averages differ little; this factor restores the scale.
AVERAGE_SCALE = 150.0
#: Texts of less n-gram weight than this (about ten words) are averaged as if they had as much.
LEAST_WEIGHT = 300.0


@dataclass(frozen=True)
class ToxicityModel:
    """For each n-gram bucket: its weight in a text's average, and what it adds to the log-odds per weight."""

    gram_weights: np.ndarray
    log_odds: np.ndarray
    offset: float


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its n-gram buckets and their shares of the text."""
    for batch in batches:
        labels = batch.column(0)
        for first, last, points, starts in code_point_chunks(batch.column(1)):
            grams = list(gram_buckets(points, SIZES, BITS))
            ends, buckets, shares = np.append(starts[1:], len(points)), [], []
            for start, end in zip(starts, ends):
                found, counts = np.unique(np.concatenate([b[start:end][inside[start:end]] for b, inside in grams]
                                                         or [np.zeros(0, np.uint32)]), return_counts=True)
                buckets.append(found.astype(np.int32))
                shares.append((counts / max(1, counts.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [labels.slice(first, last - first), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], names=["label", "buckets", "shares"])


def train(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray]) -> ToxicityModel:
    """Train embeddings and softmax layer by gradient descent on minibatches in a fixed random order."""
    texts = np.bincount(np.concatenate(buckets), minlength=1 << BITS)
    gram_weights = np.where(texts >= LEAST_TEXTS, np.log((len(labels) + 1) / (texts + 1)), 0).astype(np.float32)
    for i, bucket in enumerate(buckets):
        share = shares[i] * gram_weights[bucket]
        buckets[i], shares[i] = bucket[share > 0], share[share > 0] * np.float32(AVERAGE_SCALE / max(share.sum(), 1e-9))
    random = np.random.default_rng(5)
    embedding = random.normal(0, 0.1, (DIMENSIONS, 1 << BITS)).astype(np.float32)
    layer = random.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(LEARNING_RATE * (1 - epoch / EPOCHS))
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // BATCH_TEXTS)):
            which, share = np.concatenate([buckets[i] for i in rows]), np.concatenate([shares[i] for i in rows])
            of = np.repeat(np.arange(len(rows)), [len(buckets[i]) for i in rows])
            average = np.stack([np.bincount(of, share * e[which], len(rows)) for e in embedding], axis=1)
            logits = average @ layer + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error = (error / len(rows)).astype(np.float32)
            back = error @ layer.T
            for k in range(DIMENSIONS):
                embedding[k] -= rate * np.bincount(which, share * back[of, k], 1 << BITS).astype(np.float32)
            # The layer sees every text, an embedding only those with its n-grams: it needs smaller steps.
            layer -= rate * np.float32(0.01) * (average.T @ error).astype(np.float32)
            bias -= rate * np.float32(0.01) * error.sum(axis=0)
    log_odds = (layer[:, 1] - layer[:, 0]) @ embedding * np.float32(AVERAGE_SCALE)
    return ToxicityModel(gram_weights, log_odds.astype(np.float32), float(bias[1] - bias[0]))


def _train_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, buckets, shares = [], [], []
    for batch in batches:
        labels += batch.column(0).to_pylist()
        buckets += [b.values.to_numpy() for b in batch.column(1)]
        shares += [s.values.to_numpy() for s in batch.column(2)]
    if len(set(labels)) == 2:
        model = train(np.array(labels), buckets, shares)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.gram_weights.tobytes()]), pa.array([model.log_odds.tobytes()]), pa.array([model.offset]),
             pa.array([labels.count(1)]), pa.array([labels.count(0)])],
            names=["gram_weights", "log_odds", "offset", "toxic", "clean"])


def learn_toxicity(texts: DataFrame, labels: DataFrame, label_col: str = "toxic", text_col: str = "text",
                   key: str = "doc_id", per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit the model on about `per_label` texts of each label 0 and 1 (all, where there are fewer).

    Rows of `texts` and `labels` belong together by `key`, which also chooses the sample. Texts
    without a label, null texts and repeated rows are left out. If only one label occurs, the model
    gives every text the same score: the share of toxic texts.
    """
    texts = texts.select(F.col(key).alias("key"), F.col(text_col).alias("text")).where("text is not null")
    known = labels.select(F.col(key).alias("key"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    # Chosen by key before any text is read, so that only the chosen texts are moved.
    known = known.join(texts.select("key"), "key", "left_semi").groupBy("key").agg(F.max("label").alias("label")).persist()
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = float(np.log((toxic + 0.5) / (clean + 0.5)))
    chosen = F.broadcast(bounded_sample(known, "key", per_label, per="label"))
    sample = texts.join(chosen, "key").dropDuplicates(["key"]).select("label", "text")
    trained = (sample.mapInArrow(_bags, "label int, buckets array<int>, shares array<float>").repartition(1)
               .mapInArrow(_train_task, "gram_weights binary, log_odds binary, offset double, toxic long, clean long")
               .first())
    known.unpersist()
    if trained is None:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32), odds)
    # The sample holds other shares of the labels than the table does.
    offset = trained["offset"] + odds - float(np.log(trained["toxic"] / trained["clean"]))
    return ToxicityModel(np.frombuffer(trained["gram_weights"], dtype=np.float32),
                         np.frombuffer(trained["log_odds"], dtype=np.float32), offset)


def toxicity_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of each whole text being toxic."""
    added, out = model.gram_weights * model.log_odds, np.zeros(len(texts))
    for first, last, points, starts in code_point_chunks(texts):
        total, weight = np.zeros(last - first), np.zeros(last - first)
        for buckets, inside in gram_buckets(points, SIZES, BITS):
            total += sums_by_text(added[buckets] * inside, starts)
            weight += sums_by_text(model.gram_weights[buckets] * inside, starts)
        odds = total / np.maximum(weight, LEAST_WEIGHT) + model.offset
        out[first:last] = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return out


def score_toxicity(texts: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row: the probability that the whole text is toxic.

    Null and empty texts, and texts without letters or digits, get the model's offset alone, a
    score near the share of toxic texts. Other columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(toxicity_scores(batch.column(1), shared.value))],
                                             names=["id", "score"])

    return texts.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, "id long, score double").toDF(id_col, "score")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, whose texts score below the threshold."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(toxicity_scores(batch.column(place), shared.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """The third of documents that no toxicity model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that have a toxicity label and are not held out."""
    return learn_toxicity(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and whether it reaches the threshold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
