"""Text quality: a regularised quadratic discriminant over statistics of whole documents.

Every document becomes a short vector of statistics on a log scale: shares of kinds of characters,
word lengths, repetition. Good and poor documents each get a normal distribution of their own, whose
covariance is shrunk towards that of all labelled documents and towards its diagonal, so that few
labels suffice. A document's score follows from the difference of its two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.tables import written
from airlag.llm.words import text_chunks, word_fingerprints

STATISTICS = ("length", "letters", "capitals", "digits", "white_space", "lines", "sentence_marks", "other_marks",
              "repeated_bytes", "word_length", "distinct_words", "repeated_words")
THRESHOLD = 0.3
#: How far a class covariance moves towards the pooled one, and then towards its own diagonal.
TO_POOLED, TO_DIAGONAL = 0.1, 0.05


def _byte_kinds() -> dict[str, np.ndarray]:
    code = np.arange(256)
    capitals = (code >= 65) & (code <= 90)
    letters = capitals | (code >= 97) & (code <= 122) | (code >= 128)
    digits = (code >= 48) & (code <= 57)
    space = np.isin(code, [9, 10, 11, 12, 13, 32])
    sentence = np.isin(code, np.frombuffer(b".,;:?!'\"()-", np.uint8))
    return {"letters": letters, "capitals": capitals, "digits": digits, "white_space": space, "lines": code == 10,
            "sentence_marks": sentence, "other_marks": ~(letters | digits | space | sentence)}


_KINDS = _byte_kinds()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of `STATISTICS` for each whole text, as logarithms; a null text counts as empty."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, last, data, offsets in text_chunks(texts):
        size = np.diff(offsets).astype(float)

        def total(marks: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(marks))[bounds])

        again = np.zeros(len(data), dtype=bool)
        again[1:] = (data[1:] == data[:-1]) & ~_KINDS["letters"][data[1:]]
        words, bounds = word_fingerprints(data, offsets)
        n_words, of = np.diff(bounds), np.repeat(np.arange(last - first), np.diff(bounds))
        place = np.lexsort((words, of))
        new = np.ones(len(words), dtype=bool)
        new[1:] = (words[place][1:] != words[place][:-1]) | (of[1:] != of[:-1])
        distinct = np.bincount(of[new], minlength=last - first)
        same = np.zeros(len(words), dtype=bool)
        same[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        kinds = [total(marks[data]) for marks in _KINDS.values()]
        solid = size - kinds[list(_KINDS).index("white_space")]
        shares = [*((kind + 0.5) / (size + 10) for kind in kinds), (total(again) + 0.5) / (size + 10)]
        # Long texts repeat words more often; the ratio of logarithms hardly depends on the length.
        richness = np.log(distinct + 1) / np.log(n_words + 2)
        columns = [size + 10, *shares, (solid + 5) / (n_words + 1), richness, (total(same, bounds) + 0.5) / (n_words + 10)]
        out[first:last] = np.log(np.stack(columns, axis=1) + 1e-9)
    return out


def document_statistics(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) for every row: its whole text's `STATISTICS` as an array. Other columns are ignored."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column(1)).astype(np.float32)
            places = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(places, rows.ravel())],
                                             names=["id", "statistics"])

    found = texts.select(F.col(id_col).cast("long"), text_col).mapInArrow(measure, "id long, statistics array<float>")
    return found.withColumnRenamed("id", id_col)


def _matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy(zero_copy_only=False).reshape(len(statistics), -1).astype(float)


@dataclass(frozen=True)
class QualityModel:
    """For label 0 and label 1: the mean, the inverse Cholesky factor of the covariance, and the log-density's constant."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        log_density = [c - 0.5 * np.square((statistics - mean) @ inverse.T).sum(axis=1)
                       for mean, inverse, c in zip(self.means, self.inverse_factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, to_pooled: float = TO_POOLED,
        to_diagonal: float = TO_DIAGONAL) -> QualityModel:
    """Fit the two distributions from each label's row count, sums and sums of products of the statistics.

    A label without rows gets the distribution of the other, so that only the label counts decide.
    """
    size = sums.shape[1]
    share = np.maximum(counts, 1)[:, None]
    means = np.where(counts[:, None] > 0, sums / share, sums.sum(axis=0) / max(1, counts.sum()))
    inside = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = inside.sum(axis=0) / max(1, counts.sum()) + 1e-4 * np.eye(size)
    factors, constants = [], []
    for k in (0, 1):
        own = inside[k] / counts[k] if counts[k] > size else pooled
        own = (1 - to_pooled) * own + to_pooled * pooled
        own = (1 - to_diagonal) * own + to_diagonal * np.diag(np.diag(own))
        factor = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log((counts[k] + 0.5) / (counts.sum() + 1)) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(factors), np.array(constants))


def learn_quality(statistics: DataFrame, labels: DataFrame, label_col: str = "quality", key: str = "doc_id") -> QualityModel:
    """Fit the model on all rows of `statistics` whose `key` has a label 0 or 1 in `labels`.

    Tasks add up their rows, so the driver receives a few hundred sums whatever the number of
    labels. A key labelled twice counts with its greater label; repeated documents count each time.
    If only one label occurs, every score is near 0 or 1 accordingly; without any it is 0.5.
    """
    known = (labels.select(F.col(key).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
        for batch in batches:
            rows, label = _matrix(batch.column(1)), batch.column(0).to_numpy()
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            for k in (0, 1):
                total[k] += rows[label == k].T @ rows[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    rows = statistics.select(F.col(key).alias("id"), "statistics").join(known, "id").select("label", "statistics")
    found = rows.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(2 * (1 + len(STATISTICS)) ** 2)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    total = total.reshape(2, 1 + len(STATISTICS), -1)
    return fit(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def score_quality(statistics: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """(id, score) for every row of `document_statistics`: the probability of label 1.

    Null, empty and blank texts are scored by their statistics too: they are short, without letters.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(_matrix(batch.column(1))))],
                                             names=["id", "score"])

    return statistics.select(id_col, "statistics").mapInArrow(score, "id long, score double").toDF(id_col, "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled four fifths that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    statistics = written(document_statistics(docs), "statistics")  # texts are read once, and never shuffled
    model = learn_quality(statistics, labels.where(~held_out))
    return score_quality(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
