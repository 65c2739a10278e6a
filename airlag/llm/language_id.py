"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.grams import code_point_chunks, gram_buckets, sums_by_text
from airlag.llm.tables import bounded_sample

SIZES = (1, 2, 3)
BITS = 15
UNDETERMINED = "und"
#: Texts learned from, of each language: enough for stable n-gram rates, whatever the table's size.
TEXTS_PER_LANGUAGE = 4000

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every n-gram bucket by language, and of each language."""

    languages: list[str]
    log_grams: np.ndarray  # (buckets, languages)
    log_languages: np.ndarray


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, last, points, starts in code_point_chunks(batch.column(1)):
            ends = np.append(starts[1:], len(points))
            for buckets, inside in gram_buckets(points, SIZES, BITS):
                for row in range(first, last):
                    part = slice(starts[row - first], ends[row - first])
                    total = totals.setdefault(languages[row], np.zeros(1 << BITS, np.int64))
                    total += np.bincount(buckets[part][inside[part]], minlength=1 << BITS)
    for language, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                          pa.array(total[used])], names=["language", "bucket", "n"])


def learn_languages(texts: DataFrame, language_col: str = "lang", text_col: str = "text", key: str = "doc_id",
                    per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on about `per_language` texts of each language (all, where there are fewer).

    Rows without a language or a text are left out. `key` only chooses the sample. The driver
    receives one count per language and n-gram bucket.
    """
    rows = texts.select(F.col(language_col).alias("language"), F.col(text_col).alias("text"), F.col(key).alias("key"))
    rows = rows.where("language is not null and text is not null")
    counts = (bounded_sample(rows, "key", per_language, per="language").select("language", "text")
              .mapInArrow(_count_grams, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    sizes = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    table = np.full((1 << BITS, len(languages)), 0.5)
    if counts.num_rows:
        place = {language: i for i, language in enumerate(languages)}
        column = np.array([place[x] for x in counts["language"].to_pylist()])
        table[counts["bucket"].to_numpy(), column] += counts["n"].to_numpy()
    weights = np.array([sizes[x] for x in languages], dtype=np.float64)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32),
                         np.log(weights / weights.sum()) if languages else weights)


def _identify(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = shared.value
    for batch in batches:
        for first, last, points, starts in code_point_chunks(batch.column(1)):
            scores = np.tile(model.log_languages, (last - first, 1))
            for buckets, inside in gram_buckets(points, SIZES, BITS):
                for i in range(len(model.languages)):
                    scores[:, i] += sums_by_text(model.log_grams[:, i][buckets] * inside, starts)
            known = np.array([bool(model.languages and _LETTER.search(t.as_py() or ""))
                              for t in batch.column(1).slice(first, last - first)])
            best = scores.argmax(axis=1) if model.languages else np.zeros(last - first, int)
            share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1) if model.languages else known * 0.0
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(names, pa.string()),
                                              pa.array(np.where(known, share, 0.0))], names=["id", "language", "score"])


def identify_languages(texts: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row: the likeliest learned language and its probability.

    A text that is null or has no letter gives `und` with score 0, and so does every text if no
    language was learned. Other columns are ignored; repeated rows are scored alike.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    found = texts.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        partial(_identify, shared=shared), "id long, language string, score double")
    return found.toDF(id_col, "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths of documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return (identify_languages(docs, model).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "lang_pred", "score"))
