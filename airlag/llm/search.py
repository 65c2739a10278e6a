"""Ranked search: the documents that match a set of queries best, by weighted terms.

One pass over the texts writes an index of the terms that the queries use. It is then searched in
blocks of documents. A block first gets its posting lists and the greatest contribution of every term.
For pairs of terms that occur together in a query, their posting lists are also intersected, and the
greatest joint contribution is kept: seldom is one document best for both terms, so the pair's bound
is tighter than the sum of the two. A query then takes its pairs in falling order of these bounds, and
stops looking at further documents, and then at further terms of a document, as soon as the bounds
left cannot lift them among the best found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.llm.tables import written
from airlag.llm.words import text_chunks, word_fingerprints

BEST = 20
QUERIES_AT_ONCE = 5000  # queries answered in one pass over the documents; their terms are broadcast

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; the rest separates them.
_TERMS = np.arange(256, dtype=np.uint8)
_TERMS[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")


@dataclass(frozen=True)
class Query:
    """A query's terms as places in the vocabulary, how often it holds each, in pairs that are bounded together."""

    key: int
    pairs: list[tuple[int, int, int, int]]  # term, times, other term (-1: none), times


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, fingerprints of all terms, offsets of each text's terms)"""
    for first, last, data, offsets in text_chunks(texts):
        yield first, last, *word_fingerprints(_TERMS[data], offsets)


def _index(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, size, terms, counts): each document's number of terms, and which of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, last, terms, bounds in _terms(batch.column(1)):
                place = np.searchsorted(known, terms) % len(known)
                row = np.repeat(np.arange(last - first), np.diff(bounds))
                found, counts = np.unique((row * len(known) + place)[known[place] == terms], return_counts=True)
                offsets = np.searchsorted(found, np.arange(last - first + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(offsets, (found % len(known)).astype(np.int32)),
                     pa.ListArray.from_arrays(offsets, counts.astype(np.int32))], names=["id", "size", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        look_up, "id long, size long, terms array<int>, counts array<int>")


class Block:
    """Posting lists of some documents, with the greatest contribution of each term and of each pair of terms."""

    def __init__(self, index: pa.RecordBatch, weights: np.ndarray, documents: int, length: int,
                 pairs: set[tuple[int, int]]):
        """`documents` and `length` are the number of documents with terms and of all their terms, everywhere."""
        ids, sizes, terms, counts = index.columns
        self.ids = ids.to_numpy()
        damping = 75 + 25 * sizes.to_numpy() * documents // length
        row = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
        term, times = (column.flatten().to_numpy().astype(np.int64) for column in (terms, counts))
        place = np.argsort(term, kind="stable")  # within a term, documents stay in order
        self.rows = row[place]
        self.gains = (weights[term] * (1_000_000_000 * times // (1000 * times + 12 * damping[row])))[place]
        self.bounds = np.searchsorted(term[place], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        used = np.flatnonzero(np.diff(self.bounds))
        if len(used):
            self.most[used] = np.maximum.reduceat(self.gains, self.bounds[used])
        self.joint = self._joint_maxima(pairs)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents (as rows of the block, rising) that hold a term, and what it adds to their scores."""
        part = slice(self.bounds[term], self.bounds[term + 1])
        return self.rows[part], self.gains[part]

    def _joint_maxima(self, pairs: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """The greatest sum of two terms' contributions to one document, whether it holds both or one of them."""
        joint, spread, now = {}, np.zeros(len(self.ids), np.int64), None
        for one, other in sorted(pairs):
            if one != now:
                spread[:] = 0
                rows, gains = self.postings(one)
                spread[rows], now = gains, one
            rows, gains = self.postings(other)
            both = int((spread[rows] + gains).max()) if len(rows) else 0
            joint[one, other] = max(both, int(self.most[one]))
        return joint

    def bound(self, pair: tuple[int, int, int, int]) -> int:
        """What a pair can add to a score at most."""
        one, times, other, others = pair
        if other < 0:
            return times * int(self.most[one])
        both = min(times, others)
        return (both * self.joint[one, other] + (times - both) * int(self.most[one]) + (others - both) * int(self.most[other]))

    def best(self, query: Query, least: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents that can be among the `limit` best and score at least `least`."""
        pairs = sorted(((self.bound(pair), pair) for pair in query.pairs), reverse=True)
        to_come, scores, done = sum(bound for bound, _ in pairs), np.zeros(len(self.ids), np.int64), 0
        while done < len(pairs) and to_come >= max(1, least):
            bound, pair = pairs[done]
            for term, times in (pair[:2], pair[2:]):
                if term >= 0:
                    rows, gains = self.postings(term)
                    scores[rows] += times * gains
            to_come, done = to_come - bound, done + 1
            if len(scores) >= limit and scores.max() > max(to_come, least):
                least = max(least, int(np.partition(scores, -limit)[-limit]))
        rows = np.flatnonzero((scores > 0) & (scores + to_come >= least))
        scores = scores[rows]
        for bound, pair in pairs[done:]:
            for term, times in (pair[:2], pair[2:]):
                holders, gains = self.postings(term) if term >= 0 else (rows[:0], rows[:0])
                if len(holders):
                    place = np.searchsorted(holders, rows) % len(holders)
                    scores += np.where(holders[place] == rows, times * gains[place], 0)
            to_come -= bound
            keep = scores + to_come >= least
            rows, scores = rows[keep], scores[keep]
        return rows, scores


def _read_queries(queries: DataFrame, key: str, text_col: str) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]:
    """Each query's distinct term fingerprints with their counts, and the sorted fingerprints of all."""
    table = queries.select(F.col(key).cast("long"), text_col).distinct().toArrow()
    found = []
    for first, last, terms, bounds in _terms(table.column(1)):
        for row in range(first, last):
            found.append((table.column(0)[row].as_py(), *np.unique(terms[bounds[row - first]: bounds[row - first + 1]],
                                                                   return_counts=True)))
    return found, np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for _, terms, _ in found)]))


def _in_pairs(key: int, terms: np.ndarray, times: np.ndarray, weights: np.ndarray) -> Query:
    """Terms of similar weight are bounded together; those that every document holds add nothing and go."""
    order = [i for i in np.argsort(weights[terms], kind="stable") if weights[terms[i]] > 0]
    pairs = []
    for a, b in zip(order[::2], [*order[1::2], None][: len(order[::2])]):
        if b is None:
            pairs.append((int(terms[a]), int(times[a]), -1, 0))
        else:
            a, b = sorted((a, b), key=lambda i: terms[i])
            pairs.append((int(terms[a]), int(times[a]), int(terms[b]), int(times[b])))
    return Query(key, pairs)


def _search(docs: DataFrame, queries: DataFrame, limit: int, key: str, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    found, vocabulary = _read_queries(queries, key, text_col)
    result = f"{key} long, {id_col} long, score long"
    if not len(vocabulary):
        return spark.createDataFrame([], result)
    index = written(_index(docs, vocabulary, id_col, text_col), "terms")
    documents, length = index.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(vocabulary))
    frequency[holders["term"].to_numpy()] = holders["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    prepared = [_in_pairs(query, np.searchsorted(vocabulary, terms), times, weights) for query, terms, times in found]
    pairs = {(one, other) for query in prepared for one, _, other, _ in query.pairs if other >= 0}
    shared = spark.sparkContext.broadcast((prepared, pairs, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, pairs, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            if not batch.num_rows or not length:
                continue
            block = Block(batch, weights, documents, length, pairs)
            for i, query in enumerate(queries):
                ids, scores = best[i]
                rows, new = block.best(query, int(scores[-1]) if len(ids) == limit else 0, limit)
                if len(rows):
                    ids, scores = np.append(ids, block.ids[rows]), np.append(scores, new)
                    top = np.lexsort((ids, -scores))[:limit]
                    best[i] = ids[top], scores[top]
        for query, (ids, scores) in zip(queries, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query.key)), pa.array(ids), pa.array(scores)],
                                                 names=["key", "id", "score"])

    return index.mapInArrow(rank, "key long, id long, score long").toDF(key, id_col, "score")


def search(docs: DataFrame, queries: DataFrame, limit: int = BEST, key: str = "item_id", id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(key, rank, id, score) of the `limit` documents that score highest for each query, ranked from 1.

    Both tables have a text column; others are ignored. Equal scores are ranked by id. Documents
    without a common term of some weight are left out, so a query may have fewer results, and a null
    or empty query or an empty table none. Queries that are repeated whole count once; documents that
    are repeated count each time. Terms are compared by 64-bit fingerprints.
    """
    parts = -(-queries.count() // QUERIES_AT_ONCE) or 1
    found = None
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64(key, text_col), F.lit(parts)) == part)
        answers = _search(docs, some, limit, key, id_col, text_col)
        found = answers if found is None else found.unionByName(answers)
    best_first = Window.partitionBy(key).orderBy(F.col("score").desc(), id_col)
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= limit).select(
        key, "rank", id_col, "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
