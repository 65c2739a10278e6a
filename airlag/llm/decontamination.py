"""Benchmark items inside documents, found by SimHash fingerprints of item-sized windows.

Every item gives four probes: the fingerprints of its first and of its last words, as many as each
of the two largest window sizes that fit. Every place of every document gives a fingerprint for
each window size, from running sums over the bits of its shingle hashes, unless more than half of
the window's shingles are in no item: such a place can't reach the similarity. Fingerprints of 64 bits
are split into four blocks: two that differ in at most `RADIUS` = 15 bits differ in at most three in
some block. An index lists the probes by every value within one bit of each of their blocks, and is
looked up by every value within two bits of a place's blocks. That misses none of them, and a place is
only compared with the one probe in 25 that is so near in some block. Places found this way are verified: the document's shingles there, as many as the item has,
must have a weighted Jaccard similarity with the item's of at least 0.8.

Items of 19 to 141 shingles with as many words replaced as that similarity allows were out of reach
of all their probes in at most 0.05 % of cases (simulated, 2,000 copies of each length).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.words import shingle_fingerprints, text_chunks, word_fingerprints

WIDTH = 5
RADIUS = 15
LEAST_SIMILARITY = 0.8
SIZE_RATIO = 1.5  # between neighbouring window sizes
#: Items compared in one pass over the documents, with an index of about 25 MB; more take several passes.
ITEMS_PER_PASS = 20_000
#: Text fingerprinted at a time: its running sums then fit the processor's cache.
BLOCK_BYTES = 1 << 16
#: Size of the table that tells which shingles may be in an item, looked up by their last bits.
KNOWN = 1 << 23
#: Places looked up at a time.
LOOKUPS = 2048

_PUNCTUATION = np.arange(256, dtype=np.uint8)
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = 32
_NEAR = [np.array([sum(1 << i for i in bits) for n in range(most + 1) for bits in combinations(range(16), n)], dtype=np.uint16)
         for most in range(3)]  # which bits may differ, by their greatest number


def item_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, shingles of five words, their offsets by text), without case and ASCII punctuation."""
    for first, _, data, offsets in text_chunks(pc.utf8_lower(texts), BLOCK_BYTES):
        yield first, *shingle_fingerprints(*word_fingerprints(_PUNCTUATION[data], offsets), WIDTH)


def sim_hashes(shingles: np.ndarray, size: int, ones: np.ndarray | None = None,
               places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The fingerprint of every `size` consecutive shingles, or of those at `places`: each bit as in most of them."""
    ones = bit_sums(shingles, size) if ones is None else ones
    return np.packbits(ones[size:][places] - ones[:-size][places] > size // 2, axis=1).view(np.uint64)[:, 0]


def likely_places(held: np.ndarray, size: int) -> np.ndarray:
    """Where at least half of `size` consecutive shingles may be in an item; `held` counts those before each place.

    An item has less than 1.5 ** 2 times as many shingles as its probes. At a similarity of 0.8 at most
    a fifth of them are missing in the document, which is less than half of a probe's.
    """
    return np.flatnonzero(2 * (held[size:] - held[:-size]) >= size)


def bit_sums(shingles: np.ndarray, largest: int) -> np.ndarray:
    """How many of the shingles before each place have each bit set.

    The sums wrap around in the smallest type whose differences are right for `largest` shingles.
    """
    sums = np.zeros((len(shingles) + 1, 64), dtype=np.min_scalar_type(largest))
    np.cumsum(np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=sums.dtype, out=sums[1:])
    return sums


@dataclass
class Probes:
    """Fingerprints of one window size, the items they belong to and where they start in them."""

    size: int
    prints: np.ndarray
    items: np.ndarray
    starts: np.ndarray

    def __post_init__(self):
        self.index = []
        for values in self.prints.view(np.uint16).reshape(-1, 4).T:
            near = (values[:, None] ^ _NEAR[1]).ravel()
            order = np.argsort(near, kind="stable")
            self.index.append((np.searchsorted(near[order], np.arange((1 << 16) + 1)), order // len(_NEAR[1])))

    def sharing(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, probe) of all pairs that differ in at most three bits of some block; a pair may come repeatedly."""
        places, probes = [], []
        for (starts, listed), values in zip(self.index, prints.view(np.uint16).reshape(-1, 4).T):
            near = (values[:, None] ^ _NEAR[2]).ravel().astype(np.int64)
            first, sizes = starts[near], starts[near + 1] - starts[near]
            before = np.cumsum(sizes) - sizes
            probes.append(listed[np.repeat(first - before, sizes) + np.arange(sizes.sum())])
            places.append(np.repeat(np.arange(len(near)) // len(_NEAR[2]), sizes))
        return np.concatenate(places), np.concatenate(probes)

    def matches(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(place, probe) of all fingerprints within the radius, by place."""
        for first in range(0, len(prints), LOOKUPS):
            part = np.ascontiguousarray(prints[first: first + LOOKUPS])
            places, probes = self.sharing(part)
            near = np.bitwise_count(part[places] ^ self.prints[probes]) <= RADIUS
            for pair in np.unique(places[near] * len(self.prints) + probes[near]).tolist():
                yield first + pair // len(self.prints), pair % len(self.prints)


def make_probes(items: list[np.ndarray]) -> list[Probes]:
    """Probes of all items, given as their shingles, by window size."""
    sizes, by_size = [1], {}
    while sizes[-1] < max(map(len, items), default=0):
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * SIZE_RATIO)))
    for number, shingles in enumerate(items):
        if len(shingles):
            for size in [s for s in sizes if s <= len(shingles)][-2:]:
                for start in {0, len(shingles) - size}:
                    by_size.setdefault(size, []).append((sim_hashes(shingles[start: start + size], size)[0], number, start))
    return [Probes(size, *(np.array(column) for column in zip(*found))) for size, found in sorted(by_size.items())]


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    a, b = Counter(one.tolist()), Counter(other.tolist())
    return (a & b).total() / max((a | b).total(), 1)


def _find(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    item_ids, items, probes = shared.value
    known = np.zeros(KNOWN, dtype=bool)
    for shingles in items:
        known[shingles % KNOWN] = True
    for batch in batches:
        ids, found = batch.column(0), {}
        for first, shingles, offsets in item_shingles(batch.column(1)):
            held, ones, seen = np.concatenate([[0], np.cumsum(known[shingles % KNOWN])]), None, set()
            for group in probes:
                places = likely_places(held, group.size)
                if not len(places):
                    continue
                ones = bit_sums(shingles, max(group.size for group in probes)) if ones is None else ones
                for at, probe in group.matches(sim_hashes(shingles, group.size, ones, places)):
                    place, item = int(places[at]), int(group.items[probe])
                    row = int(np.searchsorted(offsets, place, side="right")) - 1
                    start = max(int(offsets[row]), place - int(group.starts[probe]))
                    end = min(int(offsets[row + 1]), start + len(items[item]))
                    key, tried = (first + row, item), (start, item)
                    if tried in seen:
                        continue
                    seen.add(tried)
                    best, alike = found.get(key, (0, 0)), similarity(shingles[start:end], items[item])
                    if alike >= LEAST_SIMILARITY and (alike, -(start - int(offsets[row]))) > (best[0], -best[1]):
                        found[key] = alike, start - int(offsets[row])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array([row for row, _ in found], pa.int64())),
             pa.array([item_ids[item] for _, item in found], pa.int64()),
             pa.array([alike for alike, _ in found.values()], pa.float64()),
             pa.array([place for _, place in found.values()], pa.int64())], names=["id", "item", "similarity", "word"])


def find_benchmark_items(texts: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item_id, similarity, word) for each item that a text contains: its best place, counted in words.

    Of equally similar places the first counts. An item of fewer than five words is one shingle and is found only as a whole text. Null and
    empty texts and items match nothing. Repeated rows of either table are each compared. Other
    columns are ignored. An empty benchmark gives no rows.
    """
    spark, rows = texts.sparkSession, texts.select(F.col(id_col).cast("long"), text_col)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text <> ''")
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], "id long, item long, similarity double, word long")
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow()
        shingles = [s[offsets[i]: offsets[i + 1]] for _, s, offsets in item_shingles(part["text"])
                    for i in range(len(offsets) - 1)]
        shared = spark.sparkContext.broadcast((part["item"].to_pylist(), shingles, make_probes(shingles)))
        found = found.union(rows.mapInArrow(partial(_find, shared=shared), found.schema))
    return found.toDF(id_col, item_col, "similarity", "word")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
