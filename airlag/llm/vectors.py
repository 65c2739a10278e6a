"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the sphere, built as products of small random codes: a direction's parts
are code words, one from each code, so billions of filters need only a few hundred words. Every
vector is decoded to the list of all filters whose direction it exceeds by a threshold, part by
part, leaving out beginnings that can't reach the threshold any more. Two similar vectors share
most of their filters, unrelated ones hardly any.

Only ids and sketches of 64 bits travel to the filters. Each vector names two likely partners there,
the nearest and the one of the smallest id; these pairs, compared exactly, join nearly all of each
group. Whole vectors are then fetched for those that have a likely partner in another component, and
compared within their filters. At last the links in each component are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlag.llm.components import connected_components, local_forest
from airlag.llm.tables import crossed_blocks, rows_among, whole_groups, written
from airlag.operators.joins import join_small_side

#: Most of the pairs at the least cosine that may share no filter. A pair shares none of one code with a
#: probability of 0.25 among 10,000 vectors and 0.36 among a million (measured), so these take 5 and 7 codes.
MOST_MISSED = 0.001
TRIAL_PAIRS = 2000  # random pairs that this probability is estimated from
FILTERS_PER_CODE = 8  # that a vector passes on average
VECTORS_PER_FILTER = 40  # on average: more vectors get more filters, with smaller caps
LARGEST_CODE = 4096
BLOCK_ROWS = 1024
LEAST_COSINE = 0.95
SKETCH_BITS = 64
#: Sketches of a pair at the least cosine differ in 6.5 bits on average, in more than this with a probability of 0.0002.
MOST_UNEQUAL = 16
PARTNERS = "block long, id long, sketch long, side int, crossed boolean, unequal long, near long, low long"


@dataclass(frozen=True)
class ProductCode:
    """Random code words for each part of the dimensions, and how far a vector must reach along a filter."""

    rotation: np.ndarray
    codes: list[np.ndarray]
    threshold: float

    def filters(self, vector: np.ndarray) -> np.ndarray:
        """Numbers of all filters whose direction the unit vector exceeds."""
        parts = np.split(self.rotation @ vector, np.cumsum([code.shape[1] for code in self.codes[:-1]]))
        products = [code @ part for code, part in zip(self.codes, parts)]
        later = np.cumsum([0, *[p.max() for p in products[:0:-1]]])[::-1]  # what the parts after each can still add
        sums, numbers = np.zeros(1), np.zeros(1, dtype=np.int64)
        for product, most in zip(products, later):
            sums = (sums[:, None] + product).ravel()
            numbers = (numbers[:, None] * len(product) + np.arange(len(product))).ravel()
            reach = sums + most >= self.threshold
            sums, numbers = sums[reach], numbers[reach]
        return numbers


def product_code(vectors: int, dimensions: int, seed: int) -> ProductCode:
    """A code with enough filters for so many vectors of so many dimensions (four or more)."""
    random = np.random.default_rng(seed)
    filters = max(1000.0, vectors * FILTERS_PER_CODE / VECTORS_PER_FILTER)
    parts = max(2, math.ceil(math.log(filters) / math.log(LARGEST_CODE)))
    words = math.ceil(filters ** (1 / parts))
    rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    codes = [random.normal(size=(words, len(part))) for part in np.array_split(np.arange(dimensions), parts)]
    codes = [c / np.linalg.norm(c, axis=1, keepdims=True) * math.sqrt(c.shape[1] / dimensions) for c in codes]
    # The product of two random unit vectors has the density (1 - x * x) ** ((dimensions - 3) / 2).
    reach = np.linspace(1, 0, 1_000_001)
    beyond = np.cumsum((1 - reach * reach) ** ((dimensions - 3) / 2))
    share = FILTERS_PER_CODE / words ** parts
    return ProductCode(rotation, codes, float(reach[np.searchsorted(beyond / (2 * beyond[-1]), share)]))


def product_codes(vectors: int, dimensions: int) -> list[ProductCode]:
    """Independent codes, as many as it takes to miss at most `MOST_MISSED` of the pairs at the least cosine."""
    first = product_code(vectors, dimensions, 0)
    one, other = np.random.default_rng(1).normal(size=(2, TRIAL_PAIRS, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= one * (one * other).sum(axis=1, keepdims=True)
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    other = LEAST_COSINE * one + math.sqrt(1 - LEAST_COSINE ** 2) * other
    missed = sum(not np.intersect1d(first.filters(a), first.filters(b)).size for a, b in zip(one, other))
    codes = math.ceil(math.log(MOST_MISSED) / math.log((missed + 1) / (TRIAL_PAIRS + 2)))
    return [first, *(product_code(vectors, dimensions, seed) for seed in range(1, codes))]


def sketches(vectors: np.ndarray) -> np.ndarray:
    """On which side of 64 random planes each vector lies, as the bits of one number."""
    planes = np.random.default_rng(3).normal(size=(vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)[:, 0]


@dataclass(frozen=True)
class Layout:
    """How vectors are stored as bytes."""

    dimensions: int
    number: str  # numpy's name of the component type

    def unit_vectors(self, column: pa.Array) -> np.ndarray:
        """In double precision, scaled to length 1 and filled up with zeros."""
        out = np.zeros((len(column), self.dimensions))
        for row, value in zip(out, column.to_pylist()):
            vector = np.frombuffer(value, dtype=self.number).astype(np.float64)
            row[: len(vector)] = vector / np.abs(vector).max()
        return out / np.linalg.norm(out, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch], number: str) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, as bytes."""
    for batch in batches:
        rows, found = [], []
        for row, value in enumerate(batch.column(1)):
            if value.is_valid and len(value.values) and not value.values.null_count:
                vector = value.values.to_numpy().astype(number)
                if np.isfinite(vector).all() and vector.any():
                    rows.append(row)
                    found.append(vector.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())],
                                         names=["id", "vector"])


def _decode(batches: Iterator[pa.RecordBatch], shared: Broadcast, layout: Layout) -> Iterator[pa.RecordBatch]:
    """The filters that each vector passes, numbered across all codes, and its sketch."""
    for batch in batches:
        vectors = layout.unit_vectors(batch.column(1))
        sketch = pa.array(sketches(vectors))
        for number, code in enumerate(shared.value):
            found = [code.filters(vector) * len(shared.value) + number for vector in vectors]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)]), pa.int64()),
                                              batch.column(0).take(rows), sketch.take(rows)], names=["filter", "id", "sketch"])


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block whose sketch is close to that of another component there, with two such partners."""
    for rows in whole_groups(batches):
        block, ids, sketch, component, side, crossed = (rows[i].to_numpy() for i in range(6))
        signs = np.unpackbits(sketch.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1
        unequal, near, low = np.full(len(ids), SKETCH_BITS), ids.copy(), ids.copy()
        for start, end in pairwise([0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(ids)]):
            own = slice(start, end)
            agree = signs[own] @ signs[own].T  # equal bits less unequal ones
            close = agree >= SKETCH_BITS - 2 * MOST_UNEQUAL
            if np.count_nonzero(close) == end - start:
                continue  # each only with itself
            close &= component[own, None] != component[own]
            if crossed[start]:
                close &= side[own, None] != side[own]
            some = np.flatnonzero(close.any(axis=1))
            if len(some):
                agree = np.where(close[some], agree[some], -SKETCH_BITS)
                unequal[start + some] = (SKETCH_BITS - agree.max(axis=1)) / 2
                near[start + some] = ids[start + agree.argmax(axis=1)]
                low[start + some] = ids[start + close[some].argmax(axis=1)]  # ids are in order
        found = unequal < SKETCH_BITS
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[found]) for x in (block, ids, sketch, side, crossed, unequal, near, low)],
            names=["block", "id", "sketch", "side", "crossed", "unequal", "near", "low"])


def _confirmed(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    """The pairs that are similar enough."""
    for batch in batches:
        cosines = (layout.unit_vectors(batch["x"]) * layout.unit_vectors(batch["y"])).sum(axis=1)
        yield batch.select(["a", "b"]).filter(pa.array(cosines >= LEAST_COSINE))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, by which the batches are sorted."""
    for rows in whole_groups(batches):
        starts = np.flatnonzero(np.diff(rows[0].to_numpy(), prepend=np.iinfo(np.int64).min)).tolist()
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            yield rows.slice(start, end - start).combine_chunks()


def _links(rows: pa.Table, layout: Layout) -> np.ndarray:
    """Which rows are similar enough, none with itself; only across sides if the block joins two."""
    vectors = layout.unit_vectors(rows["vector"])
    linked = vectors @ vectors.T >= LEAST_COSINE
    np.fill_diagonal(linked, False)
    side = rows["side"].to_numpy()
    return linked & (side[:, None] != side) if rows["crossed"][0].as_py() else linked


def _connect(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    """For each block, the fewest links that connect what its links connect."""
    for rows in _groups(batches):
        if len(rows) > 1:
            ids = rows["id"].to_numpy()
            a, b = np.nonzero(_links(rows, layout))
            if len(a):
                a, b = local_forest(ids[a], ids[b])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _count(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    """How many links each vector has in each block."""
    for rows in _groups(batches):
        counts = _links(rows, layout).sum(axis=1)
        yield pa.RecordBatch.from_arrays([rows["id"].combine_chunks(), pa.array(counts.astype(np.int64))],
                                         names=["id", "n_links"])


def _in_blocks(rows: DataFrame, *columns: str) -> DataFrame:
    """Sorted blocks from rows with the columns block, id, side, crossed and the named ones."""
    return rows.select("block", "id", *columns, "side", "crossed").repartition("block").sortWithinPartitions("block", "id")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every vector.

    Vectors are linked where their cosine is 0.95 or more. `n_links` counts the others linked
    directly, `component_id` is the smallest id reachable over links and `kept` marks that vector.
    Vectors that are null, empty or zero, or hold null or non-finite components, are linked with
    nothing and kept. A shorter vector counts as one that ends in zeros. Ids must be unique. Other
    columns are ignored. Groups beyond `BLOCK_ROWS` vectors are compared in blocks.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    number = "f4" if isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType) else "f8"
    usable = written(given.mapInArrow(partial(_usable, number=number), "id long, vector binary"), "vectors")
    size = usable.agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("vector")).alias("bytes")).first()
    layout = Layout(max(4, (size["bytes"] or 0) // int(number[1])), number)
    shared = spark.sparkContext.broadcast(product_codes(size["n"], layout.dimensions))
    passed = written(usable.mapInArrow(partial(_decode, shared=shared, layout=layout), "filter long, id long, sketch long"),
                     "filters")

    # Every filter's vectors in blocks of bounded size, by chance: a large group meets in many
    # filters and in other blocks each time. Side 1 marks the blocks of crowded filters.
    crowded = passed.groupBy("filter").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK_ROWS)
    crowded = written(crowded.select(F.col("filter").alias("crowded"), F.ceil(F.col("size") / BLOCK_ROWS).alias("split")),
                      "crowded")
    place = F.pmod(F.xxhash64("id", "filter"), F.coalesce("split", F.lit(1)))
    blocks = (join_small_side(passed, crowded, F.col("filter") == F.col("crowded"), "left")
              .select(F.xxhash64("filter", place).alias("block"), "id", "sketch", F.col("id").alias("component"),
                      F.col("split").isNotNull().cast("int").alias("side"), F.lit(False).alias("crossed")))
    likely = written(_in_blocks(blocks, "sketch", "component").mapInArrow(_partners, PARTNERS), "likely")
    best = likely.groupBy("id").agg(F.min(F.struct("unequal", "near"))["near"].alias("near"), F.min("low").alias("low"))
    other = best.select("id", F.explode(F.array("near", "low")).alias("other"))
    pairs = written(other.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(), "pairs")
    paired = rows_among(usable, pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    links = written(pairs.join(paired.select(F.col("id").alias("a"), F.col("vector").alias("x")), "a")
                    .join(paired.select(F.col("id").alias("b"), F.col("vector").alias("y")), "b")
                    .mapInArrow(partial(_confirmed, layout=layout), "a long, b long"), "links")
    groups = connected_components(links)

    # What is still apart: likely partners in different components. In crowded filters, whatever
    # lies outside the largest component is compared with all others, block against block.
    component = F.coalesce("component", "id").alias("component")
    small = likely.where("side = 0").join(groups, "id", "left").select("block", "id", "sketch", component, "side", "crossed")
    large = join_small_side(passed, crowded, F.col("filter") == F.col("crowded")).join(groups, "id", "left")
    large = crossed_blocks(written(large.select("filter", "id", "sketch", component), "large"), "filter", BLOCK_ROWS)
    apart = _in_blocks(small.unionByName(large.drop("filter")), "sketch", "component").mapInArrow(_partners, PARTNERS)
    apart = written(apart.select("block", "id", "side", "crossed"), "apart")
    more = written(_in_blocks(apart.join(rows_among(usable, apart.select("id")), "id"), "vector")
                   .mapInArrow(partial(_connect, layout=layout), "a long, b long"), "links")
    if more.head(1):
        groups = connected_components(links.unionByName(more))

    # All links of a vector lie in its component: count them there, block against block. Two that
    # form a component have one link each.
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    groups = written(groups.join(sizes, "component"), "groups")
    larger, split = groups.where("size > 2"), F.ceil(F.col("size") / BLOCK_ROWS)
    members = (rows_among(usable, larger.select("id")).join(larger, "id")
               .withColumn("side", F.pmod(F.xxhash64("id"), split)))
    pairs = (members.withColumn("with", F.explode(F.sequence(F.lit(0), split - 1)))
             .withColumn("crossed", F.col("side") != F.col("with"))
             .withColumn("block", F.xxhash64("component", F.least("side", "with"), F.greatest("side", "with"))))
    counts = (_in_blocks(pairs, "vector").mapInArrow(partial(_count, layout=layout), "id long, n_links long")
              .groupBy("id").agg(F.sum("n_links").alias("n_links")))
    n_links = F.coalesce("n_links", F.when(F.col("size") == 2, 1), F.lit(0)).cast("long").alias("n_links")
    return (given.select("id").join(groups, "id", "left").join(counts, "id", "left")
            .select(F.col("id").alias(id_col), n_links, F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
