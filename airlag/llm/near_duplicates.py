"""Near-duplicate texts by an LSH forest over MinHash signatures of their word shingles.

Texts with equal shingle sets form a class, represented by its smallest id. A representative's
signature holds several sequences of MinHash values, one per tree. Sorting all representatives by
the sequence of a tree puts those with the longest common prefix side by side.

1. Neighbours: over all trees, each text is paired with the sorted neighbour that shares the
   longest prefix with it. Pairs whose full shingle sets are similar enough are links, and links
   form components. This settles nearly all of a large group of copies with one pair per text.
2. The rest: texts that share at least the shortest prefix in some tree but lie in different
   components are compared by short sketches of their signatures, and likely ones by their full sets.
   Regions of many such texts are compared block by block.

A pair at the least similarity of 0.8 shares four of a tree's values with probability 0.41, hence
in one of 24 trees with probability 0.999997, however many texts share them. Links are always
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.components import connected_components, local_forest
from airlag.llm.tables import crossed_blocks, rows_among, whole_groups, written
from airlag.llm.words import mix64, shingle_fingerprints, shingle_sets, text_chunks, word_fingerprints

TREES = 24
VALUES = 8  # MinHash values in the sequence of a tree
PREFIX = 4  # of them shared by texts that are compared
REGION_ROWS = 4096
#: Sketches estimate the similarity with a standard deviation of 0.034 at 0.8.
ESTIMATE_MARGIN = 0.12

_random = np.random.default_rng(29)
_FACTORS = _random.integers(0, 1 << 31, TREES * VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, TREES * VALUES, dtype=np.uint32)


def min_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash values per text; texts without shingles get zeros."""
    out = np.zeros((len(offsets) - 1, TREES * VALUES), dtype=np.uint16)
    filled = np.diff(offsets) > 0
    if filled.any():
        starts, low = offsets[:-1][filled], (shingles >> np.uint64(32)).astype(np.uint32)
        for j, (factor, mask) in enumerate(zip(_FACTORS, _MASKS)):
            least = np.minimum.reduceat((low ^ mask) * factor, starts)
            out[filled, j] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, bounds in text_chunks(batch.column(1)):
            shingles, offsets = shingle_fingerprints(*word_fingerprints(data, bounds), width)
            sets = [np.unique(shingles[offsets[i]: offsets[i + 1]]) for i in range(last - first)]
            sizes = [len(s) for s in sets]
            sums = [np.array([s.sum(dtype=np.uint64), mix64(s ^ np.uint64(77)).sum(dtype=np.uint64)]).tobytes()
                    for s in sets]
            values = [row.astype(">u2").tobytes() for row in min_hashes(shingles, offsets)]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, last - first), pa.array(sizes, pa.int64()), pa.array(sums, pa.binary()),
                 pa.array(values, pa.binary())], names=["id", "n_shingles", "set_hash", "signature"])


def _prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """How many leading values each row of `keys` shares with the next row."""
    same = keys[1:] == keys[:-1]
    return np.where(same.all(axis=1), keys.shape[1], same.argmin(axis=1))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (tree, sequence): each text's neighbours on both sides, with the prefix they share."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, ids = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=">u2").reshape(-1, VALUES)
        if last is not None:
            tree, keys, ids = np.append(last[0], tree), np.vstack([last[1], keys]), np.append(last[2], ids)
        last = tree[-1:], keys[-1:], ids[-1:]
        shared = np.where(tree[1:] == tree[:-1], _prefix_lengths(keys), 0)
        at = np.flatnonzero(shared >= PREFIX)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(ids[at], ids[at + 1])), pa.array(np.append(ids[at + 1], ids[at])),
             pa.array(np.tile(shared[at], 2).astype(np.int32))], names=["id", "other", "shared"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A quarter of each signature's size: two bits of every value, then 16 bits for each tree's shortest prefix."""
    for batch in batches:
        if batch.num_rows:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=">u2").reshape(batch.num_rows, -1)
            bits = np.packbits(np.stack([values & 2, values & 1], axis=2).reshape(batch.num_rows, -1) > 0, axis=1)
            prefixes = np.zeros((batch.num_rows, TREES), dtype=np.uint64)
            for i in range(PREFIX):
                prefixes = mix64(prefixes * np.uint64(65599) + values[:, i::VALUES].astype(np.uint64))
            both = np.hstack([bits, (prefixes >> np.uint64(48)).astype(np.uint16).view(np.uint8)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in both], pa.binary())],
                                             names=["id", "sketch"])


def _likely_rows(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The texts of each region whose sketch agrees enough with one of another component there.

    A pair counts only in the first tree in which it shares a region.
    """
    most_unequal = TREES * VALUES * (1 - (3 * least + 1) / 4)  # two bits agree by chance in a quarter of cases
    pairs_of_bits = np.uint64(0x5555555555555555)
    for rows in whole_groups(batches):
        region, tree, ids, component, side, crossed = (rows[i].to_numpy() for i in range(6))
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        values = sketch[:, : TREES * VALUES // 4].copy().view(np.uint64)
        prefixes = sketch[:, TREES * VALUES // 4:].copy().view(np.uint16)
        first, found = np.arange(len(ids)), np.zeros(len(ids), dtype=bool)
        for step in range(1, len(ids)):
            first = first[first + step < len(ids)]
            first = first[region[first] == region[first + step]]
            if not len(first):
                break
            second = first + step
            wanted = first[(component[first] != component[second]) & (~crossed[first] | (side[first] != side[second]))]
            for part in np.array_split(wanted, len(wanted) // 20_000 + 1):
                unequal = values[part] ^ values[part + step]
                unequal = np.bitwise_count((unequal | (unequal >> np.uint64(1))) & pairs_of_bits).sum(axis=1)
                part = part[unequal <= most_unequal]
                settled = prefixes[part] == prefixes[part + step]
                part = part[~settled.any(axis=1) | (settled.argmax(axis=1) == tree[part])]
                found[part] = found[part + step] = True
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (region, ids, component)],
                                         names=["region", "id", "component"])


def _links_across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components in each region, from the full sets; no more than it takes to connect them."""
    for rows in whole_groups(batches):
        region = rows["region"].to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(region[1:] != region[:-1]) + 1), len(region)]):
            part = rows.slice(start, end - start).combine_chunks()
            ids, component, sets = part["id"].to_numpy(), part["component"].to_numpy(), part["shingles"].combine_chunks()
            sizes = np.diff(sets.offsets.to_numpy())
            places = np.cumsum(np.append(0, sizes))
            shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
            names, counts = np.unique(component, return_counts=True)
            held, a, b = np.zeros(len(shingles), dtype=bool), [], []
            for row in np.flatnonzero(component != names[counts.argmax()]):
                own = shingles[places[row]: places[row + 1]]
                held[own] = True
                common = np.add.reduceat(held[shingles], places[:-1], dtype=np.int64)
                held[own] = False
                alike = (100 * common >= percent * (sizes + sizes[row] - common)) & (component != component[row])
                b.append(ids[alike])
                a.append(np.full(len(b[-1]), ids[row]))
            if sum(map(len, a)):
                low, high = local_forest(np.concatenate(a), np.concatenate(b))
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sets = [found.view(np.int64) for found in shingle_sets(batch.column(1), width)]
            offsets = np.concatenate([[0], np.cumsum([len(found) for found in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(sets))], names=["id", "shingles"])


def shingle_table(ids: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the texts with these ids, from the whole texts, and of a few others.

    Texts never travel.
    """
    return written(rows_among(texts, ids).select("id", "text").mapInArrow(
        partial(_sets, width=width), "id long, shingles array<long>"), "sets")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    sets = shingle_table(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), texts, width)
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return joined.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Words are runs of non-space characters with A-Z lower-cased; a document's set holds its
    distinct shingles of `width` words, or its whole word sequence if it is shorter. Documents
    are linked where 100 * common >= `percent` * all of their shingles. `component_id` is the
    smallest id reachable over links and `kept` marks that document. Null, empty and blank texts
    have no shingles, are linked with nothing and are kept. Repeated ids give repeated rows with
    the same component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(texts.mapInArrow(partial(_signatures, width=width),
                                      "id long, n_shingles long, set_hash binary, signature binary"), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = written(filled.groupBy("set_hash").agg(F.min("id").alias("first")), "classes")
    firsts = filled.join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    firsts = written(firsts.select("id", "signature"), "representatives")

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    key = F.substring("signature", F.lit(1) + F.col("tree") * 2 * VALUES, F.lit(2 * VALUES))
    ordered = (firsts.withColumn("tree", trees).select("tree", key.alias("key"), "id")
               .repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id"))
    nearest = (ordered.mapInArrow(_neighbours, "id long, other long, shared int")
               .groupBy("id").agg(F.max(F.struct("shared", "other")).alias("best")))
    pairs = nearest.select(F.least("id", "best.other").alias("a"), F.greatest("id", "best.other").alias("b"))
    links = written(confirmed(written(pairs.distinct(), "neighbours"), texts, width, percent), "links")
    groups = connected_components(links)

    rest = _across_components(firsts, groups, (percent / 100) - ESTIMATE_MARGIN)
    sets = shingle_table(rest.select("id"), texts, width)
    more = written(rest.join(sets, "id").select("region", "id", "component", "shingles")
                   .repartition("region").sortWithinPartitions("region")
                   .mapInArrow(partial(_links_across, percent=percent), "a long, b long"), "links")
    if more.head(1):
        groups = connected_components(links.unionByName(more))

    classes = (classes.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
               .select("set_hash", F.coalesce("component", "first").alias("component")))
    return (signed.join(classes, "set_hash", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def _across_components(firsts: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """(region, id, component) of texts that are likely similar to one of another component in a region."""
    # Only the hash of a tree's prefix travels until it is known which rows are compared.
    prefix = F.substring("signature", F.lit(1) + F.col("tree") * 2 * VALUES, F.lit(2 * PREFIX))
    rows = (firsts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
            .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
            .select(F.xxhash64("tree", prefix).alias("region"), "tree", "id", "component"))
    regions = (rows.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("low < high"))
    # Two component labels or more: only there can an undiscovered link lie.
    rows = written(rows.join(regions.select("region", "size"), "region"), "regions")
    whole = rows.where(F.col("size") <= REGION_ROWS).select(
        "region", "tree", "id", "component", F.col("region").alias("block"), F.lit(0).alias("side"), F.lit(False).alias("crossed"))
    crowded = crossed_blocks(rows.where(F.col("size") > REGION_ROWS).drop("size"), "region", REGION_ROWS)
    sketches = written(firsts.mapInArrow(_sketches, "id long, sketch binary"), "sketches")
    split = (whole.unionByName(crowded).join(sketches, "id")
             .select(F.col("block").alias("region"), "tree", "id", "component", "side", "crossed", "sketch")
             .repartition("region").sortWithinPartitions("region"))
    return written(split.mapInArrow(partial(_likely_rows, least=least), "region long, id long, component long"), "likely")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
