"""Byte-pair encoding of whole texts with a given byte-level vocabulary, and exact decoding.

Two neighbouring bytes that no token of the vocabulary holds side by side can never be merged, so
a text may be cut between them before any merge is tried. The pieces are encoded on their own and
their tokens joined. Pieces are short and recur, so each task merges a distinct piece only once,
all new pieces of a block of texts together in numpy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.words import span_fingerprints, text_chunks

#: How byte-level tokenizers of this family split a text into words, within which bytes merge.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pieces that a task remembers; when there are more it starts afresh.
REMEMBERED_PIECES = 500_000


def byte_of_character() -> dict[str, int]:
    """Tokenizer files write each byte as a printable character: itself, or one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs(dict):
    """A byte-level vocabulary. As a mapping it remembers the token ids of pieces of text, as int32 bytes."""

    def __init__(self, file_text: str):
        """`file_text` is the JSON text of a tokenizer file."""
        super().__init__()
        file, code = json.loads(file_text), byte_of_character()
        vocabulary = file["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
        self.tokens = {i: bytes(map(code.get, t)) for t, i in vocabulary.items() if i not in self.special.values()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merge_ranks = np.argsort(pairs)
        self.merge_pairs = pairs[self.merge_ranks]
        self.merge_gives = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for token, i in vocabulary.items():
            if len(token) == 1:
                self.byte_ids[code[token]] = i
        self.cuts = np.ones((256, 256), dtype=bool)
        for token in self.tokens.values():
            for a, b in pairwise(token):
                self.cuts[a, b] = False
        # How a run of white space splits depends on what follows, and a character stays whole:
        # both hold if the byte before a cut is a visible ASCII character.
        self.cuts[:33] = self.cuts[127:] = False
        # An apostrophe that begins a piece could be taken for a contraction such as 's.
        self.cuts[:, ord("'")] = False
        self.tokens |= {i: t for t, i in self.special.items()}
        self.words = regex.compile(WORDS)
        self.marks = regex.compile(b"|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or b"(?!)")

    def __reduce__(self):
        return _restored, (self.__dict__,)

    def learn(self, pieces: list[bytes]) -> None:
        """Make sure that the token ids of these pieces are known."""
        new = set(pieces).difference(self)
        if len(self) + len(new) > REMEMBERED_PIECES:
            self.clear()
            new = set(pieces)
        if not new:
            return
        new = list(new)
        words, counts = [], []
        for piece in new:
            found = self.split(piece)
            words += found
            counts.append(len(found))
        ids, sizes = self.merged(words)
        ends = (4 * np.append(0, np.cumsum(sizes))[np.cumsum([0, *counts])]).tolist()
        raw = ids.astype(np.int32).tobytes()
        self.update(zip(new, [raw[a:b] for a, b in pairwise(ends)]))
        self.update((mark, np.int32(i).tobytes()) for mark, i in self.special.items())

    def split(self, piece: bytes) -> list[bytes]:
        """The words of a piece, within which bytes merge."""
        if piece.isalpha() or piece[:1] == b" " and piece[1:].isalpha():  # ASCII letters: the usual case
            return [piece]
        text = piece.decode()
        if text.isalpha() or text[0] == " " and text[1:].isalpha():
            return [piece]
        return [word.encode() for word in self.words.findall(text)]

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each has.

        In each round every word merges its neighbours of lowest rank, until none can be merged.
        """
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        of = np.repeat(np.arange(len(words)), [len(word) for word in words])
        done_ids, done_of, never = [], [], len(self.merge_pairs)
        while len(ids):
            place = np.append(np.searchsorted(self.merge_pairs, ids[:-1] << 32 | ids[1:]), 0) % never
            known = self.merge_pairs[place] == np.append(ids[:-1] << 32 | ids[1:], -1)
            known[:-1] &= of[:-1] == of[1:]
            rank = np.where(known, self.merge_ranks[place], never)
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            merge = np.flatnonzero(known & (rank == lowest))
            # Of overlapping pairs, as in "aaa", every second one is merged, from the left.
            runs = np.flatnonzero(np.append(True, np.diff(merge) > 1))[: len(merge)]
            offset = np.arange(len(merge)) - np.repeat(runs, np.diff(np.append(runs, len(merge))))
            merge = merge[offset % 2 == 0]
            ids[merge] = self.merge_gives[rank[merge]]
            final, keep = lowest == never, lowest < never
            done_ids.append(ids[final])
            done_of.append(of[final])
            keep[merge + 1] = False
            ids, of = ids[keep], of[keep]
        of = np.concatenate([*done_of, np.zeros(0, np.int64)]).astype(np.int64)
        return np.concatenate([*done_ids, np.zeros(0, np.int64)])[np.argsort(of, kind="stable")], np.bincount(
            of, minlength=len(words))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        split = []
        for raw in (text.encode() for text in texts):
            bounds = self.bounds(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)])) if raw else []
            split.append([raw[a:b] for a, b in pairwise(bounds)])
        self.learn(list(chain.from_iterable(split)))
        return [np.frombuffer(b"".join([self[piece] for piece in pieces]), dtype=np.int32).tolist() for pieces in split]

    def decode(self, ids: list[int]) -> str:
        """The text of these tokens; ids outside the vocabulary have none."""
        return b"".join([self.tokens.get(i, b"") for i in ids]).decode("utf-8", "replace")

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin in the bytes of several texts, and the end of the last."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        cut[offsets] = True
        for mark in self.marks.finditer(data.tobytes()) if self.special else ():
            if np.searchsorted(offsets, mark.start(), "right") == np.searchsorted(offsets, mark.end(), "left"):
                cut[mark.start(): mark.end()] = False
                cut[[mark.start(), mark.end()]] = True
        return np.flatnonzero(cut)


def _restored(state: dict) -> BytePairs:
    pairs = BytePairs.__new__(BytePairs)
    pairs.__dict__.update(state)
    return pairs


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> BytePairs:
    """Read a tokenizer file on the driver, from `folder` or else the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return BytePairs(file.read())


def _encode(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs: BytePairs = shared.value
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch.column(1)):
            bounds, raw = pairs.bounds(data, offsets) if len(data) else np.zeros(1, int), data.tobytes()
            starts, ends = bounds[:-1], bounds[1:]
            _, sample, which = np.unique(span_fingerprints(data, starts, ends), return_index=True, return_inverse=True)
            pieces = [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
            pairs.learn(pieces)
            found = [pairs[piece] for piece in pieces]
            known = np.frombuffer(b"".join(found), dtype=np.int32)
            places = np.cumsum([0, *map(len, found)]) // 4
            sizes = np.diff(places)[which]
            sums = np.append(0, np.cumsum(sizes))
            ids = known[np.repeat(places[which] - sums[:-1], sizes) + np.arange(sums[-1])]
            places = sums[np.searchsorted(bounds, offsets)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first),
                                              pa.ListArray.from_arrays(places, ids)], names=["id", "token_ids"])


def encode_texts(texts: DataFrame, pairs: BytePairs, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids) for every row; a null or empty text has no tokens. Other columns are ignored.

    Special tokens written out in a text become those tokens; none are added.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)
    return texts.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        partial(_encode, shared=shared), "id long, token_ids array<int>").withColumnRenamed("id", id_col)


def _decode(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [shared.value.decode(row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else []) for row in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "token_ids", "text"])


def decode_tokens(encoded: DataFrame, pairs: BytePairs, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """(id, token_ids, text) for every row. Ids outside the vocabulary and null lists give no text;
    bytes that are no valid UTF-8 give replacement characters."""
    shared = encoded.sparkSession.sparkContext.broadcast(pairs)
    return encoded.select(F.col(id_col).cast("long"), ids_col).mapInArrow(
        partial(_decode, shared=shared), "id long, token_ids array<int>, text string").toDF(id_col, ids_col, "text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them."""
    pairs = read_tokenizer()
    decoded = decode_tokens(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), pairs), pairs)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(joined, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
