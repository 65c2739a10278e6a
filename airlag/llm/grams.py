"""Hashed character n-grams of whole texts, lower-cased, for many texts at once in numpy.

Everything but letters and digits separates words. An n-gram lies inside one word or reaches to
the separator on either side, so word beginnings and ends have n-grams of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_CHARS = 1 << 20


@cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def code_point_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, code points, text starts): each text follows a separator (0).

    Separators are 0 throughout; null texts are empty. A chunk holds about `CHUNK_CHARS`
    characters, or one longer text.
    """
    known, first, size, chunk = _word_characters(), 0, 0, []
    for row, text in enumerate(texts):
        text = "\0" + (text.as_py() or "").lower()
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS or row == len(texts) - 1:
            points = np.frombuffer(("".join(chunk) + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            starts = np.cumsum([0, *map(len, chunk[:-1])])
            yield first, row + 1, points * known[points], starts
            first, size, chunk = row + 1, 0, []


def gram_buckets(points: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of the n-gram that starts at each place, and whether it counts."""
    gaps = np.concatenate([[0], np.cumsum(points == 0, dtype=np.int32)])
    value, done = np.zeros(len(points), dtype=np.uint32), 0
    for size in sorted(sizes):
        if len(points) < size:
            return
        for step in range(done, size):
            value = value[: len(points) - step] * np.uint32(0x01000193) + points[step:]
        done = size
        inner = gaps[size - 1: len(points)] == gaps[1: len(points) - size + 2] if size > 1 else points > 0
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        yield mixed >> np.uint32(32 - bits), inner


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values from each start to the next; starts beyond the values give 0."""
    inside = starts < len(values)
    out = np.zeros(len(starts), dtype=np.float64)
    if inside.any():
        out[inside] = np.add.reduceat(values, starts[inside], dtype=np.float64)
    return out
