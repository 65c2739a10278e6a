"""Words and word shingles of whole texts as 64-bit fingerprints, computed over Arrow buffers.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r. Texts are handled in chunks of
bounded size, so a batch of many texts needs little more memory than the batch itself; one very
long text is its own chunk. Two different words (or shingles) share a fingerprint with
probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_powers_of_base = _powers(_BASE, CHUNK_BYTES)
_powers_of_inverse = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, text offsets in those bytes); null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def span_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges from `starts` to `ends`."""
    powers, inverse = _powers_of_base, _powers_of_inverse
    if len(data) >= len(powers):
        powers, inverse = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[starts])


def word_fingerprints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, A-Z lower-cased, and the offsets of each text's words in them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # a text never continues the word before it
    opens[inner] |= solid[inner]
    closes[inner - 1] |= solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return (span_fingerprints(_ASCII_LOWER[data], starts, ends),
            np.searchsorted(starts, offsets).astype(np.int64))


def shingle_fingerprints(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every `width` consecutive words of each text, in order, and their offsets.

    A text with fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    counts = np.diff(offsets)
    per_text = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    out_offsets = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int64)
    if not out_offsets[-1]:
        return np.zeros(0, np.uint64), out_offsets
    spread = np.full(len(words), width, dtype=np.uint64)
    if len(words) >= width:
        spread = spread[: len(words) - width + 1]
        for j in range(width):
            spread = spread * _STEP + words[j: len(words) - width + 1 + j]
    place = np.repeat(offsets[:-1] - out_offsets[:-1], per_text) + np.arange(out_offsets[-1])
    short = np.flatnonzero((counts > 0) & (counts < width))
    out = spread[np.minimum(place, len(spread) - 1)]
    for i in short:
        value = int(counts[i])
        for w in words[offsets[i]: offsets[i + 1]]:
            value = (value * int(_STEP) + int(w)) & 0xFFFFFFFFFFFFFFFF
        out[out_offsets[i]] = value
    return mix64(out), out_offsets


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text in order."""
    for _, _, data, offsets in text_chunks(texts):
        shingles, bounds = shingle_fingerprints(*word_fingerprints(data, offsets), width)
        for i in range(len(bounds) - 1):
            yield np.unique(shingles[bounds[i]: bounds[i + 1]])
