"""Secret scans: fixed credential patterns, and formats inferred from labelled credentials.

Examples of each credential format, given by the caller or made up for well-known services, and those
that the patterns find in a sample of texts are each turned into a probabilistic automaton: their
prefix tree, with states merged whose continuations are statistically compatible. Ordinary long tokens
of the sample give another. Every long token of every text is then scored, and is a secret if some
credential format makes it much likelier than the ordinary one does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from random import Random
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.tables import bounded_sample
from airlag.llm.words import text_chunks

KINDS = ("assign", "access", "hex", "format")  # the last is for secrets known by their format alone
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Random identifiers look like credentials, but are none.
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TOKEN = np.zeros(256, dtype=bool)
_IN_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_=-"]] = True

SAMPLE_TEXTS = 20_000  # texts that formats are inferred from
SAMPLE_TOKENS = 1_000  # credentials, and ordinary tokens, in an automaton
#: Natural log of how much likelier a token must be as a credential than as an ordinary token.
LEAST_LOG_RATIO = 12.0


#: Credential formats of well-known services: what they begin with, and how many characters of which kind follow.
KNOWN_FORMATS = {
    "code host": ("ghp_", ascii_letters + digits, 36),
    "package index": ("npm_", ascii_letters + digits, 36),
    "payments": ("sk_live_", ascii_letters + digits, 24),
    "chat": ("xoxb-", ascii_letters + digits, 40),
    "maps": ("AIza", ascii_letters + digits + "-_", 35),
    "cloud key": ("", ascii_letters + digits + "+/", 40),
}


def example_credentials(each: int = 100) -> dict[str, list[str]]:
    """Made-up credentials of the well-known formats, the same on every call."""
    pick = Random(17)
    return {name: [start + "".join(pick.choices(alphabet, k=length)) for _ in range(each)]
            for name, (start, alphabet, length) in KNOWN_FORMATS.items()}


def example_tokens(each: int = 600) -> dict[str, list[str]]:
    """Made-up long tokens that are no credentials, the same on every call: several words, numbers and dates, and rules."""
    pick, letters, weights = Random(18), "etaoinshrdlcumwfgypbvkjxqz", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 2, 2, 2, 2, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    names, numbers = [], []
    for i in range(each):
        words = ["".join(pick.choices(letters, weights, k=pick.randrange(3, 11))) for _ in range(pick.randrange(3, 6))]
        joined = [word.capitalize() for word in words] if i % 5 == 4 else words
        names.append(pick.choice(["", "-", "_", "/"]).join(joined) + f"-{i}" * (i % 7 == 0))
        parts = ["".join(pick.choices(digits, k=pick.choice([1, 2, 4, 8]))) for _ in range(pick.randrange(3, 9))]
        numbers.append(pick.choice(["", "-", "_", "/"]).join(parts).ljust(16, pick.choice(digits)))
    return {"names": names, "numbers": numbers, "rules": [mark * length for mark in "-=_" for length in range(16, 80)]}


class Automaton:
    """A deterministic probabilistic automaton over characters, inferred from example strings."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[Counter] = [Counter()]  # how often each character left a state; "" ends a string
        for example in examples:
            state = 0
            for character in example:
                self.taken[state][character] += 1
                if character not in self.next[state]:
                    self.next[state][character] = len(self.next)
                    self.next.append({})
                    self.taken.append(Counter())
                state = self.next[state][character]
            self.taken[state][""] += 1
        self._spread = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_compatible()
        self.log_chances = [{c: math.log((n + 0.1) / (taken.total() + 10)) for c, n in taken.items()} for taken in self.taken]
        self.log_unseen = [math.log(0.1 / (taken.total() + 10)) for taken in self.taken]

    def _merge_compatible(self) -> None:
        """Keep a state only if it differs from all kept before it; else merge it into the first like it."""
        kept, waiting = [0], [(0, c) for c in sorted(self.next[0])]
        while waiting:
            parent, character = waiting.pop(0)
            state = self.next[parent][character]
            if state in kept:
                continue
            same = next((k for k in kept if self._compatible(k, state)), None)
            if same is None:
                kept.append(state)
                waiting += [(state, c) for c in sorted(self.next[state])]
            else:
                known = {(k, c) for k in kept for c in self.next[k]}
                self.next[parent][character] = same
                self._fold(same, state)
                waiting += sorted({(k, c) for k in kept for c in self.next[k]} - known)

    def _compatible(self, one: int, other: int) -> bool:
        """Whether both states' frequencies, and those of all states after them, agree by Hoeffding's bound."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.taken[a].total(), self.taken[b].total()
            bound = self._spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.taken[a][c] / n - self.taken[b][c] / m) > bound for c in {*self.taken[a], *self.taken[b]}):
                return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below `state` to `into`."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.taken[a].update(self.taken[b])
            for character, following in self.next[b].items():
                if character in self.next[a]:
                    pairs.append((self.next[a][character], following))
                else:
                    self.next[a][character] = following

    def log_likelihood(self, text: str) -> float:
        """Natural log of the probability of `text`; an unseen character costs, and keeps the state."""
        state, total = 0, 0.0
        for character in text:
            total += self.log_chances[state].get(character, self.log_unseen[state])
            state = self.next[state].get(character, state)
        return total + self.log_chances[state].get("", self.log_unseen[state])


class SecretFormats:
    """The formats of credentials and of ordinary tokens, one automaton each; without both, nothing is likely a secret."""

    def __init__(self, secrets: Mapping[str, list[str]], ordinary: Mapping[str, list[str]]):
        self.secrets, self.ordinary = ([Automaton(examples) for examples in kinds.values() if examples] for kinds in (secrets, ordinary))

    def likely(self, token: str) -> bool:
        if not self.secrets or not self.ordinary or _UUID.fullmatch(token):
            return False
        least = max(automaton.log_likelihood(token) for automaton in self.ordinary) + LEAST_LOG_RATIO
        return any(automaton.log_likelihood(token) >= least for automaton in self.secrets)


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, credential) of every match of the fixed patterns, by start, then kind."""
    found = [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), kind, m[0]) for kind, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    return sorted(found)


def plain_tokens(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[re.Match]:
    """Long tokens outside the spans."""
    for m in _TOKEN.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b, *_ in spans):
            yield m


def secret_spans(text: str, formats: SecretFormats) -> list[tuple[int, int, int, str]]:
    """The pattern matches, and every other long token that has the format of a credential, in order."""
    spans = pattern_spans(text)
    return sorted(spans + [(m.start(), m.end(), 3, m[0]) for m in plain_tokens(text, spans) if formats.likely(m[0])])


def _suspects(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """(row, text) of each text that holds a credential's name or a run of 16 token characters."""
    for first, _, data, offsets in text_chunks(texts):
        lower = _LOWER[data].tobytes()
        places = [m.start() for name in _NAMES for m in re.finditer(name, lower)]
        inside = np.concatenate([[False], _IN_TOKEN[data], [False]])
        border = np.zeros(len(data) + 1, dtype=bool)  # a text never continues the token before it
        border[offsets] = True
        starts = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
        places = np.concatenate([places, starts[ends - starts >= 16]]).astype(np.int64)
        for row in np.unique(np.searchsorted(offsets, places, side="right") - 1):
            yield first + int(row), texts[first + int(row)].as_py()


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, text in _suspects(batch.column(0)):
            spans = pattern_spans(text)
            found += [(True, value) for *_, value in spans] + [(False, m[0]) for m in plain_tokens(text, spans)]
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.bool_()),
                                          pa.array([v[:200] for _, v in found], pa.string())], names=["secret", "value"])


def infer_formats(texts: DataFrame, key: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_TEXTS,
                  tokens: int = SAMPLE_TOKENS, labelled: Mapping[str, list[str]] | None = None) -> SecretFormats:
    """Infer the formats of `labelled` credentials, and those of about `sample` texts.

    `labelled` gives example credentials by format, a few hundred each; without it, those of
    `example_credentials` are used. From the texts come about `tokens` credentials that the patterns
    find, as one more format, and as many ordinary tokens. The driver receives these examples alone,
    each of at most 200 characters.
    """
    chosen = bounded_sample(texts.select(F.col(key).alias("key"), F.col(text_col).alias("text")), "key", sample)
    found = chosen.select("text").mapInArrow(_examples, "secret boolean, value string").distinct().persist()
    rows = bounded_sample(found, "value", tokens, per="secret").collect()
    found.unpersist()
    known = {**(example_credentials() if labelled is None else labelled), "found": sorted(r["value"] for r in rows if r["secret"])}
    ordinary = {**example_tokens(), "found": sorted(r["value"] for r in rows if not r["secret"])}
    return SecretFormats(known, ordinary)


def _scan(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    formats: SecretFormats = shared.value
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        rows: list[list] = [[] for _ in range(batch.num_rows)]
        for row, text in _suspects(batch.column(1)):
            rows[row] = [{"start": a, "end": b, "kind": KINDS[kind]} for a, b, kind, _ in secret_spans(text, formats)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, spans_type)], names=["id", "spans"])


def find_secrets(texts: DataFrame, formats: SecretFormats, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row: start, end (exclusive, in code points) and kind of each secret, by start.

    Null and empty texts have no spans. Other columns are ignored; repeated rows give equal spans.
    """
    shared = texts.sparkSession.sparkContext.broadcast(formats)
    found = "id long, spans array<struct<start: int, end: int, kind: string>>"
    return (texts.select(F.col(id_col).cast("long"), text_col).mapInArrow(partial(_scan, shared=shared), found)
            .withColumnRenamed("id", id_col))


def _mask(texts: pa.Array, formats: SecretFormats) -> pa.Array:
    out = texts.to_pylist()
    for row, text in _suspects(texts):
        parts, at = [], 0
        for start, end, kind, _ in secret_spans(text, formats):
            if end > at:
                parts += [text[at:start]] + [f"<{KINDS[kind]} removed>"] * (start >= at)
                at = end
        out[row] = "".join([*parts, text[at:]])
    return pa.array(out, pa.string())


def mask_secrets(docs: DataFrame, formats: SecretFormats, text_col: str = "text") -> DataFrame:
    """`docs` with every secret in its texts replaced by a note of its kind; other columns stay."""
    shared, place = docs.sparkSession.sparkContext.broadcast(formats), docs.columns.index(text_col)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(place, text_col, _mask(batch.column(place), shared.value))

    return docs.mapInArrow(masked, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(docs, infer_formats(docs))
    fixed = found.withColumn("fixed", F.filter("spans", lambda s: s["kind"] != "format"))
    return fixed.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined("fixed"), 256).alias("base_sha256"), joined("spans").alias("spans"))
