"""Corpus operators against brute force, exact round trips and held-out accuracy, and on odd rows.

All texts, credentials and conversations here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airlag.llm import (
    byte_pairs, chat, components, decontamination, language_id, near_duplicates, secrets, shards, tables,
    toxicity, vectors,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, score string, component long"
WORDS = ["stone", "river", "green", "window", "letter", "paper", "garden", "mountain", "silver", "winter", "market",
         "bridge", "yellow", "candle", "forest", "island", "kitchen", "morning", "pocket", "summer"]


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, one-word, repeated and very long texts, with columns named as the operators name theirs."""
    texts = [None, "", " \n\t ", "word", "word", words(1, 60), words(1, 60), words(1, 59) + " end", words(2, 30_000),
             "größer ÉTÉ 日本語 🎉 \x00 </s>", words(3, 40)]
    return spark.createDataFrame([(i, t, None, None, None, "x", None, 7) for i, t in enumerate(texts)], DOCS).cache()


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_components_of_chains_stars_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1500)] + [(5000, 5000)]
    found = by_id(components.connected_components(spark.createDataFrame(pairs, "a long, b long").repartition(6)))
    assert {found[i]["component"] for i in range(201)} == {0}
    assert {found[i]["component"] for i in range(1000, 1500)} == {1000}
    assert 5000 not in found


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    pick, texts = random.Random(4), []
    for group in range(40):
        base = words(group, pick.randrange(4, 200)).split(" ")
        for _ in range(pick.randrange(1, 9)):
            copy = base.copy()
            for _ in range(pick.randrange(0, 1 + len(base) // 12)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = text.split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if root[i] != root[j] and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(docs, width=width))
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(texts))] == root


def test_near_duplicates_of_odd_rows(odd_docs):
    found = by_id(near_duplicates.near_duplicates(odd_docs))
    assert [found[i]["n_shingles"] for i in range(4)] == [0, 0, 0, 1]
    assert [found[i]["component_id"] for i in range(11)] == [0, 1, 2, 3, 3, 5, 5, 5, 8, 9, 10]


def test_texts_of_crowded_regions_are_compared_at_the_shortest_prefix(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_ROWS", 4)
    rows = []
    for i in range(20):  # equal but for one value of each tree; only the first tree's shortest prefix is shared
        values = np.ones((near_duplicates.TREES, near_duplicates.VALUES), dtype=">u2")
        values[0, 4] = values[1:, 0] = 4 * i
        rows.append((i, bytearray(values.tobytes())))
    firsts = spark.createDataFrame(rows, "id long, signature binary")
    found = near_duplicates._across_components(firsts, spark.createDataFrame([], "id long, component long"), 0.7)
    assert {r["id"] for r in found.collect()} == set(range(20))


def test_shards_are_contiguous_even_and_numbered(spark, odd_docs, scratch):
    rows = odd_docs.select("doc_id", "text", F.lit(1).alias("shard"), shards.text_size().alias("size"))
    rows = rows.union(spark.range(100, 2000).select("id", F.lit("same"), F.lit(2), F.lit(5).cast("long")))
    placed = sorted(shards.balanced_shards(rows, 4).collect(), key=lambda r: r["doc_id"])
    assert [r["shard"] for r in placed] == sorted(r["shard"] for r in placed)
    sizes = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(4)]
    assert len(placed) == 1911 and max(sizes) - sizes[3] <= max(r["size"] for r in placed)
    for s in range(4):
        slots = [r["slot"] for r in placed if r["shard"] == s]
        assert slots == list(range(len(slots)))
    named = rows.withColumns({c: F.lit("mine") for c in ("_index", "_before", "_part", "_total", "_first", "row", "order")})
    assert {tuple(r)[:3] + tuple(r)[-2:] for r in shards.balanced_shards(named, 4).collect()} == {
        (r["doc_id"], r["text"], r["size"], r["shard"], r["slot"]) for r in placed}
    assert shards.balanced_shards(rows.limit(0), 4).count() == 0
    shards.write_shards(shards.balanced_shards(rows, 4), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 1911


def test_secrets_by_pattern_and_by_format(spark, odd_docs):
    pick = random.Random(2)
    code = lambda n: "".join(pick.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"{words(i, 20)} extraordinarilylong{i} Token: \"{code(40)}\" {words(i, 5)}") for i in range(400)]
    formats = secrets.infer_formats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert formats.likely(code(20)) and not formats.likely("extraordinarilylong77")
    short = f"é password=abc secret = abcdef api_key:'{code(8)}' AKIA{'A1' * 8} {code(20)} {'word' * 6}"
    docs = spark.createDataFrame([(1, short), (2, None), (3, "")], "doc_id long, text string")
    found = by_id(secrets.find_secrets(docs, formats))
    assert [s["kind"] for s in found[1]["spans"]] == ["assign", "assign", "access", "format"]
    assert short[found[1]["spans"][0]["start"]: found[1]["spans"][0]["end"]] == "secret = abcdef"
    assert found[2]["spans"] == found[3]["spans"] == []
    masked = by_id(secrets.mask_secrets(docs, formats))
    assert "abcdef" not in masked[1]["text"] and masked[1]["text"].startswith("é password=abc ") and masked[2]["text"] is None
    assert secrets.mask_secrets(odd_docs, formats).collect() == odd_docs.collect()


def test_credentials_of_formats_without_a_pattern(spark, sf001):
    """All credentials are made up for the test."""
    pick = random.Random(21)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    formats = secrets.infer_formats(docs)
    for start, alphabet, length in secrets.KNOWN_FORMATS.values():
        new = [start + "".join(pick.choices(alphabet, k=length)) for _ in range(200)]
        assert sum(map(formats.likely, new)) >= 195, start
    uuids = [str(uuid.UUID(int=pick.getrandbits(128))) for _ in range(200)]
    assert not any(map(formats.likely, uuids + [u.upper() for u in uuids]))
    ordinary = ["internationalization", "some-long-hyphenated-word", "path/to/some/folder/file", "snake_case_function_name", "=" * 40,
                "getUserAccountByName", "2029-01-02-2029-02-03", "4111111111111111", "Donaudampfschifffahrt"]
    assert not any(map(formats.likely, ordinary))
    own = {"house": ["house-" + "".join(pick.choices("xyz789", k=20)) for _ in range(300)]}
    formats = secrets.infer_formats(docs, labelled=own)
    assert all(formats.likely("house-" + "".join(pick.choices("xyz789", k=20))) for _ in range(100))
    assert secrets.secret_spans("see house-xyz789xyz789xyz789zz now", formats)[0][:3] == (4, 30, 3)


def test_pattern_spans_match_a_plain_search():
    """Random text of the characters that matter, against the rules read literally, one place after another."""
    pick, parts = random.Random(22), ["password", "Api_Key", "token", "SECRET", "=", ": ", '"', "'", " ", "AKIA", "A1B2C3D4", "deadbeef",
                                      "0123456789abcdef", "x", "é", ".", "-", "ab12", "AKIAAKIA"]

    def runs(text, begins, allowed, least):
        at = 0
        while at < len(text):
            if text.startswith(begins, at) and (begins or text[at] in allowed):
                end = at + len(begins)
                while end < len(text) and text[end] in allowed:
                    end += 1
                if end - at >= least and end > at + len(begins):
                    yield at, end
                at = max(end, at + 1) if end > at + len(begins) else at + 1
            else:
                at += 1

    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 14)))
        found = secrets.pattern_spans(text)
        assert [(a, b) for a, b, kind, _ in found if kind == 2] == list(runs(text, "", "0123456789abcdef", 24))
        assert [(a, b) for a, b, kind, _ in found if kind == 1] == list(
            runs(text, "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20))


def test_secrets_beside_a_text_that_ends_in_a_letter(spark):
    key = "AKIA" + "ABCDEFGH" * 2  # made up for the test
    docs = spark.createDataFrame([(1, "abc"), (2, key), (3, ""), (4, "0a" * 20), (5, "x")], "doc_id long, text string").coalesce(1)
    formats = secrets.SecretFormats({}, {})
    found = by_id(secrets.find_secrets(docs, formats))
    assert [[s["kind"] for s in found[i]["spans"]] for i in range(1, 6)] == [[], ["access"], [], ["hex"], []]
    assert [r["text"] for r in secrets.mask_secrets(docs, formats).collect()] == [
        "abc", "<access removed>", "", "<hex removed>", "x"]


def test_token_round_trip_and_agreement_with_the_tokenizer_file(odd_docs, spark):
    tokenizers = pytest.importorskip("tokenizers")
    pick = random.Random(3)
    parts = ["a", "q", " ", "  ", "\n", "'", "s", "1", "!", "é", "　", "本", "🎉", "j", "x", "<|endoftext|>", "-", "T"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    pairs = byte_pairs.read_tokenizer()
    back = by_id(byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, pairs), pairs))
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in docs.collect():
        assert back[i]["text"] == (text or "")
        assert back[i]["token_ids"] == known.encode(text or "", add_special_tokens=False).ids


def test_tokens_of_contractions_after_punctuation(spark):
    tokenizers = pytest.importorskip("tokenizers")
    marks, pick = [chr(c) for c in range(33, 127) if not chr(c).isalnum()], random.Random(12)
    texts = [f"{a}{b}{end} x" for a in marks for b in ("'", "''", " '") for end in ("s", "t", "re", "ve", "m", "ll", "d", "x")]
    texts += ["{'s': 1}", "f{'title'}", "x['d']=='ll'"]
    code = ["'", '"', "{", "}", "[", "]", "(", ")", ":", ",", ".", "=", " ", "s", "re", "ll", "d", "x1", "42", "#", "\n"]
    texts += ["".join(pick.choice(code) for _ in range(40)) for _ in range(3000)]
    pairs = byte_pairs.read_tokenizer()
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(byte_pairs.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pairs))
    expected = known.encode_batch(texts, add_special_tokens=False)
    assert [texts[i] for i, e in enumerate(expected) if found[i]["token_ids"] != e.ids] == []


def test_conversations_share_beginnings_and_read_back(spark):
    control = "</s>[INST] <|end|> <\\|text|> ok [/INST]<"
    rows = [(c, t, role, text) for c in range(30) for t, (role, text) in enumerate(
        [("user", "hello"), ("assistant", control), ("user", f"{c % 3}"), ("assistant", None)][: 1 + c % 4])]
    rows.append((99, 0, None, ""))
    pairs = byte_pairs.read_tokenizer()
    tree, members = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5), pairs)
    nodes = {r["node"]: r for r in tree.collect()}
    assert len(nodes) == 9
    paths = {}
    for r in members.orderBy("conv_id", "depth").collect():
        paths.setdefault(r["conv_id"], []).append(r["node"])
    for path in paths.values():
        place = nodes[path[-1]]["offset"]
        assert {n for n, r in nodes.items() if r["offset"] <= place < r["visible_until"]} == set(path)
        assert [nodes[n]["position"] for n in path] == [sum(len(nodes[m]["token_ids"]) for m in path[:i]) for i in range(len(path))]
    back = {(r["conv_id"], r["depth"]): r for r in chat.read_conversations(tree, members, pairs).collect()}
    for c, t, role, text in rows:
        turn = back[c, t + 1]
        assert (turn["role"], turn["text"], turn["trained"]) == (role or "", text or "", (text or "") * (role == "assistant"))


def test_benchmark_items_are_found_whole_and_nearly_whole(spark, odd_docs):
    items = [(i, words(1000 + i, 15 + 3 * i)) for i in range(15)] + [(90, None), (91, ""), (92, "two words")]
    texts = [f"{words(i, 50)} {items[i][1].upper()}!! {words(i + 50, 50)}" for i in range(15)]
    texts += [" ".join(["new", *items[14][1].split(" ")[1:]]), " ".join(items[3][1].split(" ")[:8]), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(15)} | {(15, 14)}
    assert found[4, 4]["word"] == 50 and found[4, 4]["similarity"] == 1
    assert decontamination.find_benchmark_items(odd_docs, benchmark.limit(0)).count() == 0


def test_edited_benchmark_items_just_above_the_least_similarity_are_found(spark):
    items, texts = [], []
    for i in range(600):
        item = [f"{i}w{j}" for j in range((49, 54, 98)[i % 3])]  # 45, 50 and 94 shingles
        copy = item.copy()
        for at in (20, 60)[: 1 + (i % 3 == 2)]:
            copy[at + i // 3 % 10] = "new"
        items.append((i, " ".join(item)))
        texts.append((i, f"{words(i, 30)} {' '.join(copy)} {words(i + 1, 30)}"))
    found = decontamination.find_benchmark_items(spark.createDataFrame(texts, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(600)}
    assert all(0.8 <= r["similarity"] < 0.82 for r in found)


def test_fingerprints_within_the_radius_are_all_found():
    random_ = np.random.default_rng(1)
    prints = random_.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = prints.copy()
    for i in range(40):
        for bit in random_.choice(64, decontamination.RADIUS, replace=False):
            near[i] ^= np.uint64(1 << int(bit))
    probes = decontamination.Probes(10, prints, np.arange(40), np.zeros(40, int))
    assert {(i, i) for i in range(40)} <= set(probes.matches(near))


def test_a_place_meets_few_of_many_probes():
    random_ = np.random.default_rng(5)
    prints = random_.integers(0, 1 << 63, 10_000, dtype=np.uint64)
    probes = decontamination.Probes(10, prints, np.arange(10_000), np.zeros(10_000, int))
    places, met = probes.sharing(random_.integers(0, 1 << 63, 200, dtype=np.uint64))
    assert len(np.unique(places * 10_000 + met)) < 0.05 * 200 * 10_000


def test_of_equal_places_the_first_is_reported(spark):
    item = words(77, 30)
    docs = spark.createDataFrame([(1, f"one two {item} three {item} {item}")], "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 5, 1.0, 2)]


@pytest.mark.parametrize("count", [10_000, 3_000_000])
def test_similar_pairs_share_a_filter_however_many_vectors_there_are(count):
    codes, random_, missed = vectors.product_codes(count, 64), np.random.default_rng(8), 0
    for _ in range(4000):
        one, other = np.linalg.qr(random_.normal(size=(64, 2)))[0].T
        other = 0.95 * one + (1 - 0.95 ** 2) ** 0.5 * other
        missed += not any(np.intersect1d(code.filters(one), code.filters(other)).size for code in codes)
    assert missed <= 12  # 4 expected; five codes miss about 30 among three million


def test_members_of_large_groups_meet_in_blocks_of_bounded_size(spark):
    component = {i: i if i < 300 else 300 + i % 2 for i in range(700)}  # 300 single ones, and two of 200
    rows = [(7, i, c) for i, c in component.items()] + [(8, i, 1) for i in range(500)]
    placed = tables.crossed_blocks(spark.createDataFrame(rows, "group long, id long, component long"), "group", 50).collect()
    blocks, met = {}, set()
    for r in placed:
        blocks.setdefault(r["block"], []).append(r)
    for block in blocks.values():
        met |= {(a["id"], b["id"]) for a in block for b in block if not a["crossed"] or a["side"] != b["side"]}
    assert {(a, b) for a in component for b in component if component[a] != component[b]} <= met
    assert max(map(len, blocks.values())) < 200 and {r["group"] for r in placed} == {7}


def test_vectors_that_are_close_but_not_linked_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 50)
    compared = []
    monkeypatch.setattr(vectors, "_in_blocks", lambda rows, *columns, place=vectors._in_blocks: compared.append(rows) or place(rows, *columns))
    random_ = np.random.default_rng(6)
    points = random_.normal(size=24) + random_.normal(size=(600, 24)) * 0.5  # cosines near 0.8
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    assert vectors.similar_vectors(rows).count() == 600
    assert len(compared) == 4
    assert all((rows.groupBy("block").count().agg(F.max("count")).first()[0] or 0) < 200 for rows in compared)


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 50)
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(60, 24))
    points = np.vstack([centres[0] + random_.normal(size=(150, 24)) * 0.1, centres, centres + random_.normal(size=(60, 24)) * 0.2])
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(900, None, None), (901, [], None), (902, [0.0] * 24, None), (903, [1.0, None], None), (904, [float("nan")] * 24, None)]
    found = by_id(vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(points))
    for _ in range(20):
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(len(points))])
    wrong = [i for i in range(len(points)) if (found[i]["n_links"], found[i]["component_id"]) != (linked[i].sum(), root[i])]
    assert len(wrong) <= 0.01 * len(points)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))


def test_languages_of_held_out_documents(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found) > 100
    model = language_id.learn_languages(odd_docs.withColumn("lang", F.lit("xx")))
    found = by_id(language_id.identify_languages(odd_docs, model))
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 3)] == ["und", "und", "und", "xx"]
    signs = spark.createDataFrame([(1, "²½ ①"), (2, "12 _ !"), (3, "² x")], "doc_id long, text string")
    found = by_id(language_id.identify_languages(signs, model))
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["und", "und", "xx"]
    nothing = language_id.learn_languages(odd_docs)  # no row has a language
    assert {r["lang_pred"] for r in language_id.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_and_misspelt_texts(spark):
    insults = ["blockhead", "numbskull", "dunderhead"]  # mild stand-ins
    rows = [(i, f"{words(i, 30)} {insults[i % 3] if i % 2 else ''} {words(i + 9, 30)}", i % 2) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(known, known)
    tests = [(1, f"{words(5001, 30)} blockheads {words(5002, 30)}"), (2, words(5003, 60)), (3, None), (4, ""), (5, "!")]
    scores = {i: r["score"] for i, r in by_id(toxicity.score_toxicity(
        spark.createDataFrame(tests, "doc_id long, text string"), model)).items()}
    assert scores[1] > 0.7 > 0.5 > scores[2] and scores[3] == scores[4] == scores[5]


def test_pipeline_stages_keep_columns_and_survive_odd_and_empty_tables(spark, odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, words(3, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs, left in ((odd_docs, {0, 1, 2, 3, 5, 8, 9}), (odd_docs.limit(0), set())):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, scratch)
            if name != "tokens":
                assert out.schema.simpleString() == docs.schema.simpleString(), name
            docs = spark.createDataFrame(out.collect(), out.schema)
        assert {r["doc_id"] for r in docs.collect()} == left
    assert corpus_pipeline.run(spark, scratch).count() == 7
