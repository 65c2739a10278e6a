"""Chat formatting as a prefix tree: conversations that begin alike share the tokens of those turns.

Every distinct beginning of a conversation is a node that holds the tokens of its last turn once.
Nodes are laid out depth first in one sequence. Each node carries the position ids of its tokens
(counted along its own conversation) and the interval of tokens that may attend to it: itself and
everything below it in the tree. Attention within these intervals, and only backwards, makes every
token see exactly its own conversation so far.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlag.llm.byte_pairs import BytePairs
from airlag.llm.shards import with_running_totals
from airlag.llm.tables import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"  # a turn reads: TURN role TEXT text END
#: Beginnings of control strings, of this and other common templates, with any escapes already in them.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)")


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left; `unescape` restores the text."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _format(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Tokens of each turn, and which of them are trained on: an assistant's text."""
    pairs: BytePairs = shared.value
    for batch in batches:
        roles, texts = ([value or "" for value in batch.column(i).to_pylist()] for i in (1, 2))
        heads = pairs.encode([f"{TURN}{escape(role)}{TEXT}" for role in roles])
        bodies, tail = pairs.encode([escape(text) for text in texts]), pairs.encode([END])[0]
        ids = [head + body + tail for head, body in zip(heads, bodies)]
        starts = [len(head) for head in heads]
        ends = [start + len(body) * (role == "assistant") for start, body, role in zip(starts, bodies, roles)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            names=["node", "token_ids", "loss_start", "loss_end"])


def format_conversations(turns: DataFrame, pairs: BytePairs) -> tuple[DataFrame, DataFrame]:
    """The packed tree of all conversations, and the nodes that each conversation consists of.

    `turns` has conv_id, turn, role and text; null roles and texts are empty, and rows of equal
    conv_id and turn follow each other by role and text. Other columns are ignored.

    Tree: one row per node, with `node`, `depth`, `token_ids`, `offset` (place of the first token in
    the sequence), `position` (position id of the first token), `visible_until` (tokens from
    `offset` up to here may attend to this node), and `loss_start` and `loss_end` (the tokens of the
    node to train on). Members: `conv_id`, `depth` and `node`, one row per turn.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", role, text).withColumn("depth", F.row_number().over(order)))
    own = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    beginning = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = written(rows.withColumn("node", F.concat_ws("-", *[F.hex(F.bit_xor(h).over(beginning)) for h in own])), "turns")

    # Sorting conversations by their nodes visits the tree depth first: a node comes up with the
    # first conversation that passes it, after the nodes above it.
    paths = (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("path"))
             .withColumn("one", F.lit(1).cast("long")))
    ranks = with_running_totals(paths, ["path", "conv_id"], "one").select("conv_id", F.col("_index").alias("rank"))
    members = written(rows.select("conv_id", "depth", "node").join(ranks, "conv_id"), "members")
    first = members.groupBy("node").agg(F.min("rank").alias("rank"), F.min("depth").alias("depth"))
    distinct = rows.groupBy("node").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    shared = spark.sparkContext.broadcast(pairs)
    tokens = distinct.mapInArrow(partial(_format, shared=shared),
                                 "node string, token_ids array<int>, loss_start int, loss_end int")
    nodes = written(first.join(tokens, "node").withColumn("n_tokens", F.size("token_ids").cast("long")), "nodes")
    places = written(with_running_totals(nodes.select("node", "rank", "depth", "n_tokens"), ["rank", "depth"], "n_tokens")
                     .select("node", "n_tokens", F.col("_before").alias("offset")), "places")

    along = Window.partitionBy("conv_id").orderBy("depth")
    whole = Window.partitionBy("conv_id")
    reach = (members.join(places, "node")
             .withColumn("position", F.sum("n_tokens").over(along) - F.col("n_tokens"))
             .withColumn("until", F.max(F.col("offset") + F.col("n_tokens")).over(whole))
             .groupBy("node").agg(F.first("offset").alias("offset"), F.first("position").alias("position"),
                                  F.max("until").alias("visible_until")))
    tree = nodes.join(reach, "node").select("node", "depth", "token_ids", "offset", "position", "visible_until",
                                            "loss_start", "loss_end")
    return written(tree, "tree"), members.select("conv_id", "depth", "node")


def _read(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs: BytePairs = shared.value
    for batch in batches:
        roles, texts, trained, sizes = [], [], [], []
        for ids, start, end in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            whole = pairs.decode(ids)
            head, text = whole[: -len(END)].split(TEXT)
            roles.append(unescape(head[len(TURN):]))
            texts.append(unescape(text))
            trained.append(unescape(pairs.decode(ids[start:end])))
            sizes.append(len(whole))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(roles), pa.array(texts), pa.array(trained),
                                          pa.array(sizes, pa.int64())], names=["node", "role", "text", "trained", "chars"])


def read_conversations(tree: DataFrame, members: DataFrame, pairs: BytePairs) -> DataFrame:
    """Turn tokens back into conversations: (conv_id, depth, role, text, trained, chars) for every turn.

    `trained` is the text under the loss mask, `chars` the characters of the formatted turn.
    """
    shared = tree.sparkSession.sparkContext.broadcast(pairs)
    turns = tree.select("node", "token_ids", "loss_start", "loss_end").mapInArrow(
        partial(_read, shared=shared), "node string, role string, text string, trained string, chars long")
    return members.join(turns, "node").drop("node")


def conversation_digests(turns: DataFrame, pairs: BytePairs) -> DataFrame:
    """Format conversations, read them back from the tokens, and give digests of what was read."""
    back = read_conversations(*format_conversations(turns, pairs), pairs)
    told = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    grouped = back.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", told.alias("told"), "trained"))).alias("turns"),
        F.sum("chars").alias("formatted_chars"))
    trained = F.array_join("turns.trained", "")
    return grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                          F.sha2(F.array_join("turns.told", ""), 256).alias("turns_sha256"),
                          F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                          "formatted_chars")
