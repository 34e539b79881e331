"""Turn trees of replies into training conversations.

Every path from a first message to a message without replies is one
conversation. Paths are found with self-joins on ids alone, each round
doubling the distance covered, so a thread of n messages takes log2(n)
rounds. Paths of a tree are ranked by the sum of their messages' scores.

A conversation is written as marked turns. Marks inside a text are escaped
with backslashes, so reading it back gives every role and text unchanged.
The loss mask covers the text of the assistant's turns.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.sources.scratch import stored

START, END = "### ", "</turn>\n"
TURNS = "array<struct<role string, text string>>"


def escape(text: str) -> str:
    """Break up the marks of a turn with backslashes; ``unescape`` takes them out again."""
    return text.replace("\\", "\\\\").replace("###", "#\\##").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where in it the texts lie that a model is to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role).replace("\n", "\\\n") + "\n", escape(text)
        if role == learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(conversation: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in conversation.split(END)[:-1]:
        role, text = re.fullmatch(r"### ((?:[^\\\n]|\\.)*)\n(.*)", part, flags=re.DOTALL).groups()
        turns.append((unescape(role), unescape(text)))
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """``leaf``, ``id`` and ``height`` (0 at the leaf) for each message on the way from a leaf to its first message.

    A parent that is not in the table ends the path. Messages whose ancestors form a cycle lead nowhere and are left out.
    They are found first, on ids alone: once twice the distance leaves as many messages with an ancestor, none of these
    will ever reach a first message.
    """
    known = messages.select(F.col("id").alias("up"))
    ups = [stored(messages.select("id", F.col("parent").alias("up")).join(known, "up", "left_semi"), "replies")]
    counts = [ups[0].count()]
    while counts[-1] and counts[-1] not in counts[:-1]:
        up = ups[-1]
        ups.append(stored(up.join(up.select(F.col("id").alias("up"), F.col("up").alias("upper")), "up").select("id", F.col("upper").alias("up")), "replies"))
        counts.append(ups[-1].count())
    leaves = messages.select("id").join(ups[0].select(F.col("up").alias("id")), "id", "left_anti")
    if counts[-1]:
        leaves = leaves.join(ups[-1], "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("height"))
    for n, up in enumerate(ups):
        further = paths.join(up, "id").select("leaf", F.col("up").alias("id"), (F.col("height") + 2**n).alias("height"))
        paths = stored(paths.union(further), "reply-paths")
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``score``, ``conversation`` and ``loss_spans`` (in code points).

    ``messages`` has ``tree``, ``id`` (unique), ``parent``, ``role``, ``text`` and ``score``; null roles and texts are
    empty, null scores 0. ``branches`` keeps that many best paths of each tree, ties by leaf; without it all stay.
    """
    def write(paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turns([(t["role"], t["text"]) for t in turns]) for turns in paths], columns=["conversation", "loss_spans"])

    paths = reply_paths(messages)
    if branches is not None:
        scored = paths.join(messages.select("id", "tree", "score"), "id").groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0))).alias("s"))
        best = Window.partitionBy("tree").orderBy(F.col("s").desc(), "leaf")
        paths = paths.join(scored.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= branches), "leaf", "left_semi")
    turn = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (paths.join(messages, "id").groupBy("leaf").agg(F.first("tree").alias("tree"), F.sum(F.coalesce("score", F.lit(0))).alias("score"),
                                                            F.sort_array(F.collect_list(turn)).alias("turns")))
    written = F.pandas_udf(write, "conversation string, loss_spans array<struct<start int, end int>>")("turns")
    return whole.select("tree", "leaf", "score", written.alias("w")).select("tree", "leaf", "score", "w.*")


def read_conversations(conversations: DataFrame) -> DataFrame:
    """The formatted conversations with ``turns`` and ``learned`` (all text under the loss mask) as read back."""
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(read_turns(t), "".join(unescape(t[m["start"]:m["end"]]) for m in spans)) for t, spans in zip(texts, masks, strict=True)],
                            columns=["turns", "learned"])

    back = F.pandas_udf(read, f"turns {TURNS}, learned string")("conversation", "loss_spans")
    return conversations.withColumn("back", back).select(*conversations.columns, "back.*")


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted conversations hold, to compare them with their source."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(conversations).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"))
