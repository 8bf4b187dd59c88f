"""Conversations from reply trees, written in a chat template with a loss mask.

Messages name the message they answer.  Repeated self-joins, each doubling the distance, list
the messages between every leaf and its root; the branches of a conversation are
ranked by the mean score of their messages, and each chosen branch becomes one conversation.

The template marks turns with control strings.  Inside texts and roles every `<` that stands
before a `|` is separated from it by a backslash, so no text can open or close a turn; more
backslashes at that place are kept, so the change can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.workspace import new_run_dir

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Like a text, and without line breaks, since one ends the role."""
    return escape(role.replace("&", "&amp;").replace("\n", "&#10;"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("&#10;", "\n").replace("&amp;", "&")


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the (start, stop) spans of the texts to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, message, distance): every message on the way from each leaf to its root.

    `messages` has conv_id, message and parent, with message unique in its conversation.  A
    message whose parent is null or unknown is a root.  Messages whose replies lead around in a
    circle have no root and are on no path.
    """
    spark = messages.sparkSession
    run_dir = new_run_dir(spark, "reply-trees")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    known = messages.select("conv_id", "message", "parent")
    ids = known.select("conv_id", F.col("message").alias("parent"))
    jumps = stored(known.join(ids, ["conv_id", "parent"], "left_semi"), "jumps-0")
    leaves = known.join(jumps.select("conv_id", F.col("parent").alias("message")),
                        ["conv_id", "message"], "left_anti")
    paths = stored(leaves.select("conv_id", F.col("message").alias("leaf"), "message",
                                 F.lit(0).cast("long").alias("distance")), "paths-0")
    most = known.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < most and not jumps.isEmpty():
        further = (paths.join(jumps, ["conv_id", "message"])
                   .select("conv_id", "leaf", F.col("parent").alias("message"),
                           (F.col("distance") + step).alias("distance")))
        onward = jumps.select("conv_id", F.col("message").alias("parent"),
                              F.col("parent").alias("next"))
        doubled = (jumps.join(onward, ["conv_id", "parent"])
                   .select("conv_id", "message", F.col("next").alias("parent")))
        step *= 2
        paths = stored(paths.union(further), f"paths-{step}")
        jumps = stored(doubled, f"jumps-{step}")
    # What can still jump after so many steps hangs on a circle.
    endless = jumps.select("conv_id", F.col("message").alias("leaf"))
    return paths.join(endless, ["conv_id", "leaf"], "left_anti") if step >= most > 1 else paths


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
        yield batch[["conv_id", "leaf", "rank"]].assign(
            formatted=[text for text, _ in made],
            loss_spans=[[{"start": a, "stop": b} for a, b in spans] for _, spans in made])


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of every conversation in the chat template.

    `messages` has conv_id, message (unique in its conversation), parent, role, text and score.
    Branches are ranked by mean score (null counts as 0), longer ones first among equals.

    Returns conv_id, leaf, rank (from 1), formatted and loss_spans (code points of each
    assistant text in `formatted`).  A null role or text is empty.  Rows without conv_id or
    message are left out; other columns are not read.
    """
    messages = messages.where("conv_id is not null and message is not null")
    paths = root_to_leaf_paths(messages)
    content = messages.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                              F.coalesce("text", F.lit("")).alias("text"),
                              F.coalesce("score", F.lit(0.0)).alias("score"))
    scored = (paths.join(content.select("conv_id", "message", "score"), ["conv_id", "message"])
              .groupBy("conv_id", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("conv_id")
                               .orderBy(F.desc("score"), F.desc("n"), "leaf"))
    chosen = (scored.select("conv_id", "leaf", rank.alias("rank")).where(F.col("rank") <= branches))
    turns = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "role", "text")))
    return (paths.join(chosen, ["conv_id", "leaf"]).join(content, ["conv_id", "message"])
            .groupBy("conv_id", "leaf", "rank").agg(turns.alias("turns"))
            .mapInPandas(_format, "conv_id long, leaf long, rank int, formatted string,"
                                  " loss_spans array<struct<start: long, stop: long>>"))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text as messages that each answer the one before.

    Rows follow their turn; rows of one turn follow each other by role and text, and rows without
    a turn come first.
    """
    turn = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", turn.cast("long").alias("message"),
                                F.nullif(turn - 1, F.lit(0)).cast("long").alias("parent"),
                                "role", "text", F.lit(None).cast("double").alias("score"))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
            rows.append((conv, len(turns), _digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                         len(learned), _digest(learned), len(text)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                          "loss_sha256", "formatted_chars"])


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns, and of the text under the loss mask, of every formatted conversation."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        _read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long,"
                    " loss_sha256 string, formatted_chars long")
