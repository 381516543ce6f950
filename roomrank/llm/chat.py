"""Format reply trees as conversations for training, and read them back.

Messages point to the message they reply to. Self-joins that double their
reach find each message's way to its root; branches are ranked by the mean
score on the way from root to leaf, and each chosen one becomes a conversation.

A turn is ``<s>role``, a line feed, the text and ``</s>``. A backslash breaks
up control strings inside texts and stands before backslashes, so texts come
back unchanged and never hold a control string. The loss mask covers the
assistant's texts alone.

Null texts and roles count as empty, null scores as 0. Messages without a tree
or an id take no part, nor do those on a loop of replies; a reply to a missing
message starts a tree of its own. Only DataFrame operations are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrank.session import work_dir

#: Strings that chat templates use for control.
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>")
BEGIN, END = "<s>", "</s>"
_CONTROL = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)
_HEAD = r"(?s)^<s>([^\\\n]*(?:\\.[^\\\n]*)*)\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, branch_rank, branch_score, id, steps) of the messages on each tree's best branches.

    ``messages`` has tree, id, parent and score; ``steps`` counts from the leaf.
    """
    work_dir(messages.sparkSession)
    known = messages.select("tree", F.col("id").alias("parent"))
    nodes = messages.join(known.withColumn("known", F.lit(True)), ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("length")
    )
    jumps = [nodes.checkpoint()]
    most, reach = jumps[0].count(), 1
    while reach < most and jumps[-1].where("up is not null").limit(1).count():
        last = jumps[-1]
        above = last.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("further"))
        # Messages that have reached their root are carried along without another join.
        further = (
            last.join(above, ["tree", "up"])
            .select("tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("further")).alias("length"))
        )
        jumps.append(last.where("up is null").unionByName(further).checkpoint())
        reach *= 2
    leaves = jumps[-1].where("up is null").join(jumps[0].select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti")
    score = F.col("total") / F.col("length")
    order = Window.partitionBy("tree").orderBy(score.desc(), F.desc("length"), "id")
    chosen = leaves.withColumn("branch_rank", F.row_number().over(order)).where(F.col("branch_rank") <= branches)
    path = chosen.select("tree", F.col("id").alias("leaf"), "branch_rank", score.alias("branch_score"), "id", F.lit(0).cast("long").alias("steps"), "length")
    for k in reversed(range(len(jumps))):
        # A stretch of over 2**k messages is halved: its upper part begins one jump above its first message.
        most = F.lit(2**k).cast("long")
        lower = F.struct("steps", F.least("length", most).alias("length"), F.lit(None).cast(path.schema["id"].dataType).alias("below"))
        upper = F.struct((F.col("steps") + most).alias("steps"), (F.col("length") - most).alias("length"), F.col("id").alias("below"))
        parts = F.when(F.col("length") > most, F.array(lower, upper)).otherwise(F.array(lower))
        above = jumps[k].where("up is not null").select("tree", F.col("id").alias("below"), "up")
        path = path.select("tree", "leaf", "branch_rank", "branch_score", "id", F.inline(parts)).join(above, ["tree", "below"], "left")
        path = path.withColumn("id", F.coalesce("up", "id")).drop("below", "up")
    return path.drop("length")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, branch_rank, branch_score, formatted, loss_spans) of each tree's best branches.

    ``messages`` has tree, id, parent, role, text and score, with ids unique in
    their tree. ``loss_spans`` holds the start, from 0, and the length of each
    part of ``formatted`` to learn from, in code points.
    """
    messages = messages.where("tree is not null and id is not null")
    texts = messages.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = best_branches(messages.select("tree", "id", "parent", "score"), branches).join(texts, ["tree", "id"])
    head = F.concat(F.lit(BEGIN), F.regexp_replace(escape(F.col("role")), "\n", "\\\\\n"), F.lit("\n"))
    turns = turns.withColumn("head", head).withColumn("body", escape(F.col("text")))
    size = F.length("head") + F.length("body") + len(END)
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("steps")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("start", F.sum(size).over(so_far) - F.length("body") - len(END))
    turn = F.struct((-F.col("steps")).alias("place"), F.concat("head", "body", F.lit(END)).alias("turn"), (F.col("role") == "assistant").alias("learn"), "start", F.length("body").cast("long").alias("length"))
    whole = turns.groupBy("tree", "leaf", "branch_rank", "branch_score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return whole.select("tree", "leaf", "branch_rank", "branch_score", F.array_join("turns.turn", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    parts = F.split(formatted, END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(unescape(F.regexp_extract(t, _HEAD, 1)).alias("role"), unescape(F.regexp_replace(t, _HEAD, "")).alias("text")),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def thread_messages(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each row replies to the one before it.

    ``turns`` has conv_id, turn, role and text; rows with the same turn follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("id"), "role", "text").select(
        "tree", "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return lengths and digests of what reads back from them."""
    done = format_conversations(thread_messages(turns))
    read = done.select(F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
