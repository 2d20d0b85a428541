"""Chat formatting: reply trees become conversations in one marked text each.

Messages name the message they answer.  Iterative self-joins, each doubling
the distance, list every path from a leaf up to its root; paths are ranked by
the sum of their messages' scores, and each chosen one becomes one text:

    <|turn|>role<|says|>text<|end|>   for every message

Control strings inside roles and texts get a backslash after their first
character (one more, if they have some), which ``read_threads`` takes away.
``loss`` holds the ranges of the assistant's texts, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstat.llm.text_columns import stored

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Control strings of this template and of the [INST] one: first character, backslashes, rest.
CONTROLS = r"([<\[])(\\*)(\|(?:turn|says|end)\|>|/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\|(?:turn|says|end)\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROLS, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def leaf_paths(messages: DataFrame, node: str, parent: str) -> DataFrame:
    """(leaf, node, up) for every message on the way from each leaf to its root, ``up`` replies above the leaf.

    A reply to a message that is missing starts a tree of its own.  Messages
    that answer each other in a ring have no root and raise an error.
    """
    links = stored(messages.select(F.col(node).alias("node"), F.col(parent).alias("above")), "replies")
    jumps = links.join(links.select(F.col("node").alias("above")), "above", "left_semi").select("node", "above")
    leaves = links.join(jumps.select(F.col("above").alias("node")), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    jumps, distance, total = stored(jumps, "jumps"), 1, links.count()
    while jumps.limit(1).count():
        if distance > total:
            raise ValueError("some messages answer each other in a ring")
        further = paths.join(jumps, "node").select("leaf", F.col("above").alias("node"), F.col("up") + distance)
        paths = stored(paths.union(further), "paths")
        jumps = stored(jumps.join(jumps.toDF("above", "top"), "above").select("node", F.col("top").alias("above")),
                       "jumps")
        distance *= 2
    return paths


def format_threads(messages: DataFrame, node: str = "message_id", parent: str = "parent_id", role: str = "role",
                   text: str = "text", score: str | None = None, branches: int | None = None) -> DataFrame:
    """(leaf, root, score, n_turns, formatted, loss): one conversation for each chosen path.

    ``node`` must be unique and not null.  Of each tree the ``branches`` paths
    with the highest sum of scores are chosen (ties: the smaller leaf), or all.
    Null roles and texts count as empty.  An empty table gives no conversation.
    """
    paths = leaf_paths(messages, node, parent)
    said = messages.select(
        F.col(node).alias("node"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        (F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)).alias("score"))
    if branches is not None:
        ranked = paths.join(said.select("node", "score"), "node").groupBy("leaf").agg(
            F.max_by("node", "up").alias("root"), F.sum("score").alias("total"))
        order = Window.partitionBy("root").orderBy(F.desc("total"), "leaf")
        best = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches)
        paths = paths.join(best.select("leaf"), "leaf", "left_semi")
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    turns = paths.join(said, "node").select(
        "leaf", "node", "up", "score", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("shown", F.concat("head", "body", F.lit(END)))
    sofar = Window.partitionBy("leaf").orderBy(F.desc("up"))
    end = F.sum(F.length("shown")).over(sofar) - len(END)
    turns = turns.withColumn("loss", F.when(F.col("role") == "assistant", F.struct(
        (end - F.length("body")).alias("start"), end.alias("end"))))
    return turns.groupBy("leaf").agg(
        F.max_by("node", "up").alias("root"), F.sum("score").alias("score"), F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct(F.negative("up").alias("at"), "shown"))).alias("parts"),
        F.array_sort(F.collect_list("loss")).alias("loss"),
    ).select("leaf", "root", "score", "n_turns",
             F.array_join(F.transform("parts", lambda p: p["shown"]), "").alias("formatted"), "loss")


def read_threads(threads: DataFrame) -> DataFrame:
    """Add what the formatted text says: ``turns``, an array of (role, text), and ``loss_text``, the texts
    under the loss mask in a row."""
    shown = F.split("formatted", r"<\|end\|>", -1)

    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, len(TURN) + 1, 2**31 - 1), r"<\|says\|>", -1)
        return F.struct(unescaped(F.get(sides, F.lit(0))).alias("role"), unescaped(F.get(sides, F.lit(1))).alias("text"))

    learned = F.transform("loss", lambda r: unescaped(F.substring(
        F.col("formatted"), (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int"))))
    return threads.withColumn("turns", F.transform(F.slice(shown, F.lit(1), F.size(shown) - 1), turn)).withColumn(
        "loss_text", F.array_join(learned, ""))


def messages_of_conversations(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as messages that each answer the one before.

    Rows follow ``turn``; rows of the same turn follow each other by role and
    text, so repeated rows stay.  ``message_id`` is (conv_id, place).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    # stored, as the numbers of equal rows may not change between two readings
    placed = stored(placed, "messages")
    at = lambda place: F.struct(F.col("conv_id"), place.alias("place"))
    return placed.select(at(F.col("place")).alias("message_id"),
                         F.when(F.col("place") > 1, at(F.col("place") - 1)).alias("parent_id"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: digests of its turns and of the text to learn from, read back from
    its formatted text."""
    read = read_threads(format_threads(messages_of_conversations(conversations), branches=1))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("root.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
