"""Chat formatting of reply trees.

Messages answer each other and form trees.  Iterated self-joins enumerate the
paths from the root to each leaf; every join doubles the number of steps taken,
so a long thread needs few.  The branches of a tree are ranked by score, and each
chosen path becomes one conversation with a mask of what to learn from.

A turn is ``<|im_start|>role``, a new line, the text and ``<|im_end|>`` with a new
line.  Inside texts and roles a backslash goes between ``<`` and ``|``, so nothing
a user writes can end a turn, and taking it out again restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.session import stored

START, END = "<|im_start|>", "<|im_end|>\n"
NEW_LINE = "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def as_replies(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Conversations as trees without branches: each row answers the one before
    it.  Rows of equal turn follow role and text."""
    before = Window.partitionBy(id_col).orderBy(order_col, "role", "text")
    node = F.row_number().over(before).cast("long")
    rows = rows.select(F.col(id_col).alias("conv_id"), node.alias("node"), "role", "text")
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def reply_paths(replies: DataFrame) -> DataFrame:
    """``tree, leaf, node, up``: every message on the way from each leaf to its
    root, ``up`` steps above the leaf.  A message whose parent is missing is a
    root.  Replies that go round in a circle are an error."""
    nodes = stored(replies.select("tree", "node", "parent"), "replies")
    known = nodes.select("tree", F.col("node").alias("parent")).distinct()
    jumps = stored(nodes.join(known, ["tree", "parent"]).select("tree", "node", "parent").distinct(), "jumps")
    leaves = nodes.join(jumps.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")).distinct()
    steps, most = 1, nodes.count()
    while not jumps.isEmpty():
        if steps > most:
            raise ValueError("some replies answer each other in a circle")
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), (F.col("up") + steps).alias("up"))
        paths = stored(paths.union(further), "paths")
        second = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("next"))
        jumps = stored(jumps.join(second, ["tree", "parent"]).select("tree", "node", F.col("next").alias("parent")), "jumps")
        steps *= 2
    return paths


def format_replies(replies: DataFrame, branches: int = 1) -> DataFrame:
    """``conv_id, leaf, score, n_turns, formatted, loss_spans`` of the best
    ``branches`` paths of each tree.

    ``replies`` has ``conv_id, node, parent, role, text, score``; other columns
    are not read.  A path scores the sum of its messages, a null score counting 0,
    and ties go to the smaller leaf.  ``loss_spans`` tells start (from 0) and
    length, in characters, of each assistant text within ``formatted``.  Null
    texts and roles are empty, and a null ``conv_id`` is a tree like any other.
    Messages that repeat a node of their tree all stand at its place.
    """
    # A struct equals another one whose field is null as well.
    rows = replies.select(F.struct("conv_id").alias("tree"), "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = reply_paths(rows).join(rows.drop("parent"), ["tree", "node"])
    best = paths.groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = best.withColumn("rank", rank).where(F.col("rank") <= branches).drop("rank")
    turns = paths.drop("score").join(chosen, ["tree", "leaf"])

    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEW_LINE)
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    turns = turns.select("tree", "leaf", "score", "up", "role", head.alias("head"), text.alias("text"))
    place = Window.partitionBy("tree", "leaf").orderBy(F.desc("up"), "role", "text")
    size = F.char_length("head") + F.char_length("text") + len(END)
    turns = turns.select(
        "tree", "leaf", "score", F.row_number().over(place).alias("at"),
        F.concat("head", "text", F.lit(END)).alias("turn"), (F.col("role") == "assistant").alias("learn"),
        (F.sum(size).over(place.rowsBetween(Window.unboundedPreceding, 0)) - len(END) - F.char_length("text")).alias("start"),
        F.char_length("text").alias("length"),
    )
    parts = F.sort_array(F.collect_list(F.struct("at", "turn", "learn", "start", "length")))
    spans = F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: F.struct(p["start"], p["length"]))
    return turns.groupBy("tree", "leaf").agg(F.first("score").alias("score"), parts.alias("parts")).select(
        "tree.conv_id", "leaf", "score", F.size("parts").cast("long").alias("n_turns"),
        F.array_join(F.col("parts.turn"), "").alias("formatted"), spans.alias("loss_spans"),
    )


def read_back(chats: DataFrame) -> DataFrame:
    """What the formatted chats hold, read from their text and mask alone:
    number and digest of the turns, and of the characters to learn from."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role = F.replace(F.substring_index(part, "\n", 1), F.lit(NEW_LINE), F.lit("\n"))
        text = F.substring(part, F.instr(part, "\n") + 1, F.char_length(part))
        return F.concat(unescape(role), F.lit("\n"), unescape(F.regexp_replace(text, r"<\|im_end\|>\n$", "")), F.lit("\n"))

    learnt = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = chats.select("conv_id", "formatted", F.transform(parts, turn).alias("turns"), F.array_join(learnt, "").alias("learnt"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
