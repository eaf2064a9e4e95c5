"""Turn trees of replies into formatted conversations for training.

A message may have several replies, so a discussion is a tree.  Every way from the
first message to a last one is a branch; the best-scored branches of each tree are
written out as one conversation each, with the parts a model should learn marked.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED = "assistant"
#: Control strings of common chat templates.  A backslash after the first character makes one ordinary text.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>|\|)"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|</?SYS>>|\|)"
END = "</s>\n"
IN_ROLES = (("%", "%25"), ("|", "%7C"), ("<", "%3C"))  # roles stand inside a control string and need their own escapes


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def chain(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as messages, each the reply to the one before it.

    Rows are ordered by turn (nulls first), then role and text; all of them are kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.where(F.col("conv_id").isNotNull())
            .select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    (F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")))


def branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The messages of each tree's ``best`` branches (all if None): tree_id, leaf_id, back, message_id.

    ``back`` counts from the last message.  Each join doubles the length of the known ways
    up, so a branch of n messages takes log2(n) rounds.  Branches rank by the mean score of
    their messages, then by the smallest leaf id.
    """
    known = messages.select("tree_id", "message_id", "parent_id", "score")
    up = (known.join(known.select("tree_id", F.col("message_id").alias("parent_id")), ["tree_id", "parent_id"])
          .select("tree_id", "message_id", F.col("parent_id").alias("above")))
    leaves = known.join(known.select("tree_id", F.col("parent_id").alias("message_id")),
                        ["tree_id", "message_id"], "left_anti")
    ways = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), F.lit(0).cast("long").alias("back"), "message_id")
    step, most = 1, messages.count()
    up = up.checkpoint()
    while not up.isEmpty():
        if step > most:
            raise ValueError("Some messages reply to each other in a circle.")
        here = F.struct("back", "message_id")
        there = F.struct((F.col("back") + step).alias("back"), F.col("above").alias("message_id"))
        ways = (ways.join(up, ["tree_id", "message_id"], "left")
                .select("tree_id", "leaf_id", F.inline(F.when(F.col("above").isNull(), F.array(here))
                                                       .otherwise(F.array(here, there)))))
        further = up.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"))
        up = up.join(further, ["tree_id", "above"]).select("tree_id", "message_id", F.col("next").alias("above")).checkpoint()
        step *= 2
    if best is None:
        return ways
    rank = Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id")
    chosen = (ways.join(known.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
              .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= best))
    return ways.join(chosen.select("tree_id", "leaf_id"), ["tree_id", "leaf_id"], "left_semi")


def format_conversations(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """One conversation per chosen branch: tree_id, leaf_id, segments array<struct<text, learned>>.

    ``messages``: tree_id, message_id (unique in its tree; of repeated ids one row stays),
    parent_id (null or unknown: the tree's first message), role, text, score.  The segments in
    a row are the formatted text; the learned ones are what the assistant says.  A turn reads
    ``<|role|>``, a line break, the text, ``</s>``.  Control strings inside texts and
    roles are escaped, and ``read_turns`` gives them back.  Null roles and texts are empty.
    """
    messages = (messages.where("tree_id is not null and message_id is not null")
                .groupBy("tree_id", "message_id")
                .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("row"))
                .select("tree_id", "message_id", "row.*"))
    role = F.coalesce("role", F.lit(""))
    for plain, escaped in IN_ROLES:
        role = F.replace(role, F.lit(plain), F.lit(escaped))
    turn = F.array(
        F.struct(F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("text"), F.lit(False).alias("learned")),
        F.struct(escape(F.coalesce("text", F.lit(""))).alias("text"), (F.coalesce("role", F.lit("")) == LEARNED).alias("learned")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))
    turns = F.collect_list(F.struct((-F.col("back")).alias("place"), turn.alias("turn")))
    return (branches(messages, best).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
            .groupBy("tree_id", "leaf_id").agg(F.sort_array(turns).alias("turns"))
            .select("tree_id", "leaf_id", F.flatten("turns.turn").alias("segments")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text a model learns from, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation: array<struct<role, text>>."""
    def read(turn: Column) -> Column:
        role = F.substring_index(F.substring(turn, 3, 2**31 - 1), "|>\n", 1)
        text = F.substring(turn, F.length(role) + F.lit(6), F.lit(2**31 - 1))
        for plain, escaped in reversed(IN_ROLES):
            role = F.replace(role, F.lit(escaped), F.lit(plain))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read)
