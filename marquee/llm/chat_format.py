"""Chat formatting: from reply trees to training conversations with a loss mask.

Messages form trees through their parents. Every leaf ends one branch; the branch with the
highest total score becomes the conversation of its tree. Texts may hold any string: control
strings in them are broken by an escape that ``unescape`` removes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import pinned

TURN, TEXT, LEARNT_TEXT, END = "<|turn|>", "<|text|>", "<|learn|>", "<|end|>"
# What follows the opening bracket of a control string of this or another common chat template.
_CONTROL_REST = r"(?=/?(?:\|\w*\|>|s>|INST\]|<SYS>>))"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL_REST}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL_REST}", "$1$2")


def best_branches(messages: DataFrame) -> DataFrame:
    """Messages on the best branch of each tree, with their depth from 0 at the root.

    Columns conv_id, msg_id, parent_id and score; msg_id is unique within a tree, and a message
    whose parent is null is a root. Each round joins messages to the ones their branch has reached
    above them, so the stretch behind a message doubles and a deep tree needs few rounds. Null
    scores count as 0. Ties go to the longer branch, then to the smaller leaf. Messages whose
    ancestors don't reach a root are on no branch.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    nodes = pinned(messages.select("conv_id", "msg_id", F.col("parent_id").alias("above"),
                                   score.alias("total"), F.lit(1).alias("turns")))
    rooted, climbing = nodes.where(F.col("above").isNull()), nodes.where(F.col("above").isNotNull())
    jumps = []
    while True:
        jumps.append(climbing.select("conv_id", "msg_id", "above"))
        upper = rooted.unionByName(climbing).select(
            "conv_id", F.col("msg_id").alias("above"), F.col("above").alias("next"),
            F.col("total").alias("more"), F.col("turns").alias("more_turns"))
        higher = pinned(climbing.join(upper, ["conv_id", "above"]).select(
            "conv_id", "msg_id", F.col("next").alias("above"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("turns") + F.col("more_turns")).alias("turns")))
        arrived = higher.where(F.col("above").isNull())
        # A round in which no message reaches its root leaves only loops.
        if arrived.isEmpty():
            break
        rooted, climbing = rooted.unionByName(arrived), higher.where(F.col("above").isNotNull())
    answered = nodes.where(F.col("above").isNotNull()).select("conv_id", F.col("above").alias("msg_id"))
    rank = F.struct("total", "turns", (-F.col("msg_id")).alias("leaf"))
    branch = rooted.join(answered, ["conv_id", "msg_id"], "left_anti").groupBy("conv_id") \
        .agg(F.max_by(F.struct("msg_id", (F.col("turns") - 1).alias("depth")), rank).alias("at")) \
        .select("conv_id", "at.*")
    # Walking back by half the distance each time meets every message between leaf and root once.
    for power in reversed(range(len(jumps))):
        both = F.array(F.struct("msg_id", "depth"),
                       F.struct(F.col("above").alias("msg_id"), (F.col("depth") - 2**power).alias("depth")))
        branch = branch.join(jumps[power], ["conv_id", "msg_id"], "left") \
            .select("conv_id", F.inline(F.filter(both, lambda at: at.msg_id.isNotNull())))
    return branch.select("conv_id", "depth", "msg_id")


def format_conversations(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per tree: conv_id, formatted, and loss_spans as (start, length) in code points.

    Needs the columns of ``best_branches`` plus role and text; null role and text are empty.
    Texts of ``learnt_role`` are under the loss mask, without the marks around them. Null conv_ids
    form one tree. Other columns are ignored; an empty table gives an empty result.
    """
    spoken = messages.select("conv_id", "msg_id", escape(F.coalesce("role", F.lit(""))).alias("role"),
                             escape(F.coalesce("text", F.lit(""))).alias("text"),
                             F.coalesce(F.col("role") == learnt_role, F.lit(False)).alias("learnt"))
    chosen = best_branches(messages.withColumn("conv_id", F.struct("conv_id")))
    head = F.concat(F.lit(TURN), "role", F.when(F.col("learnt"), LEARNT_TEXT).otherwise(TEXT))
    turns = chosen.join(spoken.withColumn("conv_id", F.struct("conv_id")), ["conv_id", "msg_id"]) \
        .withColumn("head", head).withColumn("turn", F.concat("head", "text", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("learnt"), F.struct(start.alias("start"), F.length("text").alias("length")))
    parts = F.array_sort(F.collect_list(F.struct("depth", "turn", "span")))
    return turns.withColumn("span", span).groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id.conv_id", F.array_join("parts.turn", "").alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns read back from ``formatted``: conv_id and turns as (role, text, learnt)."""
    def turn(piece: Column) -> Column:
        learnt = F.instr(piece, LEARNT_TEXT) > 0

        def part(count: int) -> Column:
            return F.when(learnt, F.substring_index(piece, LEARNT_TEXT, count)) \
                .otherwise(F.substring_index(piece, TEXT, count))

        return F.struct(unescape(part(1)).alias("role"),
                        unescape(F.substring_index(part(-1), END, 1)).alias("text"), learnt.alias("learnt"))

    split = F.split("formatted", r"<\|turn\|>")
    pieces = F.slice(split, F.lit(2), F.size(split))
    return formatted.select("conv_id", F.transform(pieces, turn).alias("turns"), "formatted")


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) and sum up what the output holds.

    Every row is a message that answers the one before it by turn; rows with equal turn follow
    each other by role and text, and a null turn comes first. Returns conv_id, n_turns,
    turns_sha256 over role, newline, text and newline of all turns, loss_chars and loss_sha256
    over the texts under the loss mask, and formatted_chars.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    chained = pinned(conversations.select("conv_id", "role", "text", place.cast("long").alias("msg_id"))
                     .withColumn("parent_id", F.when(F.col("msg_id") > 1, F.col("msg_id") - 1))
                     .withColumn("score", F.lit(0.0)))
    turns = read_conversations(format_conversations(chained))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t.learnt), lambda t: t.text), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
