"""Rebuild conversations from messages that quote each other.

A line that begins with ``>`` marks is quoted, as deep as it has marks; the other
lines are the message's own, but for one that introduces a quotation (``On …
wrote:`` directly before a quoted line). Lines are normalised (lower case, single spaces) and hashed, and quoted
lines are looked up among the own lines of earlier messages of the same conversation.
A message answers the latest message that its shallowest known quotation comes
from.

The result holds each message without its quotations, the message it answers and
its depth below the first message, so that ordering a conversation by ``depth,
turn`` puts every answer after its question. Where several earlier messages have a
quoted line, the latest of them is quoted. Null texts are empty messages; messages that quote nothing
known begin a thread. Rows without conversation or turn are left out; of rows that
repeat both, the first text in order is kept. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of a conversation among which one task looks for a line's latest owner.
TURNS_AT_ONCE = 1000

_MARKS = r"^((?:\s*>)+)"
_INTRODUCTION = r"^\s*On .{1,200} wrote:\s*$"


def _plain(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def message_lines(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, place, level, line``: every line with its quotation level."""
    lines = messages.select("conv_id", "turn", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("place", "raw"))
    marks = F.regexp_extract("raw", _MARKS, 1)
    level = F.length(F.regexp_replace(marks, r"[^>]", ""))
    return lines.select("conv_id", "turn", "place", level.alias("level"), F.regexp_replace("raw", _MARKS + r"\s?", "").alias("line"))


def answered(lines: DataFrame) -> DataFrame:
    """``conv_id, turn, answers``: the turn that each quoting message answers."""
    known = lines.where(_plain(F.col("line")) != "").withColumn("hash", F.xxhash64(_plain(F.col("line"))))
    uses = known.groupBy("conv_id", "hash", "turn").agg(
        F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level"),
        F.max(F.when(F.col("level") == 0, F.col("turn"))).alias("own"),
    )
    # A line that a long conversation repeats is looked up in stretches of turns;
    # each stretch also gets the latest owner from those before it.
    uses = uses.withColumn("stretch", F.floor(F.col("turn") / TURNS_AT_ONCE))
    stretch = ["conv_id", "hash", "stretch"]
    latest = lambda keys, order: F.last("own", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    near = uses.withColumn("near", latest(stretch, "turn")).where("level is not null")
    far = uses.groupBy(*stretch).agg(F.max("own").alias("own")).withColumn("far", latest(stretch[:2], "stretch")).where("far is not null")
    found = near.join(far.select(*stretch, "far"), stretch, "left").withColumn("owner", F.coalesce("near", "far")).where("owner is not null")
    nearest = F.min(F.struct("level", (-F.col("owner")).alias("back")))
    return found.groupBy("conv_id", "turn").agg(nearest.alias("nearest")).select("conv_id", "turn", (-F.col("nearest.back")).alias("answers"))


def depths(links: DataFrame) -> DataFrame:
    """``conv_id, turn, depth`` of all answers, by doubling the steps taken."""
    links = links.select("conv_id", "turn", F.col("answers").alias("up"), F.lit(1).alias("depth")).checkpoint()
    while True:
        above = links.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        # A step that ends at a first message has no further step.
        moved = links.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "turn", F.col("further").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        ).checkpoint()
        links = moved
        if moved.where("up is not null").isEmpty():
            return links.select("conv_id", "turn", "depth")


def link_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, answers, depth, text`` of every message."""
    rows = (
        messages.where("conv_id is not null and turn is not null")
        .groupBy("conv_id", "turn")
        .agg(F.min(F.struct("text", "role")).alias("first"))
        .select("conv_id", "turn", "first.role", "first.text")
    )
    links = answered(message_lines(rows)).checkpoint()
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    introduces = lambda x, k: x.rlike(_INTRODUCTION) & F.coalesce(F.get(lines, k + 1).rlike(_MARKS), F.lit(False))
    own = F.filter(lines, lambda x, k: ~x.rlike(_MARKS) & ~introduces(x, k))
    return (
        rows.join(links, ["conv_id", "turn"], "left")
        .join(depths(links), ["conv_id", "turn"], "left")
        .select("conv_id", "turn", "role", "answers", F.coalesce("depth", F.lit(0)).alias("depth"), F.trim(F.array_join(own, "\n")).alias("text"))
    )
