"""Training examples from conversations of several people, one for each point of view.

For every participant the whole dialogue is rendered with that speaker as the
assistant and everybody else as a named user, in ChatML. The mask holds the
character ranges of the assistant's words, the only ones to train on.

Very long conversations are rendered in parts of ``TURNS_PER_PART`` turns, so no
task holds more than a part; whoever speaks in a part gets a view of it. Turns
with equal numbers are ordered by speaker and text, turns without a number come
first. A row that repeats is one turn if it has a conversation id and a turn
number; without them, equal rows are turns of their own. A missing speaker is
called ``unknown``, a missing text is empty; rows without a conversation id form
one conversation. Marks of the format inside a text or name are broken up by a
space, and so are lines of a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantile.sources.tables import materialize

TURNS_PER_PART = 512
#: Speakers that instruct rather than take part; they are nobody's point of view.
NARRATORS = ("system",)
#: Up to so many ids of long conversations are broadcast, more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _heading(role: Column, name: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), role, F.when(role == "user", F.concat(F.lit(" name="), name)).otherwise(""), F.lit("\n"))


def _positions(rows: DataFrame) -> DataFrame:
    """Add ``position``, each row's place in its conversation from 0, without gathering a conversation in one task."""
    ordered = rows.repartitionByRange("conv_id", "said").sortWithinPartitions("conv_id", "said")
    # Numbers the rows of a partition one by one, with the partition in the upper bits.
    ordered = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()))
    runs = ordered.groupBy(F.col("conv_id").alias("_conv"), F.shiftright("_at", 33).alias("_run")).agg(F.min("_at").alias("_first"), F.count("_at").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_conv").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("_conv", "_run", (before - F.col("_first")).alias("_shift"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.shiftright("_at", 33) == F.col("_run"))
    return ordered.join(runs, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("position"))


def _in_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``; only conversations with more rows than a part has turns need their turns numbered."""
    long = rows.groupBy("conv_id").count().where(F.col("count") > turns_per_part).select(F.col("conv_id").alias("_conv"))
    long = materialize(long)
    n_long, same = long.count(), F.col("conv_id").eqNullSafe(F.col("_conv"))
    if n_long <= BROADCAST_KEYS:
        long = F.broadcast(long)
    short = rows.join(long, same, "left_anti").withColumn("part", F.lit(0).cast("bigint"))
    if not n_long:
        return short
    placed = _positions(rows.join(long, same, "left_semi").distinct())
    return short.unionByName(placed.select(*rows.columns, F.floor(F.col("position") / turns_per_part).alias("part")))


def speaker_views(
    chats: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
    narrators: tuple[str, ...] = NARRATORS, turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row per conversation, part and participant: conv_id, part, speaker, n_turns, text and mask."""
    unmarked = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    name = F.coalesce(F.regexp_replace(unmarked(F.col(speaker)), r"[\r\n]+", " "), F.lit("unknown"))
    known = F.col(conversation).isNotNull() & F.col(turn).isNotNull()
    rows = chats.select(
        F.col(conversation).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            name.alias("speaker"),
            unmarked(F.coalesce(F.col(text), F.lit(""))).alias("text"),
            F.when(~known, F.monotonically_increasing_id()).alias("apart"),  # keeps equal rows apart
        ).alias("said"),
    )
    parts = _in_parts(rows, turns_per_part).groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    people = F.filter(F.array_distinct(F.transform("said", lambda x: x["speaker"])), lambda p: ~p.isin(*narrators))
    views = parts.withColumn("speaker", F.explode(people))

    def message(said: Column) -> Column:
        role = F.when(said["speaker"].isin(*narrators), "system").when(said["speaker"] == F.col("speaker"), "assistant").otherwise("user")
        return F.struct(_heading(role, said["speaker"]).alias("head"), F.concat(said["text"], F.lit("<|im_end|>")).alias("body"), (role == "assistant").alias("own"))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["own"], F.concat(state["mask"], own)).otherwise(state["mask"]).alias("mask"))

    rendered = views.withColumn("messages", F.transform("said", message))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    return rendered.select(
        "conv_id", "part", "speaker", F.size("said").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("messages", nothing, add, lambda state: state["mask"]).alias("mask"),
    )
