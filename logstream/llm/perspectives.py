"""Chat formatting by perspective: every participant of a dialogue once plays the assistant.

A dialogue is rendered once for each participant, whose turns become those of the assistant and are to
be learned. The others' turns become those of users named after them. System turns stay what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstream.llm import tables

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def _episodes(turns: DataFrame, max_chars: int, context_chars: int) -> DataFrame:
    """(conv_id, episode, speakers, turns) with the turns of each episode in order; those with ``new`` false are context."""
    dialogue = ["conv_id", "alone"]
    # Dealt out by dialogue once, for all that follows.
    placed = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("alone", F.when(
        F.col("conv_id").isNull() | F.col("turn").isNull(), F.xxhash64("turn", "role", "text"))).repartition(*dialogue).distinct()
    whole, in_order = Window.partitionBy(*dialogue), Window.partitionBy(*dialogue).orderBy("turn", "role", "text")
    size = F.length("text") + F.length("role") + len(TURN_START + TURN_END)
    numbered = (
        placed.withColumn("size", size)
        .withColumn("start", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("stretch", F.floor(F.col("start") / max_chars))
        .withColumn("opens", (F.col("stretch") > F.lag("stretch", 1, 0).over(in_order)).cast("long"))
        .withColumn("episode", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("last", F.max("episode").over(whole))
        .withColumn("speakers", F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).over(whole))
    )
    near_end = F.col("start") + F.col("size") > (F.col("stretch") + 1) * max_chars - context_chars
    until = F.when(F.col("role") == SYSTEM, F.col("last")).when(near_end, F.least("last", F.col("episode") + 1)).otherwise(
        F.col("episode"))
    shown = numbered.select(*dialogue, "speakers", "turn", "role", "text", F.col("episode").alias("first"),
                            F.explode(F.sequence("episode", until)).alias("episode"))
    return shown.groupBy(*dialogue, "episode").agg(
        F.first("speakers").alias("speakers"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", (F.col("first") == F.col("episode")).alias("new")))).alias("turns"))


def rendered(turns: DataFrame, max_chars: int = 1_000_000, context_chars: int = 50_000) -> DataFrame:
    """(conv_id, episode, speaker, text, learned) with a row for each participant of each dialogue.

    ``turns`` has conv_id, turn, role and text; other columns are not read. ``learned`` lists the parts
    of ``text`` that the speaker said, as (start, end) in code points, the end mark included and the end
    exclusive. The rest is context and masked.

    A dialogue is one episode unless it is longer than ``max_chars``. Then it is cut between turns into episodes of about
    that length, which bounds a row, and every participant has a row for each of them. Later episodes begin with all
    system turns so far and the last turns before the cut, about ``context_chars`` long; these are masked, so each turn is
    learned once. Exact repeats of a turn count once, and different texts with the same number follow each other by role and
    text. A null text is empty, and a null role is the participant ``unknown``. A turn without conv_id or number is a
    dialogue of its own, whose episode is null if the turn has no number. Dialogues with system turns alone have no row.

    Marks of turns inside a text or role, such as ``<|im_end|>``, get a backslash after the ``<``, and those that had some get one
    more, so taking one away gives the text back. Line breaks in a role are shown as spaces.
    """
    numbered = F.when(F.get("turns", F.lit(0))["turn"].isNotNull(), F.col("episode")).alias("episode")
    views = _episodes(turns, max_chars, context_chars).select("conv_id", numbered, "turns", F.explode("speakers").alias("speaker"))
    parts = views.withColumn("parts", F.transform("turns", lambda x: F.struct(
        _header(x["role"]).alias("header"), F.concat(_unmarked(x["text"]), F.lit(TURN_END)).alias("said"),
        (x["new"] & (x["role"] == F.col("speaker"))).alias("own"))))
    none = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("learned"))

    def add(done: Column, part: Column) -> Column:
        start = done["length"] + F.length(part["header"])
        end = start + F.length(part["said"])
        return F.struct(end.alias("length"), F.when(part["own"], F.array_append(
            done["learned"], F.struct(start.alias("start"), end.alias("end")))).otherwise(done["learned"]).alias("learned"))

    return parts.select(
        "conv_id", "episode", "speaker",
        F.array_join(F.transform("parts", lambda x: F.concat(x["header"], x["said"])), "").alias("text"),
        F.aggregate("parts", none, add)["learned"].alias("learned"))


def _unmarked(said: Column) -> Column:
    """``said`` without marks of turns, which could pass for turns of their own: each gets a backslash more."""
    return F.regexp_replace(said, r"<(\\*+\|im_)", r"<\\$1")


def _header(role: Column) -> Column:
    shown = F.when(role == F.col("speaker"), F.lit("assistant")).when(role == SYSTEM, F.lit(SYSTEM)).otherwise(
        F.concat(F.lit("user name="), F.regexp_replace(_unmarked(role), r"\R", " ")))
    return F.concat(F.lit(TURN_START), shown, F.lit("\n"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's side, with the parts to learn."""
    return rendered(tables.read(spark, data_dir, "conversations"))
