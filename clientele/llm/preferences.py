"""Format pairs of conversations as preference data with masked completions.

The turns that a chosen and a rejected conversation share are rendered once as the prompt; what
follows becomes two completions, of which only the assistant's text counts for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import let

TURN = "<|{role}|>\n{text}\n"
TURNS = "array<struct<role:string,text:string>>"
ASSISTANT = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its turns (role, text) in order, repeated rows counted once.

    A null text is an empty turn and a null role is ``unknown``; rows without conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_set(turn)),
                    lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Length of the longest common beginning of two arrays of turns."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    differ = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | ~F.get(
        chosen, i).eqNullSafe(F.get(rejected, i)))
    return F.get(differ, F.lit(0))


def _rendered(turn: Column, template: str) -> Column:
    head, tail = template.split("{text}")
    before, after = head.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), turn["text"], F.lit(tail))


def _spans(turns: Column, template: str) -> Column:
    """Start and end, in characters of the rendered completion, of each assistant text."""
    head, tail = template.split("{text}")
    fixed = len(head) - len("{role}")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, turn: Column) -> Column:
        begin = acc["at"] + fixed + F.char_length(turn["role"])
        end = begin + F.char_length(turn["text"])
        here = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("at"), F.when(
            turn["role"] == ASSISTANT, F.concat(acc["spans"], here)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, start, step)["spans"]


def format_preferences(pairs: DataFrame, template: str = TURN) -> DataFrame:
    """Render ``pairs`` (pair_id, chosen, rejected: arrays of turns with role and text).

    Returns pair_id, prompt, n_prompt_turns, and per side its completion and the character spans
    that a loss should cover; all other characters are masked. Equal sides share all turns and
    have empty completions. A null side is a conversation without turns.
    """
    sides = pairs.select("pair_id", *[
        F.coalesce(F.col(side).cast(TURNS), F.array().cast(TURNS)).alias(side) for side in ("chosen", "rejected")])
    cut = sides.withColumn("n_prompt_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    n = F.col("n_prompt_turns")

    def text(turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda t: _rendered(t, template)), "")

    columns = [text(F.slice("chosen", 1, n)).alias("prompt")]
    for side in ("chosen", "rejected"):
        rest = F.slice(side, n + 1, F.size(side))
        columns += [text(rest).alias(f"{side}_completion"),
                    let(rest, lambda turns: _spans(turns, template)).alias(f"{side}_spans")]
    return cut.select("pair_id", "n_prompt_turns", *columns)
