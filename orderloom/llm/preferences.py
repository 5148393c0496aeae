"""Turn chosen and rejected conversations into preference training examples.

The turns that both conversations open with become one prompt.  What follows in
each becomes a completion, with the spans that the loss may cover.  All work is
done by built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order.

    Turns without a number come last; repeated numbers are ordered by role and text.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), F.col("turn"),
                    F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return conversations.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn.role, F.lit("user")), F.lit(CLOSE))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit(END))


def render(turns: Column) -> Column:
    """The turns as one text: role header, text and end mark of each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def _learned(turns: Column, role: str) -> Column:
    """(start, end) of each ``role`` answer with its end mark, in characters of the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state.at + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn.role == role, F.concat(state.spans, span)).otherwise(state.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda s: s.spans)


def format_preferences(pairs: DataFrame, role: str = "assistant") -> DataFrame:
    """Add prompt, completions and loss spans to each pair of conversations.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of (role, text) turns; its
    other columns are kept.  Added are n_prompt_turns, prompt, chosen_text,
    rejected_text, and chosen_spans and rejected_spans: the answers by ``role``
    in each completion, everything else being masked.  A null conversation has
    no turns, a null text is empty, and a null role is a user's.  Equal
    conversations give a prompt and two empty completions.
    """
    turns = {side: F.coalesce(F.col(side).cast(TURNS), F.array().cast(TURNS)) for side in ("chosen", "rejected")}
    pairs = pairs.withColumns(turns)
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    equal = F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter), lambda a, b: a.eqNullSafe(b))
    split = F.array_position(equal, F.lit(False))
    pairs = pairs.withColumn("n_prompt_turns", F.when(split > 0, split - 1).otherwise(shorter).cast("int"))
    rest = {side: F.slice(F.col(side), F.col("n_prompt_turns") + 1, F.size(side)) for side in turns}
    return pairs.withColumns({
        "prompt": render(F.slice("chosen", 1, F.col("n_prompt_turns"))),
        "chosen_text": render(rest["chosen"]),
        "rejected_text": render(rest["rejected"]),
        "chosen_spans": _learned(rest["chosen"], role),
        "rejected_spans": _learned(rest["rejected"], role),
    }).drop("chosen", "rejected")
