"""Preference pairs as chat text with masked completions.

Two answers to the same conversation share their first turns. Those are rendered once, as the
prompt; what follows is rendered for the chosen and the rejected side as a list of pieces, each
marked with whether a model is trained on it. Only built-in DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, TRAINED_ROLE = "<|{}|>\n", "<|end|>\n", "assistant"


def _turns(side: DataFrame, name: str) -> DataFrame:
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (side.groupBy(F.struct("conv_id").alias("pair")).agg(F.sort_array(F.collect_list(turn)).alias(name)))


def _opening(turn: Column) -> Column:
    before, after = OPEN.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _closing(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(CLOSE))


def _completion(turns: Column, shared: Column) -> Column:
    """The turns after the first ``shared`` ones as pieces (text, trained)."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_closing(t).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation that is on both sides: conv_id, shared_turns, prompt, chosen, rejected.

    Both sides have conv_id, turn, role and text. Turns are ordered by number, then role and text,
    so repeated numbers have a fixed order. Two turns are the same if role and text are. A null
    role reads as user and a null text as empty; rows without an id form one conversation. Where
    both sides are equal, everything is prompt and both completions are empty.
    """
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "pair")
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("shared", F.when(differs == 0, F.size("a")).otherwise(differs - 1))
    shared = F.col("shared")
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), shared), lambda t: F.concat(_opening(t), _closing(t))), "")
    return pairs.select(F.col("pair.conv_id").alias("conv_id"), shared.alias("shared_turns"), prompt.alias("prompt"),
                        _completion(F.col("a"), shared).alias("chosen"), _completion(F.col("b"), shared).alias("rejected"))
