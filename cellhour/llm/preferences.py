"""Preference pairs as one shared prompt and two completions with loss masks.

Two conversations that start alike and end differently teach a model which ending
is better.  The turns they share are rendered once as the prompt; what follows is
rendered for each side, cut into pieces that say whether the model is trained on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
# Signs that open and close a turn; texts cannot forge them, since their "<|" is parted.
TURN_START, TURN_END = "<|{}|>\n", "<|end|>\n"

TURNS = "array<struct<role:string,text:string>>"


def _header(turn: Column) -> Column:
    before, after = TURN_START.split("{}")
    return F.concat(F.lit(before), _plain(turn["role"]), F.lit(after))


def _plain(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(TURN_END))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns at the start in which two conversations agree in role and text."""
    both = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b) & a.isNotNull() & b.isNotNull())
    first_other = F.array_position(both, F.lit(False))
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(both)).cast("int")


def _completion(turns: Column, shared: Column) -> Column:
    """Pieces of the turns after the shared ones: headers are masked, the model's own turns trained."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))

    def pieces(turn: Column) -> Column:
        trained = F.coalesce(turn["role"] == TRAINED_ROLE, F.lit(False))
        return F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(_body(turn).alias("text"), trained.alias("trained")),
        )

    return F.flatten(F.transform(rest, pieces))


def preference_records(pairs: DataFrame) -> DataFrame:
    """Render every pair of conversations.

    ``pairs`` has ``pair_id``, ``chosen`` and ``rejected``, the last two arrays of turns
    with ``role`` and ``text`` in order; other columns are not read.  Returns ``pair_id``,
    ``shared_turns``, ``prompt``, and ``chosen`` and ``rejected`` as arrays of pieces
    with ``text`` and ``trained``.  The prompt is the longest start that both share and
    ends where the model has to speak.  A null conversation counts as one without
    turns, null roles and texts as empty; of equal conversations both completions are
    empty.  Repeated pairs are returned as often as they come.
    """
    turns = pairs.select(
        "pair_id", *[F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)).alias(c) for c in ("chosen", "rejected")]
    ).withColumn("shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_header(t), _body(t)))
    return turns.select(
        "pair_id", "shared_turns", F.array_join(prompt, "").alias("prompt"),
        *[_completion(F.col(c), F.col("shared_turns")).alias(c) for c in ("chosen", "rejected")],
    )
