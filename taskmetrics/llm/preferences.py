"""Preference pairs rendered for training: one shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_turns(turns: DataFrame, key: str = "conv_id", name: str = "turns") -> DataFrame:
    """One row per conversation with its turns as ``array<struct<role,text>>``.

    Turns follow their number, null numbers last. A null role or text is an
    empty string. Exact repeats of a turn row count once, as a log written
    twice would hold them.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(turn))
    return turns.groupBy(key).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
        .alias(name))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def _segments(turns: Column, start: Column, trained_role: str) -> Column:
    """The turns from ``start`` (1-based) on, as pieces of text with a loss mask."""
    rest = F.slice(turns, start, F.greatest(F.size(turns) - start + 1, F.lit(0)))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), (t["role"] == trained_role).alias("trained")))))


def format_preferences(pairs: DataFrame, key: str, chosen: str = "chosen",
                       rejected: str = "rejected", trained_role: str = "assistant") -> DataFrame:
    """Render each (chosen, rejected) pair of conversations.

    Both columns are ``array<struct<role,text>>``. The longest run of equal
    leading turns becomes ``prompt``, rendered once. What follows on either
    side becomes ``chosen`` and ``rejected``: pieces of text in order, each
    with ``trained``, true only for the words (and end mark) of
    ``trained_role``. Equal conversations give two empty completions; a null
    conversation counts as one without turns, a null role or text as empty.
    Rows keep their number and repeats; other columns are left out.
    """
    def clean(name: str) -> Column:
        turns = F.coalesce(F.col(name), F.array().cast("array<struct<role:string,text:string>>"))
        return F.transform(turns, lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text")))

    both = pairs.select(F.col(key), clean(chosen).alias("_c"), clean(rejected).alias("_r"))
    same = F.zip_with("_c", "_r", lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_difference = F.array_position(same, F.lit(False))
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size("_c")).cast("int")
    split = both.withColumn("_n", shared)
    prompt = F.array_join(F.transform(F.slice("_c", F.lit(1), F.col("_n")),
                                      lambda t: F.concat(_header(t), _body(t))), "")
    return split.select(
        key, F.col("_n").alias("prompt_turns"), prompt.alias("prompt"),
        _segments(F.col("_c"), F.col("_n") + 1, trained_role).alias("chosen"),
        _segments(F.col("_r"), F.col("_n") + 1, trained_role).alias("rejected"))
