"""Formatting chosen and rejected conversations for preference training, with SQL functions only.

The turns on which both agree are rendered once, as the prompt. What follows on each side is its
completion, with a mask that marks the characters on which the loss is taken.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    get,
    isnotnull,
    least,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from reelmart.operators.joins import anti_join, lookup_join, semi_join, union_by_name
from reelmart.operators.ordering import with_row_number
from reelmart.session import materialize

TURNS_PER_PART = 1024

_SIDES = ("chosen", "rejected")
_TURN_COLUMNS = ("turn", "role", "text")


class ChatTemplate(NamedTuple):
    """A turn is ``opening``, the role, a line break, the text, ``closing`` and a line break."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One training example per row of ``conv_id, chosen, rejected``, without a shuffle.

    Both sides are arrays of turns with a ``role`` and a ``text``. The result has:

    - ``prompt`` and ``prompt_turns``: the longest common prefix of turns. If the trained role
      speaks next on both sides, the prompt also opens that turn, as it would for generation.
    - ``chosen`` and ``rejected``: the rest, so that prompt and completion make the conversation.
    - ``chosen_mask`` and ``rejected_mask``: the ranges ``start, end`` of the completion, in code
      points, that hold a text of the trained role with its closing marker.
    - ``status``: ``identical`` if the sides are equal, ``no_answer`` if one has nothing to train
      on, and otherwise ``ok``. No row is dropped or merged.

    A null side has no turns, a null text is empty, and a null role is the template's missing role.
    A marker inside a role or text gets a space after its first character, so that it cannot forge
    a turn. Other columns are ignored.
    """
    cleaned = (
        transform(side, lambda turn: _sanitize_turn(turn, template)) for side in _SIDES
    )
    sides = (
        coalesce(turns, array()).alias(side) for side, turns in zip(_SIDES, cleaned)
    )
    return _build_examples(pairs.select("conv_id", *sides), lit(True), template)


def format_turn_tables(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """The examples of ``format_preferences``, from two tables of ``conv_id, turn, role, text``.

    Turns go by number, role and text, nulls first, and repeated rows count once. A side that lacks
    a conversation has no turns, and turns without a ``conv_id`` belong to none and are left out.

    No task gathers more than ``part_turns`` turns of a side. A longer conversation comes in several
    rows, numbered by ``part`` from 0, whose prompts and completions are to be joined in that order.
    The part in which its sides fork has the status; the others are ``continued``.
    """
    turns = union_by_name(
        table.filter(isnotnull("conv_id")).select(
            "conv_id", lit(side).alias("side"), *_TURN_COLUMNS
        )
        for side, table in zip(_SIDES, (chosen, rejected))
    )
    message = _sanitize_turn(struct("role", "text"), template)
    sizes = turns.groupBy("conv_id").count()
    long_ids = materialize(sizes.filter(col("count") > part_turns).select("conv_id"))
    dealt = turns.withColumns({"part": lit(0), "fork_part": lit(0)})
    if not long_ids.isEmpty():
        of_long = _split_into_parts(
            semi_join(turns, long_ids, ["conv_id"]), message, part_turns
        )
        dealt = union_by_name([anti_join(dealt, long_ids, ["conv_id"]), of_long])

    def in_order(side: str) -> Column:
        gathered = sort_array(
            collect_set(when(col("side") == side, struct(*_TURN_COLUMNS)))
        )
        return transform(gathered, lambda turn: _sanitize_turn(turn, template)).alias(
            side
        )

    parts = dealt.groupBy("conv_id", "part", "fork_part").agg(*map(in_order, _SIDES))
    is_past_fork = (col("part") > col("fork_part")).eqNullSafe(True)
    status = when(col("part") != col("fork_part"), "continued").otherwise(col("status"))
    return (
        _build_examples(parts, ~is_past_fork, template)
        .withColumn("status", status)
        .drop("fork_part")
    )


def _split_into_parts(turns: DataFrame, message: Column, part_turns: int) -> DataFrame:
    """Distinct turns with their ``part``, and the ``fork_part`` in which the sides first differ."""
    numbered = with_row_number(
        materialize(turns.distinct()), ["conv_id", "side"], _TURN_COLUMNS
    )
    part = floor((col("position") - 1) / part_turns).cast("int")
    numbered = materialize(numbered.withColumn("part", part))
    agrees = (count("*") == len(_SIDES)) & (F.min(message) == F.max(message))
    places = numbered.groupBy("conv_id", "part", "position").agg(agrees.alias("agrees"))
    forks = (
        places.filter("NOT agrees")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork_part"))
    )
    return lookup_join(numbered.drop("position"), forks, ["conv_id"], "left")


def _build_examples(
    pairs: DataFrame, may_agree: Column, template: ChatTemplate
) -> DataFrame:
    """Split and render each row's cleaned sides. Unless they ``may_agree``, it has no prompt."""
    key = [name for name in pairs.columns if name not in _SIDES]
    agree = zip_with(*_SIDES, lambda one, other: may_agree & one.eqNullSafe(other))
    shared = (array_position(array_append(agree, False), False) - 1).cast("int")
    split = pairs.withColumn("prompt_turns", shared).select(
        *key,
        "prompt_turns",
        F.slice("chosen", 1, col("prompt_turns")).alias("prompt"),
        *(
            F.slice(side, col("prompt_turns") + 1, size(side)).alias(side)
            for side in _SIDES
        ),
    )

    first, second = (get(side, 0)["role"] == template.trained_role for side in _SIDES)
    cue = when(
        may_agree & first & second, _render_header(lit(template.trained_role), template)
    )
    skipped = length("cue")
    rendered = split.withColumn("cue", coalesce(cue, lit(""))).select(
        *key,
        "prompt_turns",
        concat(_render_turns("prompt", template), "cue").alias("prompt"),
        *(
            substr(_render_turns(side, template), skipped + 1).alias(side)
            for side in _SIDES
        ),
        *(_mask(side, skipped, template).alias(f"{side}_mask") for side in _SIDES),
    )
    status = (
        when(col("chosen") == col("rejected"), "identical")
        .when(least(size("chosen_mask"), size("rejected_mask")) == 0, "no_answer")
        .otherwise("ok")
    )
    return rendered.withColumn("status", status)


def _sanitize_turn(turn: Column, template: ChatTemplate) -> Column:
    def defused(name: str, default: str) -> Column:
        value = coalesce(turn[name], lit(default))
        for marker in (template.opening, template.closing):
            value = replace(value, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return value.alias(name)

    return struct(defused("role", template.missing_role), defused("text", ""))


def _render_header(role: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), role, lit("\n"))


def _render_turns(turns: str, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        ending = lit(f"{template.closing}\n")
        return concat(_render_header(turn["role"], template), turn["text"], ending)

    return array_join(transform(turns, render), "")


def _mask(turns: str, skipped: Column, template: ChatTemplate) -> Column:
    """The trained ranges of the rendered turns, whose first ``skipped`` characters are cut off."""

    def advance(state: Column, turn: Column) -> Column:
        start = state["at"] + length(_render_header(turn["role"], template))
        end = start + length(turn["text"]) + len(template.closing)
        extended = array_append(
            state["mask"], struct(start.alias("start"), end.alias("end"))
        )
        mask = when(turn["role"] == template.trained_role, extended).otherwise(
            state["mask"]
        )
        return struct((end + 1).alias("at"), mask.alias("mask"))

    nothing = array().cast("array<struct<start: int, end: int>>")
    initial = struct((-skipped).alias("at"), nothing.alias("mask"))
    return aggregate(turns, initial, advance)["mask"]
