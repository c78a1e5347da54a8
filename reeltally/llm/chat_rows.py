"""Aggregate a table with one row per turn into conversations, using built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import or_empty
from reeltally.operators.joins import salted_lookup_join, union_by_name
from reeltally.operators.ordered import ordered_scan, slice_in_order
from reeltally.storage.scratch import materialize

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def collect_turns(rows: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into sorted `turns` per `conv_id`.

    A conversation with more than `turns_per_part` turns is split into rows with a zero-based
    `part`, which caps the size of each collected array. Other conversations have a null `part`.
    Concatenating the formatted parts in order gives the formatted text of the full conversation.

    Turns are sorted by number (nulls last), then by role and text. A null role or text is treated
    as empty, duplicate rows are preserved, and rows with a null id form a single conversation.
    """
    # Wrap the id in a struct to make the join key null-safe.
    turns = rows.select(
        F.struct("conv_id").alias("chat"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty().alias("text"),
    )
    turn_counts = turns.groupBy("chat").count()
    long_chats = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).select("chat")
    )
    short_df, long_df = (
        salted_lookup_join(turns, long_chats, "chat", how) for how in ("anti", "semi")
    )

    sliced = slice_in_order(long_df, ["chat", *_TURN_SORT_COLUMNS])
    numbered = ordered_scan(
        sliced, ["chat"], _TURN_SORT_COLUMNS, running={"place": F.lit(1)}
    )
    chunked = numbered.withColumn(
        "part", F.floor((F.col("place") - 1) / turns_per_part)
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))),
        lambda turn: turn.dropFields("unnumbered", "turn"),
    )
    return (
        union_by_name(short_df, chunked)
        .groupBy("chat.conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
