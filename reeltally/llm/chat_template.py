r"""Serialize canonical turns to a training text with a loss mask, and parse them back.

Each turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Within
the text, `<|` is escaped as `<\|`; if backslashes already separate the two characters, one more is
added. This prevents control token injection and is fully reversible. Roles are URL-encoded, which
leaves standard roles unchanged. Only built-in functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column, zero_if_null
from reeltally.llm.expressions import let, or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_chats(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each row's `turns` into a `formatted` text column and add its `loss_mask`.

    The mask has one span for the text of each turn in `trained_roles`. `start` (inclusive) and
    `end` (exclusive) are zero-based UTF-8 byte offsets into `formatted`, matching a byte-level
    tokenizer. A null role or text is treated as empty. Empty `turns` yield an empty text; null
    `turns` yield nulls. Each conversation stays in one row regardless of length, and duplicate rows
    are preserved.
    """

    def encode_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(TURN_START), F.url_encode(or_empty(turn.role)), F.lit("\n")
        )
        body = F.regexp_replace(or_empty(turn.text), r"<(\\*)\|", r"<\\$1|")
        is_trained = turn.role.isin(*trained_roles)
        return F.struct(
            header.alias("header"), body.alias("body"), is_trained.alias("trained")
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn.header, turn.body, F.lit(TURN_END))

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        start = end - F.octet_length(turn.body)
        return F.when(turn.trained, F.struct(start.alias("start"), end.alias("end")))

    def build_mask(turns: Column) -> Column:
        turn_ends = _prefix_sums(
            F.transform(turns, lambda turn: F.octet_length(render_turn(turn)))
        )
        return F.filter(
            F.zip_with(turns, turn_ends, build_span), lambda span: span.isNotNull()
        )

    encoded_turns = F.transform("turns", encode_turn)
    formatted = F.array_join(F.transform(encoded_turns, render_turn), "")
    return chats.withColumns(
        {"formatted": formatted, "loss_mask": let(encoded_turns, build_mask)}
    )


def parse_turns(formatted: ColumnOrName = "formatted") -> Column:
    """Parse a formatted text back into an array of turns."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.split(turn, "\n", 2)[i] for i in (0, 1))
        return F.struct(F.url_decode(role).alias("role"), _unescape(text).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 1), parse_turn)


def extract_masked_texts(
    formatted: ColumnOrName = "formatted", loss_mask: ColumnOrName = "loss_mask"
) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            escaped = F.substring(text_bytes, span.start + 1, span.end - span.start)
            return _unescape(escaped.cast("string"))

        return F.transform(loss_mask, extract_span)

    return let(as_column(formatted).cast("binary"), extract_spans)


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling; appending to an array in a fold is quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(sums, lambda x, i: x + zero_if_null(F.get(sums, i - stride)))

    def scan(sums: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(sums) + 1)))
        return F.aggregate(exponents, sums, scan_step)

    return let(values, scan)
