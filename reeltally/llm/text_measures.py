"""Counts that describe a text's quality, computed inside its row by built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    let,
    lines,
    or_empty,
    words,
)

# Characters that are common in markup and spam, and rare in prose.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"

_WINDOW_WORDS = 3
_POSITION_BITS = 30

TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
)


def compute_text_metrics(docs: DataFrame, *carried: str | Column) -> DataFrame:
    """For every row: the `carried` columns and the `MEASURES`, all 0 for a null or empty text.

    `word_chars` counts the code points in words. `n_repeat_words` counts the words that lie in a
    three-word window which occurs more than once, its first occurrence included. `n_lines` counts
    the lines with a word, and `n_dup_lines` those of them that equal an earlier line.
    """
    counts = F.struct(
        let(words(), _word_counts).alias("words"),
        let(
            F.filter(lines(), lambda line: line.rlike(WORD_PATTERN)), _line_counts
        ).alias("lines"),
        let(_remove_ascii_lowercase_and_spaces(), _character_counts).alias(
            "characters"
        ),
    )
    # A generator computes the counts once, however often later steps refer to them.
    measured = docs.select(F.struct(*carried).alias("carried"), "text")
    measured = measured.select("carried", F.inline_outer(F.array(counts)))
    return measured.select("carried.*", "words.*", "lines.*", "characters.*")


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _word_counts(all_words: Column) -> Column:
    return _counts_struct(
        n_words=F.size(all_words),
        word_chars=F.length(F.concat_ws("", all_words)),
        n_repeat_words=_count_repeated_words(all_words),
    )


def _line_counts(all_lines: Column) -> Column:
    count = F.size(all_lines)
    return _counts_struct(
        n_lines=count, n_dup_lines=count - F.size(F.array_distinct(all_lines))
    )


def _remove_ascii_lowercase_and_spaces() -> Column:
    """The text without its small ASCII letters and spaces, which leaves little to classify."""
    return F.regexp_replace(or_empty(), "[a-z ]+", "")


def _character_counts(characters: Column) -> Column:
    def count(pattern: str) -> Column:
        return F.length(characters) - F.length(
            F.regexp_replace(characters, f"{pattern}+", "")
        )

    return _counts_struct(
        n_symbols=count(_SYMBOL_PATTERN),
        n_capitals=count(_UPPERCASE_PATTERN),
        n_non_letters=count(_NON_LETTER_PATTERN),
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Sorting longs, each a window's hash above its position, finds the windows that may repeat.

    Only those are then sorted by their words, so a hash collision never counts.
    """
    position_mask = (1 << _POSITION_BITS) - 1
    last_start = F.size(all_words) - _WINDOW_WORDS

    def window(start: Column) -> list[Column]:
        return [F.get(all_words, start + offset) for offset in range(_WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), _POSITION_BITS).bitwiseOR(start)

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    codes = F.transform(F.sequence(F.lit(0), last_start), hashed)
    suspects = _find_duplicates_by_key(
        codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    repeats = _find_duplicates_by_key(
        F.transform(suspects, spelled), lambda found: found.words
    )
    covered = F.transform(
        repeats, lambda found: F.sequence(found.start, found.start + _WINDOW_WORDS - 1)
    )
    return F.when(
        last_start > 0, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their `key`, a prefix of their sort order, with another."""

    def beside_equal(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            return key(value).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), beside_equal)
