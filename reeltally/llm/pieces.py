"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from reeltally.llm.merge_trees import offsets_and_bytes

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class PreTokenizer:
    """Applies `SPLIT_PATTERN`, limiting letters and digits to those in Arrow's Unicode tables.

    `regex` supports new scripts long before tokenizers do, and tokenizers treat unknown characters
    as symbols. Arrow 23 and tiktoken 0.14 support the same scripts, so characters unknown to Arrow
    are treated as symbols here too.
    """

    def __init__(self) -> None:
        unknown_ranges = _format_char_ranges(_code_points_unknown_to_arrow())
        self._newer = f"[{unknown_ranges}]" if unknown_ranges else None
        self._plain = self._narrowed = regex.compile(SPLIT_PATTERN)
        if self._newer:
            narrowed_pattern = regex.sub(
                r"\\p\{[LN]\}", rf"[\g<0>--{self._newer}]", SPLIT_PATTERN
            )
            self._narrowed = regex.compile(narrowed_pattern, regex.VERSION1)

    def split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Split each chunk into pieces, using the slower narrowed pattern only when needed."""
        has_unknown_chars = (
            self._newer
            and pc.any(pc.match_substring_regex(chunks, self._newer)).as_py()
        )
        pattern = self._narrowed if has_unknown_chars else self._plain
        return pa.array(map(pattern.findall, chunks.to_pylist()), pa.list_(pa.binary()))


def split_into_chunks(texts: pa.BinaryArray) -> pa.ListArray:
    """Split texts (zero-copy) before each space adjacent to a printable ASCII character.

    `SPLIT_PATTERN` always starts a new piece at these boundaries and matches each side
    independently. Chunks repeat like words do, so most of them need no regex matching.
    """
    offsets, data = offsets_and_bytes(texts)
    is_printable = (data > 0x20) & (data < 0x7F)
    # Do not treat a text's first byte as adjacent to the previous text's trailing space.
    is_printable[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_printable[:-2] | is_printable[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), chunks
    )


def _code_points_unknown_to_arrow() -> list[int]:
    """Return the code points that `regex` classifies as letters or digits but Arrow does not."""
    without_surrogates = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = without_surrogates.astype("<u4").tobytes().decode("utf-32-le")
    matched = pa.array(regex.findall(r"[\p{L}\p{N}]", characters))
    return list(
        map(ord, matched.filter(pc.invert(pc.utf8_is_alnum(matched))).to_pylist())
    )


def _format_char_ranges(code_points: list[int]) -> str:
    """Format ascending non-ASCII code points as the body of a regex character class."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))
