"""Turning JSON records of many chat layouts into canonical turns, by schema fingerprint.

A record's nested field paths, such as `$.messages[].role`, are sorted and hashed. That fingerprint
selects a layout, which declares where the turns are. Paths that no layout reads are left out of the
hash, so ids and other metadata don't matter. Everything runs inside the row, as built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import (
    array_literal,
    let,
    or_empty,
    packed_row,
    unpack_rows,
)


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed `role`: the text at `path`, and below it any `context`.

    An `optional` turn is left out if its text is missing or null.
    """

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def optional_paths(self) -> list[str]:
        return [path for path in (self.optional and self.path, self.context) if path]

    def read(self, record: Column) -> Column:
        text = _get_variant_string(record, self.path)
        context = [_get_variant_string(record, self.context)] if self.context else []
        filled = [F.when(more != "", more) for more in context]
        turn = _turn_struct(F.lit(self.role), F.concat_ws("\n\n", text, *filled))
        return F.when(text.isNull() & self.optional, F.array()).otherwise(F.array(turn))


@dataclass(frozen=True)
class Messages:
    """A list of turns at `path`, each with a `role` field and a `content` field.

    The content is a text, or a list of parts whose `text` fields are joined. `aliases` renames
    roles; others stay as they are.
    """

    path: str
    role: str = "role"
    content: str = "content"
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.content}"]

    def optional_paths(self) -> list[str]:
        return [f"{self.path}[].{self.content}[].text"]

    def read(self, record: Column) -> Column:
        return F.transform(_get_variant_array(record, self.path), self._convert)

    def _convert(self, message: Column) -> Column:
        role = _get_variant_string(message, f"$.{self.role}")
        content = f"$.{self.content}"
        renamed = [F.when(role == alias, name) for alias, name in self.aliases.items()]
        parts = F.transform(
            _get_variant_array(message, content),
            lambda part: _get_variant_string(part, "$.text"),
        )
        text = F.coalesce(
            F.array_join(parts, ""), _get_variant_string(message, content)
        )
        return _turn_struct(F.coalesce(*renamed, role), text)


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", "$.system", optional=True)

# The layouts in which public instruction and chat datasets are commonly stored.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, Messages("$.messages")],
    "from_value": [
        _SYSTEM,
        Messages(
            "$.conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "content_parts": [Messages("$.contents", "role", "parts", {"model": "assistant"})],
    "instruction": [
        _SYSTEM,
        Turn("user", "$.instruction", context="$.input"),
        Turn("assistant", "$.output"),
    ],
    "prompt_completion": [
        _SYSTEM,
        Turn("user", "$.prompt"),
        Turn("assistant", "$.completion"),
    ],
    "prompt_response": [
        _SYSTEM,
        Turn("user", "$.prompt"),
        Turn("assistant", "$.response"),
    ],
    "question_answer": [
        Turn("user", "$.question", context="$.context"),
        Turn("assistant", "$.answer"),
    ],
}


def canonical_turns(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add the `fingerprint`, the `layout` and the `turns` (`role`, `text`) of each JSON record.

    A null role or text inside a record is empty. A record that is null, is not JSON, repeats a key,
    or fits no single layout has a null layout and null turns; count those by fingerprint to see
    which layout to declare next. Of layouts with the same fields, the first is chosen. Repeated
    rows are repeated.
    """
    shapes = {
        paths: name
        for name in reversed(layouts)
        for paths in _enumerate_field_sets(layouts[name])
    }
    known = sorted({path for paths in shapes for path in paths})
    depth = max(path.count(".") + path.count("[]") for path in known)
    by_fingerprint = F.map_from_arrays(
        F.array(
            *(F.xxhash64(array_literal(list(paths), "string")) for paths in shapes)
        ),
        array_literal(list(shapes.values()), "string"),
    )

    def convert(record: Column) -> Column:
        def select_mapping(fingerprint: Column) -> Column:
            layout = F.try_element_at(by_fingerprint, fingerprint)
            turns = [
                F.when(layout == name, F.concat(*(part.read(record) for part in parts)))
                for name, parts in layouts.items()
            ]
            found = {
                "fingerprint": fingerprint,
                "layout": layout,
                "turns": F.coalesce(*turns),
            }
            return F.struct(*(value.alias(name) for name, value in found.items()))

        present = _field_paths(F.lit("$"), record, depth)
        relevant = F.array_intersect(array_literal(known, "string"), present)
        return let(F.xxhash64(relevant), select_mapping)

    packed = records.select(packed_row(), F.col(column).alias("json"))
    found = packed.select(
        "row", F.inline_outer(F.array(let(F.try_parse_json("json"), convert)))
    )
    return unpack_rows(found, fingerprint="fingerprint", layout="layout", turns="turns")


def _enumerate_field_sets(
    parts: Sequence[Turn | Messages],
) -> Iterator[tuple[str, ...]]:
    """Every sorted set of field paths that a record of one layout can have."""
    required = [path for part in parts for path in part.required_paths()]
    optional = [path for part in parts for path in part.optional_paths()]
    for count in range(len(optional) + 1):
        for chosen in combinations(optional, count):
            yield _with_parent_paths([*required, *chosen])


def _with_parent_paths(paths: Iterable[str]) -> tuple[str, ...]:
    fields = {
        path[: name.end()] for path in paths for name in re.finditer(r"\.[^.\[]+", path)
    }
    return tuple(sorted(fields))


def _field_paths(path: Column, value: Column, depth: int) -> Column:
    """`path` and the paths of everything in a variant `value`, down to `depth` levels below."""
    if depth == 0:
        return F.array(path)

    def child(step: Column, content: Column) -> Column:
        return F.struct(F.concat(path, step).alias("path"), content.alias("value"))

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    children = F.coalesce(
        F.transform(
            fields, lambda entry: child(F.concat(F.lit("."), entry.key), entry.value)
        ),
        F.transform(
            _get_variant_array(value, "$"), lambda item: child(F.lit("[]"), item)
        ),
        F.array(),
    )
    below = F.transform(
        children, lambda node: _field_paths(node.path, node.value, depth - 1)
    )
    return F.concat(F.array(path), F.flatten(below))


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(or_empty(role).alias("role"), or_empty(text).alias("text"))
