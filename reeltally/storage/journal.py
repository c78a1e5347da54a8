"""A commit log of small, sequentially numbered JSON files. Writing the next file is the commit."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from reeltally.errors import CommitConflictError
from reeltally.storage.files import FileSystem


class Journal:
    """An append-only log of immutable entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark, folder)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:012d}.json"

    def _is_free(self, number: int) -> bool:
        return not self._files.exists(self._name(number))

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Binary search avoids a folder listing."""
        upper = 1
        while not self._is_free(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_free) - 1

    def read(self, number: int) -> dict:
        """Return the entry with this number, or an empty entry for number 0."""
        return json.loads(self._files.read_text(self._name(number))) if number else {}

    def last(self) -> dict:
        return self.read(self.last_number())

    def write(self, number: int, entry: dict) -> None:
        if not self._files.create_text(self._name(number), json.dumps(entry)):
            raise CommitConflictError(
                f"Entry {number} of {self._files.root} is already written."
            )

    def append(self, entry: dict) -> None:
        self.write(self.last_number() + 1, entry)
