"""Mix sources according to target weights, in fixed-size token blocks. Tokens are words.

Each source's documents are concatenated in pseudorandom order into one stream, which is split into
blocks. A schedule (`mix_schedule`) assigns a block to every slot of every output shard, and is
equi-joined to the documents on block index. Planning uses only document sizes; text is re-read only
for outputs that include it. Large sources do not cause key skew, because offsets are computed per
slice and every join is keyed by block or by document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import zero_if_null
from reeltally.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    let,
    unpack_rows,
    words,
)
from reeltally.llm.identity import identity, join_documents
from reeltally.llm.mix_schedule import SLOT_COLUMNS, MixSchedule
from reeltally.operators.joins import shuffle_partitions
from reeltally.operators.ordered import ordered_scan, slice_in_order
from reeltally.storage.scratch import materialize

Weights = Mapping[str | None, float]

_MAX_SOURCES = 100_000


@dataclass(frozen=True)
class Mix:
    """A mix plan for `docs`, readable as per-document usage, documents or token blocks.

    `sources` has one row per source, `layout` holds each document's `offset` in its source's
    `stream`, and `slots` is the block schedule.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_tokens: int

    def usage(self) -> DataFrame:
        """Return token usage for each input row.

        Includes `doc_id`, `size` and tokens `taken`, plus the `source` with its `source_size` and
        `target`.
        """
        group_cols = ["identity", "stream", "offset", "size"]
        usage_df = (
            self._pieces("left")
            .groupBy(*group_cols)
            .agg(F.sum("tokens").alias("taken"))
        )
        empty_docs_df = self.layout.filter(F.col("size") == 0).withColumn(
            "taken", F.lit(0)
        )
        joined_df = usage_df.unionByName(empty_docs_df).join(
            F.broadcast(self.sources), "stream"
        )
        return joined_df.select(
            "identity.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each row of `docs` once per epoch in which it is sampled.

        Fully sampled documents are unchanged. In a source's final, partial epoch, a document that
        overlaps unsampled blocks keeps only the words in the sampled blocks.
        """
        sampled_df = (
            self._taken_pieces()
            .groupBy("identity", "offset", "size", "epoch")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "tokens"))).alias("runs"),
                F.sum("tokens").alias("taken"),
            )
        )

        def build_excerpt(tokens: Column) -> Column:
            runs = F.transform("runs", lambda run: _slice_run(tokens, run))
            return F.array_join(F.flatten(runs), "")

        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
        )
        full_text = F.when(F.col("taken") == F.col("size"), F.col("row.text"))
        text = full_text.otherwise(let(words_with_whitespace, build_excerpt))
        return unpack_rows(join_documents(sampled_df, self.docs), text=text)

    def blocks(self) -> DataFrame:
        """Return the mix as token blocks: `shard`, `slot`, `source`, `epoch` and `tokens`.

        `shard` and `slot` define the training order. Only the last shard, and the last block of
        each epoch of a source, may be partial.
        """
        block_cols = ["shard", "slot", "stream", "epoch"]
        pieces = F.collect_list(
            F.struct(*block_cols, "offset", "start", "tokens")
        ).alias("pieces")
        sampled_df = self._taken_pieces().groupBy("identity", "offset").agg(pieces)

        def attach_words(tokens: Column) -> Column:
            return F.transform(
                "pieces", lambda run: run.withField("words", _slice_run(tokens, run))
            )

        pieces_df = join_documents(sampled_df, self.docs).select(
            F.inline_outer(let(words("row.text"), attach_words))
        )
        sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "words")))
        blocks_df = pieces_df.groupBy(*block_cols).agg(
            F.flatten(sorted_pieces["words"]).alias("tokens")
        )
        joined_df = blocks_df.join(F.broadcast(self.sources), "stream")
        return joined_df.select("shard", "slot", "source", "epoch", "tokens")

    def _taken_pieces(self) -> DataFrame:
        return self._pieces("inner").filter(F.col("tokens") > 0)

    def _pieces(self, how: str) -> DataFrame:
        """Return document overlaps with sampled blocks: `start` in the document and `tokens` count."""
        first_block, last_block = (
            F.expr(f"({position}) div {self.block_tokens}")
            for position in ("offset", "offset + size - 1")
        )
        spans_df = self.layout.filter(F.col("size") > 0)
        spans_df = spans_df.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        block_start = F.col("block") * self.block_tokens
        start = F.greatest("offset", block_start)
        end = F.least(
            F.col("offset") + F.col("size"), block_start + zero_if_null("length")
        )
        # Force a sort-merge join: the schedule grows with the corpus, but compresses so well that
        # Spark would otherwise broadcast it.
        return spans_df.join(
            self.slots.hint("merge"), ["block", "stream"], how
        ).withColumns(
            {
                "start": start - F.col("offset"),
                "tokens": F.greatest(end - start, F.lit(0)),
            }
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    budget: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `budget` times the corpus word count, allocated to each `source` by weight.

    `weights` may be a callable that receives the source names, sorted by code point with null last.
    Sources without a weight are excluded. Each source is capped at `max_epochs` times its size, and
    the excess is redistributed to the others. Each meets its target exactly, rounded to a whole word.

    Null is treated as its own source. More than 100,000 sources raises ValueError. Texts with no
    words have size 0 and are never sampled. Duplicate rows count as separate documents. The result
    is deterministic for a given seed, regardless of input partitioning.
    """
    spark = docs.sparkSession
    size = F.size(words()).cast("long").alias("size")
    doc_sizes_df = materialize(docs.select(identity(), "source", size))
    size_by_source = dict(
        doc_sizes_df.groupBy("source").agg(F.sum("size")).take(_MAX_SOURCES + 1)
    )
    if len(size_by_source) > _MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {_MAX_SOURCES} sources; group them first."
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_shares(
        Fraction(budget) * sum(sizes),
        [weights.get(name, 0) for name in names],
        [max_epochs * size for size in sizes],
    )
    sources_df = spark.createDataFrame(
        pa.table(
            {
                "stream": pa.array(range(len(names)), pa.int64()),
                "source": pa.array(names, pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "target": pa.array(map(float, targets), pa.float64()),
            }
        )
    )

    schedule = MixSchedule(
        sizes, list(map(round, targets)), block_tokens, shard_blocks, seed
    )
    num_partitions = max(min(schedule.sections(), shuffle_partitions(docs)), 1)
    slots_df = spark.range(
        schedule.sections(), numPartitions=num_partitions
    ).mapInArrow(schedule.slots, ", ".join(f"{name} long" for name in SLOT_COLUMNS))
    return Mix(
        docs,
        sources_df,
        _assign_stream_offsets(doc_sizes_df, sources_df, seed),
        materialize(slots_df),
        block_tokens,
    )


def repeating_weights(*pattern: float) -> Callable[[list[str | None]], Weights]:
    """Return a `plan_mix` weight function that cycles through `pattern` in source name order."""
    return lambda names: dict(zip(names, cycle(pattern)))


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, capping each share and redistributing the excess."""
    weights = [Fraction(weight) for weight in weights]
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def _assign_stream_offsets(
    doc_sizes_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    streams_df = doc_sizes_df.join(
        F.broadcast(sources_df), doc_sizes_df.source.eqNullSafe(sources_df.source)
    ).select(
        "stream", F.xxhash64(F.lit(seed), "identity").alias("lot"), "identity", "size"
    )
    sliced_df = slice_in_order(streams_df, ["stream", "lot", "identity"])
    cumulative_df = ordered_scan(
        sliced_df, ["stream"], ["lot", "identity"], running={"end": F.col("size")}
    )
    offset = F.col("end") - F.col("size")
    return materialize(
        cumulative_df.select("identity", "stream", offset.alias("offset"), "size")
    )


def _slice_run(values: Column, run: Column) -> Column:
    return F.slice(values, (run.start + 1).cast("int"), run.tokens.cast("int"))
