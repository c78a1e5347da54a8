from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm import jobs
from reeltally.llm.mix_schedule import MixSchedule, permute
from reeltally.llm.mixing import allocate_capped_shares, plan_mix, repeating_weights
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    read_stored_rows,
    split_words,
)
from tests.support import multiset, rows

WEIGHTS = {"web": 1, "books": 1, None: 6}
OPTIONS = {"block_tokens": 16, "shard_blocks": 10}


def reshared(total, weights, caps):
    """Allocate the total by weight, iteratively redistributing any excess over the caps."""
    shares = [Fraction(0)] * len(caps)
    active_sources = [i for i, weight in enumerate(weights) if weight]
    while total and (
        active_sources := [i for i in active_sources if shares[i] < caps[i]]
    ):
        share_per_weight = Fraction(total) / sum(weights[i] for i in active_sources)
        total = 0
        for i in active_sources:
            uncapped_share = shares[i] + share_per_weight * weights[i]
            shares[i] = min(uncapped_share, caps[i])
            total += uncapped_share - shares[i]
    return shares


def sum_by_key(pairs):
    sums = defaultdict(int)
    for key, value in pairs:
        sums[key] += value
    return sums


@pytest.fixture(scope="module")
def docs(spark):
    """Build 30-word documents in which each word encodes its source, doc_id and position."""
    sources = ["web"] * 60 + ["books"] * 25 + [None] * 5 + ["unweighted"] * 10
    texts = [
        " ".join(f"{source}-{i}-{pos}" for pos in range(30))
        for i, source in enumerate(sources)
    ]
    return documents(
        spark, [document(i, texts[i], "ka", source) for i, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, **OPTIONS)


@given(
    st.integers(0, 500),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 99)), min_size=1),
)
def test_capped_shares_match_iterative_redistribution(total, sources):
    assert allocate_capped_shares(Fraction(total), *zip(*sources)) == reshared(
        total, *zip(*sources)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permutation_contains_each_index_once(size):
    assert sorted(permute(np.arange(size), size, [1])) == list(range(size))


def test_permutation_depends_on_key_and_supports_random_access():
    permutation = permute(np.arange(1_000), 1_000, [1])
    assert np.mean(permutation == permute(np.arange(1_000), 1_000, [2])) < 0.02
    assert list(permute(np.arange(500, 510), 1_000, [1])) == list(permutation[500:510])


def test_schedule_fills_shards_by_random_sampling_and_meets_quotas():
    quotas = [30_003, 15_000, 5_001, 0]
    schedule = MixSchedule([90_000, 10_005, 2_501, 7], quotas, 10, 50, seed=1)
    sections = pa.record_batch({"section": range(schedule.sections())})
    slots = pa.Table.from_batches(schedule.slots([sections])).to_pandas()
    assert schedule.sections() > 1
    assert list(slots.groupby("stream").length.sum()) == quotas[:3]
    assert sorted(slots.shard * 50 + slots.slot) == list(range(len(slots)))
    assert not slots.duplicated(["stream", "epoch", "block"]).any()
    # A binomial distribution with n=50 and p=0.6 has mean 30 and standard deviation of about 3.5.
    shard_counts = slots[slots.stream == 0].groupby("shard").size()
    assert (
        shard_counts.mean() == pytest.approx(30, abs=1) and 2.5 < shard_counts.std() < 5
    )


def test_sources_meet_targets_capped_at_two_epochs(mix):
    usage = mix.usage().collect()
    expected = {"web": 1_350, "books": 1_350, None: 300, "unweighted": 0}
    assert {row.source: row.target for row in usage} == expected
    assert sum_by_key((row.source, row.taken) for row in usage) == expected
    bounds = {"web": (0, 30), "books": (30, 60), None: (60, 60), "unweighted": (0, 0)}
    assert all(
        bounds[row.source][0] <= row.taken <= bounds[row.source][1] for row in usage
    )


def test_word_counts_match_across_usage_documents_and_blocks(mix):
    blocks = sorted(mix.blocks().collect())
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert word_counts == Counter(
        split_words(" ".join(row.text for row in mix.documents().collect()))
    )
    usage_by_doc = {row.doc_id: row.taken for row in mix.usage().collect() if row.taken}
    assert usage_by_doc == sum_by_key(
        (int(word.split("-")[1]), count) for word, count in word_counts.items()
    )

    assert [block.shard * 10 + block.slot for block in blocks] == list(
        range(len(blocks))
    )
    assert all(
        word.startswith(f"{block.source}-") for block in blocks for word in block.tokens
    )
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.tokens) != 16
    )
    assert set(partial_block_counts.values()) == {1}


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    usage = rows(mix.usage())
    assert rows(plan_mix(docs.repartition(5), WEIGHTS, **OPTIONS).usage()) == usage
    assert rows(plan_mix(docs, WEIGHTS, **OPTIONS, seed=1).usage()) != usage


def test_two_full_epochs_emit_each_non_blank_edge_case_document_twice(odd_docs):
    mix = plan_mix(odd_docs, repeating_weights(1), budget=3)
    sizes = [(record[0], len(split_words(record[1]))) for record in EDGE_CASE_DOCUMENTS]
    expected = [(doc_id, size, 2 * size) for doc_id, size in sizes]
    assert rows(mix.usage(), "doc_id", "size", "taken") == multiset(*expected)
    assert rows(mix.documents()) == multiset(*EDGE_CASE_DOCUMENTS[3:] * 2)


def test_job_meets_all_source_targets(spark, sample_dir):
    corpus = {
        doc["doc_id"]: (doc["source"], len(split_words(doc["text"])))
        for doc in read_stored_rows(sample_dir)
    }
    sizes = dict(sorted(sum_by_key(corpus.values()).items()))
    weights = [weight for _, weight in zip(sizes, cycle([5, 2, 1]))]
    budget = Fraction(3, 2) * sum(sizes.values())
    targets = dict(
        zip(sizes, reshared(budget, weights, [2 * size for size in sizes.values()]))
    )

    usage = jobs.source_mix(spark, sample_dir).collect()
    assert sorted((row.doc_id, (row.source, row.size)) for row in usage) == sorted(
        corpus.items()
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
    usage_by_source = sum_by_key((row.source, row.taken) for row in usage)
    assert usage_by_source == {
        source: round(target) for source, target in targets.items()
    }
