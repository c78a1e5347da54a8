import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from reeltally.llm import jobs
from reeltally.llm.bit_planes import link_buckets
from reeltally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    link_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    prose,
    read_stored_rows,
    split_words,
)
from tests.support import multiset, make_df, rows


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def simhash(text, width=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = [" ".join(words[start : start + width]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(hashes)] for column in columns),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(hashes, radius):
    """Find connected components by pairwise Hamming distance over a node-to-fingerprint map."""
    pairs = combinations(hashes, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(hashes, edges)


def make_clustered_fingerprints(count, bits=range(64)):
    """Generate clustered fingerprints by flipping a few of the given bits in earlier ones."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(count):
        flipped_bits = rng.sample(bits, rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_implementation(spark, width):
    texts = [record[1] for record in EDGE_CASE_DOCUMENTS]
    texts += ["One", "a  B", "a b c d", "É é \x1c x", "a b " * 35_000 + "c"]
    actual = make_documents(spark, texts).select("doc_id", fingerprint("text", width))
    assert rows(actual) == multiset(
        *enumerate(signed(simhash(text, width)) for text in texts)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5])
@pytest.mark.parametrize("batch_rows", [7, 1_000])
def test_bit_sliced_comparison_matches_brute_force(radius, batch_rows):
    hashes = sorted(make_clustered_fingerprints(400), key=lambda value: value & 3)
    batches = pa.table({"mask": [3] * len(hashes), "fingerprint": hashes}).to_batches(
        batch_rows
    )
    edges = pa.Table.from_batches(link_buckets(batches, radius)).to_pydict()
    expected = {}
    for bucket in range(4):
        expected |= brute_force_components(
            {value: value for value in hashes if value & 3 == bucket}, radius
        )
    assert find_connected_components(hashes, zip(edges["a"], edges["b"])) == expected
    assert len(edges["a"]) < len(hashes)


def test_splitting_oversized_buckets_preserves_components(spark):
    hashes = make_clustered_fingerprints(600, bits=range(40, 64))
    df = make_df(spark, "fingerprint long", [(value,) for value in hashes])
    edges = link_fingerprints(df, max_distance=2, bucket_limit=60).collect()
    assert find_connected_components(hashes, edges) == brute_force_components(
        dict(zip(hashes, hashes)), 2
    )


def test_labels_and_deduplicates_edge_case_rows(odd_docs):
    blank_docs = [(1, 1), (2, 1), (3, 1)]
    duplicates = [(5, 5), (5, 5), (None, 5)]
    singletons = [
        (doc_id, doc_id) for doc_id in (4, 6, 6, None, 7, -(2**63), 2**63 - 1)
    ]
    actual = find_near_duplicates(odd_docs)
    assert rows(actual, "doc_id", "component_id") == multiset(
        *blank_docs, *duplicates, *singletons
    )
    dropped = multiset(*(EDGE_CASE_DOCUMENTS[i] for i in (1, 2, 5, 9)))
    assert (
        rows(drop_near_duplicates(odd_docs)) == multiset(*EDGE_CASE_DOCUMENTS) - dropped
    )


def test_large_duplicate_clusters_match_brute_force_without_auto_broadcast(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    near_duplicates = [f"{prose('page', 300)} {prose(i, i % 9)}" for i in range(200)]
    texts = [*near_duplicates, *[prose("copy")] * 200, *map(prose, range(200))]
    expected = brute_force_components(dict(enumerate(map(simhash, texts))), 2)
    assert 1 < len({expected[i] for i in range(200)}) < 100
    actual = find_near_duplicates(make_documents(spark, texts))
    assert rows(actual, "doc_id", "component_id") == multiset(*expected.items())


def test_job_matches_brute_force(spark, sample_dir):
    hashes = {
        doc["doc_id"]: simhash(doc["text"]) for doc in read_stored_rows(sample_dir)
    }
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(hashes, 2).items()
    ]
    assert rows(jobs.near_duplicates(spark, sample_dir)) == multiset(*expected)
