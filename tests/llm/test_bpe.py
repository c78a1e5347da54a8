import base64
import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import jobs
from reeltally.llm.bpe import decode, encode, encode_texts, load_vocabulary
from reeltally.llm.merge_trees import BpeMerger
from reeltally.llm.pieces import SPLIT_PATTERN, PreTokenizer
from reeltally.llm.recipe import VOCABULARY_FILE
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, digest, read_stored_rows
from tests.support import multiset, make_df, rows

BYTES = [bytes([byte]) for byte in range(256)]
SPLITTER = PreTokenizer()


def tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary) if token}
    codec = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return codec.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def assert_encodes(vocabulary, expected_ids):
    merger = BpeMerger(vocabulary)

    def assert_matches_tiktoken(texts):
        actual = encode_texts(
            pa.array(texts, pa.string()), SPLITTER, merger
        ).to_pylist()
        for text, ids in zip(texts, actual, strict=True):
            assert ids == expected_ids(text), repr(text[:80])

    return assert_matches_tiktoken


FRAGMENTS = [
    *" \n\t\r\x1c\x85  'sa7.é語\U0001f39e",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8)
)
def test_batch_encoding_matches_tiktoken(assert_encodes, texts):
    assert_encodes(texts)


def test_encoding_matches_tiktoken_across_unicode_scripts(assert_encodes):
    characters = (chr(code_point) for code_point in range(0x3400))
    assert_encodes(
        [f"a{c} {c}1  {c}'s" for c in characters if unicodedata.category(c) != "Cn"]
    )


def test_letter_and_digit_classes_match_tiktoken_for_all_code_points():
    # Every byte merges with a following "a", "1" or ".", so the ids reveal pre-token boundaries.
    vocabulary = BYTES + [
        byte + suffix for byte in BYTES for suffix in (b"a", b"1", b".")
    ]
    characters = map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    probes = [f"{c}a{c}1{c}." for c in characters]
    texts = ["".join(probes[start : start + 64]) for start in range(0, len(probes), 64)]
    actual = encode_texts(pa.array(texts), SPLITTER, BpeMerger(vocabulary)).to_pylist()
    expected_ids = tiktoken_encoder(vocabulary)
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


def test_merges_leftmost_first_for_any_pre_token_length(assert_encodes):
    random_text = "".join(random.Random(1).choices("etaoinß語", k=20_000))
    lengths = [2, 3, 4, 127, 128, 254, 255, 256, 257, 1_025]
    runs = [unit * length for unit in ("a", " ", "-", "ab") for length in lengths]
    assert_encodes([random_text, *runs])


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", min_size=1),
)
def test_encoding_respects_arbitrary_merge_ranks(tokens, text):
    vocabulary = BYTES + [token.encode() for token in tokens]
    texts = [text, text * 300]
    actual = encode_texts(pa.array(texts), SPLITTER, BpeMerger(vocabulary)).to_pylist()
    assert actual == list(map(tiktoken_encoder(vocabulary), texts))


def test_edge_case_documents_round_trip(odd_docs, vocabulary, expected_ids):
    actual = decode(encode(odd_docs, vocabulary), vocabulary).collect()
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert multiset(
        *((row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in actual)
    ) == multiset(
        *((doc_id, tuple(expected_ids(text)), text.encode()) for doc_id, text in texts)
    )


def test_spark_encoding_matches_tiktoken_for_recent_unicode(
    spark, vocabulary, expected_ids
):
    texts = [
        "a\U000323b0's",
        "1\U00011de0's",
        " \u088f. the",
        "\U00010940\U00010941'll",
        "ok",
    ]
    docs = make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    assert dict(encode(docs, vocabulary).collect()) == dict(
        enumerate(map(expected_ids, texts))
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [258]]
    encoded_df = make_df(
        spark, "token_ids array<int>", [(ids,) for ids in id_lists]
    ).coalesce(1)
    decoded = decode(encoded_df, [*BYTES, None, b"ab"]).collect()
    assert [row.decoded for row in decoded] == [b"hi", b"", *[None] * 5]


def test_load_vocabulary_requires_all_byte_tokens(tmp_path):
    (tmp_path / "few.tiktoken").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="all 256 bytes"):
        load_vocabulary("few.tiktoken", str(tmp_path))


def test_job_matches_tiktoken(spark, sample_dir, expected_ids):
    expected = []
    for doc in read_stored_rows(sample_dir):
        ids = expected_ids(doc["text"])
        digests = digest(",".join(map(str, ids))), digest(doc["text"])
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(jobs.token_round_trip(spark, sample_dir)) == multiset(*expected)
