from collections import Counter

import corpus_pipeline
from reeltally.llm.bpe import load_vocabulary
from reeltally.llm.recipe import VOCABULARY_FILE
from reeltally.llm.tables import read_corpus
from reeltally.storage.scratch import materialize
from tests.llm.corpora import digest, document, documents, read_stored_rows, split_words
from tests.support import multiset, rows


def test_each_stage_produces_expected_rows(spark, sample_dir):
    corpus = read_stored_rows(sample_dir)
    # Inject synthetic rows: one without letters, and a new text with an exact and a near duplicate.
    text = " ".join(
        reversed(split_words(max(corpus, key=lambda doc: doc["n_chars"])["text"]))
    )
    injected_texts = {-1: "12 34", -2: text, -3: text, -4: text.replace(" ", "\n")}
    injected_df = documents(
        spark, [document(*pair, lang=None) for pair in injected_texts.items()]
    )

    docs = read_corpus(spark, sample_dir).union(injected_df)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == injected_df.dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, encoded = outputs

    retained_ids = [
        {row.doc_id for row in output} & set(injected_texts) for output in outputs[:3]
    ]
    assert retained_ids == [{-2, -3, -4}, {-2, -4}, {-4}]
    assert len(filtered) > 0.97 * len(corpus)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert set(near_deduped) < set(exact_deduped) < set(filtered) and len(
        near_deduped
    ) > 0.9 * len(exact_deduped)

    input_words, mixed_words = (
        Counter(w for row in output for w in split_words(row.text))
        for output in (near_deduped, mixed)
    )
    assert abs(mixed_words.total() - 1.5 * input_words.total()) < len(
        {row.source for row in near_deduped}
    )
    assert mixed_words <= input_words + input_words
    assert all(row.n_chars == len(row.text) for row in mixed)

    vocabulary = load_vocabulary(VOCABULARY_FILE)
    decoded = [
        (row.doc_id, b"".join(vocabulary[i] for i in row.token_ids)) for row in encoded
    ]
    assert multiset(*decoded) == multiset(
        *((row.doc_id, row.text.encode()) for row in mixed)
    )
    assert [row.decoded_sha256 for row in encoded] == [
        digest(data) for _, data in decoded
    ]


def test_pipeline_is_deterministic_on_edge_case_documents(spark, odd_corpus):
    first_run, second_run = (
        rows(corpus_pipeline.run(spark, odd_corpus), "doc_id", "ids_sha256")
        for _ in range(2)
    )
    assert first_run == second_run
    assert (
        {4}
        <= {doc_id for doc_id, _ in first_run}
        <= {4, 5, 6, 7, None, -(2**63), 2**63 - 1}
    )
