import zlib
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from reeltally.llm import jobs, recipe
from reeltally.llm.language import (
    drop_ambiguous_documents,
    fit_language_model,
    identify_languages,
)
from reeltally.llm.output_codes import LanguageModel, make_codewords
from tests.llm.corpora import (
    SYLLABLES,
    document,
    documents,
    make_documents,
    prose,
    read_stored_rows,
)
from tests.support import multiset, rows

LABELS = list(SYLLABLES) * 40


@pytest.fixture(scope="module")
def labelled(spark):
    records = [document(i, prose(i, 20, lang), lang) for i, lang in enumerate(LABELS)]
    return documents(spark, records)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, docs_per_language=25)


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(make_documents(spark, texts), model)
    return predictions_df.select("lang_pred", "score", "ambiguous").collect()


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 9, 40])
def test_hamming_distance_exceeds_half_the_codeword_length(languages):
    codewords = make_codewords(languages)
    assert all(2 * np.sum(a != b) > len(a) for a, b in combinations(codewords, 2))
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors():
    codewords = make_codewords(4)
    decoder = LanguageModel(
        list("abcd"), codewords, np.empty(0), np.ones_like(codewords)
    )
    for language_index, codeword in enumerate(codewords):
        margins = 3.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (decoder.decode(margins).argmax(axis=1) == language_index).all()


def test_high_margin_bit_outweighs_several_low_margin_bits():
    codewords = make_codewords(4)
    decoder = LanguageModel(
        list("abcd"), codewords, np.empty(0), np.ones_like(codewords)
    )
    margins = 5.0 * codewords[0]
    low_margin_bits = np.flatnonzero(codewords[0] != codewords[1])[1:]
    margins[low_margin_bits] = 0.1 * codewords[1, low_margin_bits]
    assert decoder.decode(margins[None]).argmax() == 0


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model):
    predictions = predict_languages(
        spark, model, [prose("new", 8, lang).upper() for lang in SYLLABLES]
    )
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert all(0.8 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_prediction_uses_full_text_of_long_documents(spark, model):
    (prediction,) = predict_languages(
        spark, model, [f"{prose(1, 5_000, 'ka')} {prose(2, 40_000, 'sch')}"]
    )
    assert prediction.lang_pred == "sch"


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    texts = [None, "", " \n", "12 + 3 = 15 \U0001f39e"]
    assert multiset(*map(tuple, predict_languages(spark, model, texts))) == multiset(
        *[("und", 0.0, True)] * 4
    )
    valid_doc = document(None, prose(1), None, None)
    records = [*(document(1, text) for text in texts), valid_doc, valid_doc]
    assert rows(drop_ambiguous_documents(documents(spark, records), model)) == multiset(
        valid_doc, valid_doc
    )


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(spark):
    train_df = documents(spark, [document(1, prose(1), lang) for lang in "ba"])
    assert tuple(
        *predict_languages(spark, fit_language_model(train_df), [prose(2)])
    ) == ("a", 0.5, True)


@pytest.mark.parametrize(
    ("lang", "expected"), [("ka", ("ka", 1, False)), (None, ("und", 0, True))]
)
def test_model_handles_zero_or_one_language(spark, lang, expected):
    docs = documents(spark, [document(1, prose(1), lang), document(2, "123", "digits")])
    assert (
        tuple(*predict_languages(spark, fit_language_model(docs), ["word"])) == expected
    )


def test_holdout_rows_do_not_leak_into_training(labelled):
    holdout_mask = F.when(recipe.held_out(), "x")
    masked_cols = {
        name: holdout_mask.otherwise(F.col(name)) for name in ("text", "lang")
    }
    base_model, masked_model = map(
        recipe.language_model, (labelled, labelled.withColumns(masked_cols))
    )
    assert base_model.languages == masked_model.languages == list(SYLLABLES)
    assert np.allclose(base_model.weights, masked_model.weights)


def test_job_is_accurate_on_holdout_set(spark, sample_dir):
    report = {row.doc_id: row for row in jobs.languages(spark, sample_dir).collect()}
    is_correct = []
    for doc in read_stored_rows(sample_dir):
        row = report.pop(doc["doc_id"])
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert (row.lang_pred == "und") == (not regex.search(r"\p{L}", doc["text"]))
        assert 0 <= row.score <= 1
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert not report
    assert np.mean(is_correct) > 0.95
