"""Train a language identification model and use it to label or filter documents.

Tasks count n-grams over a bounded sample per language. The resulting model has a fixed size (half a
megabyte per codeword bit), so it is broadcast and inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import or_empty
from reeltally.llm.output_codes import (
    NUM_BUCKETS,
    LanguageModel,
    bit_margins,
    count_ngrams,
    fit_logistic,
    log_odds,
    make_codewords,
)
from reeltally.operators.ranking import top_per_group
from reeltally.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_LANGUAGES = 256


def fit_language_model(docs: DataFrame, docs_per_language: int = 4000) -> LanguageModel:
    """Train on the full `text` and `lang` label of at most `docs_per_language` rows per language.

    Sampling is hash-based and deterministic. Rows with a null language or no letters are ignored,
    and duplicate rows count once. Raises `ValueError` if there are more than 256 languages.
    """
    with scratch_scope():
        sample = materialize(_sample_per_language(docs, docs_per_language))
        counts_df = sample.groupBy("lang").applyInArrow(
            _count_language_ngrams, "lang string, counts binary"
        )
        counts = {
            lang: np.frombuffer(data, np.int64) for lang, data in counts_df.collect()
        }
        languages = sorted(counts)
        codewords = make_codewords(len(languages))
        if len(languages) < 2:
            return LanguageModel(
                languages, codewords, np.zeros((NUM_BUCKETS, 0)), codewords
            )
        weights = log_odds(np.stack([counts[lang] for lang in languages]), codewords)
        return _calibrate(sample, languages, codewords, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Add `lang_pred`, its `score` (0 to 1) and an `ambiguous` flag, using only the text.

    A prediction is ambiguous if the top two scores differ by less than `min_margin`; ties resolve
    to the first language by name. If the text is null or has no letters, or the model has no
    languages, the result is `und` with score 0 and is ambiguous. Duplicate rows are preserved.
    """
    prediction = _prediction_column(docs, model, min_margin)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def drop_ambiguous_documents(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Drop rows that `identify_languages` flags as ambiguous, leaving the rest unchanged."""
    return docs.filter(~_prediction_column(docs, model, min_margin)["ambiguous"])


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    labelled = docs.filter(F.col("lang").isNotNull())
    lang_counts = materialize(labelled.groupBy("lang").count())
    if lang_counts.count() > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages.")
    hashed = labelled.select("lang", "text", F.xxhash64("doc_id", "text").alias("lot"))
    candidates = hashed.join(F.broadcast(lang_counts), "lang").filter(
        F.when(
            F.pmod("lot", "count") < sample_size, F.col("text").rlike(_LETTER_PATTERN)
        )
    )
    sample = top_per_group(candidates.distinct(), ["lang"], ["lot"], sample_size)
    return sample.select("lang", F.make_valid_utf8("text").alias("text"))


def _count_language_ngrams(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = sum(count_ngrams(batch["text"]) for batch in batches)
    yield pa.record_batch({"lang": [key[0].as_py()], "counts": [counts.tobytes()]})


def _calibrate(
    sample: DataFrame, languages: list[str], codewords: np.ndarray, weights: np.ndarray
) -> LanguageModel:
    """Scale and shift each bit's weights into log odds, and weight the bits by their accuracy."""
    weights_with_bias = np.ascontiguousarray(
        np.column_stack([weights, np.ones(NUM_BUCKETS, np.float32)])
    )

    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(bit_margins(texts, weights_with_bias)), pa.list_(pa.float64())
        )

    scored = sample.select(
        "lang", F.arrow_udf(compute_margins, "array<double>")("text")
    ).toArrow()
    labels = pc.index_in(scored[0], pa.array(languages)).to_numpy()
    margins = pc.list_flatten(scored[1]).to_numpy().reshape(len(labels), -1)
    signs = codewords[labels]
    coefs = [
        fit_logistic(margins[:, [bit, -1]], signs[:, bit])
        for bit in range(signs.shape[1])
    ]
    scales, shifts = np.transpose(coefs)

    is_correct = signs * (margins[:, :-1] * scales + margins[:, -1:] * shifts) > 0
    lang_masks = labels == np.arange(len(languages))[:, None]
    accuracy = np.stack(
        [(is_correct[mask].sum(axis=0) + 1) / (mask.sum() + 2) for mask in lang_masks]
    )
    # Codewords differ in about half their bits, so weights that sum to 2 keep losses in log odds.
    loss_weights = 2 * accuracy / accuracy.sum(axis=1, keepdims=True)
    calibrated = (weights * scales + shifts).astype(np.float32, order="C")
    return LanguageModel(languages, codewords, calibrated, loss_weights)


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_margin: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def classify(texts: pa.Array) -> pa.Array:
        return _classify(texts, LanguageModel(**broadcast_model.value), min_margin)

    classify_udf = F.arrow_udf(
        classify, "lang_pred string, score double, ambiguous boolean"
    )
    return classify_udf(F.make_valid_utf8(or_empty()))


def _classify(texts: pa.Array, model: LanguageModel, min_margin: float) -> pa.Array:
    # Two leading zero columns make argmax pick `und` for letterless text and ensure a top two.
    labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
    scores = np.zeros((len(texts), len(labels)))
    if model.languages:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        scores[:, 2:] = (
            model.decode(bit_margins(texts, model.weights)) * has_letter[:, None]
        )
    second_best, best = np.sort(scores, axis=1)[:, -2:].T
    is_ambiguous = (best == 0) | (best - second_best < min_margin)
    fields = [
        labels.take(scores.argmax(axis=1)),
        pa.array(best.round(6)),
        pa.array(is_ambiguous),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])
