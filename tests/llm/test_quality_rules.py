import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reeltally.llm import jobs
from reeltally.llm.binomial import binomial_cdf
from reeltally.llm.quality_rules import (
    RiskTolerance,
    calibrate_levels,
    evaluate_quality,
)
from reeltally.llm.text_measures import compute_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    make_documents,
    prose,
    read_stored_rows,
    split_words,
)
from tests.support import multiset, make_df, rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def get_allowed_levels(spark, risk=RiskTolerance(), **strata):
    """Calibrate the allowed level for each stratum from its (good, level) pairs."""
    records = [(name, *pair) for name, pairs in strata.items() for pair in pairs]
    levels_df = calibrate_levels(
        make_df(spark, "stratum string, good boolean, level int", records), risk
    )
    return dict(levels_df.select("stratum", "allowed").collect())


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaab  \n\t\r#<É \U0001f39e", k=length))
        for length in range(200)
    ]
    texts += ["a a a", "a a a a", "a b c x a b c", "spam " * 30_000, "ab c d a bc d"]
    texts += [record[1] for record in EDGE_CASE_DOCUMENTS]
    metrics_df = compute_text_metrics(make_documents(spark, texts), "doc_id")
    expected = [
        (doc_id, *compute_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(metrics_df, "doc_id", *BASE_METRICS) == multiset(*expected)


def test_binomial_cdf_is_accurate_when_leading_terms_underflow(spark):
    cases = [
        (0, 0),
        (0, 59),
        (3, 200),
        (40, 40),
        (700, 20_000),
        (950, 20_000),
        (2_000, 20_000),
    ]
    result_df = make_df(spark, "k long, n long", cases).select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    for (k, n), (cdf,) in zip(cases, result_df.collect()):
        numerator = 19 ** (n - k) * sum(
            math.comb(n, i) * 19 ** (k - i) for i in range(k + 1)
        )
        assert cdf == pytest.approx(float(Fraction(numerator, 20**n)), rel=1e-8)


def test_binomial_cdf_handles_billions_of_trials(spark):
    # With odd n and p=0.5, exactly half of all outcomes have fewer successes than failures.
    df = make_df(spark, "k long, n long", [(3 * 10**9, 6 * 10**9 + 1)])
    (cdf,) = df.select(binomial_cdf(F.col("k"), F.col("n"), 0.5)).first()
    assert cdf == pytest.approx(0.5, rel=1e-4)


def test_calibration_requires_more_labels_when_risk_is_split_across_strata(spark):
    def make_holdout(n_good):
        return [(True, 0)] * n_good + [(False, 9)]

    # 0.95 ** n first drops below 0.05 at n=59, and below 0.025 at n=72.
    assert get_allowed_levels(spark, only=make_holdout(58)) == {}
    assert get_allowed_levels(spark, only=make_holdout(59)) == {"only": 8}
    assert get_allowed_levels(spark, few=make_holdout(71), enough=make_holdout(72)) == {
        "enough": 8
    }


def test_risk_bound_takes_precedence_over_minimizing_errors(spark):
    def make_holdout(n_outliers):
        return (
            [(True, 0)] * (200 - n_outliers)
            + [(True, 6)] * n_outliers
            + [(False, 4), (False, 9)] * 50
        )

    assert get_allowed_levels(spark, safe=make_holdout(3), risky=make_holdout(4)) == {
        "safe": 3,
        "risky": 8,
    }


def test_calibrated_levels_bound_population_false_rejection_rate(spark):
    rng = random.Random(5)
    strata = {
        f"s{i}": [(True, rng.randrange(30)) for _ in range(150)]
        + [(False, level) for level in range(30)] * 12
        for i in range(40)
    }
    allowed_levels = get_allowed_levels(
        spark, RiskTolerance(false_rejection=0.2), **strata
    )
    rejection_rates = [(29 - level) / 30 for level in allowed_levels.values()]
    assert len(allowed_levels) == 40 and 0 < max(rejection_rates) <= 0.2


def test_applies_thresholds_per_stratum(spark):
    def make_markup_text(seed):
        return prose(seed).replace(" ", " #")

    good_docs = [document(i, prose(i), None) for i in range(80)]
    good_docs += [document(i, make_markup_text(i), "markup") for i in range(80, 160)]
    eval_docs = [
        document(-1, make_markup_text(-1), lang)
        for lang in (None, "markup", "unlabelled")
    ]
    docs = documents(
        spark, [*good_docs, document(160, make_markup_text(160), None), *eval_docs]
    )
    labels = [*((i, 1) for i in range(161)), (160, 0), (-1, None), (None, 0)]
    result_df = evaluate_quality(docs, make_df(spark, LABELS_SCHEMA, labels)).filter(
        "doc_id = -1"
    )
    assert rows(result_df, "kept", "failed_rule") == multiset(
        (False, "symbols"), *[(True, None)] * 2
    )


def test_applies_only_base_rules_without_labels(spark, odd_docs):
    repeated_text = prose("repeats", 15)
    texts = [
        prose(1, 49),
        prose(1, 50),
        *(f"{repeated_text} {prose(2, n)} {repeated_text}" for n in (29, 30)),
    ]
    docs = odd_docs.union(
        documents(spark, [document(100 + i, text) for i, text in enumerate(texts)])
    )
    failing_ids = [1, 2, 3, -(2**63), 2**63 - 1, 100, 102]
    passing_ids = [4, 5, 5, 6, 6, None, None, 7, 101, 103]
    result_df = evaluate_quality(docs, make_df(spark, LABELS_SCHEMA, []))
    assert rows(result_df, "doc_id", "base_failed", "kept") == multiset(
        *((doc_id, True, False) for doc_id in failing_ids),
        *((doc_id, False, True) for doc_id in passing_ids),
    )


def test_job_reports_all_metrics_and_retains_high_quality_documents(spark, sample_dir):
    report = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    metrics = {
        doc_id: tuple(row[name] for name in BASE_METRICS)
        for doc_id, row in report.items()
    }
    assert metrics == {
        doc["doc_id"]: compute_base_metrics(doc["text"])
        for doc in read_stored_rows(sample_dir)
    }
    assert not any(row.kept and row.base_failed for row in report.values())
    good_rows = [
        report[label["doc_id"]]
        for label in read_stored_rows(sample_dir, "labels")
        if label["quality"]
    ]
    assert sum(row.kept for row in good_rows) >= 0.95 * sum(
        not row.base_failed for row in good_rows
    )
