"""Quality rules whose cutoffs come with a guarantee (Angelopoulos et al., "Learn then Test", 2021).

Every rule is a ratio of text measures with a nominal cutoff. A level scales all the cutoffs at
once, and each stratum, such as a language, gets its own. For every stratum and level, labelled good
documents test the hypothesis that too many good ones would be rejected, with an exact binomial
p-value. The error budget is divided among the strata (Bonferroni); within one, the levels are
nested and form a fixed sequence, which needs no further correction. Any level that passes may be
used, so the one with the fewest mistakes on the labels is.

Everything runs as built-in functions. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.binomial import binomial_cdf
from reeltally.llm.text_measures import TEXT_METRICS, compute_text_metrics
from reeltally.operators.joins import salted_lookup_join
from reeltally.operators.ranking import top_per_group
from reeltally.storage.scratch import materialize

# Level `n` multiplies the cutoffs by 2 ** (n / 8): from a quarter to sixteen times the nominal.
_LEVELS_PER_DOUBLING = 8
_STRICTEST_LEVEL = -16
_LOOSEST_LEVEL = 32


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose ratio of two measures exceeds the scaled `nominal` cutoff."""

    name: str
    part: str
    whole: str
    nominal: float

    def reading(self) -> Column:
        """The `rule` with its ratio's `excess`, in nominal cutoffs; 0 with nothing to measure."""
        ratio = F.coalesce(F.try_divide(self.part, self.whole), F.lit(0.0))
        return F.struct(
            (ratio / self.nominal).alias("excess"), F.lit(self.name).alias("rule")
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.2),
    QualityRule("capitals", "n_capitals", "word_chars", 0.2),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.2),
)


@dataclass(frozen=True)
class RiskTolerance:
    """With this `confidence`, no stratum loses over `false_rejection` of its good documents."""

    false_rejection: float = 0.05
    confidence: float = 0.95


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    risk: RiskTolerance = RiskTolerance(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """For every row: `doc_id`, the text's measures, `base_failed`, `kept`, and why.

    A text fails the base rules, whatever the labels say, with fewer than `min_words` words (as a
    null or empty one has) or with over `max_repeat_percent` percent of repeated words. The others
    are held to their stratum's `cutoff_scale`; `failed_rule` names the rule most exceeded. `risk`
    speaks of these others, and assumes that the labelled ones are a random sample of them.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Null labels are ignored, the
    worst of several counts, and repeated rows are evidence once. A null stratum is a stratum. One
    with too few labels for any guarantee has a null scale and rejects nothing.
    """
    boxed = F.struct(F.col(stratum).alias("value")).alias("stratum")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    measured = (
        materialize(compute_text_metrics(docs, "doc_id", boxed))
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn("worst", F.array_max(F.array(*(rule.reading() for rule in rules))))
        .withColumn("level", _min_passing_level(F.col("worst.excess")))
    )

    verdicts = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    eligible = measured.filter(~F.col("base_failed")).select(
        "doc_id", "stratum", "level"
    )
    chosen = materialize(
        calibrate_levels(eligible.join(verdicts, "doc_id").distinct(), risk)
    )

    judged = salted_lookup_join(
        measured, chosen.select("stratum", "allowed"), "stratum"
    )
    rejected = F.coalesce(F.col("level") > F.col("allowed"), F.lit(False))
    return judged.select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"),
        F.pow(2, F.col("allowed") / _LEVELS_PER_DOUBLING).alias("cutoff_scale"),
        F.when(rejected, F.col("worst.rule")).alias("failed_rule"),
    )


def calibrate_levels(holdout: DataFrame, risk: RiskTolerance) -> DataFrame:
    """For each `stratum` that allows a guarantee: the `allowed` level, and the evidence for it.

    A holdout row has a `stratum`, whether it is `good`, and the lowest `level` that keeps it. Of
    the levels with equally few mistakes, the loosest is chosen.
    """
    tallies = materialize(holdout.groupBy("stratum", "good", "level").count())
    strata = max(tallies.select("stratum").distinct().count(), 1)

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    good = F.col("good")
    rejected = F.col("level") > F.col("allowed")
    trials = (
        tallies.withColumn(
            "allowed",
            F.explode(F.sequence(F.lit(_STRICTEST_LEVEL), F.lit(_LOOSEST_LEVEL))),
        )
        .groupBy("stratum", "allowed")
        .agg(
            total(good).alias("n_good"),
            total(good & rejected).alias("good_rejected"),
            total(~good & ~rejected).alias("bad_kept"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(F.col("good_rejected"), F.col("n_good"), risk.false_rejection),
        )
    )
    # P-values only grow with strictness, so these are the levels before the first that fails.
    passed = trials.filter(F.col("p_value") <= (1 - risk.confidence) / strata)
    best_first = [F.col("good_rejected") + F.col("bad_kept"), F.desc("allowed")]
    return top_per_group(passed, ["stratum"], best_first, 1).drop("rank")


def _min_passing_level(excess: Column) -> Column:
    level = F.ceil(F.log2(excess) * _LEVELS_PER_DOUBLING)
    return F.least(
        F.greatest(level, F.lit(_STRICTEST_LEVEL)), F.lit(_LOOSEST_LEVEL + 1)
    ).cast("int")
