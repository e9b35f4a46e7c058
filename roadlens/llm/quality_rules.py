"""Rule-based quality filtering with a provable bound on the false-rejection rate. Uses SQL functions only.

The labelled documents are split into a training set and a holdout set. The training set fits a cutoff for
each rule. On the holdout set, each stratum relaxes those cutoffs just enough for an exact binomial test
to certify its false-rejection rate, as in Angelopoulos et al., "Learn then Test" (2021).
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from roadlens.llm.frames import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = "[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule is a ratio from 0 to 1 that is high for low-quality text.
RULES = {
    "symbols": "n_symbols / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repetition": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "non_letters": "n_non_letters / word_chars",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}

# Ratios and slack are quantized (rounding up) to this many steps, so every window runs over a small histogram.
THRESHOLD_STEPS = 1000
# When fitting a cutoff, rejecting one good document cancels the gain from rejecting this many bad ones.
_FALSE_REJECTION_COST = 3
# One fold of the labelled documents fits the cutoffs; the others are held out.
_FOLDS = 3
# Binomial terms further from the mean than this many standard deviations underflow in double precision.
_REACH = 40


@dataclass(frozen=True)
class Thresholds:
    """Each rule's strictest cutoff, out of ``THRESHOLD_STEPS``, and the per-stratum slack that relaxes them all.

    ``strata`` has ``stratum``, ``slack``, ``holdout_docs``, ``holdout_rejected`` and ``allowed``, the maximum
    number of rejections that would pass the test. A slack of 0 leaves the cutoffs unchanged, and a slack of
    ``THRESHOLD_STEPS`` raises them to a ratio of 1, where they reject nothing.
    """

    cutoffs: Mapping[str, int]
    strata: DataFrame


def filter_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_statistics`` columns, ``failed_rules`` and ``kept`` for each input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). With probability ``confidence``, in all strata
    simultaneously, the rules reject at most a fraction ``risk`` of the good documents that pass the base check.

    Null and empty texts fail the base check. Null is treated as its own stratum, and a stratum with too
    few labels to certify any threshold gets only the base check. Rows without an id are evaluated but not
    labelled; duplicate rows are each evaluated but count once in calibration.
    """
    statistics = materialize(
        compute_text_statistics(
            docs.select("doc_id", "text", col(stratum).alias("stratum"))
        )
    )
    return apply_thresholds(
        statistics, calibrate_thresholds(statistics, labels, risk, confidence)
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with count columns and ``base_failed``, which flags text that is too short or repetitive.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts the words in any trigram that occurs more than once.
    """
    text, words, lines, trigrams = map(col, ("text", "words", "lines", "runs"))

    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def build_trigram(start: Column) -> Column:
        return struct(
            xxhash64(words[start], words[start + 1], words[start + 2]).alias("hash"),
            start.alias("at"),
        )

    def equals_neighbour(trigram: Column, index: Column) -> Column:
        return (trigram.hash == get(trigrams, index - 1).hash) | (
            trigram.hash == get(trigrams, index + 1).hash
        )

    repeated_positions = transform(
        F.filter(trigrams, equals_neighbour),
        lambda trigram: array(trigram.at, trigram.at + 1, trigram.at + 2),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars(SYMBOLS_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": coalesce(
            array_size(array_distinct(flatten(repeated_positions))), lit(0)
        ),
        "n_lines": size(lines),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\p{M}\s]+"),
    }
    # Each array gets its own projection; inside a lambda it would be recomputed for every element.
    tokenized = (
        docs.select(struct("*").alias("row"), coalesce(text, lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("starts", when(size(words) >= 3, sequence(lit(0), size(words) - 3)))
        .withColumn("runs", sort_array(transform("starts", build_trigram)))
    )
    row = col("row")
    for name, count in counts.items():
        row = row.withField(name, count.cast("bigint"))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        tokenized.select(row.dropFields("text").alias("row"))
        .select("row.*")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def calibrate_thresholds(
    statistics: DataFrame, labels: DataFrame, risk: float, confidence: float
) -> Thresholds:
    """Choose the strictest thresholds that the labelled rows of ``statistics`` certify for each ``stratum``.

    Within a stratum the slacks are nested and tested from loosest to strictest, which needs no
    multiple-testing correction. Across strata the error probability is divided evenly (Bonferroni).
    A document with any good label counts as good.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    binary_labels = labels.filter(col("quality").isNotNull()).select(
        "doc_id", (col("quality") > 0).alias("good")
    )
    labelled = materialize(
        statistics.filter(~col("base_failed") & col("doc_id").isNotNull())
        .groupBy("doc_id", "stratum")
        .agg(*(F.max(_quantize_rule_ratio(rule)).alias(rule) for rule in RULES))
        .join(
            binary_labels.groupBy("doc_id").agg(F.max("good").alias("good")), "doc_id"
        )
        .withColumn("held_out", pmod(xxhash64("doc_id"), lit(_FOLDS)) > 0)
    )
    cutoffs = _fit_cutoffs(labelled.filter("NOT held_out"))

    required_slack = greatest(
        *(_required_slack(col(rule), cutoff) for rule, cutoff in cutoffs.items())
    )
    stratum_window = Window.partitionBy("stratum")
    slack_histogram = materialize(
        labelled.filter("held_out AND good")
        .groupBy("stratum", required_slack.alias("slack"))
        .count()
        .withColumn("holdout_docs", F.sum("count").over(stratum_window))
        .withColumn(
            "holdout_rejected",
            col("holdout_docs") - F.sum("count").over(stratum_window.orderBy("slack")),
        )
    )
    sample_sizes = slack_histogram.filter("holdout_rejected = 0").select(
        col("holdout_docs").alias("trials")
    )
    critical_values = compute_binomial_critical_values(
        sample_sizes.distinct(), risk, (1 - confidence) / max(1, sample_sizes.count())
    )
    strata = (
        slack_histogram.join(critical_values, col("holdout_docs") == col("trials"))
        .filter("holdout_rejected <= allowed")
        .groupBy("stratum", "holdout_docs", "allowed")
        .agg(
            F.min("slack").alias("slack"),
            F.max("holdout_rejected").alias("holdout_rejected"),
        )
    )
    return Thresholds(cutoffs, materialize(strata))


def apply_thresholds(statistics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``failed_rules`` (empty if the base check already failed) and ``kept``."""
    slack_by_stratum = thresholds.strata.select(
        col("stratum").alias("certified"), "slack"
    )
    slack = coalesce("slack", lit(THRESHOLD_STEPS))
    failures = (
        when(
            ~col("base_failed"),
            when(_required_slack(_quantize_rule_ratio(rule), cutoff) > slack, rule),
        )
        for rule, cutoff in thresholds.cutoffs.items()
    )
    return (
        statistics.join(
            slack_by_stratum, col("stratum").eqNullSafe(col("certified")), "left"
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("certified", "slack")
    )


def compute_binomial_critical_values(
    sample_sizes: DataFrame, rate: float, alpha: float
) -> DataFrame:
    """Return, per distinct ``trials``, the largest ``allowed`` with P(Binomial(trials, rate) <= allowed) <= alpha.

    No row is returned if even zero failures have a probability above ``alpha``. Terms are computed in log
    space from the ratios of consecutive terms, which avoids factorials.
    """
    trials = col("trials")
    failures = col("failures")
    half_width = _REACH * (sqrt(trials * rate * (1 - rate)) + 1)
    min_failures = greatest(lit(0), floor(trials * rate - half_width))
    max_failures = least(trials, ceil(trials * rate + half_width))
    log_ratio = when(
        failures > 0, log((trials - failures + 1) / failures * (rate / (1 - rate)))
    ).otherwise(0)
    trials_window = Window.partitionBy("trials")
    cumulative_window = trials_window.orderBy("failures")
    return (
        sample_sizes.select(
            "trials", explode(sequence(min_failures, max_failures)).alias("failures")
        )
        .withColumn("log_term", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "term", exp(col("log_term") - F.max("log_term").over(trials_window))
        )
        .withColumn(
            "tail",
            F.sum("term").over(cumulative_window) / F.sum("term").over(trials_window),
        )
        .filter(col("tail") <= alpha)
        .groupBy("trials")
        .agg(F.max("failures").alias("allowed"))
    )


def _quantize_rule_ratio(rule: str) -> Column:
    return ceil(expr(RULES[rule]) * THRESHOLD_STEPS)


def _required_slack(quantized_ratio: Column, cutoff: int) -> Column:
    """Return the minimum slack at which ``quantized_ratio`` passes the cutoff."""
    return ceil(
        greatest(quantized_ratio - cutoff, lit(0))
        * THRESHOLD_STEPS
        / max(1, THRESHOLD_STEPS - cutoff)
    )


def _fit_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Fit each rule's cutoff to the midpoint of the gap that best separates bad from good documents.

    Rules are fitted greedily by gain, and later rules get no credit for documents already rejected.
    A rule without a positive-gain split gets ``THRESHOLD_STEPS``.
    """
    descending_window = Window.partitionBy("rule").orderBy(desc("step"))
    cutoffs = {}
    while remaining_rules := [rule for rule in RULES if rule not in cutoffs]:
        best_split = (
            labelled.unpivot("good", remaining_rules, "rule", "step")
            .groupBy("rule", "step")
            .agg(
                F.sum(when(col("good"), -_FALSE_REJECTION_COST).otherwise(1)).alias(
                    "gain"
                )
            )
            .withColumn("gain", F.sum("gain").over(descending_window))
            .withColumn(
                "cutoff",
                floor((col("step") + lead("step").over(descending_window)) / 2),
            )
            .filter("gain > 0 AND cutoff IS NOT NULL")
            .orderBy(
                desc("gain"), desc(col("step") - col("cutoff")), desc("cutoff"), "rule"
            )
            .first()
        )
        if best_split is None:
            break
        cutoffs[best_split.rule] = best_split.cutoff
        labelled = labelled.filter(col(best_split.rule) <= best_split.cutoff)
    return dict.fromkeys(RULES, THRESHOLD_STEPS) | cutoffs
