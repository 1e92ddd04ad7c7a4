"""Text quality rules with cutoffs calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021). The rules and a grid of cutoffs are
fixed in advance. An exact binomial test on labelled holdout documents certifies the cutoffs with
an acceptable false rejection rate. A Bonferroni correction covers all strata and rules. The grid
needs no correction: a stricter cutoff rejects more, so the tests form a fixed sequence.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from gaugeworks.functions.binding import let
from gaugeworks.llm.corpus import WORD, get_binary_labels, select_document_texts
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule is a SQL expression over the metrics, ranging from 0 to 1. Higher is worse.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_passages": "try_divide(n_repeat_words, n_words)",
    "doubled_words": "try_divide(n_doubled_words, n_words)",
}
_GRID_STEPS = 200


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the metrics used by the quality rules in one pass, without shuffling text.

    Returns ``doc_id``, ``stratum``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line), ``n_repeat_words`` (words in
    repeated 8-grams), ``n_doubled_words`` (words equal to the previous word) and ``base_failed``
    (the text is too short or too repetitive, regardless of the labels).

    Null or empty text has zero counts and fails; long text is not truncated. A null stratum is its
    own group. Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and
    other columns are ignored. Empty input produces empty output.
    """
    words, lines = col("words"), col("lines")
    tokenized = select_document_texts(docs, col(stratum).alias("stratum")).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose a ``cutoff`` per ``stratum`` and ``rule`` from ``labels`` (``doc_id``, ``quality``).

    With probability ``confidence``, in all strata simultaneously, the combined cutoffs reject at
    most ``max_false_rejection`` of the good documents that pass the base rules. Selects the
    certified cutoff that maximizes bad rejections minus good rejections, breaking ties by distance
    from the mean of the tied cutoffs. Rules with no net gain or too few labels to be certified are
    omitted.
    """
    holdout = metrics.filter(~col("base_failed")).join(
        get_binary_labels(labels, "quality"), "doc_id"
    )
    steps = holdout.select(
        "stratum", "label", explode(_quantize_rule_values(rules)).alias("rule", "step")
    )
    histogram = materialize(
        steps.groupBy("stratum", "rule", "step").agg(
            count_if(col("label") == 1).alias("good"),
            count_if(col("label") == 0).alias("bad"),
        )
    )
    tests = histogram.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n_good"),
        collect_list(struct("step", "good", "bad")).alias("bars"),
    )
    alpha = (1 - confidence) / max(tests.count(), 1)
    max_errors = max_allowed_errors(
        col("n_good"), max_false_rejection / len(rules), alpha
    )
    grid = tests.withColumn("allowed", max_errors)
    grid = grid.withColumn("step", explode(sequence(lit(0), lit(_GRID_STEPS))))

    def count_rejected(label: str) -> Column:
        rejected_buckets = F.filter("bars", lambda bucket: bucket["step"] > col("step"))
        return aggregate(
            rejected_buckets, lit(0).cast("bigint"), lambda acc, x: acc + x[label]
        )

    candidates = grid.withColumns(
        {"good_rejected": count_rejected("good"), "bad_rejected": count_rejected("bad")}
    )
    gain = col("bad_rejected") - col("good_rejected")
    certified = candidates.filter((col("good_rejected") <= col("allowed")) & (gain > 0))
    rule_window = Window.partitionBy("stratum", "rule")
    best = certified.withColumn("best", gain == F.max(gain).over(rule_window)).filter(
        "best"
    )
    distance_from_mean = F.abs(col("step") - avg("step").over(rule_window))
    best = best.withColumn("from_middle", distance_from_mean)
    rank = row_number().over(rule_window.orderBy("from_middle", desc("step")))
    selected = best.withColumn("rank", rank).filter("rank = 1")
    cutoff = (col("step") / _GRID_STEPS).alias("cutoff")
    return selected.select(
        "stratum", "rule", cutoff, "n_good", "good_rejected", "bad_rejected"
    )


def apply_quality_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add ``failed_rules`` (rules strictly above their cutoffs) and the ``kept`` flag."""
    # Wrap the stratum in an array to make the join null-safe.
    join_key = array("stratum").alias("_stratum")
    limit = struct("rule", F.round(col("cutoff") * _GRID_STEPS).alias("step"))
    limits = materialize(
        cutoffs.groupBy(join_key).agg(collect_list(limit).alias("_limits"))
    )
    joined = lookup(metrics.select("*", join_key), limits, "_stratum", how="left")
    exceeded = F.filter(
        "_limits",
        lambda limit: _quantize_rule_values(rules)[limit["rule"]] > limit["step"],
    )
    failed = coalesce(sort_array(exceeded["rule"]), array())
    result_cols = {
        "failed_rules": failed,
        "kept": ~col("base_failed") & (size(failed) == 0),
    }
    return joined.withColumns(result_cols).drop("_stratum", "_limits")


def max_allowed_errors(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if there is none.

    Observing at most k errors shows that the true error rate is below ``risk`` at significance
    level ``alpha``.
    """

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + exp(acc["log_term"])
        next_term = acc["log_term"] + log((trials - k) / (k + 1) * (risk / (1 - risk)))
        allowed = when(tail <= alpha, k).otherwise(acc["allowed"])
        return struct(
            next_term.alias("log_term"), tail.alias("tail"), allowed.alias("allowed")
        )

    initial = struct(
        (trials * math.log1p(-risk)).alias("log_term"),
        lit(0.0).alias("tail"),
        lit(-1).cast("bigint").alias("allowed"),
    )
    error_counts = sequence(lit(0).cast("bigint"), floor(trials * risk))
    return aggregate(error_counts, initial, add_term)["allowed"]


def _quantize_rule_values(rules: Mapping[str, str]) -> Column:
    """Map each rule to the index of the lowest grid step at or above its value."""
    steps = [
        ceil(zeroifnull(expr(rule)) * _GRID_STEPS - 1e-9) for rule in rules.values()
    ]
    clamped = [least(greatest(step, lit(0)), lit(_GRID_STEPS + 1)) for step in steps]
    return map_from_arrays(lit(list(rules)), array(*clamped))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort for texts with no repeats."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        def merge_span(acc: Column, start: Column) -> Column:
            end = start + REPEAT_WINDOW
            n_new_words = end - greatest(start, acc["end"])
            return struct(end.alias("end"), (acc["words"] + n_new_words).alias("words"))

        starts = sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])
        initial = struct(lit(0).alias("end"), lit(0).alias("words"))
        return aggregate(starts, initial, merge_span)["words"]

    def count_if_repeated(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates, let(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    ngrams = transform(
        starts, lambda i: array_join(F.slice(words, i, REPEAT_WINDOW), " ")
    )
    return when(size(words) > REPEAT_WINDOW, let(ngrams, count_if_repeated)).otherwise(
        0
    )
