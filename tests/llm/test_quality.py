import math
import random
from fractions import Fraction
from itertools import accumulate
from statistics import NormalDist

import pytest
from pyspark.sql.functions import avg, col

from gaugeworks.llm.quality import (
    calibrate_cutoffs,
    apply_quality_cutoffs,
    measure,
    max_allowed_errors,
)
from gaugeworks.operators.frames import create_literal_df
from tests.llm.samples import create_documents_df, create_labels_df, with_edge_case_rows
from tests.samples import collect_sorted_rows


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_metrics_at_thresholds_and_on_edge_cases(spark):
    cases = {
        make_number_text(0, 19): (19, 0, 0, 0, True),
        make_number_text(0, 20): (20, 0, 0, 0, False),
        f"{make_number_text(0, 9)} {make_number_text(100, 142)} {make_number_text(0, 9)}": (
            60,
            0,
            0,
            18,
            False,
        ),
        f"{make_number_text(0, 9)} {make_number_text(100, 141)} {make_number_text(0, 9)}": (
            59,
            0,
            0,
            18,
            True,
        ),
        "a " * 9: (9, 0, 0, 9, True),
        "<b>\n \n<b>\n \n<b> \n<b>\n🦋#": (5, 9, 2, 0, True),
    }
    metrics = measure(with_edge_case_rows(create_documents_df(spark, list(cases))))
    columns = ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    edge_cases = [
        (num_words, 0, 0, 0, num_words < 20) for num_words in (1, 1, 60_000, 0, 0, 0)
    ]
    assert [row[1:] for row in collect_sorted_rows(metrics, "doc_id", *columns)] == [
        *edge_cases,
        *cases.values(),
    ]


def test_max_allowed_errors_matches_exact_binomial_tail(spark):
    def compute_exact_limit(n, p=Fraction(1, 20)):
        terms = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n // 10 + 1)
        )
        return sum(tail <= Fraction(1, 100) for tail in accumulate(terms)) - 1

    sizes = [0, 1, 89, 90, 500, 3000]
    trials = create_literal_df(spark, list(zip(sizes)), "n bigint")
    max_errors = max_allowed_errors(col("n"), 0.05, 0.01)
    assert collect_sorted_rows(trials, "n", max_errors) == [
        (n, compute_exact_limit(n)) for n in sizes
    ]


def test_false_rejection_rate_is_bounded_per_stratum_on_held_out_documents(spark):
    rng, rules = random.Random(4), {"noise": "noise"}
    strata = [("en", 0.2)] * 6000 + [(None, 0.5)] * 6000 + [("rare", 0.2)] * 40
    quality = {n: rng.randrange(2) for n in range(len(strata))}
    rows = [
        (
            n,
            stratum,
            rng.gauss(baseline + 0.1 * (1 - quality[n]), 0.05),
            False,
            quality[n],
        )
        for n, (stratum, baseline) in enumerate(strata)
    ]
    ddl = "doc_id bigint, stratum string, noise double, base_failed boolean, truth int"
    metrics = create_literal_df(spark, rows, ddl)
    cutoffs = calibrate_cutoffs(
        metrics, create_labels_df(spark, quality).filter("doc_id % 2 = 0"), rules
    )
    held_out = (
        apply_quality_cutoffs(metrics, cutoffs, rules)
        .filter("doc_id % 2 = 1")
        .groupBy("stratum", "truth")
    )
    rate_rows = collect_sorted_rows(held_out.agg(avg(1 - col("kept").cast("int"))))
    rejection_rates = {(stratum, label): rate for stratum, label, rate in rate_rows}
    cutoff_by_stratum = dict(collect_sorted_rows(cutoffs, "stratum", "cutoff"))
    for stratum, baseline in [("en", 0.2), (None, 0.5)]:
        true_risk = 1 - NormalDist(baseline, 0.05).cdf(cutoff_by_stratum[stratum])
        assert true_risk <= 0.05 and rejection_rates[stratum, 1] == pytest.approx(
            true_risk, abs=0.02
        )
        assert rejection_rates[stratum, 0] >= 0.5
    assert rejection_rates["rare", 1] == rejection_rates["rare", 0] == 0


def test_empty_input(spark, no_documents):
    metrics = measure(no_documents)
    assert apply_quality_cutoffs(
        metrics, calibrate_cutoffs(metrics, create_labels_df(spark))
    ).isEmpty()
