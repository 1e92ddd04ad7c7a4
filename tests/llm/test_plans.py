"""Test the corpus reports on recorded data, comparing with reference SQL where available."""

import hashlib
import re

import pytest

from gaugeworks.llm import plans, statements
from gaugeworks.llm.__main__ import main
from gaugeworks.llm.corpus import DOCUMENTS, LABELS
from tests.comparing import assert_same_table, run_sql
from tests.samples import collect_sorted_rows


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS),
        (plans.license_report, statements.LICENSE_PHRASES),
        (plans.quality_verdicts, statements.QUALITY_MEASURES),
        (plans.secret_report, statements.SECRET_COUNTS),
    ],
    ids=["copies", "licenses", "quality", "secrets"],
)
def test_report_matches_reference_sql(spark, test_data, plan, sql):
    data_dir = f"{test_data}/sf0.01"
    expected = run_sql(sql, data_dir)
    assert_same_table(
        plan(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_toxicity_f1_score_on_held_out_labels(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    held_out = plans.toxicity_report(spark, data_dir).filter("held_out")
    pairs = collect_sorted_rows(
        held_out.join(LABELS.read(spark, data_dir), "doc_id"), "toxic", "predicted"
    )
    true_positives = pairs.count((1, 1))
    errors = pairs.count((0, 1)) + pairs.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.8


def test_cli_writes_spans_containing_secrets(spark, work, test_data):
    data_dir = f"{test_data}/sf0.01"
    main(["secrets", data_dir, work.path("report")])
    report = spark.read.parquet(work.path("report")).join(
        DOCUMENTS.read(spark, data_dir), "doc_id"
    )
    flagged_rows = collect_sorted_rows(
        report.filter("spans != ''"), "spans", "base_sha256", "text"
    )
    assert flagged_rows
    for spans, digest, text in flagged_rows:
        assert digest == hashlib.sha256(spans.encode()).hexdigest()
        for kind, start, end in (span.split(":") for span in spans.split(",")):
            prefix_pattern = r"[A-Za-z_]+\W+" if kind == "assign" else ""
            assert re.fullmatch(
                prefix_pattern + r"[\w.]{6,}", text[int(start) : int(end)]
            )
