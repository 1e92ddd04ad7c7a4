"""Secret scanning tests. The credentials are synthetic test data."""

from dataclasses import replace

from pyspark.sql.functions import concat_ws, size

from gaugeworks.llm.secret_scan import BASE_RULES, SecretLedger
from gaugeworks.operators.frames import create_literal_df
from tests.crashes import crash_in
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, with_edge_case_rows
from tests.samples import collect_sorted_rows


def findings(report, *keys):
    rows = report.select(concat_ws("@", *keys), "findings").collect()
    assert len({key for key, _ in rows}) == len(rows)
    return {key: list(map(tuple, spans)) for key, spans in rows}


def test_spans_use_code_point_offsets_and_edge_cases_have_no_findings(spark, work):
    cases = {
        "🦋 API_KEY\" :  'abcdef'": [("assign", 2, 21)],
        "password=short token=token = abcdefg": [],
        "ſecret=abcdefgh": [],
        f"token={'a1' * 12}": [("assign", 0, 30), ("hex", 6, 30)],
        f"AKIA{'Z' * 15} AKIA{'Z' * 16} {'f' * 23}": [("access", 20, 40)],
        "ftp://nobody:made-up@host.example": [("url_password", 13, 20)],
        f"{'x ' * 100_000}passwd:123456": [("assign", 200_000, 200_013)],
    }
    docs = with_edge_case_rows(create_documents_df(spark, list(cases)))
    report = SecretLedger(spark, work.path("ledger")).scan(docs)
    expected = dict(enumerate(cases.values())) | dict.fromkeys(EDGE_CASE_TEXTS, [])
    assert findings(report, "doc_id") == {
        str(doc_id): spans for doc_id, spans in expected.items()
    }


def test_incremental_scan_processes_only_new_blobs_and_rules(
    spark, work, nothing_fits_a_broadcast
):
    ledger = SecretLedger(spark, work.path("ledger"))
    keys = ("path", "revision")

    def scan(rows, rules=BASE_RULES):
        versions = create_literal_df(
            spark, rows, "path string, revision int, text string"
        )
        spans_by_key = findings(ledger.scan(versions, keys, rules), *keys)
        return {key for key in spans_by_key if spans_by_key[key]}, collect_sorted_rows(
            ledger.entries(), size("rules")
        )

    history = [("a", 1, "secret=abcdef"), ("a", 2, "clean"), ("b", 1, "secret=abcdef")]
    with crash_in("gaugeworks.folders.Folder.put"):
        scan(history)
    assert scan(history) == ({"a@1", "b@1"}, [(3,)] * 2)
    history += [("c", 1, "secret=abcdef"), ("c", 2, "secret=abcdefgh")]
    assert scan(history) == ({"a@1", "b@1", "c@1", "c@2"}, [(3,)] * 3)
    stricter_rules = (replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:])
    assert scan(history, stricter_rules) == ({"c@2"}, [(1,)] * 3 + [(3,)] * 3)


def test_empty_input(spark, work, no_documents):
    assert SecretLedger(spark, work.path("ledger")).scan(no_documents).isEmpty()
