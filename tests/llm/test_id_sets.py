import pytest
from pyspark.sql.functions import col

from gaugeworks.llm.id_sets import repeated, exclude_documents
from gaugeworks.operators import joins
from gaugeworks.operators.frames import create_literal_df

IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**40, 2**63 - 1]


@pytest.fixture(params=["broadcast", "shuffled"])
def docs(request, spark):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits_a_broadcast")
    rows = [(doc_id, None, "clash", "clash") for doc_id in [*IDS, 1, None]]
    return create_literal_df(
        spark, rows, "doc_id bigint, run string, mask string, row string"
    )


def collect_doc_ids(docs):
    return sorted((row.doc_id for row in docs.collect()), key=str)


@pytest.mark.parametrize("rejected", [[], IDS[::2] * 2, [*IDS[1::2], 2, None]])
def test_excludes_only_rejected_ids(spark, docs, rejected):
    filtered = exclude_documents(
        docs, create_literal_df(spark, list(zip(rejected)), "doc_id bigint")
    )
    assert filtered.columns == docs.columns
    assert collect_doc_ids(filtered) == [
        n for n in collect_doc_ids(docs) if n is None or n not in rejected
    ]


def test_replicates_rows_by_count(spark, docs):
    copies_by_id = {doc_id: i % 4 for i, doc_id in enumerate(IDS, 1) if doc_id != 32}
    counts = create_literal_df(
        spark, [*copies_by_id.items(), (None, 2), (32, None)], "doc_id bigint, n int"
    )
    replicated = repeated(docs, counts, "n")
    assert replicated.columns == docs.columns
    assert collect_doc_ids(replicated) == [
        n for n in collect_doc_ids(docs) for _ in range(copies_by_id.get(n, 0))
    ]


def test_broadcasts_bitmasks_when_ids_exceed_broadcast_limit(
    spark, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    docs = spark.range(100_000).toDF("doc_id")
    rejected = docs.filter(col("doc_id") % 2 == 0)
    assert not joins.fits_broadcast(rejected)
    filtered = exclude_documents(docs, rejected)
    filtered.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert filtered.count() == 50_000
