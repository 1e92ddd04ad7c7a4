import hashlib
import re
from collections import defaultdict

from gaugeworks.llm import exact_dedup
from gaugeworks.llm.exact_dedup import exact_duplicates, find_first_occurrences
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import collect_sorted_rows


def deduplicate_brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), hashlib.sha256(content.encode()).digest())
        for content, group in groups.items()
        for _, doc_id in group
    )


def test_keeps_longest_duplicate_and_handles_edge_cases(spark):
    texts = dict(
        enumerate(["a b", "ab", "a\n b", "a \tb", "A b", "a\xa0b", "🦋 é", "🦋é\v\f"])
    )
    actual = exact_duplicates(with_edge_case_rows(create_documents_df(spark, texts)))
    assert collect_sorted_rows(actual) == deduplicate_brute_force(
        texts | EDGE_CASE_TEXTS
    )


def test_oversized_buckets_are_subdivided(spark, monkeypatch, nothing_fits_a_broadcast):
    calls, original_settle = [], exact_dedup._settle
    monkeypatch.setattr(
        exact_dedup, "_settle", lambda *args: calls.append(1) or original_settle(*args)
    )
    texts = {
        n: generate_text(n % 150, 20) if n % 3 else generate_text("hot", 400) + " " * n
        for n in range(600)
    }
    actual = exact_duplicates(create_documents_df(spark, texts), bucket_bytes=1500)
    assert collect_sorted_rows(actual) == deduplicate_brute_force(texts)
    assert len(calls) > 1


def test_hash_collisions_do_not_merge_distinct_contents():
    contents = [b"a", b"b", b"a", b"", b"b", b"ab"]
    assert find_first_occurrences([b"same"] * 6, contents).tolist() == [
        0,
        1,
        0,
        3,
        1,
        5,
    ]


def test_empty_input(no_documents):
    assert exact_duplicates(no_documents).isEmpty()
