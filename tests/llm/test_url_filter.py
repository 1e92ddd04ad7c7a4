"""Tests for URL filtering. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from gaugeworks.llm.url_filter import entropy, filter_urls, build_rule_table
from gaugeworks.operators.frames import create_literal_df
from tests.samples import collect_sorted_rows

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/es/ok": "allow"}


def create_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string")


def test_longest_rule_matches_and_malformed_urls_are_classified(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/es/okay": ("example.org", "/es/okay", "example.org/es/ok"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://É.org/ES/://a": ("É.org", "/ES/://a", "org/"),
        f"http://{'a.' * 9000}org/": (f"{'a.' * 9000}org", "/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://borg/": ("borg", "/", None),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None)),
    }
    pages_df = create_pages_df(
        spark, [*enumerate(cases), *enumerate(cases), (None, "http://a.org/")]
    )
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "label"], lit(1))
    )
    classified_df = filter_urls(conflicting_df, build_rule_table(spark, RULES), trees=2)
    parsed = collect_sorted_rows(classified_df, "page_id", "host", "path", "rule")
    assert [row[1:] for row in parsed] == list(cases.values())
    for rule, verdict in collect_sorted_rows(classified_df, "rule", "verdict"):
        assert verdict == RULES[rule] if rule else verdict in ("allow", "block")


def test_tree_model_classifies_unseen_urls(spark):
    rng = random.Random(5)

    def generate_labelled_url():
        if rng.random() < 0.6:
            name = "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 14)))
            return (
                f"https://{name}.example/{rng.choice(['news', 'blog/2024/notes'])}",
                "allow",
            )
        query = "&".join(f"p{n}={rng.randrange(999)}" for n in range(rng.randrange(4)))
        host = f"{rng.getrandbits(40):x}.{rng.choice(['example', 'test'])}"
        return f"http://{host}/c?{query}", "block"

    training_df = create_literal_df(
        spark,
        [generate_labelled_url() for _ in range(600)],
        "url string, verdict string",
    )
    urls, labels = zip(*(generate_labelled_url() for _ in range(200)))
    pages_df = create_pages_df(spark, list(enumerate(urls)))
    classified_df = filter_urls(
        pages_df, build_rule_table(spark, {}), training_df, training_urls=400, trees=5
    )
    verdicts = collect_sorted_rows(classified_df, "page_id", "verdict")
    assert (
        len(verdicts) == 200
        and sum(labels[n] == verdict for n, verdict in verdicts) >= 190
    )


def test_blocks_hosts_similar_to_those_with_warning_words(spark):
    benign_hosts = ["news.example", "www.library.example", "shop.example"] * 40
    spam_hosts = [f"best-casino-{700 + n}.example" for n in range(40)] + [
        "best-sonica-712.example"
    ]
    urls = [f"http://{host}/" for host in benign_hosts + spam_hosts]
    pages_df = create_pages_df(spark, list(enumerate(urls)))
    classified_df = filter_urls(
        pages_df,
        build_rule_table(spark, {}),
        warning_words=["casino"],
        trees=1,
        depth=1,
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("host").distinct()
    assert collect_sorted_rows(blocked_df) == list(zip(spam_hosts))


def test_character_entropy(spark):
    texts_df = create_literal_df(
        spark, [[""], ["aaaa"], ["abab"], ["abac"], ["xyz"]], "text string"
    )
    entropies = [
        value
        for _, value in collect_sorted_rows(texts_df, "text", entropy(col("text")))
    ]
    assert entropies == pytest.approx([0, 0, 1, 1.5, math.log2(3)])


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(
        create_pages_df(spark, []), build_rule_table(spark, RULES)
    ).isEmpty()
