import os
import random
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

from gaugeworks.errors import JobError
from gaugeworks.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from gaugeworks.llm.tokens import DEFAULT_VOCABULARY, Vocabulary
from gaugeworks.operators.frames import create_literal_df
from tests.crashes import crash_in
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import collect_sorted_rows

WHITESPACE_CHARS = " \n\t\r\v\x1c\x85\xa0\u2003\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\x00.,'sa7éß×ª中🦋",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("file", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, file):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)
    ]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    expected = [
        struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
    ]
    actual = Vocabulary(path).encode(create_documents_df(spark, texts), "doc_id")
    assert collect_sorted_rows(actual) == list(enumerate(expected))


def test_rollup_totals_with_edge_case_rows(spark, work, token_ids):
    texts = {n: generate_text(n, n) for n in range(30)}
    vocabulary = Vocabulary()
    docs = with_edge_case_rows(
        create_documents_df(spark, texts, source=lambda n: "ab"[n % 2])
    )
    rollup = TokenRollup(spark, work.path("rollup"))
    rollup.commit(build_insert_deltas(count_tokens(docs, vocabulary)), 0)
    token_counts = Counter()
    for n, text in (texts | EDGE_CASE_TEXTS).items():
        token_counts[None if n < 0 else "ab"[n % 2]] += len(token_ids(text))
    assert collect_sorted_rows(rollup.totals()) == [
        ("a", "en", vocabulary.version, 15, token_counts["a"]),
        ("b", "en", vocabulary.version, 15, token_counts["b"]),
        (None, None, vocabulary.version, len(EDGE_CASE_TEXTS), token_counts[None]),
    ]


def test_deltas_apply_exactly_once_despite_retries_and_crashes(spark, work):
    def create_counts_df(*rows):
        ddl = "source string, lang string, tokenizer string, n_tokens int"
        return create_literal_df(spark, rows, ddl)

    rollup = TokenRollup(spark, work.path("rollup"))
    first = ("a", "en", "v1", 10)
    second = ("a", "en", "v1", 5)
    other = ("b", None, "v1", 7)
    assert rollup.commit(
        build_insert_deltas(create_counts_df(first, second, other)), "load"
    )
    update_deltas = build_update_deltas(
        create_counts_df(second), create_counts_df(("a", "en", "v2", 4))
    )
    with crash_in("gaugeworks.folders.Folder.put"):
        rollup.commit(update_deltas, "revise")
    assert collect_sorted_rows(rollup.totals(), "n_tokens") == [(7,), (15,)]
    assert rollup.commit(update_deltas, "revise")
    assert rollup.commit(build_delete_deltas(create_counts_df(other)), "delete")
    assert not TokenRollup(spark, work.path("rollup")).commit(update_deltas, "revise")
    with pytest.raises(JobError, match="never added"):
        rollup.commit(build_delete_deltas(create_counts_df(other)), "delete again")
    assert collect_sorted_rows(rollup.totals()) == [
        ("a", "en", "v1", 1, 10),
        ("a", "en", "v2", 1, 4),
    ]


def test_empty_input(spark, work, no_documents):
    rollup = TokenRollup(spark, work.path("rollup"))
    assert rollup.commit(
        build_insert_deltas(count_tokens(no_documents, Vocabulary())), 0
    )
    assert rollup.totals().isEmpty()
