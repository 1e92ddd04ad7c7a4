import random
from collections import Counter

from gaugeworks.llm.token_rollups import TokenLedger
from gaugeworks.operators.frames import create_literal_df
from tests.crashes import crash_in

COUNTS_DDL = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


def collect_totals(ledger):
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def compute_expected_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for row in rows:
        doc_counts[row[1:4]] += 1
        token_counts[row[1:4]] += row[4] or 0
    return {group: (doc_counts[group], token_counts[group]) for group in doc_counts}


def test_totals_after_upserts_and_deletes_match_full_recompute(spark, work):
    rng, ledger, corpus = random.Random(3), TokenLedger(spark, work.path("tokens")), {}
    for batch_id in range(4):
        rows = [
            (
                doc_id,
                rng.choice(["web", None]),
                "en",
                rng.choice("ab"),
                rng.choice([None, 0, 7, 10**10]),
            )
            for doc_id in rng.sample(range(40), 25)
        ]
        deleted_ids = rng.choices([*range(50), None], k=12)
        counts = create_literal_df(
            spark, [*rows, *rows[:5], (None, "web", "en", "a", 1)], COUNTS_DDL
        )
        assert ledger.apply(
            counts,
            batch_id,
            create_literal_df(spark, [*zip(deleted_ids)], "doc_id bigint"),
        )
        corpus = {key: row for key, row in corpus.items() if row[0] not in deleted_ids}
        corpus |= {(row[0], row[3]): row for row in rows}
        assert not ledger.apply(counts, 0)
        assert collect_totals(ledger) == compute_expected_totals(corpus.values())


def test_next_batch_recovers_from_crash_after_journal_write(spark, work):
    ledger = TokenLedger(spark, work.path("tokens"))
    rows = [(1, "web", None, "a", 5)]
    with crash_in("gaugeworks.llm.token_rollups.TokenRollup.commit"):
        ledger.apply(create_literal_df(spark, rows, COUNTS_DDL), "first")
    assert collect_totals(ledger) == {}
    assert ledger.apply(create_literal_df(spark, [], COUNTS_DDL), "empty")
    assert collect_totals(ledger) == compute_expected_totals(rows)
