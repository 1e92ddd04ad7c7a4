"""Corpus operators configured with production settings and applied to a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    lower,
    sha2,
    signum,
    size,
    sort_array,
    transform,
)

from gaugeworks.llm import packing, quality, toxicity
from gaugeworks.llm.corpus import DOCUMENTS, LABELS, WEB_PAGES
from gaugeworks.llm.exact_dedup import exact_duplicates
from gaugeworks.llm.jaccard_join import ChosenPathJoin
from gaugeworks.llm.licenses import scan_licenses
from gaugeworks.llm.mixing import mix_sources, round_robin_weights
from gaugeworks.llm.secret_scan import BASE_RULES, SecretLedger
from gaugeworks.llm.token_rollups import TokenLedger, count_tokens
from gaugeworks.llm.tokens import Vocabulary
from gaugeworks.llm.url_filter import SUSPICIOUS_WORDS, filter_urls, build_rule_table
from gaugeworks.scratch import Workspace, materialize

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 2048
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of license mentions and the matched notices for each document."""
    mentions = col("places")
    matches = col("matches")
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["word"]).alias("first_word"),
        array_max(mentions["word"]).alias("last_word"),
        _join_distinct_labels(mentions["label"]).alias("base_labels"),
        _join_distinct_labels(concat(mentions["label"], matches["label"])).alias(
            "labels"
        ),
        greatest(signum(size(mentions)), array_max(matches["containment"])).alias(
            "score"
        ),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity score for each document."""
    docs = DOCUMENTS.read(spark, data_dir)
    scores = train_toxicity_model(docs, LABELS.read(spark, data_dir)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out a third of the labels for evaluation."""
    return toxicity.train(docs, labels.filter(~_is_holdout()))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets with a new ledger and report the matched spans for each document."""
    ledger = SecretLedger(spark, Workspace(spark).path("ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return ledger.scan(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_layout(DOCUMENTS.read(spark, data_dir), Vocabulary())


def build_packing_layout(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(docs, vocabulary, SEQUENCE_TOKENS)
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return ChosenPathJoin().classes(DOCUMENTS.read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    mix = mix_sources(
        DOCUMENTS.read(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block decision for the URL of each crawled page."""
    pages = WEB_PAGES.read(spark, data_dir)
    rules = build_rule_table(spark, URL_RULES)
    return filter_urls(pages, rules, warning_words=SUSPICIOUS_WORDS)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus into a new ledger and count documents and tokens by source and language."""
    ledger = TokenLedger(spark, Workspace(spark).path("tokens"))
    ledger.apply(count_tokens(DOCUMENTS.read(spark, data_dir), Vocabulary()), "load")
    return ledger.totals()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated cutoffs."""
    metrics = materialize(quality.measure(DOCUMENTS.read(spark, data_dir)))
    cutoffs = quality.calibrate_cutoffs(metrics, LABELS.read(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality.apply_quality_cutoffs(metrics, cutoffs)
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
