"""Classify URLs by host and path rules, falling back to gradient-boosted trees if none match."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from gaugeworks.functions.binding import let
from gaugeworks.llm.corpus import ascii_lower, deduplicate_by_key, sample_by_hash
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import Materializer, interim_store, materialize

# Common keywords in the hostnames of advertising, adult, gambling, drug and piracy sites.
SUSPICIOUS_WORDS = (
    "ads adserver adult bets betting casino escort pills poker porn spam torrent viagra warez xxx"
).split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Suffix block rates are computed out-of-fold to prevent target leakage.
_FOLDS = 5
_TRAINING_ROWS_PER_TASK = 20_000


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a rules DataFrame from a mapping such as ``{"example.org/private/": "block"}``."""
    return create_literal_df(
        spark, list(verdicts.items()), "rule string, verdict string"
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labeled_urls: DataFrame | None = None,
    warning_words: Sequence[str] = (),
    training_urls: int = 100_000,
    trees: int = 15,
    depth: int = 4,
) -> DataFrame:
    """Assign an allow or block verdict to each page's ``url``.

    ``rules`` contains a ``rule`` (a host followed by a path prefix) and its ``verdict``. A rule
    matches URLs on its host or any subdomain whose path starts with the prefix. The longest
    matching rule takes precedence, with ties resolved in favor of blocking.

    Unmatched URLs are classified by gradient-boosted trees, trained on up to roughly
    ``training_urls`` examples from the rule matches and ``labeled_urls`` (``url``, ``verdict``).
    Rule matches alone generalize poorly, so if ``warning_words`` is set, every other URL gets a
    weak label: block if its host contains one of the words, otherwise allow. The words are not
    used as features. If either class is missing, training is skipped and the fallback is allow.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.
    A URL that is null or has no ``://`` gets an empty host and path. Long URLs are not truncated.
    Rows are deduplicated by ``page_id``, null IDs are dropped, and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    with interim_store(pages.sparkSession) as store:
        parsed = _parse_urls(
            deduplicate_by_key(pages.select("page_id", "url"), "page_id")
        )
        urls = parsed.join(_find_best_matching_rules(parsed, rules), "page_id", "left")
        if labeled_urls is not None:
            urls = urls.unionByName(
                _parse_urls(labeled_urls.select("url", "verdict")), True
            )
        label = when(col("verdict") == "block", 1.0).when(
            col("verdict") == "allow", 0.0
        )
        if warning_words:
            has_warning_word = arrays_overlap(
                split("host", "[^a-z]+"), lit(list(warning_words))
            )
            label = label.otherwise(has_warning_word.cast("double"))
        urls = store(_with_features(store(urls.withColumn("label", label)), store))

        examples = (
            urls.dropna(subset="label").select("url", "label", "features").distinct()
        )
        examples = store(sample_by_hash(examples, "url", training_urls))
        scored = _with_block_score(
            urls.dropna(subset="page_id"), examples, trees, depth
        )
        prediction = when(col("block_score") > 0.5, "block").otherwise("allow")
        verdict = coalesce("verdict", prediction).alias("verdict")
        return materialize(
            scored.select("page_id", "host", "path", "rule", verdict, "block_score")
        )


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return df.withColumns({"url": url, "host": ascii_lower(host), "path": path})


def _find_best_matching_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and ``verdict`` per ``page_id``, via an equi-join on host suffix."""
    rules = rules.filter(col("verdict").isin("allow", "block")).select(
        "rule",
        "verdict",
        ascii_lower(substring_index("rule", "/", 1)).alias("suffix"),
        regexp_extract("rule", "(?s)/.*", 0).alias("prefix"),
    )
    max_host_parts = (
        rules.agg(F.max(array_size(split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_host_parts + 1))
    )
    hosts = pages.select(
        "page_id", "path", explode(array_distinct(suffixes)).alias("suffix")
    )
    matches = lookup(hosts, rules, "suffix").filter(
        col("path").startswith(col("prefix"))
    )
    best_match = F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    return (
        matches.groupBy("page_id")
        .agg(best_match)
        .select("page_id", "best.rule", "best.verdict")
    )


def _with_features(urls: DataFrame, store: Materializer) -> DataFrame:
    """Add ``features``: lexical features plus frequency and target encodings of each suffix."""
    suffixes = (
        substring_index("host", ".", -1),
        substring_index("host", ".", -2),
        regexp_extract("path", r"\.(\w{1,8})$", 1),
    )
    urls = urls.withColumn("fold", pmod(xxhash64("url"), _FOLDS))
    features_df = urls.withColumn("features", lexical_features())
    suffix_window = Window.partitionBy("suffix")
    n_blocked, n_labeled = (
        F.sum(name).over(suffix_window) - col(name) for name in ("blocked", "known")
    )
    statistics = array(
        log(F.sum("urls").over(suffix_window)), (n_blocked + 1) / (n_labeled + 2)
    )
    for suffix in suffixes:
        counts = urls.groupBy(suffix.alias("suffix"), "fold").agg(
            count("*").alias("urls"),
            count("label").alias("known"),
            count_if(col("label") == 1).alias("blocked"),
        )
        suffix_stats = store(
            counts.select("suffix", "fold", statistics.alias("statistics"))
        )
        joined = lookup(
            features_df.withColumn("suffix", suffix), suffix_stats, "suffix", "fold"
        )
        combined_features = concat("features", "statistics").alias("features")
        features_df = joined.select(*urls.columns, combined_features)
    return features_df


def lexical_features() -> Column:
    """Return the lengths, depths, digit ratios, entropies and parameter counts of a parsed URL."""
    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    features = [
        regexp_count("host", lit(r"[^.]+")),
        regexp_count("host", lit("-")),
        regexp_count("path", lit("[^/]+")),
        regexp_count(query, lit("[^&]+")),
        length(query),
    ]
    for part in map(col, ("url", "host", "path")):
        digit_ratio = regexp_count(part, lit("[0-9]")) / greatest(length(part), lit(1))
        features += [length(part), digit_ratio, entropy(part)]
    return array(*(feature.cast("double") for feature in features))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string in bits per character, or 0 if it is empty."""

    def compute_entropy(sorted_chars: Column) -> Column:
        total = size(sorted_chars)
        run_ends = transform(
            sorted_chars,
            lambda char, i: when(~char.eqNullSafe(get(sorted_chars, i + 1)), i + 1),
        )

        def add_run(acc: Column, end: Column) -> Column:
            prob = (end - acc["end"]) / total
            return struct(
                end.alias("end"), (acc["bits"] - prob * log2(prob)).alias("bits")
            )

        initial = struct(lit(0).alias("end"), lit(0.0).alias("bits"))
        return aggregate(array_compact(run_ends), initial, add_run)["bits"]

    return let(sort_array(split(text, "")), compute_entropy)


def _with_block_score(
    urls: DataFrame, examples: DataFrame, trees: int, depth: int
) -> DataFrame:
    n_examples, n_classes = examples.agg(count("*"), count_distinct("label")).first()
    if n_classes < 2:
        return urls.withColumn("block_score", lit(0.0))
    vector = array_to_vector("features")
    # Each tree level runs a Spark job, so coalesce small samples to limit task overhead.
    training = examples.coalesce(
        n_examples // _TRAINING_ROWS_PER_TASK + 1
    ).sortWithinPartitions("url")
    gbt = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    model = gbt.fit(training.select("label", vector.alias("features")))
    scored = model.transform(urls.withColumn("features", vector))
    return scored.withColumn("block_score", vector_to_array("probability")[1])
