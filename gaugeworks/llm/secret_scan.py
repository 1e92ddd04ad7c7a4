"""Incrementally scan file versions for secrets, processing each distinct text once per rule.

Each version's text is a blob, content-addressed by its SHA-256. A ledger records the rule versions
applied to each blob and the match offsets. It never stores the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    element_at,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.folders import Folder
from gaugeworks.llm.batches import Batches, map_texts, split_batches
from gaugeworks.llm.commits import CommitLog
from gaugeworks.llm.corpus import deduplicate_by_key, text_or_empty
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import interim_store, materialize

_LEDGER_DDL = "blob binary, rules array<string>, matches array<struct<rule:string, start:bigint, end:bigint>>"
# A blob's pending rules are encoded as a bitmask in a signed 64-bit integer.
_MAX_RULES = 63


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, with a regex valid in both Python and RE2.

    Matches are leftmost and non-overlapping. Capture group ``group`` holds the secret. If it is
    shorter than ``min_length``, the match is dropped and its text is not searched again. A finding
    spans the secret or, if ``with_context`` is set, the whole match (e.g. a full assignment).
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    with_context: bool = False

    @property
    def version(self) -> str:
        """Hash of the rule definition. Changing the rule triggers a rescan of every blob."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each finding, in code points."""
        return [
            match.span(0 if self.with_context else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        with_context=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a publicly documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]*(-----END [A-Z ]+-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]{3,})@", group=1),
    Rule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", group=1),
    Rule("service_token", r"\b(gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[\w-]{20,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """Scan history, stored in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._commits = CommitLog(Folder(spark, folder), _LEDGER_DDL)

    def entries(self) -> DataFrame:
        """Return one row per blob scan: ``blob``, ``rules`` (rule versions) and ``matches``."""
        return self._commits.read_all()

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan blobs with pending rules and return findings for every input version, old or new.

        ``keys`` identify a version, e.g. a path and a revision. Returns the keys, ``blob`` and
        ``findings``: ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start and
        then by rule order. A failed scan leaves the ledger unchanged.

        Null text is treated as empty, and long text is not truncated. Rows are deduplicated by
        ``keys``, rows with a null key are dropped, and other columns are ignored. Empty input
        produces empty output.
        """
        versions = deduplicate_by_key(versions.select(*keys, text_or_empty()), *keys)
        digests = materialize(
            versions.select(*keys, unhex(sha2("text", 256)).alias("blob"))
        )
        for offset in range(0, len(rules), _MAX_RULES):
            self._scan_unseen(
                versions, digests, keys, rules[offset : offset + _MAX_RULES]
            )
        joined = lookup(digests, materialize(self._findings(rules)), "blob", how="left")
        return joined.select(
            *keys, "blob", coalesce("findings", array()).alias("findings")
        )

    def _scan_unseen(
        self,
        versions: DataFrame,
        digests: DataFrame,
        keys: Sequence[str],
        rules: Sequence[Rule],
    ) -> None:
        rule_bits = [
            array_contains("rules", rule.version).cast("bigint") * (1 << rule_index)
            for rule_index, rule in enumerate(rules)
        ]
        scanned = (
            self.entries().groupBy("blob").agg(bit_or(sum(rule_bits)).alias("seen"))
        )
        blobs = digests.groupBy("blob").agg(F.min(struct(*keys)).alias("first"))
        pending_mask = ((1 << len(rules)) - 1 - zeroifnull("seen")).alias("_due")
        pending = (
            blobs.join(scanned, "blob", "left")
            .select("first.*", pending_mask)
            .filter("_due > 0")
        )
        with interim_store(versions.sparkSession) as store:
            pending = store(pending)
            if not pending.isEmpty():
                self._commits.add(_scan_blobs(lookup(versions, pending, *keys), rules))

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's findings for the given rules, omitting blobs with no findings."""
        versions = lit([rule.version for rule in rules]).cast("array<string>")
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        matches = self.entries().select("blob", inline("matches"))
        indexed = matches.withColumn(
            "rule", array_position(versions, col("rule")).cast("int")
        )
        findings = transform(
            sort_array(collect_set(struct("start", "rule", "end"))),
            lambda match: struct(
                element_at(kinds, match["rule"]).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            ),
        )
        return (
            indexed.filter("rule > 0").groupBy("blob").agg(findings.alias("findings"))
        )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each ``text`` with the rules in its ``_due`` bitmask and return the ledger entries."""
    schema = to_arrow_schema(StructType.fromDDL(_LEDGER_DDL))

    def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts, pending_masks = batch["text"], batch["_due"].to_numpy()
            applied_rules = [[] for _ in pending_masks]
            matches = [[] for _ in pending_masks]
            for rule_index, rule in enumerate(rules):
                rows, version = (
                    np.flatnonzero(pending_masks >> rule_index & 1),
                    rule.version,
                )
                for row in rows:
                    applied_rules[row].append(version)
                # Prefilter with RE2, which is much faster than Python but returns no offsets here.
                is_candidate = pc.match_substring_regex(texts.take(rows), rule.pattern)
                for row in rows[is_candidate.to_numpy(zero_copy_only=False)]:
                    matches[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
            yield pa.record_batch([digests, applied_rules, matches], schema)

    return map_texts(blobs.select("text", "_due"), scan_batches, _LEDGER_DDL)
