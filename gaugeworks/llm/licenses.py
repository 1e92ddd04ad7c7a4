"""Find license notices by an exact set-similarity join of text blocks with templates.

A block matches a template if it contains a given fraction of the template's distinct words. The
join is PPJoin (Xiao et al., 2008) adapted to containment: words are sorted by ascending corpus
frequency, and the prefix, length and positional filters prune candidates with no false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    flatten,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gaugeworks.llm.corpus import ascii_lower, select_document_texts
from gaugeworks.operators.frames import create_literal_df, expand_struct
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import interim_store, materialize

# Matches a run of digits, letters and non-ASCII characters in lower-cased text.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or at a line that ends a sentence, so wrapped notices are not split.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

# Exact phrases that identify a license, mapped to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Sentences from standard public license notices, mapped to their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "under the GNU General Public License, version 2": "gpl-2",
    "under the GNU General Public License, version 3": "gpl-3",
    "under the GNU Lesser General Public License": "lgpl",
    "under the GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "All rights reserved": "all-rights-reserved",
}


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase ``places`` and template ``matches`` per document.

    Each entry in ``places`` has the zero-based ``word`` offset of a phrase and its ``label``.
    Each entry in ``matches`` has a ``block`` index, a ``label`` and the ``containment`` of the
    template in that block. A block can match multiple templates.

    Null or empty texts have no words, and long texts are not truncated. Rows that share a
    ``doc_id`` are treated as one document, rows without one are skipped, and other columns are
    ignored. Empty input produces empty output.
    """
    word_sets = [(label, set(_tokenize(text))) for text, label in templates.items()]
    if not (
        0 < min_containment <= 1 and word_sets and all(words for _, words in word_sets)
    ):
        raise ValueError(
            "containment must be in (0, 1], with templates that each have a word"
        )
    vocabulary = sorted(set.union(*(words for _, words in word_sets)))

    blocks = transform(
        split(ascii_lower(col("text")), BLOCK_END),
        lambda block: regexp_extract_all(block, lit(LICENSE_WORD), 0),
    )
    # Drop words outside the template vocabulary, since they cannot contribute to any overlap.
    known_words = transform(
        "blocks",
        lambda block: array_distinct(F.filter(block, lambda w: w.isin(vocabulary))),
    )
    tokenized = select_document_texts(docs).select("doc_id", blocks.alias("blocks"))
    scanned = tokenized.withColumn("words", flatten("blocks")).select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        _find_phrase_positions(col("words"), phrases).alias("places"),
        known_words.alias("known"),
    )
    with interim_store(docs.sparkSession) as store:
        scanned = store(scanned)
        indexed_blocks = scanned.select(
            "doc_id", posexplode("known").alias("block", "words")
        )
        match_list = sort_array(collect_list(struct("block", "label", "containment")))
        matches = (
            _match_templates(indexed_blocks, word_sets, min_containment)
            .groupBy("doc_id")
            .agg(match_list.alias("matches"))
        )
        joined = scanned.drop("known").join(matches, "doc_id", "left")
        return materialize(joined.withColumn("matches", coalesce("matches", array())))


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty = array().cast("array<struct<word:bigint, label:string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, i: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, i + 1, len(phrase)) == lit(phrase)
            )
            return when(is_match, struct(i.alias("word"), lit(label).alias("label")))

        may_match = array_contains(words, max(phrase, key=len))
        return when(may_match, array_compact(transform(words, match_at))).otherwise(
            empty
        )

    positions = [
        find_phrase(_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    return sort_array(concat(empty, *positions))


def _match_templates(
    blocks: DataFrame, templates: Sequence[tuple[str, set[str]]], min_containment: float
) -> DataFrame:
    """Return ``doc_id``, ``block``, ``label`` and ``containment`` for each block-template match."""
    # Safe to collect: at most one row per template word, regardless of corpus size.
    counts = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    vocabulary = set.union(*(words for _, words in templates))
    global_order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))

    template_rows, prefix_rows = [], []
    for template_id, (label, words) in enumerate(templates):
        sorted_words = [word for word in global_order if word in words]
        min_overlap = math.ceil(min_containment * len(words) - 1e-9)
        template_rows.append((template_id, label, sorted_words))
        for position, word in enumerate(sorted_words[: len(words) - min_overlap + 1]):
            prefix_rows.append(
                (word, template_id, min_overlap, len(words) - position - 1)
            )
    spark = blocks.sparkSession
    prefix_index = create_literal_df(
        spark, prefix_rows, "word string, template int, needed int, to_come int"
    )
    template_df = create_literal_df(
        spark, template_rows, "template int, label string, wanted array<string>"
    )

    prefix_words = sorted({word for word, *_ in prefix_rows})
    candidates = blocks.filter(exists("words", lambda word: word.isin(prefix_words)))
    candidates = expand_struct(
        candidates, struct(array_intersect(lit(global_order), "words").alias("ordered"))
    )
    probes = candidates.select("*", posexplode("ordered").alias("at", "word"))
    block_size = size("ordered")
    length_filter = block_size >= col("needed")
    prefix_filter = col("at") <= block_size - col("needed")
    hits = lookup(probes, prefix_index, "word").filter(length_filter & prefix_filter)
    # Positional filter: the shorter suffix after the last shared prefix word bounds further overlap.
    max_overlap = count("*") + F.min(least("to_come", block_size - col("at") - 1))
    pairs = hits.groupBy("doc_id", "block", "ordered", "template", "needed")
    pairs = pairs.agg(max_overlap.alias("most_shared")).filter("most_shared >= needed")
    overlap = size(array_intersect("ordered", "wanted"))
    verified = lookup(pairs, template_df, "template").filter(overlap >= col("needed"))
    containment = (overlap / size("wanted")).alias("containment")
    return verified.select("doc_id", "block", "label", containment)
