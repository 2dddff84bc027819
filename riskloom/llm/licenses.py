"""Detect licenses by phrase matching and an exact containment join, using only DataFrame functions.

Texts are split into overlapping blocks of words, so any template-length sequence lies within one
block regardless of line breaks. A block matches a template if it contains a given fraction of the
template's distinct words.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Words are ordered by ascending corpus frequency. Two sets with sufficient overlap must share a word
in their prefixes (prefix filter), the block must be large enough (length filter), and so must the
remainder of both sets after the first shared word (positional filter). Only pairs that pass all
three filters are verified, and the filters produce no false negatives.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from riskloom.llm.corpus import DOC_KEY, doc_key, text_or_empty
from riskloom.operators.joins import broadcast_if_small
from riskloom.scratch import materialize

CONTAINMENT = 0.85


class LicenseTemplate(NamedTuple):
    """A license notice template.

    A match must contain every word in ``name``, which distinguishes it from similar licenses.
    """

    label: str
    name: str
    text: str


# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences from the standard notices of common licenses.
TEMPLATES = (
    LicenseTemplate(
        "agpl", "affero", "under the terms of the GNU Affero General Public License"
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "redistribution",
        "Redistribution and use in source and binary forms, with or without modification,"
        " are permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by", "attribution", "licensed under a Creative Commons Attribution License"
    ),
    LicenseTemplate("cc-by-nc", "nc", "Licensed under CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc", "noncommercial", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate(
        "cc-by-nd", "noderivatives", "Creative Commons Attribution-NoDerivatives"
    ),
    LicenseTemplate("cc-by-sa", "sa", "Licensed under CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa", "sharealike", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "gpl",
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License",
    ),
    LicenseTemplate("gpl", "gnu", "licensed under the GNU General Public License"),
    LicenseTemplate(
        "isc",
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "lesser", "under the terms of the GNU Lesser General Public License"
    ),
    LicenseTemplate(
        "mit",
        "charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mpl", "mozilla", "subject to the terms of the Mozilla Public License"
    ),
    LicenseTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
)

# After lowercasing, words are runs of digits, ASCII letters and non-ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PREFIX_INDEX_SCHEMA = """array<struct<
    rank bigint, remaining int, needed int, label string, whole array<long>, name array<long>>>"""


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``notices`` for each row of ``docs``.

    A mention is a phrase occurrence, with its zero-based word offset (``start``) and ``label``. A
    notice is a block containing at least the fraction ``min_containment`` of a template, with its
    ``start``, ``label`` and containment ``score``. Both arrays are sorted. Blocks start every
    :func:`max_template_words` words and are twice that long, so two blocks may report one notice.

    Null and empty texts have no words or matches, and long texts are not truncated. Null IDs and
    duplicate rows each produce a row, and other columns are ignored. Empty input returns no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"The containment must lie in (0, 1], not be {min_containment}."
        )
    vocabulary = sorted(
        {word for template in templates for word in tokenize_words(template.text)}
    )
    stride = max_template_words(templates)
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_text = array_remove(split(lowercase_text, _SEPARATORS), "")
    words = col("words")
    scanned_docs = materialize(
        docs.select(*doc_key(), "doc_id", tokenized_text.alias("words")).select(
            *DOC_KEY,
            "doc_id",
            size(words).cast("long").alias("n_words"),
            _find_mentions(words, phrases).alias("mentions"),
            _split_into_blocks(words, vocabulary, stride).alias("blocks"),
        )
    )
    blocks = scanned_docs.select(*DOC_KEY, posexplode("blocks").alias("block", "words"))
    notice = struct(
        (col("block").cast("long") * stride).alias("start"), "label", "score"
    )
    notices = (
        containment_join(blocks, templates, min_containment)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(notice)).alias("notices"))
    )
    return scanned_docs.join(notices, list(DOC_KEY), "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    """Return one row per matching (block, template) pair, adding ``label`` and ``score``.

    ``words`` must contain the block's distinct words, restricted to the template vocabulary.
    """
    word_counts = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    vocabulary = {
        word for template in templates for word in tokenize_words(template.text)
    }
    # List frequent words first to speed up linear search; negative ranks sort rare words first.
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (-word_counts.get(word, 0), word)
    )
    ranks = {word: -position for position, word in enumerate(words_by_frequency, 1)}
    entries = [
        entry
        for template in templates
        for entry in _build_prefix_entries(template, ranks, min_containment)
    ]
    entries_array = from_json(lit(json.dumps(entries)), _PREFIX_INDEX_SCHEMA)
    prefix_index = blocks.sparkSession.range(0, 1, numPartitions=1).select(
        inline(entries_array)
    )
    min_overlap = min((entry["needed"] for entry in entries), default=1)

    vocabulary_array = lit(words_by_frequency).cast("array<string>")
    block_ranks = sort_array(
        transform("words", lambda word: -array_position(vocabulary_array, word))
    )
    block_size = size("ranks")
    shared_ranks = col("shared")
    return (
        blocks.filter(size("words") >= min_overlap)
        .withColumn("ranks", block_ranks)
        .select(
            "*",
            posexplode(F.slice("ranks", 1, block_size - min_overlap + 1)).alias(
                "place", "rank"
            ),
        )
        .join(broadcast_if_small(prefix_index, len(entries)), "rank")
        .filter(block_size >= col("needed"))
        .filter(least(block_size - col("place"), "remaining") >= col("needed"))
        .withColumn("shared", array_intersect("ranks", "whole"))
        .filter(
            (shared_ranks[0] == col("rank")) & (size(shared_ranks) >= col("needed"))
        )
        .filter(size(array_except("name", shared_ranks)) == 0)
        .select(
            *blocks.columns,
            "label",
            (size(shared_ranks) / size("whole")).alias("score"),
        )
    )


def tokenize_words(text: str) -> list[str]:
    """Tokenize a phrase or template using the same rules as for documents."""
    return [word for word in re.split(_SEPARATORS, text.translate(_LOWER_CASE)) if word]


def max_template_words(templates: Sequence[LicenseTemplate]) -> int:
    """Return the number of words in the longest template."""
    return max([1, *(len(tokenize_words(template.text)) for template in templates)])


def _build_prefix_entries(
    template: LicenseTemplate, ranks: Mapping[str, int], min_containment: float
) -> list[dict]:
    """Build index entries for enough of a template's rarest words that every match contains one."""
    template_ranks = sorted({ranks[word] for word in tokenize_words(template.text)})
    name_ranks = [ranks[word] for word in tokenize_words(template.name)]
    min_overlap = math.ceil(round(min_containment * len(template_ranks), 9))
    metadata = {
        "needed": min_overlap,
        "label": template.label,
        "whole": template_ranks,
        "name": name_ranks,
    }
    return [
        {"rank": rank, "remaining": len(template_ranks) - position, **metadata}
        for position, rank in enumerate(
            template_ranks[: len(template_ranks) - min_overlap + 1]
        )
    ]


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def match_phrase(phrase: str, label: str) -> Column:
        phrase_words = tokenize_words(phrase)
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase_words))
            == lit(phrase_words),
        )
        mentions = transform(
            starts,
            lambda start: struct(
                start.cast("long").alias("start"), lit(label).alias("label")
            ),
        )
        is_candidate = array_contains(words, phrase_words[0]) & array_contains(
            words, phrase_words[-1]
        )
        return when(is_candidate, mentions).otherwise(array())

    empty_mentions = array().cast("array<struct<start: bigint, label: string>>")
    return sort_array(
        concat(empty_mentions, *(match_phrase(*entry) for entry in phrases.items()))
    )


def _split_into_blocks(words: Column, vocabulary: Sequence[str], stride: int) -> Column:
    """Return the distinct words of each overlapping block.

    Words outside the template vocabulary are dropped because they cannot affect containment.
    """

    def build_block(start: Column) -> Column:
        block_words = F.slice(words, start + 1, 2 * stride)
        return array_distinct(F.filter(block_words, lambda word: word.isin(vocabulary)))

    last_start = greatest(size(words) - stride - 1, lit(0))
    return transform(sequence(lit(0), last_start, lit(stride)), build_block)
