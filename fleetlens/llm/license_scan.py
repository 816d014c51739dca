"""License notices in texts, found by voting of word pairs on the place where a known notice would start.

Every pair of neighbouring words is joined to the places where it stands in a notice. Its position less its place in
the notice is the diagonal: the word at which the notice would start. A notice that is quoted word for word puts all its
pairs on one diagonal; one with words added or left out spreads them over neighbouring diagonals, which are merged.
Merged diagonals are only candidates: what counts is how many places of the notice follow each other there, in order and
within a span about as long as the notice, so that a pair that comes again and again counts once.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Short phrases that count wherever their words stand consecutively.
PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}
# Licenses by the names that a line "SPDX-License-Identifier: name" gives them.
IDENTIFIERS = ("agpl-3.0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsl-1.0", "cc0-1.0", "cc-by-4.0", "cc-by-nc-4.0", "cc-by-sa-4.0",
               "gpl-2.0", "gpl-3.0", "isc", "lgpl-2.1", "lgpl-3.0", "mit", "mpl-2.0", "unlicense", "zlib")
# Longer notices that may also be quoted with small changes: what file headers say, and the sentences that tell a license's
# text from others.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache-2.0": ["licensed under the apache license version 2 0",
                   "you may not use this file except in compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted",
            "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-3-clause": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "bsl-1.0": ["distributed under the boost software license version 1 0"],
    "cc-by": ["licensed under a creative commons attribution"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "creative commons attribution sharealike"],
    "cc0-1.0": ["has waived all copyright and related or neighboring rights", "cc0 1 0 universal"],
    "gpl": ["you can redistribute it and or modify it under the terms of the gnu general public license"],
    "gpl-3.0": ["this work is licensed under the gnu general public license version 3"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "mpl-2.0": ["subject to the terms of the mozilla public license version 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "zlib": ["altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
}
for _name in IDENTIFIERS:
    NOTICES.setdefault(_name, []).append("spdx license identifier " + " ".join(re.split("[-.]", _name)))
MAX_SHIFT = 2  # words that may be added or left out between two parts of a notice
MIN_COVERED = 0.75  # share of a notice's word pairs that has to be there
MAX_LENGTH = 1.5  # words from the first to the last of these pairs, as a multiple of the notice's

_NOT_WORD = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
# The part of a notice that stands within its longest span from each hit on: covered places, first and last word. Hits
# are sorted by word, and the places of one word descend, so that it counts once. most[p] is the largest number of hits
# so far whose places ascend and end at p or before.
_SPANS = """
transform(hits, (h, i) -> aggregate(
  slice(hits, i + 1, near), struct(array_repeat(0, pairs) as most, 0 as covered, h.at as last),
  (a, x) -> if(x.at + 2 > h.at + length, a, transform(array(if(x.back = 0, 1, a.most[greatest(-x.back - 1, 0)] + 1)), n -> struct(
    transform(a.most, (m, p) -> if(p >= -x.back, greatest(m, n), m)) as most,
    greatest(a.covered, n) as covered, if(n > a.covered, x.at + 1, a.last) as last))[0]),
  a -> struct(a.covered as covered, h.at as first, a.last as last)))
"""
# Of good spans that overlap, the one that covers most, and of those the shortest.
_APART = f"""
aggregate(filter(spans, x -> x.covered >= {MIN_COVERED} * pairs), slice(spans, 1, 0), (a, x) ->
  case when size(a) = 0 or x.first > a[greatest(size(a) - 1, 0)].last then concat(a, array(x))
       when x.covered > a[size(a) - 1].covered
         or x.covered = a[size(a) - 1].covered and x.last - x.first < a[size(a) - 1].last - a[size(a) - 1].first
       then concat(slice(a, 1, size(a) - 1), array(x)) else a end)
"""


def notice_table(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """One row per word pair of each phrase and notice, with its place; as short as the notices are.

    length is the longest span in words that a notice may take, near the number of hits that fit into it.
    """
    rows = []
    for base, group in ((True, phrases), (False, notices)):
        for label, texts in group.items():
            for text in texts:
                words = text.split()
                pairs = list(zip(words[:-1], words[1:], strict=True))
                length = int(MAX_LENGTH * len(words))
                near = length * max(Counter(pairs).values(), default=1)
                rows += [(text, label, base, len(pairs), length, near, at, *pair) for at, pair in enumerate(pairs)]
    table = spark.createDataFrame(rows, "notice string, label string, base boolean, pairs int, length int, near int, "
                                        "place int, one string, two string")
    return table.select("notice", "label", "base", "pairs", "length", "near", "place", F.xxhash64("one", "two").alias("pair"))


def scan_licenses(docs: DataFrame, phrases: dict[str, list[str]] | None = None,
                  notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Find license phrases and notices in each text, one row per row of docs.

    Returns doc_id, n_words, n_base (places where a phrase stands word for word), first_word and last_word (the smallest
    and largest word such a place starts at, from 0; null without one), base_labels, labels (with those of notices found
    whole or nearly so; both distinct, sorted and comma-joined, empty without any), score, the largest covered share of a
    phrase or notice, and spans, where those notices stand: (first_word, last_word, label, covered), sorted. Words are runs
    of digits, letters and characters beyond ASCII, with A-Z as a-z. Null and empty texts have no words. Only doc_id and
    text of docs are read.
    """
    known = notice_table(docs.sparkSession, PHRASES if phrases is None else phrases,
                         NOTICES if notices is None else notices)
    # Word pairs carry the row's number and word count along, so that rows without any notice stay in one pass.
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.expr(f"split(lower(coalesce(text, '')), '{_NOT_WORD}')").alias("words"))
    # Separators at either end of a text leave an empty string there.
    pairs = words.select(
        "row", "doc_id",
        F.expr("size(words) - int(words[0] = '') - int(size(words) > 1 and words[size(words) - 1] = '')").alias("n_words"),
        F.expr("int(words[0] = '')").alias("skipped"),
        F.expr("posexplode(zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b)))").alias("at", "pair"))
    # Of pairs that are in no notice, the first one of each row is enough to keep the row.
    keys = ["row", "doc_id", "n_words", "notice", "label", "base", "pairs", "length", "near"]
    voted = (pairs.join(F.broadcast(known), "pair", "left").where("notice is not null or at = 0")
             .groupBy(*keys, F.expr("at - skipped - place").alias("diagonal"))
             .agg(F.count("notice").alias("votes"),
                  F.collect_list(F.expr("if(not base, struct(at - skipped as at, -place as back), null)")).alias("hits")))

    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(in_order)
    runs = (voted.withColumn("new", F.coalesce(shift > MAX_SHIFT, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(in_order)))
    merged = runs.groupBy(*keys, "run").agg(
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.count(F.expr("if(votes = pairs, 1, null)")).alias("whole"),
        F.min(F.expr("if(votes = pairs, diagonal, null)")).alias("first"),
        F.max(F.expr("if(votes = pairs, diagonal, null)")).alias("last"))
    verified = merged.withColumn("spans", F.expr(_SPANS)).select(
        "row", "doc_id", "n_words", "label", "base", "whole", "first", "last",
        F.expr("if(base, double(whole > 0), coalesce(array_max(spans.covered) / pairs, 0d))").alias("covered"),
        F.expr(f"""transform({_APART}, x -> struct(x.first as first_word, x.last as last_word, label,
                                                   x.covered / pairs as covered))""").alias("found"))
    labels = "array_join(array_sort(collect_set({})), ',')"
    return (verified.groupBy("row", "doc_id", "n_words").agg(
        F.coalesce(F.sum(F.expr("if(base, whole, 0)")), F.lit(0)).alias("n_base"),
        F.min(F.expr("if(base, bigint(first), null)")).alias("first_word"),
        F.max(F.expr("if(base, bigint(last), null)")).alias("last_word"),
        F.expr(labels.format("if(base and whole > 0, label, null)")).alias("base_labels"),
        F.expr(labels.format(f"if(covered >= {MIN_COVERED}, label, null)")).alias("labels"),
        F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"),
        F.array_sort(F.flatten(F.collect_list("found"))).alias("spans"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
                "base_labels", "labels", "score", "spans"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
