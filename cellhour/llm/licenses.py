"""Licence notices in documents, by phrases and by an exact set-similarity join.

Short phrases are matched word by word.  Longer notices, often reworded, cut or
wrapped, are found as sets of words: a run of words, little longer than the notice,
counts when it holds enough of the notice's words.  Words are put into one order for
all texts, rarest first; a piece of text that holds enough of a notice must share one
of the notice's first words, which leaves few pieces to compare.  Many notices differ
by a word or two, so where several match at one place, the one that fits best counts.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.llm.staging import read_table, staged

# Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Usual notices of well-known licences, as authors put them into their files, by label.
_GNU = (
    "this program is free software you can redistribute it and/or modify it under the terms of the gnu {} "
    "as published by the free software foundation either version 3 of the license or at your option any later version"
)
_CREATIVE_COMMONS = "this work is licensed under a creative commons {} 4.0 international license"
NOTICES = {
    "agpl": [_GNU.format("affero general public license"), "licensed under the gnu affero general public license"],
    "apache-2": ["licensed under the apache license version 2.0 you may not use this file except in compliance with the license"],
    "boost": ["distributed under the boost software license version 1.0"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ],
    "cc-by": [_CREATIVE_COMMONS.format("attribution")],
    "cc-by-nc": [_CREATIVE_COMMONS.format("attribution noncommercial")],
    "cc-by-nc-sa": [_CREATIVE_COMMONS.format("attribution noncommercial sharealike")],
    "cc-by-nd": [_CREATIVE_COMMONS.format("attribution noderivatives")],
    "cc-by-sa": [_CREATIVE_COMMONS.format("attribution sharealike")],
    "cc0": ["to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"],
    "epl-2": ["this program and the accompanying materials are made available under the terms of the eclipse public license 2.0"],
    "gfdl": ["permission is granted to copy distribute and/or modify this document under the terms of the gnu free documentation license"],
    "gpl": [_GNU.format("general public license"), "licensed under the gnu general public license"],
    "isc": [
        "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "lgpl": [_GNU.format("lesser general public license"), "licensed under the gnu lesser general public license"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "zlib": [
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
        "for any damages arising from the use of this software"
    ],
}
# Least share of a notice's distinct words that a run must hold.
CONTAINMENT = 0.8

# ASCII signs that are neither letters nor digits.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def notice_words(notice: str) -> list[str]:
    """Distinct lower-case words of a notice."""
    return list(dict.fromkeys(w for w in re.split(_GAP, notice.lower()) if w))


def _least_shared(words: list, containment: float) -> int:
    return math.ceil(containment * len(words) - 1e-9)


def run_length(notice: str, containment: float) -> int:
    """Words of a run that may hold a notice: its own, and as many more as may be missing."""
    return math.ceil(sum(1 for w in re.split(_GAP, notice) if w) / containment)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _words(text: Column) -> Column:
    return F.split(text, f"{_GAP}++")


def _phrase_places(spaced: Column, phrase: str) -> Column:
    """How often a phrase stands in ``spaced`` (words with a space before and after
    each), and the numbers of its first and last start; null if it is missing."""
    pattern = F.lit(f" {phrase}(?= )")
    parts = F.split(spaced, f" {phrase}(?= )", -1)
    last = _spaces(spaced) - _spaces(F.element_at(parts, -1)) - len(phrase.split())
    places = F.struct(
        F.regexp_count(spaced, pattern).cast("bigint").alias("n"),
        _spaces(F.element_at(parts, 1)).cast("bigint").alias("first"),
        last.cast("bigint").alias("last"),
    )
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), places)


def phrase_labels(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Phrases in whole texts: ``doc_id``, ``key``, ``n_words``, ``n_base``,
    ``first_word``, ``last_word`` and the array ``base``, one row per document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spaced = F.concat(F.rtrim(F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.lower("body"), f"{_GAP}++", " ")))), F.lit(" "))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("body"))
    found = rows.select("doc_id", F.xxhash64("doc_id", "body").alias("key"), spaced.alias("spaced")).select(
        "doc_id", "key", (_spaces(F.col("spaced")) - 1).cast("bigint").alias("n_words"),
        F.array(*[_phrase_places(F.col("spaced"), p) for p in phrases]).alias("places"),
    )
    labels = F.array(*[F.when(F.get("places", F.lit(i)).isNotNull(), F.lit(v)) for i, v in enumerate(phrases.values())])
    counts = [F.coalesce(F.get("places", F.lit(i))["n"], F.lit(0)) for i in range(len(phrases))]
    return found.select(
        "doc_id", "key", "n_words", reduce(Column.__add__, counts).alias("n_base"),
        F.array_min(F.col("places.first")).alias("first_word"), F.array_max(F.col("places.last")).alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("base"),
    )


def _peaks(words: Column, content: Column, span: Column, least: Column) -> Column:
    """The runs of ``span`` words that hold at least ``least`` of ``words`` and more than those around them.

    Structs of the run's first word (from 0), twice its middle and the number of words shared.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(content) - span + 1))
    # Bound as an element, the counts are made once.
    counts = F.array(F.transform(starts, lambda i: F.size(F.array_intersect(words, F.slice(content, i, span)))))

    def peak(shared: Column, i: Column) -> Column:
        n = F.get(shared, i)
        higher = (n > F.coalesce(F.get(shared, i - 1), F.lit(-1))) & (n >= F.coalesce(F.get(shared, i + 1), F.lit(-1)))
        return F.when((n >= least) & higher, F.struct(i.alias("start"), (2 * i + span).alias("middle"), n.alias("shared")))

    return F.array_compact(F.flatten(F.transform(counts, lambda shared: F.transform(shared, lambda n, i: peak(shared, i)))))


def notice_matches(
    documents: DataFrame, notices: dict[str, list[str]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """Documents with a run of words that holds at least the given share of a notice's words.

    Returns ``key`` (of the document's row), ``label`` and ``share``.  Runs have
    ``run_length`` words and may cross line ends.  Of notices whose runs lie at one place
    (the middle of one within the other), that with most shared words counts, then that
    with the largest share; equals all count.
    """
    texts = [(label, text) for label, given in notices.items() for text in given]
    wanted = [notice_words(text) for _, text in texts]
    vocabulary = sorted({w for words in wanted for w in words})
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.xxhash64(F.col("doc_id").cast("bigint"), text).alias("key"), F.lower(text).alias("body"))

    # The global order: number of documents with each word, rarest first.
    in_text = F.array_intersect(F.array(*map(F.lit, vocabulary)), _words(F.col("body")))
    frequency = {r["word"]: r["n"] for r in rows.select(F.explode(in_text).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}

    least = [_least_shared(words, containment) for words in wanted]
    spans = [run_length(text, containment) for _, text in texts]
    prefixes = []
    for number, ((label, _), words) in enumerate(zip(texts, wanted)):
        ranked = sorted(words, key=rank.__getitem__)
        first = ranked[: len(ranked) - least[number] + 1]
        prefixes += [(w, number, label, i, len(ranked), least[number], spans[number], ranked) for i, w in enumerate(first)]
    schema = "word string, notice int, label string, place int, size int, least int, span int, words array<string>"
    # A few rows per notice.
    first_words = F.broadcast(documents.sparkSession.createDataFrame(prefixes, schema))

    # No part of a text holds more of a notice than the whole text.
    def enough(held: Column) -> Column:
        tests = [F.size(F.array_intersect(held, F.array(*map(F.lit, words)))) >= n for words, n in zip(wanted, least)]
        return reduce(Column.__or__, tests, F.lit(False))

    # Bound as an element, the words of a text are looked up once for all notices.
    likely = rows.where(F.exists(F.array(in_text), enough)).select("key", _words(F.col("body")).alias("all"))
    # Every piece answers for the runs that start in one step of the text.  It also holds the
    # step before and two after it, and with them all runs that may lie at the same place.
    step = max(spans, default=1)
    pieces = F.transform(
        F.sequence(F.lit(0), F.size("all") - 1, F.lit(step)),
        lambda i: F.struct(i.alias("piece"), F.slice("all", F.greatest(i - step, F.lit(0)) + 1, F.when(i == 0, 3 * step).otherwise(4 * step)).alias("content")),
    )
    held = F.array_intersect(F.array(*map(F.lit, order)), "content").alias("held")
    reduced = likely.select("key", F.inline(pieces)).select("*", held).where(F.size("held") >= min(least, default=1))
    met = reduced.select("*", F.posexplode("held").alias("at", "word")).join(first_words, "word")
    # The first word that both share leaves no more than this to share.
    left = F.least(F.col("size") - F.col("place"), F.size("held") - F.col("at"))
    possible = met.where((left >= F.col("least")) & (F.size(F.array_intersect("words", "held")) >= F.col("least")))
    peaks = _peaks(F.col("words"), F.col("content"), F.col("span"), F.col("least"))
    runs = possible.select("key", "piece", "notice", "label", "size", "span", F.inline(peaks)).select(
        "key", "piece", F.struct("notice", "label", "span", "start", "middle", "shared", (F.col("shared") / F.col("size")).alias("share")).alias("run")
    )

    def beats(other: Column, run: Column) -> Column:
        together = F.abs(other["middle"] - run["middle"]) < F.greatest(other["span"], run["span"])
        better = (other["shared"] > run["shared"]) | ((other["shared"] == run["shared"]) & (other["share"] > run["share"]))
        return together & better

    # A piece has a few runs per notice at most.
    placed = runs.groupBy("key", "piece").agg(F.collect_set("run").alias("runs"))
    own = F.when(F.col("piece") == 0, 0).otherwise(step)
    best = F.filter("runs", lambda r: r["start"].between(own, own + step - 1) & ~F.exists("runs", lambda o: beats(o, r)))
    return placed.select("key", F.inline(best)).select("key", "label", "share").distinct()


def license_labels(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Licences named in every document.

    Only ``doc_id`` and ``text`` are read.  Words are runs of digits, letters and
    signs beyond ASCII.  Returns ``doc_id``, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (numbers of the words at which the
    first and the last of them start, null without any), ``base_labels`` and
    ``labels`` (with those of the notices; sorted, joined by commas, empty if there
    are none) and ``score``: 1 with a phrase, else the largest share of a notice
    that a run of words holds, else 0.  Null texts count as empty; repeated rows are
    returned as often as they come.
    """
    base = phrase_labels(documents, phrases)
    by_row = staged(notice_matches(documents, notices, containment), "notices").groupBy("key").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share")
    )
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return base.join(by_row, "key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return license_labels(read_table(spark, data_dir, "documents"))
