"""Licence labels against a plain reading of the rules."""

from __future__ import annotations

import math
import re
import textwrap

from cellhour.llm import licenses
from cellhour.llm.staging import read_table

UPPER_TO_LOWER = {i: i + 32 for i in range(65, 91)}


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        wanted = phrase.split()
        for i in range(len(words) - len(wanted) + 1):
            if words[i : i + len(wanted)] == wanted:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def plain_notices(text: str | None) -> set[str]:
    words = [w for w in re.split(licenses._GAP, (text or "").lower()) if w]
    runs = []
    for label, notice in ((label, notice) for label, notices in licenses.NOTICES.items() for notice in notices):
        wanted = set(licenses.notice_words(notice))
        least = licenses.CONTAINMENT * len(wanted) - 1e-9
        if len(wanted & set(words)) < least:
            continue
        # As many words in a row as the notice has, and a quarter more.
        span = math.ceil(len([w for w in re.split(licenses._GAP, notice) if w]) * 1.25)
        shared = [len(wanted & set(words[i : i + span])) for i in range(max(1, len(words) - span + 1))]
        for i, n in enumerate(shared):
            if n >= least and (i == 0 or n > shared[i - 1]) and (i + 1 == len(shared) or n >= shared[i + 1]):
                runs.append((label, i + span / 2, span, (n, n / len(wanted))))
    return {
        label for label, middle, span, fit in runs
        if not any(abs(m - middle) < max(s, span) / 2 and f > fit for _, m, s, f in runs)
    }


def check(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    rows = licenses.license_labels(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain(text), r
        assert set(filter(None, r["labels"].split(","))) == plain_notices(text) | set(filter(None, r["base_labels"].split(",")))
        assert 0 <= r["score"] <= 1


def test_labels_on_odd_texts(spark):
    notice = licenses.NOTICES["gpl"][0]
    texts = [
        None, "", " \n ", "-", "CC BY-NC cc by nc, cc by nc", "under the MIT license\nreleased under the mit licenses",
        "Apache License, Version 2", "Ünder é apache license version 2.0", notice.upper(), " ".join(notice.split()[:-1]),
        " ".join(notice.split()[:4]), notice.replace(" ", "\n"), "word " * 50_000 + "cc by nc",
    ]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))


def test_wrapped_notices_are_found(spark):
    # Usual openings of licence files, wrapped at 70 characters.
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    )
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    )
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    usual = {
        "mit": mit, "apache-2": apache, "bsd": bsd, "gpl": gnu.format("General Public License"),
        "lgpl": gnu.format("Lesser General Public License"), "agpl": gnu.format("Affero General Public License"),
    }
    # Words before the notice, so that it starts at any place of a piece.
    texts = {
        (label, before): "word " * before + "\n\n# " + "\n# ".join(textwrap.wrap(text, 70)) + "\n\nmore words"
        for label, text in usual.items()
        for before in range(0, 121, 8)
    }
    # Two notices that differ by a word, one after the other.
    texts["gpl,lgpl", 0] = usual["lgpl"] + "\n\n" + usual["gpl"]
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.license_labels(documents, phrases={"no such phrase": "none"}).collect()}
    assert [found[i] for i in range(len(texts))] == [label for label, _ in texts]


def test_labels_on_the_small_documents(spark, small_dir):
    check(read_table(spark, small_dir, "documents"))


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.license_labels(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
