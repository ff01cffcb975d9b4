"""Phrases that stand out, against counts of every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cellhour.llm import collocations as phrases

DOCUMENTS = "doc_id bigint, text string, lang string, n string"


def expected(rows, least_count, reported):
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least_count}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                score, cut = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(result)


def found(spark, rows, least_count, reported):
    documents = spark.createDataFrame(rows, DOCUMENTS)
    return sorted(map(tuple, phrases.collocations(documents, least_count, reported).collect()))


def test_phrases_of_made_up_texts(spark):
    """Texts of few words, so that phrases recur, with copies, odd signs, nulls and a long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(25)] + ["New", "new", "york", "Éa", "ßx", "a\x00b", "x y", "\\", "10"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "\x0b", "?!"]

    def text(length):
        return "".join(rng.choice(words) + rng.choice(marks) for _ in range(length))

    copied = text(60)
    rows = [(i, text(rng.randint(1, 80)), rng.choice(["en", "en", "de", None]), "x") for i in range(150)]
    rows += [(i, copied, "en", "x") for i in range(40)] + [(None, text(9_000), "de", None)]
    rows += [(1, None, "en", "x"), (1, "", None, "x"), (2, "..", "fr", "x"), (3, "new york " * 40, "", "x")]
    assert found(spark, rows, 10, 50) == expected(rows, 10, 50)
    assert found(spark, rows, 3, 2_000) == expected(rows, 3, 2_000)


def test_no_documents(spark):
    assert found(spark, [], 10, 5) == [] and found(spark, [(1, None, None, None)], 10, 5) == []
