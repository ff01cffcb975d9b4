"""Runs of repeated words, against a comparison of every word with every period."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellhour.llm.repeated_runs import SHORTEST_RUN, document_runs, find_runs


def plain_runs(words) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of each run."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        first = None
        for i, equal in enumerate(same):
            if equal and first is None:
                first = i
            elif not equal and first is not None:
                if i - first + period >= max(SHORTEST_RUN, 2 * period):
                    found.setdefault((first - period, i), period)
                first = None
    return sorted((start, end, period) for (start, end), period in found.items())


@st.composite
def word_streams(draw):
    words = draw(st.lists(st.integers(0, draw(st.sampled_from([0, 1, 2, 40]))), max_size=200))
    for _ in range(draw(st.integers(0, 3))):
        start, length, period = draw(st.integers(0, 200)), draw(st.integers(0, 150)), draw(st.integers(1, 60))
        for i in range(max(start, period), min(len(words), start + length)):
            words[i] = words[i - period]
    return words


@settings(max_examples=400, deadline=None)
@given(word_streams())
def test_runs_of_any_stream(words):
    assert find_runs(np.array(words, np.int64), len(words)) == plain_runs(words)


def test_documents_keep_the_first_period_of_a_run(spark):
    """Made-up texts, some repeated, null or empty."""
    line = "a line that comes\tagain and again "
    texts = [
        None, "", " \n", "la " * 5, "la " * 12, "start " + line * 4 + "end", line * 2, "la\x0bla " * 6, "ü é " * 6,
        " ".join(str(i % 700) for i in range(5_000)), " ".join(map(str, range(3_000))), "la " * 12,
    ]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "la " * 12, 1, "x")]
    result = document_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs int, collapsed string")).collect()
    assert len(result) == len(rows)
    text_of = {row[0]: row[1] for row in rows}
    for doc_id, runs, collapsed in result:
        words = (text_of[doc_id] or "").encode().split()
        expected = plain_runs(words) if len(words) < 100 else None
        found = [(r.start, r.start + r.length, r.period) for r in runs]
        assert expected is None or found == expected
        dropped = {i for start, end, period in found for i in range(start + period, end)}
        assert collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    runs = {doc_id: [(r.start, r.start + r.length, r.period) for r in found] for doc_id, found, _ in result}
    assert runs[9] == [(0, 5_000, 700)] and runs[10] == [] and runs[4] == runs[11] == runs[None] == [(0, 12, 1)]
    assert runs[5] == [(1, 29, 7)]


def test_no_documents(spark):
    assert document_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
