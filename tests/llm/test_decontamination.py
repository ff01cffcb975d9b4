"""Items found in documents against a comparison of all pairs."""

from __future__ import annotations

import re

from cellhour.llm import decontamination
from cellhour.llm.staging import read_table


def runs(text: str | None, length: int = 5) -> set[tuple]:
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if length else set()


def shingles(text: str | None) -> set[tuple]:
    """Runs of five words, or all words of a shorter text."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return runs(text, min(5, len(words)))


def all_pairs(documents, items) -> set[tuple]:
    held = [(d["doc_id"], set().union(*(runs(d["text"], n) for n in range(1, 6)))) for d in documents.collect()]
    wanted = [(i["item_id"], shingles(i["text"])) for i in items.collect()]
    return {(d, i) for d, a in held for i, b in wanted if b and len(a & b) >= 0.8 * len(b) - 1e-9}


def found(documents, items) -> set[tuple]:
    rows = decontamination.contained_items(documents, items).collect()
    assert len({(r["doc_id"], r["item_id"]) for r in rows}) == len(rows)
    return {(r["doc_id"], r["item_id"]) for r in rows}


def test_small_tables(spark, small_dir):
    documents, items = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "benchmark")
    assert found(documents, items) == all_pairs(documents, items) != set()


def test_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(30))
    cut = " ".join(f"w{i}" for i in range(3, 30))
    half = " ".join(f"w{i}" for i in range(15))
    texts = [
        (1, "x " * 20_000 + item.upper()), (2, cut), (3, half), (4, None), (5, ""), (None, item), (7, item), (7, item), (7, "other"), (8, item.replace(" ", ",\n")),
        (9, "So: the QUICK, fox ran off home"), (10, "the quick red fox"), (11, "home"), (12, "the quick"),
    ]
    documents = spark.createDataFrame([(*t, "a") for t in texts], "doc_id bigint, text string, key string")
    items = spark.createDataFrame([(1, item), (1, item), (None, half), (3, "w2 w1"), (4, None), (5, "The quick fox"), (6, "home!"), (7, "?"), (8, "a b c d")], "item_id bigint, text string")
    assert found(documents, items) == all_pairs(documents, items)
    kept = decontamination.without_items(documents, items)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 10, 12]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert found(documents, items) == set()
