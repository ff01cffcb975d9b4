"""The chain of all stages on tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from cellhour.llm.staging import read_table, staged


def test_stages_keep_columns_and_end_in_shards(spark, odd_dir):
    documents = read_table(spark, odd_dir, "documents")
    docs, rows = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, odd_dir), name)
        rows.append(docs.count())
        if name != "token_shards":
            assert docs.columns == documents.columns
            assert docs.exceptAll(docs.intersect(documents)).count() == docs.count() - docs.distinct().count()
    before, clean, single, apart, mixed, shards = rows
    assert before >= clean > single >= apart > before / 2 and mixed == shards > apart
    # Shards follow the order of the mix, in which copies and neighbours by id lie apart.
    ids = [r["doc_id"] for r in docs.orderBy("start").collect()]
    assert sum(a == b for a, b in zip(ids, ids[1:])) < len(ids) / 20
