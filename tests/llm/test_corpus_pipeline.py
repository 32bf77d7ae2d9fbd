"""Stages from documents to tokens on small made-up tables."""

from __future__ import annotations

import corpus_pipeline
from candlewick.llm import jobs

DOCS = "doc_id long, text string, source string"


def test_near_copies_leave_one_document_whatever_their_ids(spark):
    long = " ".join(f"word{n}" for n in range(400))
    rows = [
        (None, "a text that has no copy and no id", "web"),
        (None, "another one of that kind, about rivers", "web"),
        (7, long, "web"),
        (7, long.upper(), "web"),
        (7, "the same id again over a text of its own", "books"),
        (8, "two rows equal in every column", "web"),
        (8, "two rows equal in every column", "web"),
        (None, "a named copy stays before this one", "web"),
        (9, "A named copy stays before this one", "web"),
    ]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted(
        {(i or 0, text.lower()) for i, text, _ in rows} - {(0, rows[7][1])}
    )


def test_nothing_is_toxic_without_labels(spark, scratch):
    docs = spark.createDataFrame([(1, "a calm text", "web"), (2, None, "web")], DOCS)
    labels = spark.createDataFrame([(99, 1, 1)], "doc_id long, quality int, toxic int")
    for name, given in [("none", labels.limit(0)), ("foreign", labels)]:
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        given.write.parquet(f"{scratch}/{name}/labels.parquet")
        assert [r.toxic for r in jobs.toxic_documents(spark, f"{scratch}/{name}").collect()] == [False, False]
        assert corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{name}").count() == 2
