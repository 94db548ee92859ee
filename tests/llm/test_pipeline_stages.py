"""Pipeline stages on small made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from test_corpus_operators import words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_of_each_group_of_copies_stays(spark):
    base, other = words(300, 1), words(300, 2)
    rows = [
        (5, base), (3, base), (3, other), (None, base), (None, words(300, 3)), (None, words(300, 3)), (9, words(300, 4)), (9, words(300, 4)), (7, None), (8, ""),
    ]
    docs = spark.createDataFrame([(number, text, "en", "s", 1) for number, text in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((row["doc_id"], row["text"]) for row in kept.collect()), key=str) == sorted(
        [(3, base), (3, other), (None, words(300, 3)), (9, words(300, 4)), (7, None)], key=str
    )
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0
