"""The whole corpus pipeline over a small collection."""

from __future__ import annotations

import base64

import corpus_pipeline
from tavla.llm import bpe, exact_dedup
from tavla.session import read_table


def test_pipeline_encodes_what_it_keeps(spark, tiny):
    batch_size = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    kept = corpus_pipeline.run(spark, tiny)
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == batch_size
    docs = read_table(spark, tiny, "documents")
    assert kept.columns == [*docs.columns, "tokens"]
    assert not kept.isEmpty()
    assert kept.select(*docs.columns).distinct().join(docs, "doc_id", "left_anti").isEmpty()
    # Mixing may repeat a document, but no two different ones have equal texts.
    digests = kept.select("doc_id", exact_dedup.text_digest("text").alias("digest")).distinct()
    assert digests.count() == digests.select("digest").distinct().count()
    vocabulary = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, bpe.read_ranks().splitlines())}
    for row in kept.select("text", "tokens").collect():
        assert b"".join(map(vocabulary.__getitem__, row.tokens)) == (row.text or "").encode()
