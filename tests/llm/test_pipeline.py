from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, sizes = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "stage")
        assert docs.columns == documents.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.6 * sizes[0]
    assert corpus_pipeline.run(spark, sf0001).count() == sizes[-1]
