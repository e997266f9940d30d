import os

import corpus_pipeline


def test_stages_turn_documents_into_a_mix(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert len({name for name, _ in corpus_pipeline.STAGES}) == len(corpus_pipeline.STAGES)
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "shard", "position", "words"]
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
