import corpus_pipeline


def test_stages_keep_columns_and_only_drop_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, docs, tiny_dir))
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert kept.columns == docs.columns and len(ids) == len(set(ids)) and set(ids) <= before
        docs, before = kept, set(ids)
    assert len(before) > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir).toPandas()
    assert set(packed.doc_id) == before
    assert (packed.groupby("sequence_id").length.sum() <= 2048).all()
