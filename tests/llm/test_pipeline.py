import corpus_pipeline


def test_stages_in_a_row(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.count() > 0 and {"doc_id", "sequence_id", "offset"} <= set(packed.columns)


def test_every_stage_takes_odd_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "", 0), (3, "hi", None, "s", 2)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            out.count()
            assert out.columns == docs.columns or stage is corpus_pipeline.pack
