from __future__ import annotations

import corpus_pipeline
from playlog.sources.tables import read_table


def test_stages_keep_clean_documents(spark, data_root):
    small_dir = f"{data_root}/sf0.01"
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        assert 0.7 * before < docs.count() <= before
        assert docs.select("doc_id").distinct().count() == docs.count() or name == "language"
    assert docs.where("text LIKE '%[SECRET]%'").count() > 0


def test_odd_rows_pass_all_stages(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        docs = docs.withColumnRenamed("kept", "n_chars")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").checkpoint()
        ids = sorted(str(r.doc_id) for r in docs.collect())
        assert ids in ([], ["1", "6", "7", "None"])
        corpus_pipeline.STAGES[-1][1](spark, docs, "").count()


def test_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
