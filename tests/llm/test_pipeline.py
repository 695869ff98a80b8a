"""The stages one by one: what each drops, and that it drops nothing else."""

import corpus_pipeline
from pyspark.sql import functions as F

from reconcile.llm.frames import materialized


def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    columns = docs.columns
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialized(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        sizes.append(docs.count())
        if name == "toxicity":
            left = docs.join(labels.where("toxic = 1"), "doc_id").count()
            assert left <= 0.2 * labels.where("toxic = 1").count()
            assert sizes[1] >= 0.8 * sizes[0]
    assert sizes == sorted(sizes, reverse=True) and sizes[3] == sizes[4] > 0.5 * sizes[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_odd_rows_pass_every_stage(spark, folder):
    docs = spark.createDataFrame([(None, None, None), (None, "some words", "x"), (1, "", "y"), (2, "a b c d e f", "z"), (2, "a b c d e f", "z"), (3, "a b c d e f", None)], "doc_id long, text string, class_id string")
    ids = lambda df: sorted(str(r.doc_id) for r in df.collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialized(stage(spark, docs, folder), "stage")
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert ids(docs) == ["1", "2", "None", "None"]
    assert docs.where(F.col("text").isNull()).count() == 1
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() == 4
