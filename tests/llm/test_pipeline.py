import corpus_pipeline
from tests.llm.rows import DOCS, documents, prose


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    """Made-up documents: each stage has one that it alone must drop."""
    clean = [prose(i, 80) for i in range(40)]
    item = prose(500, 30)
    changed = clean[3].split()
    changed[40] = "another"
    texts = [*clean, "12345 678 90", clean[7].replace(" ", " \n"), " ".join(changed), f"{prose(501, 40)} {item}", None]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], "r", "i") for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert counts == [43, 42, 41, 40]
    mix = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(mix) == list(range(40))
    assert {r["size"] for r in mix.values()} == {80}
    assert sum(r["taken"] for r in mix.values()) == round(sum({r["source"]: r["target"] for r in mix.values()}.values()))


def test_pipeline_of_no_documents(spark, tmp_path):
    documents(spark).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
