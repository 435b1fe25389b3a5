"""The stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline

ITEM = "how many green boxes can the seven drivers carry across the old bridge before noon"


def test_stages_keep_columns_named_like_those_they_add(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["score", "copy", "text_hash", "mix_draw"]
    rows = [(i, f"plain text number {i}", "web", *[f"{n} {i}" for n in names]) for i in range(20)] + [(20, ITEM, "web", *names), (None, None, None, *[None] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    clean = sorted((r for r in rows if r[0] != 20), key=str)
    folder = str(tmp_path)
    assert sorted(map(tuple, corpus_pipeline.drop_toxic(spark, docs, folder).collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()), key=str) == clean
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
