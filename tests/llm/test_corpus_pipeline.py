"""The corpus pipeline on the small tables, and on a folder with nulls and no rows."""

import corpus_pipeline


def test_stages_only_remove_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns and 0.5 * left < docs.count() <= left
        left = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert tokens.count() == left == tokens.where("decodes").count()


def test_no_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.count() == 0


def test_null_and_repeated_ids(spark, small, tmp_path):
    """Made-up texts; one repeats a benchmark item under an id that a clean text shares."""
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("length(text) > 100").first().text
    texts = {name: " ".join(f"{name}{i * i % 97}" for i in range(60)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "c"), (1, "d"), (1, "leak"), (None, "leak")]
    texts["leak"] = f"{texts['a'][:90]} {item} {texts['b'][:90]}"
    docs = spark.createDataFrame([(i, texts[t], None, "s", len(texts[t]), "x") for i, t in rows] + [(None,) * 6] * 2,
                                 "doc_id long, text string, lang string, source string, n_chars long, _toxicity string")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, small)
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    left = sorted((r.text or "", r.doc_id, r._toxicity) for r in docs.collect())
    assert left == sorted([(texts["a"], 1, "x"), (texts["b"], None, "x"), (texts["c"], None, "x"), (texts["d"], 1, "x"), ("", None, None)])
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert tokens.count() == 5 == tokens.where("decodes").count()
