from collections import defaultdict

import corpus_pipeline


def test_stages_keep_columns_and_act(spark, sf001):
    docs = first = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.dtypes == first.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    texts = {r.doc_id: r.text for r in first.collect()}
    assert any(len(r.text) < len(texts[r.doc_id]) for r in docs.collect())
    assert all(r.n_chars == len(r.text) for r in docs.collect())


def test_clean_documents_stay(spark, tmp_path):
    texts = {i: f"A plain note about topic {i} with its own words {i * 7} and {i * 11} nothing more" for i in range(30)}
    texts |= {30: None, 31: "", 32: texts[0] + " \n"}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ends = defaultdict(int)
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert {r.doc_id for r in packed} == {*range(1, 31), 32}


def test_repeated_rows_are_one_document(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(1, long, "en", None, len(long))] * 2 + [(2, "another short note", "en", None, 18)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(corpus_pipeline.drop_exact_copies(spark, docs, "").collect()) == sorted(set(rows))
    assert sorted(corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()) == sorted(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    lengths = {r.doc_id: r.length for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert lengths.keys() == {1, 2} and lengths[1] >= 200


def test_no_documents(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long",
                         "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
