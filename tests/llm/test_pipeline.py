"""The corpus pipeline on a small made-up corpus."""



import corpus_pipeline
from test_operators import made, table


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    # The password is made up for the test.
    texts = [made(i, 100) for i in range(60)] + [made(0, 100), "short", None, made(70, 100) + " password=abcdefghijkl"]
    docs = table(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(left) == [*range(60), 63] and left[1] == texts[1] and left[63].endswith(" <removed>")
    assert {r.doc_id for r in corpus_pipeline.packing(spark, docs, "").collect()} == set(left)


def test_short_words_that_repeat(spark):
    passage = " ".join("abcdefghijklmnopqrstuvwxyz"[i % 26] + str(i) for i in range(51))
    docs = table(spark, [f"{made(i, 60)} {passage} {made(i + 10, 60)}" for i in range(2)] + [f"{made(i, 60)} {passage[:-4]}" for i in (2, 3)])
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert len(passage) < 400 and left[0] == f"{made(0, 60)}  {made(10, 60)}" and left[2].endswith(passage[:-4])
