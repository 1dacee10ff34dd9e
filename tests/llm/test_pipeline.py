import corpus_pipeline
from scenelake.llm.tables import stored


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    prose = lambda n: "\n".join("the " + " ".join(f"w{n}x{i}x{j}" for j in range(9)) for i in range(12))
    leak = "a benchmark item that asks for the number of words in this very sentence"
    texts = {1: prose(1), 2: prose(2), 3: prose(1), 4: prose(3) + " " + leak, 5: "short", 6: None, 7: prose(2).replace("w2x0x0", "other", 1)}
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns[:len(columns)] == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == {1, 2, 3, 4, 7} and 3 not in left[1] and left[3] == left[4]
    assert left[4] == {1, 2}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[4]


def test_no_fragment_of_a_copy_is_left(spark, tmp_path):
    prose = lambda n: "\n".join("the " + " ".join(f"w{n}x{i}x{j}" for j in range(9)) for i in range(8 + n % 5))
    rows = [(100 * copy + n, prose(n), "en", "s", len(prose(n))) for n in range(30) for copy in range(3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {n: prose(n) for n in range(30)}
