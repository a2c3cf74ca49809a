import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    item, shared, copied = prose(30), prose(25), prose(200)
    wrapped = "\n".join(" ".join(copied.split()[i : i + 50]) for i in range(0, 200, 50))
    texts = {i: prose(80) + "\n" + prose(60) for i in range(120)}
    texts |= {i: prose(80).replace(" ", "### ") for i in range(200, 230)}
    texts |= {300: prose(50) + " " + item.upper(), 301: prose(60) + "\n" + shared, 302: shared + "\n" + prose(60)}
    texts |= {303: copied, 304: wrapped, 305: None, 306: ""}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 200), 0) for i in texts if i < 215]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert number == len(corpus_pipeline.STAGES) - 1 or out.schema == docs.schema
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r[0]: r[1] for r in docs.collect()})
    assert set(kept[0]) == set(range(120)) | set(range(300, 305))
    assert shared in kept[1][301] and shared not in kept[1][302]
    assert set(kept[1]) - set(kept[2]) in ({303}, {304})
    assert set(kept[2]) - set(kept[3]) == {300}
    assert all(n > 0 for n in kept[4].values())
    pieces = {r.doc_id: r.decoded.replace("</w>", "").replace(" ", "") for r in docs.collect()}
    assert pieces == {i: "".join(t.lower().split()) for i, t in kept[3].items()}
    assert {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}.keys() == kept[4].keys()


def test_common_phrases_in_test_items_do_not_condemn_documents(spark, tmp_path):
    # made-up texts: the second test item is one common word
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, item), (2, "the")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["the cat sat on the mat today", "he said " + item, "The the", "one two three four five six seven eight nine", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()) == [0, 3, 4, 5]
    assert corpus_pipeline.drop_leaks(spark, docs.limit(0), str(tmp_path)).collect() == []
