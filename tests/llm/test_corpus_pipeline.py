"""The whole pipeline on odd documents.  All texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, batch string, SLOT int, _text_key string, _place int, position int"


def write_tables(spark, folder, rows):
    spark.createDataFrame([(*r, f"b{r[0]}", 7, "key", 9, 3) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 4 != 0), 0) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_columns_of_like_name_keep_their_values(spark, tmp_path):
    draw = random.Random(1)
    words = [f"word{k}" for k in range(300)]
    rows = [
        (k, "!!! $$$ 000 " * 20 if k % 4 == 0 else " ".join(draw.choices(words, k=80)) + ".", "en", f"s{k % 3}", 1)
        for k in range(1, 120)
    ]
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0), (rows[0][0], rows[0][1], "en", "s1", 1)]
    write_tables(spark, tmp_path, rows)
    batches = corpus_pipeline.run(spark, str(tmp_path))
    found = batches.collect()
    assert batches.columns[:4] == ["batch_", "slot_", "n_words", "padded_length"]
    assert len(found) > 60 and all(r["doc_id"] % 4 for r in found)
    for r in found:
        assert (r["batch"], r["SLOT"], r["_text_key"], r["_place"], r["position"]) == (f"b{r['doc_id']}", 7, "key", 9, 3)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
