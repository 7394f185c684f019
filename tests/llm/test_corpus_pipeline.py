"""Stages of the corpus pipeline on small invented rows."""

import random

import corpus_pipeline


def _words(seed, count=60):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(count)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_only_similar_texts_are_reduced_to_one_row(spark):
    texts = [" ".join(_words(i)) for i in range(8)]
    near = " ".join([*_words(0)[:-1], "new"])
    rows = [(5, texts[0]), (3, near), (3, texts[1]),  # one of the texts with id 3 is a near copy, the other is not
            (None, texts[2]), (None, texts[3]), (None, texts[3]), (None, " ".join([*_words(3), "new"])),
            (7, texts[4]), (7, texts[5]), (7, texts[5]), (None, texts[6]), (9, texts[6]), (8, None), (8, " ")]
    found = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, rows), "").collect()
    kept = [(r["doc_id"], r["text"]) for r in found]
    assert len(kept) == 9 and {(3, near), (3, texts[1]), (None, texts[2]), (7, texts[4]), (7, texts[5]), (9, texts[6]),
                               (8, None), (8, " ")} < set(kept)


def test_only_texts_with_a_benchmark_item_go(spark, tmp_path):
    item = " ".join(_words("item", 40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [" ".join(_words(i)) for i in range(2)]
    rows = [(1, clean[0]), (1, f"{clean[0]} {item}"), (None, clean[1]), (None, f"{clean[1]} {item}")]
    found = corpus_pipeline.drop_benchmark_leaks(spark, _docs(spark, rows), str(tmp_path)).collect()
    assert sorted(r["text"] for r in found) == sorted(clean)
