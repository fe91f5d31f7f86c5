"""Stages of the corpus pipeline on small rows made up for the tests."""

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates


def test_decisions_hold_for_an_id_and_its_text(spark, tmp_path):
    first, second = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "ab")
    others = [(1, second), (2, "other"), (3, "loaded twice"), (None, "x"), (None, "x")]
    rows = [(1, first), (1, first), (2, first + " end"), (3, "loaded twice"), *others]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted((row for row in kept if not row[1].startswith(first)), key=repr) == sorted(others, key=repr)
    assert len(kept) == len(others) + 1
    spark.createDataFrame([(7, second)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([row for row in rows if row[1] != second], key=repr)
