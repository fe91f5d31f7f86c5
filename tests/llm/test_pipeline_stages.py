"""Each stage of the corpus pipeline, and all of them, on documents made up for the
tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random.seed(8)
    path = tmp_path_factory.mktemp("corpus")
    good, bad = ([f"{kind}{i}" for i in range(300)] for kind in ("fine", "spam"))
    rows, labels = [], []
    for i in range(400):
        words = random.choices(bad if i % 4 == 0 else good, k=60)
        rows.append((i, " ".join(words), "en", "web" if i % 3 else "news", 0, "x"))
        labels.append((i, int(i % 4 != 0), 0))
    passage = "\n".join(" ".join(random.choices(good, k=8)) for _ in range(4))
    rows += [(500 + i, f"{' '.join(random.choices(good, k=40))}\n{passage}", "en", "web", 0, "x") for i in range(3)]
    rows += [(600, rows[1][1], "en", "web", 0, "x"), (601, passage, "en", "web", 0, "x"), (602, None, None, None, None, None)]
    item = " ".join(random.choices(good, k=30))
    rows.append((603, f"{' '.join(random.choices(good, k=50))} {item} end", "en", "web", 0, "x"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _stage(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


def test_unfit_documents_go_and_clean_ones_stay(spark, folder):
    found = _stage(spark, folder, "quality classifier")
    kept = {row.doc_id for row in found.collect()}
    assert found.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    assert not any(i % 4 == 0 for i in kept if i < 400)
    assert {i for i in range(400) if i % 4} <= kept


def test_shared_lines_go_from_later_documents(spark, folder):
    found = {row.doc_id: row for row in _stage(spark, folder, "line dedup").collect()}
    assert len(found[500].text.split("\n")) == 5
    for later in (501, 502):
        assert "\n" not in found[later].text and found[later].n_chars == len(found[later].text)
    assert 600 not in found and 601 not in found and found[602].text is None
    assert found[1].n_chars == 0


def test_all_stages_together(spark, folder):
    found = [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()]
    assert not set(found) & {600, 601, 603} and not any(i % 4 == 0 for i in found if i < 400)
    assert len(found) > 200
