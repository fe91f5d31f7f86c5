"""Exact deduplication against a lasting index, compared with dictionaries."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from mercato.llm.text_index import add_documents

SCHEMA = "doc_id long, text string, digest string, kept int"


def _decisions(spark, rows, path):
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    found = add_documents(documents, str(path), buckets=4).collect()
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found), key=repr)


def _expected(rows, known):
    def key(text):
        return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()

    groups = defaultdict(list)
    for i, text in rows:
        groups[key(text)].append(i)
    for digest, ids in groups.items():
        known.setdefault(digest, min((i for i in ids if i is not None), default=None))
    return sorted(((i, known[key(t)], len(groups[key(t)]), i == known[key(t)], key(t)) for i, t in rows), key=repr)


def test_deliveries_are_matched_to_what_the_index_holds(spark, tmp_path):
    random = np.random.default_rng(1)
    texts = ["a b", "a  b", "a\tb ", "a b", "", None, " ", "\n\n", "é" * 50_000, "c"]
    known: dict = {}
    deliveries = [
        [(int(i), texts[k]) for i, k in zip(random.permutation(60) + start, random.integers(0, size, 60), strict=True)]
        for start, size in ((100, 6), (0, len(texts)))
    ]
    deliveries[1] += [(None, "only without id"), (None, "c"), (7, "twice"), (7, "twice")]
    for rows in deliveries:
        assert _decisions(spark, rows, tmp_path / "index") == _expected(rows, known)
    before = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/index/buckets-4").collect()), key=repr)
    assert len(before) == len(known)
    assert _decisions(spark, deliveries[1], tmp_path / "index") == _expected(deliveries[1], known)
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/index/buckets-4").collect()), key=repr) == before


def test_the_index_is_matched_without_moving_it(spark, tmp_path, capsys):
    _decisions(spark, [(1, "a")], tmp_path / "it's")
    from mercato.llm.text_index import open_index

    index = spark.table(open_index(spark, str(tmp_path / "it's")))
    new = spark.range(5).selectExpr("cast(cast(id as string) as binary) digest")
    new.join(index.hint("merge"), "digest", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_no_documents(spark, tmp_path):
    assert _decisions(spark, [], tmp_path / "index") == []
