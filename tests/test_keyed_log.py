"""Keyed logs and the streams on them: what a batch reads and writes follows the
batch, not the table."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from mercato.operators.nesting import one_row_per_key
from mercato.sources.keyed_log import KeyedLog

SCHEMA = "id string, batch long, value long"


def _newest(rows):
    return one_row_per_key(rows, "id", [F.desc("batch")])


def _files(root):
    return {str(path.relative_to(root)) for path in Path(root).rglob("part-*")}


def test_small_batches_touch_only_their_buckets(spark, tmp_path, capsys):
    log = KeyedLog(spark, str(tmp_path), "id", SCHEMA, _newest, buckets=8)
    everything = spark.range(1000).select(F.col("id").cast("string"), F.lit(0).cast("long").alias("batch"), F.col("id").alias("value"))
    log.write(everything, 0)
    expected = {str(i): i for i in range(1000)}
    for batch in range(1, 18):
        before = _files(tmp_path)
        keys = {str(batch): -batch, str(100 + batch): -batch}
        rows = spark.createDataFrame([(key, batch, value) for key, value in keys.items()], SCHEMA)
        log.write(rows, batch)
        expected |= keys
        written = [name for name in _files(tmp_path) - before if f"batches={batch:09d}-{batch:09d}" in name]
        assert len(written) <= 2 and before <= _files(tmp_path)
        buckets = log.buckets_of(rows)
        assert len(buckets) <= 2
    log.read(buckets=buckets).explain()
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ (=|IN)", capsys.readouterr().out)
    assert {row.id: row.value for row in _newest(log.read()).collect()} == expected
    assert [Path(path).name for path in log.segments()] == [
        "batches=000000017-000000017", "batches=000000016-000000016", "batches=000000000-000000015",
    ]
    assert {row.id: row.value for row in _newest(log.read(before=1)).collect()} == {str(i): i for i in range(1000)}


def test_a_batch_written_again_counts_once(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), "id", SCHEMA)
    assert log.read().count() == 0
    for batch, value in ((0, 1), (1, 1), (2, 1), (3, 1), (3, 2)):
        log.write(spark.createDataFrame([("a", batch, value)], SCHEMA), batch)
    reopened = KeyedLog(spark, str(tmp_path), "id", SCHEMA, buckets=99)
    assert sorted((row.batch, row.value) for row in reopened.read().collect()) == [(0, 1), (1, 1), (2, 1), (3, 2)]
    assert reopened.next_batch() == 4
