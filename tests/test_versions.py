"""Publishing in versions: killed writes, later processes and failed runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.plans import modelling
from mercato.sources.sinks import materialize_table
from mercato.sources.versions import newest_version, next_version, point_table
from tests.conftest import data_root


def test_a_write_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    root = str(tmp_path / "it's here")
    materialize_table(spark.range(5), "numbers", root)
    reader = spark.table("numbers")
    failing = spark.range(50).select(F.when(F.col("id") < 49, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        materialize_table(failing, "numbers", root)
    assert spark.table("numbers").count() == 5
    assert newest_version(spark, root).endswith("v=000001")
    assert materialize_table(spark.range(7), "numbers", root).count() == 7
    assert reader.count() == 5
    spark.sql("DROP TABLE numbers")
    assert point_table(spark, "numbers", newest_version(spark, root)).count() == 7
    assert materialize_table(spark.range(3).toDF("other"), "numbers", root).columns == ["other"]
    assert len({next_version(spark, root), next_version(spark, root)}) == 1


def test_a_failed_run_is_marked_for_later_processes(spark, tmp_path):
    path = str(tmp_path / "checks")
    assert modelling.last_run_failed(spark, path) is None
    for passed in ([True, False], [True, True]):
        results = spark.createDataFrame([(p,) for p in passed], "passed boolean")
        assert {row.run_failed for row in modelling.record_checks(results, path).collect()} == {not all(passed)}
        assert modelling.last_run_failed(spark, path) == (not all(passed))


def test_the_check_suite_leaves_its_mark(spark, tmp_path):
    results = modelling.check_suite(spark, str(data_root() / "sf0.001"), out=str(tmp_path)).collect()
    assert len(results) == 18
    assert modelling.last_run_failed(spark, f"{tmp_path}/check_results") == any(not row.passed for row in results)
