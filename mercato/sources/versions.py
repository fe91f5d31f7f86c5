"""Published results in versions.

Every publication writes a new folder ``v=<number>`` under the same root and
touches no older one. A folder counts once Spark has marked it as complete. So
readers see the previous result or the new one, whole, even if a run is killed,
and a later process finds the newest. Old versions are never removed here: let the
storage's retention rule do that, no sooner than the longest reader needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.session import list_dir, path_exists


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name[2:]) for name in list_dir(spark, root) if name.startswith("v=") and name[2:].isdigit())


def next_version(spark: SparkSession, root: str) -> str:
    """Path of a new version under ``root``, to be written by one Spark write."""
    return f"{root}/v={max(_numbers(spark, root), default=0) + 1:06d}"


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``; None without one."""
    for number in reversed(_numbers(spark, root)):
        if path_exists(spark, f"{root}/v={number:06d}/_SUCCESS"):
            return f"{root}/v={number:06d}"
    return None


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make the catalog table ``name`` show the Parquet folder ``path``.

    An existing table of the same columns only changes its location, in one step
    of the catalog, so queries on it never find it missing or half written.
    """
    found = spark.read.parquet(path)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == found.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
