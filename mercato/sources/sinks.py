"""Sinks: Silver Parquet, the reject audit, relational tables and views.

A rerun or a retried attempt never duplicates output: tables are published in
versions, of which the newest counts, and the other sinks replace what lies at
their path. Output is a folder of part files written by all tasks in parallel,
never a single file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import schemas
from mercato.session import cut_lineage, list_dir
from mercato.sources.versions import next_version, point_table

# CSV options of the reject audit: every field quoted, quotes doubled, white
# space kept and only line feeds ending a row, so that commas, quotes, padding
# and carriage returns survive a read back.
AUDIT_CSV = {
    "lineSep": "\n",
    "header": "false",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def sink_nested_parquet(df: DataFrame, path: str) -> None:
    """Write Silver under its declared schema, replacing the last run."""
    df.select(*schemas.SILVER_COLUMNS).to(schemas.SILVER).write.mode("overwrite").parquet(path)


def sink_reject_audit(rejects: DataFrame, path: str) -> None:
    """Write rejects as headerless ``source,reason,raw`` CSV lines."""
    rejects.select("source", "reason", "raw").write.mode("overwrite").options(**AUDIT_CSV).csv(path)


def read_reject_audit(spark: SparkSession, path: str) -> DataFrame:
    """Read an audit back; ``raw`` is always filled, so no text is taken as
    NULL and an empty line reads back as ''."""
    return spark.read.schema(schemas.AUDIT).options(**AUDIT_CSV).option("nullValue", "\u0000").csv(path)


def materialize_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Publish ``df`` as the table ``name``, fully rebuilt: a new version under
    ``path``, to which the table is then pointed. Returns the published table."""
    version = next_version(df.sparkSession, path)
    df.write.parquet(version)
    return point_table(df.sparkSession, name, version)


def replace_days(df: DataFrame, path: str, column: str, wanted: Callable[[dt.date | None], bool]) -> None:
    """Replace the days of a Parquet folder partitioned by the date ``column``.

    ``df`` holds all rows of the ``wanted`` days and may be read from the same
    folder. Wanted days for which it has no rows are replaced by empty files;
    all other days stay as they were. Each day is replaced on its own, so a
    run that stopped half-way is mended by running it again.
    """
    spark = df.sparkSession
    # Gathered by day, so that a day gets few files however many tasks there are.
    rows = cut_lineage(df.hint("rebalance", column))
    filled = {row[0] for row in rows.select(column).distinct().collect()}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    for name in list_dir(spark, path):
        if name.startswith(f"{column}="):
            value = name.partition("=")[2]
            day = None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value)
            if wanted(day) and day not in filled:
                rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{name}")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the view ``name`` (lazy, recomputed on read)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def load_seed(rates: DataFrame, name: str, path: str) -> DataFrame:
    """Replace every row of the rates table with the seed rows, unchanged."""
    seed = rates.select(
        F.col("currency").cast("string").alias("currency"),
        F.col("rate_to_usd").cast("decimal(12,6)").alias("rate_to_usd"),
    )
    return materialize_table(seed, name, path)


def load_seed_csv(spark: SparkSession, csv_path: str, name: str, path: str) -> DataFrame:
    """Load a ``currency,rate_to_usd`` CSV seed with a header into ``name``."""
    seed = spark.read.schema(schemas.RATES).option("header", "true").csv(csv_path)
    return load_seed(seed, name, path)
