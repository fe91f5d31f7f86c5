"""Reading the landed tables and the raw text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato import schemas
from mercato.session import raw_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivered feed as text lines ``(file_name, line_no, line)``, to be parsed."""
    return spread(read_table(spark, folder, name).select("file_name", "line_no", "line"), "file_name", "line_no")


def spread(texts: DataFrame, *key: str) -> DataFrame:
    """``texts`` dealt out evenly by their ``key``, for rows that are costly to
    parse.

    A Parquet row group is read by one task, whatever its size, and moving a line
    costs a small part of parsing it. The number of partitions is the session's
    for shuffles and stays so: merged by their bytes, which are few, they would
    leave cores idle.
    """
    return texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read Silver records back under their declared schema."""
    return spark.read.schema(schemas.SILVER).parquet(path)


def read_rates(spark: SparkSession, folder: str, name: str = "fx_rates") -> DataFrame:
    return read_table(spark, folder, name).select(
        "currency", F.col("rate_to_usd").cast("decimal(12,6)").alias("rate_to_usd")
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files as ``(file_name, line_no, line)``.

    Only a line feed ends a line. ``file_name`` is the path relative to
    ``path``. Large files are read by several tasks. A first pass only counts the
    lines of every part of a file; these counts, added up in file order, give the
    lines their numbers as the second pass reads them. Lines are neither stored nor
    moved for it: both passes deal the listed files out to tasks in the same way, and
    what is sent to all tasks is one row per part.
    """
    root = raw_path(spark, path)
    located = F.col("_path")
    name = F.substr(located, F.locate(root, located) + len(root) + 1)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_part"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").alias("line"),
        )
    )
    parts = lines.groupBy("_path", "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "_path",
        "_part",
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    numbered = lines.join(F.broadcast(starts), ["_path", "_part"])
    return numbered.select("file_name", (F.col("_place") + F.col("_shift")).alias("line_no"), "line")
