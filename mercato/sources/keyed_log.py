"""Rows kept by key for jobs that get small batches of changes.

Every batch is written as a segment of its own, split into buckets of the key; no
older file is touched. To work off a batch, a job reads only the buckets that the
batch's keys fall into. Segments are merged four by four, the merged ones again, and
so on: a row is rewritten a number of times that grows with the logarithm of the
number of batches, and a reader meets few files.

Segments are named by the batches they cover, so writing a batch again replaces its
own segment only. Merged segments stay on the storage until its retention rule
removes them; readers skip them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import list_dir, path_exists

FAN_IN = 4


class KeyedLog:
    """The log under ``root`` for rows of ``schema`` with the column ``key``.

    ``merge`` turns the rows of neighbouring segments into those of their merged
    segment, for example by keeping the newest of each key; by default all stay.
    A new log gets ``buckets`` buckets and keeps that number for good.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        schema: T.StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        buckets: int = 16,
    ):
        made = [name for name in list_dir(spark, root) if name.startswith("buckets-")]
        folder = made[0] if made else f"buckets-{buckets}"
        self.spark, self.root, self.merge = spark, f"{root}/{folder}", merge
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.bucket = F.pmod(F.xxhash64(key), F.lit(int(folder.removeprefix("buckets-")))).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return [row[0] for row in rows.select(self.bucket).distinct().collect()]

    def segments(self, before: int | None = None, since: int = 0, below: int | None = None) -> list[str]:
        """Paths of the complete segments that together cover the batches from
        ``since`` to ``before`` (not included), each batch once; if given, only
        segments of fewer than ``below`` batches."""
        spans = []
        for name in list_dir(self.spark, self.root):
            first, last = map(int, name.removeprefix("batches=").split("-"))
            if first >= since and (before is None or last < before) and (below is None or last - first + 1 < below):
                spans.append((-last, first, name))
        found: list[str] = []
        covered = None
        for last, first, name in sorted(spans):
            if (covered is None or -last < covered) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append(f"{self.root}/{name}")
                covered = first
        return found

    def next_batch(self) -> int:
        """The number after the last written batch, for jobs that do not count theirs."""
        return max((int(path.rpartition("-")[2]) + 1 for path in self.segments()), default=0)

    def read(
        self, before: int | None = None, buckets: list[int] | None = None, since: int = 0, below: int | None = None
    ) -> DataFrame:
        """All rows of those segments, only from ``buckets`` if these are given."""
        paths = self.segments(before, since, below)
        if not paths or buckets == []:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        rows = self.spark.read.schema(stored).option("basePath", self.root).parquet(*paths)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return rows.select(*self.schema.names)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write batch number ``batch`` and merge the segments that it completes."""
        self._save(rows, batch, batch)
        span = 1
        while (batch + 1) % (span * FAN_IN) == 0:
            span *= FAN_IN
        if span > 1:
            # Written again after a failure, the batch may find its own merged segment: that one is outdated.
            parts = self.read(batch + 1, since=batch + 1 - span, below=span)
            self._save(self.merge(parts), batch + 1 - span, batch)

    def _save(self, rows: DataFrame, first: int, last: int) -> None:
        placed = rows.select(*self.schema.names, self.bucket.alias("bucket")).hint("rebalance", "bucket")
        placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/batches={first:09d}-{last:09d}")
