"""Exact deduplication against a lasting index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest,
with the id of the document that brought each text. A delivery of documents is
reduced to one row per text and matched to the index by a sort-merge anti join,
which moves no row of the index; what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.linking import join_frequent
from mercato.session import cut_lineage, list_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which every run of white space (the space and the
    ASCII controls 9 to 13) counts as one space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Name of the table (digest, first_id) over the index at `path`, which is
    made if there is none.

    A new index gets `buckets` buckets, by default as many as the session has
    shuffle partitions, and keeps that number for good.
    """
    made = [name for name in list_dir(spark, path) if name.startswith("buckets-")]
    folder = made[0] if made else f"buckets-{buckets or spark.conf.get('spark.sql.shuffle.partitions')}"
    location = f"{path}/{folder}"
    name = f"text_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, first_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {folder.removeprefix('buckets-')} BUCKETS LOCATION '{quoted}'"
    )
    spark.catalog.refreshTable(name)
    return name


def add_documents(
    documents: DataFrame,
    index_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    buckets: int | None = None,
) -> DataFrame:
    """Add a delivery of documents to the index at `index_path` and say which
    of them stay: one row per document with its id, keep_id, group_size, kept
    and digest.

    Documents are equal when their `text_digest` is. The one that stays is the
    one the index already names, or else the delivery's smallest id; `keep_id`
    is its id. `group_size` counts the delivery's documents with that text.
    Adding a delivery again changes neither the index nor the result. Null and
    empty texts are equal. Rows with a null id stay only if no row with an id
    has their text, and rows that repeat an id and text are kept or dropped
    together. Other columns are ignored.
    """
    spark = documents.sparkSession
    index = open_index(spark, index_path, buckets)
    rows = cut_lineage(
        documents.select(F.col(id_column).cast("long").alias("id"), text_digest(F.col(text_column)).alias("digest"))
    )
    texts = cut_lineage(rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("digest").alias("holders")))
    new = texts.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", "first_id").write.insertInto(index)

    known = spark.table(index).groupBy("digest").agg(F.min("first_id").alias("keep_id"))
    owners = cut_lineage(texts.drop("first_id").join(known.hint("merge"), "digest"))
    return join_frequent(rows, owners, "digest").select(
        F.col("id").alias(id_column),
        "keep_id",
        F.col("holders").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )
