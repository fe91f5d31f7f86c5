"""From raw documents to a weighted training corpus.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its
result is written as Parquet before the next stage reads it. `folder` also
holds the tables `labels` and `benchmark`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.benchmark_leaks import benchmark_matches
from mercato.llm.line_overlaps import remove_shared_lines
from mercato.llm.near_duplicates import near_duplicate_groups
from mercato.llm.quality import score_documents, train
from mercato.llm.queries import unfit_labels
from mercato.llm.source_mixing import mix_sources
from mercato.session import cut_lineage, ensure_checkpoint_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """With `__key`, which names one text: the id, or for further texts under
    the same id a large number of their own; null for a null id."""
    version = F.xxhash64(F.col("text").cast("string"))
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(version).alias("__first"), F.max(version).alias("last"))
    several = cut_lineage(texts.where("__first < last").drop("last"))
    key = F.col("doc_id").cast("long")
    if several.isEmpty():
        return docs.withColumn("__key", key)
    own = F.shiftrightunsigned(F.xxhash64("doc_id", version), 2) + F.lit(1 << 62)
    key = F.when(version != F.col("__first"), own).otherwise(key)
    return docs.join(several, "doc_id", "left").select(*docs.columns, key.alias("__key"))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose key is not in `gone`; a null key never is."""
    return docs.join(gone.select("__key").distinct(), "__key", "left_anti").drop("__key")


def drop_unfit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop low-quality and toxic documents."""
    model = train(docs, unfit_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    docs = _keyed(docs)
    return _without(docs, score_documents(docs, model, id_column="__key").where("rejected"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete line blocks that an earlier document holds. Documents of which no
    text is left go; `n_chars` follows the text."""
    found = remove_shared_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & (F.trim("text") == "")
    changed = F.when(F.col("n_lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", changed).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each
    repeated id and text."""
    docs = _keyed(docs)
    found = near_duplicate_groups(docs, id_column="__key").where("__key is not null").groupBy("__key")
    found = cut_lineage(found.agg(F.min("kept").alias("kept"), F.count("kept").alias("rows")).where("not kept or rows > 1"))
    repeated = found.where("kept").select("__key")
    single = _without(docs, found)
    if repeated.isEmpty():
        return single
    return single.unionAll(docs.join(repeated, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _keyed(docs)
    found = benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column="__key")
    return _without(docs, found.select(F.col("doc_id").alias("__key")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents to the target source weights, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", drop_unfit),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`. Stage results lie in a
    new folder under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
