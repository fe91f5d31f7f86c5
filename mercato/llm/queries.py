"""Jobs over a folder of corpus tables: each applies one operator, with
production settings, to its whole table and returns the full result.

Tables are Parquet: documents (doc_id, text, lang, source), embeddings (vec_id,
embedding), pages (page_id, url, html), benchmark (item_id, text), labels
(doc_id, quality, toxic) and conversations (conv_id, turn, role, text).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.benchmark_leaks import benchmark_matches
from mercato.llm.chat_format import format_conversations, loss_text, parse_conversation
from mercato.llm.line_overlaps import remove_shared_lines
from mercato.llm.main_text import extract_main_text
from mercato.llm.near_duplicates import near_duplicate_groups
from mercato.llm.near_vectors import near_vector_groups
from mercato.llm.quality import score_documents, train
from mercato.llm.repeated_passages import remove_repeated_passages
from mercato.llm.source_mixing import mix_sources
from mercato.llm.text_index import add_documents
from mercato.llm.token_lengths import length_histogram, limit_totals, token_counts
from mercato.session import ensure_checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unfit_labels(labels: DataFrame) -> DataFrame:
    """doc_id, rejected: low-quality or toxic by the labels."""
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after line deduplication."""
    return remove_shared_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines_removed")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links and component at a cosine of 0.95."""
    return near_vector_groups(_table(spark, folder, "embeddings"), cosine=0.95)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus token totals for every context limit."""
    return limit_totals(length_histogram(token_counts(_table(spark, folder, "documents"))))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with sources weighted by the square root of their size."""
    return mix_sources(_table(spark, folder, "documents"), exponent=0.5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component at a similarity of 0.85."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's evidence, site posteriors and verdict."""
    documents = _table(spark, folder, "documents")
    return score_documents(documents, train(documents, unfit_labels(_table(spark, folder, "labels"))))


def formatted_conversations(spark: SparkSession, folder: str, more_turns: DataFrame | None = None) -> DataFrame:
    """Digests of every formatted conversation, read back from the output.

    turns_sha256 covers role, line break, text, line break of each parsed turn;
    loss_sha256 all text under the loss mask.
    """
    turns = _table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    formatted = format_conversations(turns if more_turns is None else turns.unionByName(more_turns))
    read = formatted.select(
        "conv_id",
        parse_conversation(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    parsed = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(parsed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document without its repeated 50-byte strings."""
    found = remove_repeated_passages(_table(spark, folder, "documents"), window=50)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    found = extract_main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with its text, by a new
    index under the shared checkpoint folder."""
    index = f"{ensure_checkpoint_dir(spark)}/text-index-{uuid.uuid4().hex}"
    found = add_documents(_table(spark, folder, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
