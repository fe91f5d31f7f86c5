"""Near-duplicate documents by similarity sketches of their word shingles.

1. Every document becomes its set of five-word shingles and a fast similarity
   sketch (`similarity_sketch`); bands of sketch bins are the hash keys.
2. Documents with equal sets are collapsed to the one with the smallest id.
3. Chains of shared keys form candidate groups. The full shingle sets of each
   group are compared exactly, in blocks.
4. Links between sets form connected components.

With 20 bands of 5 bins a pair at a similarity of 0.85 shares a key with a
probability of 0.99999; pairs of one candidate group are compared even if they
share none. Task memory is bounded by the sets of 1,024 documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.linking import candidate_groups, compare_groups, linked_rows
from mercato.llm.similarity_sketch import band_keys, sketch
from mercato.llm.words import mix, shingle_sets
from mercato.session import cut_lineage

_COLUMNS = 4096


def _signed(batches: Iterator[pa.RecordBatch], size: int, bins: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, sums, mixed, keys = [], [], [], []
        for found in shingle_sets((text.as_py() for text in batch["text"]), size):
            counts.append(len(found))
            sums.append(found.sum(dtype=np.uint64))
            mixed.append(mix(found).sum(dtype=np.uint64))
            keys.append(band_keys(sketch(found, bins), bands).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["version"], pa.array(counts, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
             pa.array(np.array(mixed, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "version", "n_shingles", "set_sum", "set_mixed", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [found.view(np.int64) for found in shingle_sets((text.as_py() for text in batch["text"]), size)]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["group_id"], batch["weight"], pa.array(sets, pa.list_(pa.int64()))],
            ["id", "group_id", "weight", "value"],
        )


def similar_sets(left: list, right: list | None, percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least `percent` / 100."""
    sets = left + (right or [])
    sizes = np.array([len(found) for found in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[shared[columns]]
    columns = (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    split = len(left)
    both = np.zeros((split, len(sets) - split if right else split))
    for first in range(0, int(shared.sum()), _COLUMNS):
        start, end = np.searchsorted(columns, [first, first + _COLUMNS])
        held = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        held[rows[start:end], columns[start:end] - first] = 1
        both += held[:split] @ (held[split:] if right else held).T
    total = sizes[:split, None] + (sizes[split:] if right else sizes)[None, :] - both
    return 100 * both >= percent * total


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 80,
    shingle_words: int = 5,
    bins: int = 100,
    bands: int = 20,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept, n_links.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least `percent` / 100. `component_id` is the smallest id reachable by
    links, and `kept` marks that document. Texts that are null or hold no word
    have an empty set and no links. Rows with a null id are linked with
    nothing and kept. Rows that repeat an id count as copies if their texts
    agree, and else each text has links of its own. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    signed = cut_lineage(
        texts.mapInArrow(
            partial(_signed, size=shingle_words, bins=bins, bands=bands),
            "id long, version long, n_shingles long, set_sum long, set_mixed long, keys array<long>",
        )
    )
    set_key = ["n_shingles", "set_sum", "set_mixed"]
    distinct = cut_lineage(
        signed.where("n_shingles > 0 and id is not null")
        .groupBy(set_key)
        .agg(F.min(F.struct("id", "version", "keys")).alias("first"), F.count("id").alias("weight"))
        .select(*set_key, "first.id", "first.version", "first.keys", "weight")
    )
    groups = candidate_groups(distinct.select("id", "keys"))
    wanted = groups.join(distinct.select("id", "version", "weight"), "id")
    members = texts.dropDuplicates(["id", "version"]).join(wanted, ["id", "version"])
    sets = members.mapInArrow(
        partial(_sets, size=shingle_words), "id long, group_id long, weight long, value array<long>"
    )
    linked = linked_rows(compare_groups(sets, partial(similar_sets, percent=percent)))
    classes = distinct.select(*set_key, "id", "weight").join(linked, "id", "left").select(
        *set_key,
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return signed.drop("keys", "version").join(classes, set_key, "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
    )
