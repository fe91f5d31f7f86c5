"""Benchmark items inside documents, by size-partitioned MinHash containment.

A short item shares almost nothing with a long document by Jaccard similarity,
so documents are partitioned by size: one with up to 2**c word shingles is
sketched with 2**c bins, and keeps the smallest hash of each bin. About two
thirds of its shingles are such minima at any size, so an item that it contains
nearly always meets one, however long the document is. Items of a few shingles
could miss all of them, so those are looked up with every shingle. Each meeting
is then verified with the exact share of the item's shingles that the document
holds.

The items are looked up inside the tasks that read the documents, so no text is
shuffled. Items go out in slices of bounded size, each in a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import shingle_sets

SLICE_BYTES = 64 << 20
SMALL_ITEM = 20

_RESULT = "doc_id long, item_id long, item_shingles long, shared_shingles long, containment double"


def bin_minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted set; a hash's leading bits
    name its bin, and there is at least one bin per element."""
    if len(hashes) < 2:
        return hashes
    bins = hashes >> np.uint64(64 - (len(hashes) - 1).bit_length())
    return hashes[np.append(True, bins[1:] != bins[:-1])]


def _places(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the wanted hashes stand in a sorted set, for those it holds."""
    at = np.searchsorted(hashes, wanted)
    inside = at < len(hashes)
    return at[inside][hashes[at[inside]] == wanted[inside]]


class ItemIndex:
    """The shingle sets of a slice of items, searchable by shingle."""

    def __init__(self, rows: list[tuple[int, str | None]], size: int):
        self.ids = [item for item, _ in rows]
        self.sets = list(shingle_sets((text for _, text in rows), size))
        found = np.concatenate([np.empty(0, np.uint64), *self.sets])
        owners = np.repeat(np.arange(len(rows)), [len(held) for held in self.sets])
        order = np.argsort(found, kind="stable")
        self.owners = owners[order]
        self.hashes, first = np.unique(found[order], return_index=True)
        self.ends = np.append(first, len(found))
        small = [held for held in self.sets if len(held) < SMALL_ITEM]
        self.small = np.unique(np.concatenate([np.empty(0, np.uint64), *small]))

    def candidates(self, held: np.ndarray) -> np.ndarray:
        """The items that a document with these shingles may contain."""
        probes = np.union1d(bin_minima(held), self.small[_places(held, self.small)])
        owners = [self.owners[self.ends[i] : self.ends[i + 1]] for i in _places(probes, self.hashes)]
        return np.unique(np.concatenate(owners)) if owners else np.empty(0, dtype=int)


def _matches(batches: Iterator[pa.RecordBatch], index, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    items = index.value
    for batch in batches:
        found = []
        for key, held in zip(batch["id"], shingle_sets((text.as_py() for text in batch["text"]), size), strict=True):
            for item in items.candidates(held):
                wanted = items.sets[item]
                shared = int(np.isin(wanted, held, assume_unique=True).sum())
                if 100 * shared >= percent * len(wanted):
                    found.append((key.as_py(), items.ids[item], len(wanted), shared, shared / len(wanted)))
        columns = list(zip(*found, strict=True)) or [[]] * 5
        types = [pa.int64()] * 4 + [pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
            ["doc_id", "item_id", "item_shingles", "shared_shingles", "containment"],
        )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 80,
    shingle_words: int = 5,
) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    item_shingles, shared_shingles, containment.

    An item (item_id, text) is found when the document holds at least
    `percent` / 100 of its distinct word shingles. An item shorter than a
    shingle is found only in documents that consist of the same words. Null
    or empty texts match nothing. Repeated rows give repeated results. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + 2 * total // SLICE_BYTES
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = []
    for part in range(slices):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in rows], shingle_words))
        found.append(
            texts.mapInArrow(lambda batches, index=index: _matches(batches, index, shingle_words, percent), _RESULT)
        )
    return reduce(DataFrame.unionAll, found)
