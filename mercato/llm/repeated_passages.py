"""Byte strings of a fixed length that repeat across documents, by a
depth-limited radix sort of the suffixes.

Suffixes are ordered only as far as the threshold length, most significant
digits first, and only groups that several documents share go on to the next
pass. A digit stands for many neighbouring suffixes at once: the digit of a
50-byte window at depth k is the smallest hash among its k-byte substrings, so
equal windows have equal digits and about 18 neighbours share one.

* Pass 1 (16 bytes) also compares the whole context of a run of windows with
  one digit. Inside a long repeat contexts are equal, and that settles them.
* Pass 2 (33 bytes) and pass 3 (the full window) see only windows whose digit
  occurs elsewhere with another context: the edges of repeats and chance hits.

The texts are dealt by id once, compressed; the passes read that same exchange
again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.words import BLOCK_BYTES, byte_sums, span_hashes

_OPEN = np.uint64(1)
_SELECTING = np.uint64(0xFFFFFFFFFFFF0000)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == width else np.minimum(values[: span - width], values[width - span :])


def blocks(data: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of `data` with their offsets; every window lies in one piece."""
    for start in range(0, max(len(data) - window + 1, 0), BLOCK_BYTES):
        yield start, data[start : start + BLOCK_BYTES + window - 1]


def digits(sums: np.ndarray, depth: int, window: int) -> np.ndarray:
    """The digit of every window at a depth, from the text's rolling sums.

    Digits above the last pass only select, so 48 bits do: a chance match costs
    a little work. (They are the upper bits: in a shuffled row the zeros then lie
    beside those of the id and compress away.) At the full depth all 64 count.
    """
    starts = np.arange(len(sums) - depth)
    found = sliding_minimum(span_hashes(sums, starts, starts + depth), window - depth + 1)
    return found if depth == window else found & _SELECTING


def contexts(sums: np.ndarray, depth: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one digit: digit, context fingerprint (56 bits, the
    lowest clear) and number of windows."""
    found = digits(sums, depth, window)
    starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
    ends = np.append(starts[1:], len(found))
    return found[starts], (span_hashes(sums, starts, ends - 1 + window) >> np.uint64(8)) & ~_OPEN, ends - starts


def _first_pass(batches: Iterator[pa.RecordBatch], depth: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, found, size = [], [], [], 0
        for key, text in zip(batch["id"].to_numpy(zero_copy_only=False), batch["text"], strict=True):
            for _, piece in blocks(text.as_py(), window):
                digit, context, _ = contexts(byte_sums(piece), depth, window)
                context, first = np.unique(context, return_index=True)
                digit = digit[first]
                ids.append(np.full(len(digit), key))
                keys.append(digit)
                found.append(context)
                size += len(digit)
            if size > 1 << 18:
                yield _rows(ids, keys, found)
                ids, keys, found, size = [], [], [], 0
        if size:
            yield _rows(ids, keys, found)


def _rows(ids: list, keys: list, found: list) -> pa.RecordBatch:
    columns = [np.concatenate(ids), np.concatenate(keys).view(np.int64), np.concatenate(found).view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["id", "digit", "context"])


def _as_set(values: np.ndarray | None) -> np.ndarray:
    return np.empty(0, np.uint64) if values is None else np.asarray(values, dtype=np.int64).view(np.uint64)


def _open_windows(sums: np.ndarray, known: np.ndarray, depth: int, window: int) -> np.ndarray:
    """Which windows pass 1 left to the later passes."""
    _, context, counts = contexts(sums, depth, window)
    return np.repeat(np.isin(context | _OPEN, known), counts)


def _second_digits(text: bytes, known: np.ndarray | None, depths: tuple[int, int], window: int) -> np.ndarray:
    found, known = [np.empty(0, np.uint64)], _as_set(known)
    if (known & _OPEN).any():
        for _, piece in blocks(text, window):
            sums = byte_sums(piece)
            found.append(digits(sums, depths[1], window)[_open_windows(sums, known, depths[0], window)])
    return np.unique(np.concatenate(found)).view(np.int64)


def _last_digits(
    text: bytes, known: np.ndarray | None, shared: np.ndarray | None, depths: tuple[int, int], window: int
) -> np.ndarray:
    found = [np.empty(0, np.uint64)]
    if shared is not None:
        for _, piece in blocks(text, window):
            sums = byte_sums(piece)
            left = _open_windows(sums, _as_set(known), depths[0], window)
            left &= np.isin(digits(sums, depths[1], window), _as_set(shared))
            found.append(digits(sums, window, window)[left])
    return np.unique(np.concatenate(found)).view(np.int64)


def _cut(
    text: bytes, known: np.ndarray | None, repeated: np.ndarray | None, depth: int, window: int
) -> tuple[int, bytes, list[list[int]]]:
    """The number of bytes, those that stay and the removed runs."""
    if known is None:
        return len(text), text, []
    known, repeated = _as_set(known), _as_set(repeated)
    edge = np.zeros(len(text) + 1, dtype=np.int32)
    for offset, piece in blocks(text, window):
        sums = byte_sums(piece)
        _, context, counts = contexts(sums, depth, window)
        found = np.repeat(np.isin(context, known), counts)
        if len(repeated):
            found |= np.isin(digits(sums, window, window), repeated)
        starts = np.flatnonzero(found) + offset
        edge[starts] += 1
        edge[starts + window] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    sides = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return len(text), np.frombuffer(text, np.uint8)[~gone].tobytes(), sides.tolist()


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 50,
    depths: tuple[int, int] = (16, 33),
) -> DataFrame:
    """One row per document: id, n_bytes, kept (binary), removed (spans).

    Removes every byte covered by a `window`-byte string that also starts in a
    document with a smaller id. Strings are judged on the texts as given, as
    UTF-8 bytes, and never cross documents. `kept` holds the remaining bytes
    and `removed` the maximal removed runs as [start, end). A null text counts
    as empty. Rows with a null id lose nothing and take nothing from others;
    rows with equal ids take nothing from each other. Other columns are
    ignored.
    """

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        return text.map(zstandard.ZstdCompressor().compress)

    def unpacked(text: pd.Series) -> Iterator[bytes]:
        return map(zstandard.ZstdDecompressor().decompress, text)

    @F.pandas_udf("array<long>")
    def second_digits(text: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([_second_digits(*row, depths, window) for row in zip(unpacked(text), known, strict=True)])

    @F.pandas_udf("array<long>")
    def last_digits(text: pd.Series, known: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([_last_digits(*row, depths, window) for row in zip(unpacked(text), known, shared, strict=True)])

    @F.pandas_udf("n_bytes long, kept binary, removed array<array<long>>")
    def cut(text: pd.Series, known: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = [_cut(*row, depths[0], window) for row in zip(unpacked(text), known, repeated, strict=True)]
        return pd.DataFrame(rows, columns=["n_bytes", "kept", "removed"])

    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column).cast("string").cast("binary"), F.lit(b"")).alias("text"),
    )
    first = (
        texts.where("id is not null")
        .mapInArrow(partial(_first_pass, depth=depths[0], window=window), "id long, digit long, context long")
        .repartition("digit")
    )
    same_digit, same_context = Window.partitionBy("digit"), Window.partitionBy("digit", "context")
    states = first.select(
        "id",
        "context",
        F.min("id").over(same_context).alias("holder"),
        (F.min("id").over(same_digit) != F.max("id").over(same_digit)).alias("documents_differ"),
        (F.min("context").over(same_digit) != F.max("context").over(same_digit)).alias("contexts_differ"),
    )
    repeated_context, left_open = F.col("holder") < F.col("id"), F.expr("documents_differ and contexts_differ")
    known = (
        states.where(repeated_context | left_open)
        .select("id", F.when(repeated_context, F.col("context")).otherwise(F.col("context").bitwiseOR(1)).alias("mark"))
        .groupBy("id")
        .agg(F.collect_set("mark").alias("known"))
    )
    marked = texts.select("id", packed("text").alias("text")).join(known, "id", "left")

    def shared(found: DataFrame, is_shared: Column, name: str) -> DataFrame:
        rows = found.select("id", "digit").withColumns(
            {"least": F.min("id").over(same_digit), "most": F.max("id").over(same_digit)}
        )
        return rows.where(is_shared).groupBy("id").agg(F.collect_set("digit").alias(name))

    second = marked.select("id", F.explode(second_digits("text", "known")).alias("digit"))
    deeper = marked.join(shared(second, F.expr("least < most"), "shared"), "id", "left")
    last = deeper.select("id", F.explode(last_digits("text", "known", "shared")).alias("digit"))
    return (
        marked.join(shared(last, F.expr("least < id"), "repeated"), "id", "left")
        .select(F.col("id").alias(id_column), cut("text", "known", "repeated").alias("cut"))
        .select(id_column, "cut.*")
    )
