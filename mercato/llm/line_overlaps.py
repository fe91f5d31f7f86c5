"""Line-level deduplication by pairwise alignment.

1. Every line gets a fingerprint; documents become short number sequences.
2. From each line on, and up to each line, the shortest run of neighbouring lines
   that holds enough text for a block becomes a key. A document is paired with the
   first holder (smallest id) of each of its keys. So every line of a repeated
   block is in a key of some pair, and a key never makes more pairs than it has
   holders, however many those are.
3. Each pair is aligned with a patience diff: lines that occur once in both
   are matched in their longest common order, and matches grow over equal
   neighbours. Where no line is unique, the largest common run is matched.
4. Aligned common blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.linking import join_frequent
from mercato.llm.words import rolling_sums, span_hashes
from mercato.session import cut_lineage


def _longest_rise(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence of distinct values."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [value], [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def largest_common_run(a: list[int], b: list[int], sizes: list[int]) -> tuple[int, int, int]:
    """Start in a, start in b and length of the equal run with the largest sum
    of `sizes` (by position in a), in linear time by a suffix automaton of b."""
    following: list[dict[int, int]] = [{}]
    shorter, lengths, ends = [-1], [0], [-1]
    last = 0
    for j, line in enumerate(b):
        state, last = last, len(following)
        following.append({})
        shorter.append(0)
        lengths.append(j + 1)
        ends.append(j)
        while state >= 0 and line not in following[state]:
            following[state][line] = last
            state = shorter[state]
        if state >= 0:
            after = following[state][line]
            if lengths[after] > lengths[state] + 1:
                copy = len(following)
                following.append(dict(following[after]))
                shorter.append(shorter[after])
                lengths.append(lengths[state] + 1)
                ends.append(ends[after])
                while state >= 0 and following[state].get(line) == after:
                    following[state][line] = copy
                    state = shorter[state]
                shorter[after] = after = copy
            shorter[last] = after
    totals = [0, *accumulate(sizes)]
    best, largest = (0, 0, 0), 0
    state = length = 0
    for i, line in enumerate(a, 1):
        while state and line not in following[state]:
            state = shorter[state]
            length = lengths[state]
        if line in following[state]:
            state, length = following[state][line], length + 1
        if totals[i] - totals[i - length] > largest:
            largest = totals[i] - totals[i - length]
            best = i - length, ends[state] + 1 - length, length
    return best


def patience_matches(
    a: list[int], b: list[int], sizes: list[int] | None = None, least_size: int = 1
) -> list[tuple[int, int]]:
    """Positions (i, j) of aligned equal lines, in order.

    `sizes` are those of a's lines, 1 each by default. In ranges without a
    unique common line, runs smaller than `least_size` are left out.
    """
    sizes = sizes or [1] * len(a)
    matches = []
    open_ranges = [(0, len(a), 0, len(b))]
    while open_ranges:
        a0, a1, b0, b1 = open_ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {line: j for j, line in enumerate(b[b0:b1], b0) if in_b[line] == 1}
        anchors = [(i, places[line]) for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 and line in places]
        kept = [anchors[i] for i in _longest_rise([j for _, j in anchors])]
        if not kept and sum(sizes[i] for i in range(a0, a1) if a[i] in in_b) >= least_size:
            i, j, length = largest_common_run(a[a0:a1], b[b0:b1], sizes[a0:a1])
            if sum(sizes[a0 + i : a0 + i + length]) >= least_size:
                kept = [(a0 + i + k, b0 + j + k) for k in range(length)]
        if kept:
            matches.extend(kept)
            sides = [(a0 - 1, b0 - 1), *kept, (a1, b1)]
            open_ranges.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(sides, sides[1:], strict=False))
    return sorted(matches)


def common_blocks(
    later: list[int], earlier: list[int], sizes: list[int], least_characters: int
) -> list[int]:
    """Positions of the later document's lines in aligned blocks that hold at
    least so many characters."""
    found: list[int] = []
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_matches(later, earlier, sizes, least_characters), (-1, -1)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(sizes[k] for k in block) >= least_characters:
                found.extend(block)
            block = []
        block.append(i)
        last = (i, j)
    return found


def block_keys(lines: np.ndarray, sizes: np.ndarray, ends: np.ndarray, characters: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the shortest runs of lines that hold at least so many characters:
    those that start with a line and those that end with one, without empty
    lines at their ends. `ends` says where each document's lines end. Returns the
    document's number and the key of every run."""
    total = np.append(0, np.cumsum(sizes, dtype=np.int64))
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    filled = np.flatnonzero(sizes)
    first = np.append(0, ends)[document[filled]]
    after = np.searchsorted(total, total[filled] + characters)
    before = np.searchsorted(total, total[filled + 1] - characters, side="right") - 1
    forward, backward = after <= ends[document[filled]], before >= first
    starts = np.concatenate([filled[forward], before[backward]])
    stops = np.concatenate([after[forward], filled[backward] + 1])
    keys = span_hashes(rolling_sums(lines.view(np.uint64)), starts, stops).view(np.int64)
    return document[starts], keys


def _keyed(batches: Iterator[pa.RecordBatch], characters: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            ends = np.cumsum(batch["lines"].value_lengths().to_numpy())
            lines, sizes = (batch[name].flatten().to_numpy() for name in ("lines", "sizes"))
            found = pd.DataFrame(dict(zip(("row", "key"), block_keys(lines, sizes, ends, characters), strict=True))).drop_duplicates()
            ids = batch["id"].take(pa.array(found["row"].to_numpy()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found["key"].to_numpy())], ["id", "key"])


def _kept_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many lines go, and the runs of lines that stay: start (from 1) and length."""
    for batch in batches:
        counts, kept = [], []
        for row in range(len(batch)):
            gone = sorted(batch["gone"][row].as_py())
            sides = zip([-1, *gone], [*gone, batch["n"][row].as_py()], strict=True)
            counts.append(len(gone))
            kept.append([{"start": a + 2, "length": b - a - 1} for a, b in sides if b > a + 1])
        runs = pa.array(kept, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))
        names = ["__id", "__version", "__gone", "__kept"]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], pa.array(counts, pa.int32()), runs], names)


def remove_shared_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_characters: int = 50,
) -> DataFrame:
    """The documents with repeated line blocks deleted from `text_column`, all
    other columns as they were, and `n_lines_removed` (in place of a column of
    that name).

    Only aligned blocks of at least `block_characters` are deleted, and only
    from the document with the larger id. How many documents hold a block makes
    no difference. Null texts stay null, and rows with a null id stay as they
    are. Rows that repeat an id and its text are treated alike; of different
    texts under one id, one is compared and the others stay as they are.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    split = F.split("text", "\n", -1)
    sequences = (
        F.transform(split, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(split, lambda line: F.length(line)).alias("sizes"),
    )
    lines = cut_lineage(
        texts.where("id is not null and text is not null")
        .select("id", F.struct(F.xxhash64("text").alias("version"), *sequences).alias("held"))
        .groupBy("id")
        .agg(F.min("held").alias("held"))
        .select("id", "held.*")
    )
    held = cut_lineage(
        lines.select("id", "lines", "sizes").mapInArrow(partial(_keyed, characters=block_characters), "id long, key long")
    )
    holders = held.groupBy("key").agg(F.min("id").alias("first"), F.count("id").alias("holders")).where("holders > 1")
    pairs = join_frequent(held, holders, "key").where("first < id").select("id", "first").distinct()
    earlier = lines.select(F.col("id").alias("first"), F.col("lines").alias("earlier"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name] for name in ("lines", "earlier", "sizes")]
            rows = ([column[row].as_py() for column in columns] for row in range(len(batch)))
            gone = pa.array([common_blocks(*row, block_characters) for row in rows], pa.list_(pa.int32()))
            counts = batch["lines"].value_lengths()
            yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], counts, gone], ["id", "version", "n", "gone"])

    aligned = pairs.join(earlier, "first").join(lines, "id")
    kept = (
        aligned.select("id", "version", "lines", "earlier", "sizes")
        .mapInArrow(align, "id long, version long, n int, gone array<int>")
        .select("id", "version", "n", F.explode("gone").alias("line"))
        .groupBy("id", "version")
        .agg(F.max("n").alias("n"), F.collect_set("line").alias("gone"))
        .mapInArrow(_kept_runs, "__id long, __version long, __gone int, __kept array<struct<start:int,length:int>>")
    )
    version = F.xxhash64(F.col(text_column).cast("string"))
    key = (F.col(id_column).cast("long") == F.col("__id")) & (version == F.col("__version"))
    names = [name for name in documents.columns if name != "n_lines_removed"]
    joined = documents.select(*(F.col(f"`{name}`") for name in names)).join(kept, key, "left")
    # An array of one element holds the lines, so that a text is split only once.
    rewritten = F.transform(
        F.array(F.split(F.col(text_column).cast("string"), "\n", -1)),
        lambda lines: F.array_join(
            F.transform("__kept", lambda run: F.array_join(F.slice(lines, run.start, run.length), "\n")), "\n"
        ),
    )[0]
    text = F.when(F.col("__kept").isNull(), F.col(text_column).cast("string")).otherwise(rewritten)
    return joined.select(
        *(text.alias(name) if name == text_column else F.col(f"`{name}`") for name in names),
        F.coalesce("__gone", F.lit(0)).alias("n_lines_removed"),
    )
