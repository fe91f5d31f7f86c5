"""Hard negatives: for an anchor and each of its best positives, the best rows of
other labels that score almost as high as the positive.

Anchors are grouped into clusters of similar direction. A cluster's angle to a
candidate, less the cluster's own width, bounds the candidate's score with every
member. So the candidates are sorted by that bound once for the whole cluster, and
each member walks the list until the bound shows that nothing further on can be
among its best rows. Results are exact.

The work is a grid of tasks: bundles of anchor clusters against blocks of
candidates. Both have a bounded size, and the best rows of the blocks are merged.
Positives are found in a first pass; their scores limit the second.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import cut_lineage

BLOCK_ROWS = 1 << 16
BUNDLE_ANCHORS = 1 << 12
SAMPLE_ANCHORS = 10_000
_CHUNK = 2048
# Vectors that take part are shorter: percentages of their scores then fit a long.
_MOST_LENGTH = 2.0**28


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def _matrix(values: pa.ChunkedArray) -> np.ndarray:
    flat = values.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1)


def cluster_centres(vectors: np.ndarray, count: int, rounds: int = 5, seed: int = 7) -> np.ndarray:
    """Unit centres of `count` clusters of directions, by spherical k-means."""
    units = _unit(vectors)
    centres = units[np.random.default_rng(seed).choice(len(units), min(count, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        moved = _unit(sums)
        centres = np.where(np.abs(moved).sum(axis=1, keepdims=True) > 0, moved, centres)
    return centres


def score_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, a number that its score with any member, divided by
    the member's length, does not exceed."""
    lengths = np.linalg.norm(candidates, axis=1)
    centre = _unit(_unit(members).sum(axis=0, keepdims=True))[0]
    width = np.arccos(np.clip(_unit(members) @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(_unit(candidates) @ centre, -1, 1))
    return lengths * (np.cos(np.maximum(angles - width, 0)) + 1e-6)


def _best(found: list[np.ndarray], keep: int) -> list[np.ndarray]:
    """Of matches (request, score, id), the `keep` best of each request."""
    request, score, row = found
    order = np.lexsort((row, -score, request))
    request, score, row = request[order], score[order], row[order]
    starts = np.flatnonzero(np.diff(request, prepend=-1))
    place = np.arange(len(request)) - np.repeat(starts, np.diff(np.append(starts, len(request))))
    kept = place < keep
    return [request[kept], score[kept], row[kept]]


def walk_list(
    members: np.ndarray,
    candidates: np.ndarray,
    rows: np.ndarray,
    who: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    allowed: np.ndarray,
    keep: int,
) -> list[np.ndarray]:
    """The best matches (request, score, id) of one cluster in one block.

    Request r asks for the `keep` rows that score highest with member `who[r]`,
    ties by smaller id, among those that score from `low[r]` to `high[r]` and are
    `allowed` for that member (a matrix of members by candidates).
    """
    bounds = score_bounds(members, candidates)
    order = np.argsort(-bounds)
    lengths = np.linalg.norm(members, axis=1)[who]
    exact = np.abs(members).max() * np.abs(candidates).max() * members.shape[1] < 2.0**53
    kind = np.float64 if exact else np.int64
    members, candidates = members.astype(kind), candidates.astype(kind)
    found, least = [np.empty(0, np.int64)] * 3, low.copy()
    for start in range(0, len(order), _CHUNK):
        going = np.flatnonzero(bounds[order[start]] * lengths >= least)
        if not len(going):
            break
        chunk = order[start : start + _CHUNK]
        active, place = np.unique(who[going], return_inverse=True)
        scores = (members[active] @ candidates[chunk].T).astype(np.int64)[place]
        fitting = (scores >= least[going, None]) & (scores <= high[going, None]) & allowed[np.ix_(active, chunk)][place]
        request, column = np.nonzero(fitting)
        new = going[request], scores[request, column], rows[chunk[column]]
        found = _best([np.concatenate(pair) for pair in zip(found, new, strict=True)], keep)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(who)) == keep)
        least[full] = found[1][np.searchsorted(found[0], full, side="right") - 1]
    return found


def _task(anchors: pa.Table, candidates: pa.Table, keep: int, percent: int) -> pa.Table:
    """The best rows of one block for every anchor of one bundle: positives, or
    with known positive scores (`limits`) their negatives."""
    parts = []
    if len(anchors) and len(candidates):
        others, rows, labels = _matrix(candidates["value"]), candidates["id"].to_numpy(), candidates["label"].to_numpy()
        clusters = anchors["cluster"].to_numpy()
        for cluster in np.unique(clusters):
            group = anchors.filter(pa.array(clusters == cluster))
            ids, same = group["id"].to_numpy(), group["label"].to_numpy()[:, None] == labels
            if group["limits"].null_count:
                who, limits = np.arange(len(group)), np.full(len(group), 1 << 62)
                low, allowed = -limits, same & (ids[:, None] != rows)
            else:
                limits = group["limits"].combine_chunks()
                who = np.repeat(np.arange(len(group)), np.diff(limits.offsets.to_numpy()))
                limits = limits.flatten().to_numpy()
                low, allowed = -(-percent * limits // 100), ~same
            request, score, row = walk_list(_matrix(group["value"]), others, rows, who, low, limits, allowed, keep)
            parts.append((ids[who[request]], limits[request], score, row))
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * 4
    return pa.table(columns, ["anchor_id", "limit", "score", "id"])


def _best_rows(anchors: DataFrame, candidates: DataFrame, blocks: int, keep: int, percent: int = 0) -> DataFrame:
    """anchor_id, limit, score, id and rank of the best rows over all blocks."""
    bundles = max(1, math.ceil(anchors.count() / BUNDLE_ANCHORS))
    sizes = anchors.groupBy("cluster").agg(F.ceil(F.count("id") / BUNDLE_ANCHORS).alias("parts"))
    placed = anchors.join(F.broadcast(sizes), "cluster").withColumn(
        "bundle", F.pmod(F.xxhash64("cluster", F.pmod(F.xxhash64("id"), "parts")), F.lit(bundles))
    )
    placed = placed.withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    dealt = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    dealt = dealt.withColumn("bundle", F.expr(f"explode(sequence(0L, {bundles - 1}L))"))
    cell = ["bundle", "block"]
    tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        placed.repartition(tasks, *cell)
        .groupBy(*cell)
        .cogroup(dealt.repartition(tasks, *cell).groupBy(*cell))
        .applyInArrow(partial(_task, keep=keep, percent=percent), "anchor_id long, limit long, score long, id long")
    )
    best_first = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "id")
    return cut_lineage(found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= keep))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of the rows that `anchors` selects: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.

    A score is the inner product of two vectors whose components were multiplied
    by `scale` and rounded down, so scores are exact; ties go to the smaller id. An
    anchor's positives are its `positives` best other rows of the same label. A
    positive's negatives are the `negatives` best rows of other labels that score
    at least `least_percent` of the positive's score and no more than it.

    Rows take no part if their id, label or vector is null, if the vector is
    empty, holds a null or non-finite component, has another length than most (of
    equally frequent lengths, the longest counts) or is 2**28 long or longer
    after scaling. Of rows that repeat an id, the one with the smallest label,
    then vector, counts. Other columns are ignored.

    Cluster centres come from at most SAMPLE_ANCHORS anchors. They decide only how
    soon a list can be left, never the result.
    """
    value = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < _MOST_LENGTH))
    named = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    rows = named.groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_column).alias("label"), value.alias("value"))).alias("row"), F.max(anchors).alias("is_anchor")
    )
    length = F.aggregate("value", F.lit(0.0), lambda total, x: total + x * x)
    rows = cut_lineage(rows.select("id", "row.*", "is_anchor").where(length < _MOST_LENGTH**2))
    sizes = rows.groupBy(F.size("value").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("value") == (sizes["size"] if sizes else 0))
    count = rows.count()
    blocks = max(1, math.ceil(count / BLOCK_ROWS), math.ceil(math.sqrt(count) / 16))

    chosen = rows.where("is_anchor")
    sample = chosen.select("value").limit(SAMPLE_ANCHORS).toArrow()["value"]
    centres = cluster_centres(_matrix(sample), math.ceil(math.sqrt(len(sample)))) if len(sample) else np.empty((0, 1))

    def assigned(batches):
        for batch in batches:
            nearest = (_matrix(pa.chunked_array([batch["value"]])) @ centres.T).argmax(axis=1) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int64())], [*batch.schema.names, "cluster"])

    label = rows.schema["label"].dataType.simpleString()
    chosen = cut_lineage(
        chosen.select("id", "label", "value").mapInArrow(assigned, f"id long, label {label}, value array<double>, cluster long")
    )
    candidates = rows.select("id", "label", "value")
    best = _best_rows(chosen.withColumn("limits", F.lit(None).cast("array<long>")), candidates, blocks, positives)
    limits = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("limits"))
    found = _best_rows(chosen.join(limits, "id"), candidates, blocks, negatives, least_percent)
    pairs = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    hard = found.select(
        "anchor_id", F.col("limit").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return pairs.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
