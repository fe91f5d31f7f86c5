"""Near-duplicate vectors by Euclidean p-stable hashing.

Normalised vectors are projected on Gaussian directions, and each projection
is cut into steps of a fixed width. A table's key joins several such steps;
vectors that share a key in any table are candidates, and candidates are
compared by their exact cosine in double precision.

The number of projections per key follows from the number of vectors, so that
unrelated vectors rarely meet at any size; the number of tables follows from
that and from the recall wanted for pairs right at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.linking import candidate_groups, compare_groups, linked_rows
from mercato.llm.words import mix
from mercato.session import cut_lineage

STEP = 2.0
# How many unrelated vectors a vector meets on average. Well below 1, such meetings
# make no long chains, so what is compared grows with the vectors, not their pairs.
CHANCE_MEETINGS = 0.2


def same_step_probability(distance: float, step: float = STEP) -> float:
    """How likely two points at a Euclidean distance share a projection step."""
    r = step / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per key and number of tables for so many vectors."""
    near = same_step_probability(math.sqrt(2 - 2 * cosine))
    far = same_step_probability(math.sqrt(2))
    projections = 3
    while True:
        projections += 1
        tables = math.ceil(math.log(1 - recall) / math.log(1 - near**projections))
        if rows * tables * far**projections <= CHANCE_MEETINGS:
            return projections, tables


def _keys(batches: Iterator[pa.RecordBatch], projections: int, tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    plans: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        keys: list = [None] * len(batch)
        lengths = np.array([len(v) for v in batch["value"]])
        for length in np.unique(lengths):
            if length not in plans:
                random = np.random.default_rng([seed, length])
                plans[length] = (
                    random.standard_normal((length, tables * projections)),
                    random.uniform(0, STEP, tables * projections),
                )
            directions, offsets = plans[length]
            for rows in np.array_split(np.flatnonzero(lengths == length), 1 + len(batch) // 1000):
                if not len(rows):
                    continue
                vectors = np.array([batch["value"][int(row)].as_py() for row in rows])
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                steps = np.floor((vectors @ directions + offsets) / STEP).astype(np.int64).view(np.uint64)
                total = np.broadcast_to(np.arange(1, tables + 1, dtype=np.uint64) << np.uint64(16), (len(rows), tables))
                for i in range(projections):
                    total = mix(total ^ steps[:, i::projections])
                for row, found in zip(rows, total.view(np.int64), strict=True):
                    keys[row] = found
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])


def close_vectors(left: list, right: list | None, cosine: float) -> np.ndarray:
    """Which vectors have a cosine of at least `cosine`; vectors of different
    lengths have none."""

    def unit(vectors: list, length: int) -> np.ndarray:
        rows = np.array([v if len(v) == length else np.full(length, np.nan) for v in vectors], dtype=np.float64)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    others = left if right is None else right
    found = np.zeros((len(left), len(others)), dtype=bool)
    for length in {len(v) for v in left}:
        a = unit(left, length)
        found |= a @ (a if right is None else unit(others, length)).T >= cosine
    return found


def near_vector_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.95,
    recall: float = 0.999,
    seed: int = 7,
) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors are linked when their cosine is at least `cosine`; `recall` is the
    share of links found among pairs right at that cosine (closer pairs are
    found more often). `n_links` counts the other vectors linked directly,
    `component_id` is the smallest id reachable by links, and `kept` marks
    that vector. Vectors that are null, empty, zero or hold null or non-finite
    components have no links, nor have rows with a null id. Other columns are
    ignored.
    """
    value = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("value"))
    finite = F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("value", lambda x: x != 0) & F.col("id").isNotNull()
    distinct = cut_lineage(
        rows.where(usable).groupBy("value").agg(F.min("id").alias("id"), F.count("id").alias("weight"))
    )
    projections, tables = table_plan(distinct.count(), cosine, recall)
    keyed = distinct.select("id", "value").mapInArrow(
        partial(_keys, projections=projections, tables=tables, seed=seed), "id long, keys array<long>"
    )
    members = distinct.join(candidate_groups(keyed), "id")
    linked = linked_rows(compare_groups(members, partial(close_vectors, cosine=cosine)))
    classes = distinct.join(linked, "id", "left").select(
        "value",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    matched = rows.withColumn("value", F.when(usable, F.col("value"))).join(classes, "value", "left")
    component = F.coalesce("component_id", "id")
    return matched.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
