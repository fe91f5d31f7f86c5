"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mixed corpus over
its present share. A document appears Poisson(rate) times. The draw inverts the
Poisson distribution at a number hashed from the seed and the document id, so a
run repeats exactly, on any cluster, and documents need no coordination.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.marts import checked_broadcast
from mercato.session import cut_lineage


def uniform(seed: int, *columns: Column) -> Column:
    """A number in (0, 1) hashed from the seed and the columns."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def first_count(rate: float) -> int:
    """The smallest count that a draw can meet; 0 for rates up to 100."""
    return max(0, math.floor(rate - 10 * math.sqrt(rate)))


def poisson_steps(rate: float) -> list[float]:
    """The distribution function at `first_count` and on, until it rounds to one."""
    count = first_count(rate)
    chance, total, steps = math.exp((count and count * math.log(rate)) - rate - math.lgamma(count + 1)), 0.0, []
    while total < 1 - 2**-53 and (count <= rate or chance > 2**-60):
        total += chance
        steps.append(total)
        count += 1
        chance *= rate / count
    return steps


def source_rates(
    documents: DataFrame,
    source_column: str,
    size: Column,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    most_copies: float | None = None,
) -> DataFrame:
    """source, size, rate: how often to repeat each source's documents.

    `weights` gives target shares by source; sources it lacks get none. Without
    it, a source weighs its size to the power of `exponent`, which lifts small
    sources. The mixed corpus keeps the present total size. With
    `most_copies` no rate exceeds that; such sources miss their target, and the
    corpus shrinks.
    """
    sizes = documents.groupBy(F.col(source_column).cast("string").alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        weight = F.coalesce(F.create_map(*pairs)[F.coalesce("source", F.lit(""))], F.lit(0.0)) if pairs else F.lit(0.0)
    weighted = cut_lineage(sizes.withColumn("weight", weight.cast("double")))
    totals = weighted.agg(F.sum("size"), F.sum("weight")).first()
    target = F.col("weight") / (totals[1] or 1.0) * (totals[0] or 0.0)
    rate = F.when(F.col("size") > 0, target / F.col("size")).otherwise(F.lit(0.0))
    if most_copies is not None:
        rate = F.least(rate, F.lit(float(most_copies)))
    return weighted.select("source", "size", rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    most_copies: float | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """The documents repeated to the target weights, in random order, with
    `copy` numbering a document's copies from 0.

    Sizes are characters. A null source is a source of its own (weight '' in
    `weights`); null texts have no size. Rows that repeat an id get the same
    number of copies each. All other columns are kept; a column already called
    `copy` is replaced.
    """
    size = F.coalesce(F.length(F.col(text_column).cast("string")), F.lit(0))
    rates = source_rates(documents, source_column, size, weights, exponent, most_copies)
    steps = F.udf(lambda rate: (first_count(rate), poisson_steps(rate)), "__first int, __steps array<double>")
    steps_by_source = cut_lineage(rates.select(F.col("source").alias("__source"), steps("rate").alias("steps")).select("__source", "steps.*"))
    draw = uniform(seed, F.col(id_column))
    joined = documents.drop("copy").join(
        checked_broadcast(steps_by_source), F.col(source_column).cast("string").eqNullSafe(F.col("__source"))
    )
    count = F.col("__first") + F.size(F.filter("__steps", lambda step: step <= draw))
    copies = joined.withColumn("copy", F.explode(F.sequence(F.lit(0), count))).where(F.col("copy") < count)
    order = F.xxhash64(F.lit(seed + 1), F.col(id_column), "copy")
    mixed = copies.drop("__source", "__first", "__steps").withColumn("__order", order)
    return mixed.repartition("__order").sortWithinPartitions("__order").drop("__order")
