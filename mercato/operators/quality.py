"""Data-quality checks. Each check returns its violating rows; no rows means
the check passes. ``check_suite`` evaluates a list of checks in a few
grouped passes and reports ``failures`` per check without raising."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import ratio_round
from mercato.operators.marts import join_rates, usable_rate


def check_not_null(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is NULL; an empty string passes."""
    return df.where(F.col(column).isNull()).select(*(keep or [column]))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values with their row counts ``(value, n)``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row counts."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def amount_usd_10(raw_amount: Column, rate: Column) -> Column:
    return ratio_round(raw_amount, usable_rate(rate), 10, precision=28)


def check_usd_positive(lifecycle: DataFrame, rates: DataFrame) -> DataFrame:
    """Transactions whose USD amount is NULL or not positive: exposes
    currencies without a usable rate."""
    joined = join_rates(lifecycle, rates)
    usd = joined.select(
        "transaction_id",
        "raw_amount",
        "currency",
        amount_usd_10(F.col("raw_amount"), F.col("rate_to_usd")).alias("amount_usd"),
    )
    return usd.where(F.col("amount_usd").isNull() | (F.col("amount_usd") <= 0))


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique, accepted_values or
    amount_usd_positive."""

    model: str
    kind: str
    column: str
    values: tuple[str, ...] = ()


def _row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


def check_suite(
    models: dict[str, DataFrame], checks: Sequence[Check], rates: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate every check; one row per check with ``failures`` and
    ``passed``. All not-null, accepted-value and USD checks of a model share
    one aggregation pass; each unique check is one grouped count. With columns
    ``by``, which all models must have, every group of rows is checked alone."""
    parts: list[DataFrame] = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        if any(c.kind == "amount_usd_positive" for c in mine):
            joined = join_rates(df, rates)
            df = joined.withColumn("amount_usd", amount_usd_10(F.col("raw_amount"), F.col("rate_to_usd")))
        aggs = []
        for c in mine:
            if c.kind == "not_null":
                aggs.append(_row(c, F.count_if(F.col(c.column).isNull())))
            elif c.kind == "accepted_values":
                bad = F.when(F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values)), F.col(c.column))
                aggs.append(_row(c, F.count_distinct(bad)))
            elif c.kind == "amount_usd_positive":
                aggs.append(_row(c, F.count_if(F.col(c.column).isNull() | (F.col(c.column) <= 0))))
        if aggs:
            parts.append(df.groupBy(*by).agg(F.array(*aggs).alias("r")).select(*by, F.inline("r")))
        for c in mine:
            if c.kind == "unique":
                counts = df.groupBy(*by, F.col(c.column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                repeated = F.count_if(F.col("value").isNotNull() & (F.col("n") > 1))
                parts.append(counts.groupBy(*by).agg(_row(c, repeated).alias("r")).select(*by, "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {(c.model, c.kind, c.column): i for i, c in enumerate(checks)}
    ranked = out.withColumn(
        "_order",
        F.coalesce(*[
            F.when((F.col("model") == m) & (F.col("check_name") == k) & (F.col("column_name") == col), F.lit(i))
            for (m, k, col), i in order.items()
        ]),
    )
    return ranked.orderBy(*by, "_order").select(
        *by, "model", "check_name", "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def failing_runs(results: DataFrame, run: str) -> DataFrame:
    """Add to the recorded results of successive runs whether any check of the
    run failed, and for how many runs in a row, this one included, each check
    has been failing."""
    check = Window.partitionBy("model", "check_name", "column_name").orderBy(run)
    return (
        results.withColumn("run_failed", ~F.min("passed").over(Window.partitionBy(run)))
        .withColumn("_place", F.row_number().over(check))
        .withColumn("_last_pass", F.max(F.when(F.col("passed"), F.col("_place"))).over(check))
        .withColumn("failing_runs", (F.col("_place") - F.coalesce("_last_pass", F.lit(0))).cast("bigint"))
        .drop("_place", "_last_pass")
    )
