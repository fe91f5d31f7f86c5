"""Marts: currency conversion and the grouped KPI tables.

USD amounts are divided, never multiplied: a rate is local units per dollar.
A KPI group has one currency and therefore one rate, so sums are taken over
the exact local amounts and divided once, with exact half-away rounding
(``ratio_round``); no per-row quotient is ever rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.numeric import ratio_round

KPI_COLUMNS = (
    "store_id",
    "sale_date",
    "currency",
    "total_transactions",
    "total_sales_usd",
    "avg_conversion_time",
    "refund_rate",
    "ticket_promedio_usd",
)

GOLD_KEY = KPI_COLUMNS[:3]

# The exact sums behind the measures of a Gold row. They can be added up, and a
# record can be taken out of them again.
GOLD_SUMS = {
    "rows": "bigint",
    "amount": "decimal(28,4)",
    "amounts": "bigint",
    "hours": "decimal(28,2)",
    "timed": "bigint",
    "refunded": "bigint",
}

SUMS_SCHEMA = "store_id string, sale_date date, currency string, " + ", ".join(f"{n} {kind}" for n, kind in GOLD_SUMS.items())

# A side is broadcast only when it holds at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``row_limit`` rows, else
    ``df`` unchanged (the join planner then shuffles both sides)."""
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def usable_rate(rate: Column) -> Column:
    """The rate when it can divide: NULL for a missing or zero rate."""
    return F.when(rate != 0, rate)


def join_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``rate_to_usd`` by exact currency, keeping unmatched rows."""
    r = rates.select("currency", F.col("rate_to_usd").cast("decimal(12,6)").alias("rate_to_usd"))
    return df.join(checked_broadcast(r), "currency", "left")


def convert_currency(lifecycle: DataFrame, rates: DataFrame, places: int = 6) -> DataFrame:
    """Per row: the rate and ``amount_usd = raw_amount / rate`` rounded half
    away from zero to ``places``; NULL without a usable rate."""
    joined = join_rates(lifecycle, rates)
    return joined.select(
        "transaction_id",
        "currency",
        "raw_amount",
        "rate_to_usd",
        ratio_round(F.col("raw_amount"), usable_rate(F.col("rate_to_usd")), places, precision=18 + places).alias(
            "amount_usd"
        ),
    )


def kpi_measures(
    rows: Column, amount: Column, priced: Column, rate: Column, hours: Column, timed: Column, refunded: Column
) -> list[Column]:
    """The Gold measures of a group from its counts and sums: rows, local
    amount and rows that have one with a usable rate, hours and rows that have
    them, refunded rows."""
    return [
        rows.cast("bigint").alias("total_transactions"),
        ratio_round(amount, rate, 2).alias("total_sales_usd"),
        ratio_round(hours, timed, 2, precision=12).alias("avg_conversion_time"),
        ratio_round(refunded * F.lit(100), rows, 2, precision=5).alias("refund_rate"),
        ratio_round(amount, rate * priced, 2).alias("ticket_promedio_usd"),
    ]


def priced_amount() -> Column:
    """The local amount of a row joined to rates, NULL without a usable rate."""
    return F.when(F.col("rate_to_usd") != 0, F.col("raw_amount"))


def kpi_aggregates() -> list[Column]:
    """The Gold measures over a group of lifecycle rows joined to rates."""
    return kpi_measures(
        rows=F.count(F.lit(1)),
        amount=F.sum(priced_amount()),
        priced=F.count(priced_amount()),
        rate=usable_rate(F.max("rate_to_usd")),
        hours=F.sum("conversion_time_hours"),
        timed=F.count("conversion_time_hours"),
        refunded=F.count_if(F.col("is_refunded")),
    )


def kpis_by(lifecycle: DataFrame, rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """KPI measures grouped by ``keys`` (``sale_date`` is the calendar day of
    ``created_at``; a NULL date forms its own group)."""
    with_date = lifecycle.withColumn("sale_date", F.to_date("created_at"))
    joined = join_rates(with_date, rates)
    return joined.groupBy(*keys).agg(*kpi_aggregates())


def gold_sums(signed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sums of every Gold key over lifecycle rows with a ``sale_date`` and a
    ``sign``: 1 to count a row, -1 to take it out. Columns ``by`` split them further."""
    sign = F.col("sign")
    values = {
        "rows": sign,
        "amount": F.col("raw_amount") * sign,
        "amounts": F.when(F.col("raw_amount").isNotNull(), sign),
        "hours": F.col("conversion_time_hours") * sign,
        "timed": F.when(F.col("conversion_time_hours").isNotNull(), sign),
        "refunded": F.when(F.col("is_refunded"), sign),
    }
    sums = [F.coalesce(F.sum(value), F.lit(0)).cast(GOLD_SUMS[name]).alias(name) for name, value in values.items()]
    return signed.groupBy(*by, *GOLD_KEY).agg(*sums)


def added_sums(sums: DataFrame) -> DataFrame:
    """One row of sums per Gold key from any number of partial ones."""
    return sums.groupBy(*GOLD_KEY).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in GOLD_SUMS.items()])


def gold_from_sums(sums: DataFrame, rates: DataFrame) -> DataFrame:
    """Gold rows from one row of sums per key; keys without rows give none."""
    rate = usable_rate(F.col("rate_to_usd"))
    measures = kpi_measures(
        rows=F.col("rows"),
        amount=F.when(F.col("amounts") > 0, F.col("amount")),
        priced=F.when(F.col("amounts") > 0, F.col("amounts")),
        rate=rate,
        hours=F.when(F.col("timed") > 0, F.col("hours")),
        timed=F.when(F.col("timed") > 0, F.col("timed")),
        refunded=F.col("refunded"),
    )
    return join_rates(sums.where("rows > 0"), rates).select(*GOLD_KEY, *measures)


def order_daily_kpis(kpis: DataFrame) -> DataFrame:
    """Newest date first, then highest revenue, NULLs first in both."""
    return kpis.orderBy(F.col("sale_date").desc_nulls_first(), F.col("total_sales_usd").desc_nulls_first())


def gold_rows(lifecycle: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of the Gold fact table, in no order, as they are published."""
    return kpis_by(lifecycle, rates, ["store_id", "sale_date", "currency"]).select(*KPI_COLUMNS)


def daily_store_kpis(lifecycle: DataFrame, rates: DataFrame) -> DataFrame:
    """The Gold fact table by store, sale date and currency, in its order."""
    return order_daily_kpis(gold_rows(lifecycle, rates))


def country_daily_kpis(lifecycle: DataFrame, rates: DataFrame) -> DataFrame:
    """The Gold measures over all stores of a currency, per sale date."""
    kpis = kpis_by(lifecycle, rates, ["sale_date", "currency"])
    return order_daily_kpis(kpis)


def store_currency_revenue(staged: DataFrame) -> DataFrame:
    """Count and exact local revenue per store and currency, highest first."""
    out = staged.groupBy("store_id", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_transactions"),
        F.sum("raw_amount").cast("decimal(28,4)").alias("total_revenue"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_first())


def preview_rows(kpis: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` Gold rows in published order, ties broken by store and
    currency so the preview is deterministic."""
    ordered = kpis.orderBy(
        F.col("sale_date").desc_nulls_first(),
        F.col("total_sales_usd").desc_nulls_first(),
        F.col("store_id").asc_nulls_first(),
        F.col("currency").asc_nulls_first(),
    )
    return ordered.limit(n)
