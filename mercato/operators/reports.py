"""Report operators over lifecycle rows, Gold rows and validated feeds.

Grouped measures are hash aggregates with map-side combine. Exact
percentiles are read from a per-value histogram (the hours carry two
decimals, so a group has few distinct values however many rows it has),
and per-group top-k filters on ``row_number`` so that Spark applies a
partial per-group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import ratio_round
from mercato.operators.lifecycle import current_records, first_time_of, has_status, stage_silver
from mercato.operators.marts import checked_broadcast, join_rates, priced_amount, usable_rate
from mercato.operators.validate import sales_columns
from mercato.plans import retail
from mercato.session import cut_lineage


def month_of(col: Column) -> Column:
    return F.trunc(F.to_date(col), "month")


def status_funnel_daily(staged: DataFrame) -> DataFrame:
    """Per store, currency and day of creation: transactions created and how
    many of them ever reached pending, completed and refunded."""
    flags = staged.select(
        "store_id",
        "currency",
        F.to_date(first_time_of(retail.CREATED)).alias("day"),
        has_status(retail.PENDING).alias("p"),
        has_status(retail.COMPLETED).alias("c"),
        has_status(retail.REFUNDED).alias("r"),
    ).where(F.col("day").isNotNull())
    return flags.groupBy("store_id", "currency", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("created"),
        F.count_if("p").cast("bigint").alias("pending"),
        F.count_if("c").cast("bigint").alias("completed"),
        F.count_if("r").cast("bigint").alias("refunded"),
    )


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``keys``: pX is the
    smallest v with at least X% of the group's values <= v.

    The group is first reduced to ``(value, count)`` pairs, then a running
    count over the sorted distinct values finds each rank
    ``ceil(X * n / 100)``; no task ever holds a group's raw rows.
    """
    keys = list(keys)
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        *keys, value, F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(group).alias("_n")
    )
    aggs = [F.first("_n").cast("bigint").alias("n")]
    for p in percents:
        target = F.call_function("div", F.col("_n") * p + (100 - 1), F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(f"p{p}"))
    aggs.append(F.max(value).alias(f"max_{value}"))
    return cum.groupBy(*keys).agg(*aggs)


def conversion_time_percentiles(lifecycle: DataFrame) -> DataFrame:
    rows = lifecycle.select(
        "currency", month_of("created_at").alias("month"), F.col("conversion_time_hours").alias("hours")
    )
    out = nearest_rank_percentiles(rows, ["currency", "month"], "hours", [50, 90, 99])
    return out.select(
        "currency", "month", "n", "p50", "p90", "p99", F.col("max_hours").cast("decimal(12,2)").alias("max_hours")
    )


def rolling_store_revenue(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day USD revenue and transactions per store and
    currency over calendar days (days without a row add nothing)."""
    rows = kpis.where(F.col("sale_date").isNotNull() & F.col("total_sales_usd").isNotNull()).withColumn(
        "_d", F.unix_date("sale_date")
    )
    w = Window.partitionBy("store_id", "currency").orderBy("_d").rangeBetween(-(days - 1), 0)
    return rows.select(
        "store_id",
        "currency",
        "sale_date",
        F.sum("total_sales_usd").over(w).cast("decimal(30,2)").alias(f"revenue_{days}d"),
        F.sum("total_transactions").over(w).cast("bigint").alias(f"transactions_{days}d"),
    )


def top_stores_by_revenue(kpis: DataFrame, k: int = 10) -> DataFrame:
    rows = kpis.where(F.col("sale_date").isNotNull() & F.col("total_sales_usd").isNotNull())
    w = Window.partitionBy("sale_date", "currency").orderBy(F.col("total_sales_usd").desc(), F.col("store_id").asc())
    ranked = rows.select("sale_date", "currency", "store_id", "total_sales_usd", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "sale_date", "currency", F.col("rank").cast("int"), "store_id", "total_sales_usd"
    )


def monthly_refund_rate(lifecycle: DataFrame) -> DataFrame:
    grouped = lifecycle.groupBy("currency", month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.count_if("is_refunded").cast("bigint").alias("refunded"),
    )
    return grouped.withColumn(
        "refund_rate", ratio_round(F.col("refunded") * 100, F.col("transactions"), 2, precision=5)
    )


def daily_revenue_anomalies(kpis: DataFrame, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Store days whose revenue lies more than ``sigmas`` population standard
    deviations from the mean of the ``window_days`` days before it.

    Each store's series is densified over its own calendar range (days
    without sales count 0) with ``sequence``; a day is examined once a full
    window precedes it inside the range.
    """
    rows = kpis.where(F.col("sale_date").isNotNull() & F.col("total_sales_usd").isNotNull()).select(
        "store_id", "currency", "sale_date", "total_sales_usd"
    )
    series = rows.groupBy("store_id", "currency").agg(F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"))
    calendar = series.select(
        "store_id", "currency", "_lo", F.explode(F.sequence("_lo", "_hi")).alias("sale_date")
    )
    dense = calendar.join(rows, ["store_id", "currency", "sale_date"], "left").select(
        "store_id",
        "currency",
        "sale_date",
        F.coalesce("total_sales_usd", F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.datediff("sale_date", "_lo").alias("_age"),
    )
    w = Window.partitionBy("store_id", "currency").orderBy("sale_date").rowsBetween(-window_days, -1)
    stats = dense.select(
        "store_id",
        "currency",
        "sale_date",
        "revenue",
        "_age",
        F.avg(F.col("revenue").cast("double")).over(w).alias("baseline_mean"),
        F.stddev_pop(F.col("revenue").cast("double")).over(w).alias("baseline_std"),
    )
    flagged = stats.where(
        (F.col("_age") >= window_days)
        & (F.col("baseline_std") > 0)
        & (F.abs(F.col("revenue").cast("double") - F.col("baseline_mean")) > F.lit(sigmas) * F.col("baseline_std"))
    )
    return flagged.select(
        "store_id",
        "currency",
        "sale_date",
        "revenue",
        "baseline_mean",
        "baseline_std",
        ((F.col("revenue").cast("double") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"),
    )


def sales_by_hour(lifecycle: DataFrame, rates: DataFrame) -> DataFrame:
    rows = join_rates(lifecycle.where(F.col("created_at").isNotNull()), rates)
    grouped = rows.groupBy("currency", F.hour("created_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        ratio_round(
            F.sum(F.when(F.col("rate_to_usd") != 0, F.col("raw_amount"))), usable_rate(F.max("rate_to_usd")), 2
        ).alias("usd"),
    )
    return grouped


def stuck_transactions(staged: DataFrame, silent_hours: int = 48) -> DataFrame:
    """Created, never completed nor refunded, and silent for more than
    ``silent_hours`` before the latest event time of all records."""
    rows = staged.select(
        "transaction_id",
        "store_id",
        "currency",
        first_time_of(retail.CREATED).alias("created_at"),
        F.array_max("history_date").alias("last_event_at"),
        F.element_at("history_status", -1).alias("last_status"),
        has_status(retail.COMPLETED).alias("_c"),
        has_status(retail.REFUNDED).alias("_r"),
    )
    as_of = rows.agg(F.max("last_event_at")).first()[0]
    if as_of is None:
        return rows.limit(0).select("transaction_id", "store_id", "currency", "created_at", "last_event_at", "last_status")
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {silent_hours} HOURS")
    stuck = rows.where(
        F.col("created_at").isNotNull() & ~F.col("_c") & ~F.col("_r") & (F.col("last_event_at") < cutoff)
    )
    return stuck.select("transaction_id", "store_id", "currency", "created_at", "last_event_at", "last_status")


def refund_lag(staged: DataFrame) -> DataFrame:
    rows = staged.select(
        "currency",
        first_time_of(retail.COMPLETED).alias("_c"),
        first_time_of(retail.REFUNDED).alias("_r"),
    ).where(F.col("_c").isNotNull() & F.col("_r").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("_c"), F.col("_r"))
    lag = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return rows.groupBy("currency", lag.alias("lag_days")).agg(F.count(F.lit(1)).cast("bigint").alias("transactions"))


def history_anomalies(staged: DataFrame) -> DataFrame:
    events = F.arrays_zip("history_status", "history_date")
    created = first_time_of(retail.CREATED)
    completed = first_time_of(retail.COMPLETED)
    n_created = F.size(F.filter("history_status", lambda s: s == F.lit(retail.CREATED)))
    flags = staged.select(
        "transaction_id",
        (F.coalesce(F.size("history_status"), F.lit(0)) <= 0).alias("empty_history"),
        (~has_status(retail.CREATED)).alias("never_created"),
        (F.coalesce(n_created, F.lit(0)) >= 2).alias("repeated_created"),
        F.coalesce(completed < created, F.lit(False)).alias("completed_before_created"),
        F.coalesce(F.size(F.array_distinct(events)) < F.size(events), F.lit(False)).alias("duplicate_events"),
        (has_status(retail.REFUNDED) & ~has_status(retail.COMPLETED)).alias("refunded_without_completion"),
    )
    any_flag = F.greatest(*[F.col(c) for c in flags.columns[1:]])
    return flags.where(any_flag)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end``, half away from zero to 2 places."""
    return ratio_round(F.timestamp_diff("MICROSECOND", start, end), F.lit(60_000_000), 2, precision=18)


def status_step_latency(staged: DataFrame) -> DataFrame:
    """Exact (nearest-rank) median minutes from first CREATED to first
    PENDING and from first PENDING to first COMPLETED, per store and hour of
    creation: slow tills show up as long steps. A step whose end is missing
    is left out of its median; ``n_*`` count the steps measured."""
    times = staged.select(
        "store_id",
        first_time_of(retail.CREATED).alias("_c"),
        first_time_of(retail.PENDING).alias("_p"),
        first_time_of(retail.COMPLETED).alias("_d"),
    )

    def step(name: str, start: str, end: str) -> Column:
        minutes = minutes_between(F.col(start), F.col(end)).alias("minutes")
        return F.struct(F.hour("_c").cast("int").alias("hour"), F.lit(name).alias("step"), minutes)

    # Both steps in one table: the histories are read and searched once.
    steps = times.select("store_id", F.inline(F.array(step("to_pending", "_c", "_p"), step("to_completed", "_p", "_d"))))
    medians = nearest_rank_percentiles(steps.where("hour is not null"), ["store_id", "hour", "step"], "minutes", [50])

    def of(name: str, value: str) -> Column:
        return F.max(F.when(F.col("step") == name, F.col(value)))

    return medians.groupBy("store_id", "hour").agg(
        F.coalesce(of("to_pending", "n"), F.lit(0)).cast("bigint").alias("n_to_pending"),
        of("to_pending", "p50").alias("median_to_pending"),
        F.coalesce(of("to_completed", "n"), F.lit(0)).cast("bigint").alias("n_to_completed"),
        of("to_completed", "p50").alias("median_to_completed"),
    )


def store_silent_days(lifecycle: DataFrame, window: int = 28, min_days: int = 24) -> DataFrame:
    """Days without a sale of a store that usually sells, while others of its
    country (the same currency) sold.

    A store usually sells if the ``window`` days up to its last sale day before
    the gap hold at least ``min_days`` sale days. Gaps are read off neighbouring
    sale days, so only their days are listed, not every store and day.
    """
    store = ["store_id", "currency"]
    days = (
        lifecycle.where("created_at is not null and store_id <> ''")
        .select(*store, F.to_date("created_at").alias("day"))
        .distinct()
    )
    selling = days.groupBy("currency", "day").agg(F.count(F.lit(1)).alias("stores_selling"))
    last = selling.groupBy("currency").agg(F.max("day").alias("last_day"))
    in_order = Window.partitionBy(*store).orderBy("number")
    gaps = (
        days.withColumn("number", F.unix_date("day"))
        .withColumns(
            {
                "recent": F.count(F.lit(1)).over(in_order.rangeBetween(1 - window, 0)),
                "next_day": F.lead("day").over(in_order),
            }
        )
        .where(F.col("recent") >= min_days)
        .join(last, "currency")
        .withColumn("end", F.coalesce(F.date_sub("next_day", 1), "last_day"))
        .where("end > day")
    )
    silent = gaps.select(
        *store, F.col("day").alias("last_sale_date"), F.explode(F.sequence(F.date_add("day", 1), F.col("end"))).alias("day")
    )
    return silent.join(selling, ["currency", "day"]).select(*store, "day", "last_sale_date", "stores_selling")


def open_sales_balance(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales created but not yet completed or refunded at the end of each day,
    per store and currency, up to the day of the latest event of any record.

    A sale adds to the balance on the day it is created and leaves it on the day
    it closes. Days without a change are filled in from the change before them.
    """
    store = ["store_id", "currency"]
    days = join_rates(staged, rates).select(
        *store,
        "rate_to_usd",
        priced_amount().alias("amount"),
        F.to_date(first_time_of(retail.CREATED)).alias("created"),
        F.to_date(F.least(first_time_of(retail.COMPLETED), first_time_of(retail.REFUNDED))).alias("closed"),
        F.to_date(F.array_max("history_date")).alias("last_event"),
    )
    was_open = F.col("created").isNotNull() & F.coalesce(F.col("closed") > F.col("created"), F.lit(True))
    opening = F.struct(F.when(was_open, F.col("created")).alias("day"), F.lit(1).alias("sign"))
    closing = F.struct(F.when(was_open, F.col("closed")).alias("day"), F.lit(-1).alias("sign"))
    # Rows without a day are kept until here for their latest event.
    changes = cut_lineage(
        days.withColumn("step", F.explode(F.array(opening, closing)))
        .groupBy(*store, F.col("step.day").alias("day"))
        .agg(
            F.max("rate_to_usd").alias("rate"),
            F.sum("step.sign").alias("sales"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("step.sign"))).alias("priced"),
            F.sum(F.col("amount") * F.col("step.sign")).alias("amount"),
            F.max("last_event").alias("last_event"),
        )
    )
    last_day = F.lit(changes.agg(F.max("last_event")).first()[0]).cast("date")
    in_order = Window.partitionBy(*store).orderBy("day")
    balance = changes.where("day is not null").select(
        *store,
        "day",
        "rate",
        F.sum("sales").over(in_order).alias("sales"),
        F.sum("priced").over(in_order).alias("priced"),
        F.sum("amount").over(in_order).cast("decimal(28,4)").alias("amount"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last_day).alias("until"),
    )
    usd = ratio_round(F.when(F.col("priced") > 0, F.col("amount")), usable_rate(F.col("rate")), 2)
    return balance.where("sales > 0").select(
        *store,
        F.explode(F.sequence("day", "until")).alias("day"),
        F.col("sales").cast("bigint").alias("open_transactions"),
        usd.alias("open_usd"),
    )


def revenue_forecast(kpis: DataFrame, horizon: int = 14, level_days: int = 28, pattern_days: int = 56) -> DataFrame:
    """Expected USD revenue per store for the ``horizon`` days after the last
    sale date, and for the ``horizon`` days up to it as a back-test.

    A forecast is the store's mean daily revenue over ``level_days`` times the
    weight of the weekday, which all stores of the currency share and
    ``pattern_days`` measure. Each half uses only the days before it.
    """
    store = ["store_id", "currency"]
    sales = cut_lineage(
        kpis.where("sale_date is not null").select(
            *store, F.col("sale_date").alias("day"), F.coalesce("total_sales_usd", F.lit(0)).alias("usd")
        )
    )
    last = F.lit(sales.agg(F.max("day")).first()[0]).cast("date")
    origins = {True: F.date_sub(last, horizon), False: last}

    def mean_before(origin: Column, days: int) -> Column:
        recent = F.col("day").between(F.date_sub(origin, days - 1), origin)
        return F.coalesce(F.sum(F.when(recent, F.col("usd"))).cast("double"), F.lit(0.0)) / days

    levels = sales.groupBy(*store).agg(
        F.min(F.when(F.col("usd") > 0, F.col("day"))).alias("first_day"),
        F.array(*[
            F.struct(F.lit(back).alias("is_backtest"), origin.alias("origin"), mean_before(origin, level_days).alias("level"))
            for back, origin in origins.items()
        ]).alias("halves"),
    ).where(F.col("first_day") <= origins[True])
    ahead = (
        levels.select(*store, F.inline("halves"))
        .withColumn("day", F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", horizon))))
        .withColumn("weekday", F.weekday("day"))
    )
    by_weekday = sales.groupBy("currency", F.weekday("day").alias("weekday")).agg(
        *[(7 * mean_before(origin, pattern_days)).alias(f"mean_{back}") for back, origin in origins.items()]
    )
    currency = Window.partitionBy("currency")
    weight = {back: F.try_divide(F.col(f"mean_{back}"), F.sum(f"mean_{back}").over(currency) / 7) for back in origins}
    weights = by_weekday.select("currency", "weekday", *[w.alias(f"weight_{back}") for back, w in weight.items()]).select(
        "currency",
        "weekday",
        F.inline(F.array(*[
            F.struct(F.lit(back).alias("is_backtest"), F.col(f"weight_{back}").alias("weight")) for back in origins
        ])),
    )
    expected = ahead.join(weights, ["currency", "weekday", "is_backtest"], "left")
    actual = F.when(F.col("is_backtest"), F.coalesce("usd", F.lit(0))).cast("decimal(28,2)")
    return expected.join(sales, [*store, "day"], "left").select(
        *store,
        "day",
        "is_backtest",
        actual.alias("actual_usd"),
        (F.col("level") * F.coalesce("weight", F.lit(0.0))).alias("forecast_usd"),
    )


def lost_sales(routed_sales: DataFrame, logs: DataFrame) -> DataFrame:
    """Ids with rejected sales lines only and a COMPLETED event: their number
    of rejected lines, what the first of them holds, and their outcome.

    Both sides are combined to one row per id before they are joined.
    """
    typed = sales_columns()
    rejected = F.col("reason").isNotNull()
    line = F.struct(
        "file_name",
        "line_no",
        "reason",
        F.col("line").alias("raw"),
        *[typed[name].alias(name) for name in ("store_id", "currency")],
        F.when(typed["amount"] > 0, typed["amount"]).alias("amount"),
    )
    lost = (
        routed_sales.select(typed["transaction_id"].alias("transaction_id"), F.when(rejected, line).alias("line"))
        .where("transaction_id <> ''")
        .groupBy("transaction_id")
        .agg(F.count("line").alias("rejected_lines"), F.count_if(F.col("line").isNull()).alias("valid"), F.min("line").alias("line"))
        .where("valid = 0")
    )
    outcome = (
        logs.where(F.col("status").isin(retail.COMPLETED, retail.REFUNDED))
        .groupBy("transaction_id")
        .agg(
            F.min(F.when(F.col("status") == retail.COMPLETED, F.col("status_date"))).alias("completed_at"),
            (F.count_if(F.col("status") == retail.REFUNDED) > 0).alias("is_refunded"),
        )
        .where("completed_at is not null")
    )
    return lost.join(outcome, "transaction_id").select(
        "transaction_id", "rejected_lines", "line.*", "completed_at", "is_refunded"
    )


def product_refunds(sales: DataFrame, logs: DataFrame) -> DataFrame:
    """Completed and refunded sales per product and currency, beside the refunds
    that chance alone would give.

    ``sales`` has one row per transaction. A product's expected refunds are its
    completed sales times the refunded share of all completed sales in its
    currency; ``z_score`` says by how many standard deviations it exceeds them.
    """
    reached = logs.groupBy("transaction_id").agg(
        F.max(F.col("status") == retail.COMPLETED).alias("completed"), F.max(F.col("status") == retail.REFUNDED).alias("refunded")
    )
    completed = sales.select("transaction_id", "sku", "currency").join(reached.where("completed"), "transaction_id")
    # Read twice below, so written once: the feeds behind it are costly to parse.
    products = cut_lineage(
        completed.groupBy("sku", "currency").agg(
            F.count("sku").alias("completed_sales"), F.count_if("refunded").alias("refunded_sales")
        )
    )
    shares = products.groupBy("currency").agg((F.sum("refunded_sales") / F.sum("completed_sales")).alias("share"))
    expected = F.col("completed_sales") * F.col("share")
    deviation = F.sqrt(expected * (1 - F.col("share")))
    return products.join(checked_broadcast(shares), "currency").select(
        "sku",
        "currency",
        "completed_sales",
        "refunded_sales",
        expected.alias("expected_refunds"),
        F.when(deviation > 0, (F.col("refunded_sales") - expected) / deviation).alias("z_score"),
    )


def refund_reserve(silver: DataFrame, rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Refunds still to be expected from the sales completed by ``as_of``, per
    currency and week of completion (week 0 ends with ``as_of``).

    Sales of a currency are refunded at each age, in weeks, at the rate seen so far
    in the weeks old enough to show it. What a week's sales can still expect are the
    rates of all ages that it has not reached. All sums are taken over local amounts,
    which a currency's one rate turns into dollars.
    """
    end = F.lit(as_of + dt.timedelta(days=1))
    known = current_records(silver.where(F.unix_micros("processed_at") < F.unix_date(end) * 86_400_000_000))

    def week(status: str) -> Column:
        return F.floor(F.datediff(F.lit(as_of), F.to_date(first_time_of(status))) / 7)

    sold = join_rates(stage_silver(known), rates).select(
        "currency",
        usable_rate(F.col("rate_to_usd")).alias("rate"),
        F.coalesce(priced_amount(), F.lit(0)).alias("amount"),
        week(retail.COMPLETED).alias("week"),
        week(retail.REFUNDED).alias("refund_week"),
    )
    age = F.when(F.col("refund_week") >= 0, F.greatest(F.col("week") - F.col("refund_week"), F.lit(0)))
    cells = sold.where("week >= 0").groupBy("currency", "week", age.alias("age")).agg(F.max("rate").alias("rate"), F.sum("amount").alias("amount"))
    cells = cut_lineage(cells)
    weeks = cells.groupBy("currency", "week").agg(
        F.max("rate").alias("rate"), F.sum("amount").alias("amount"), F.sum(F.when(F.col("age").isNotNull(), F.col("amount"))).alias("refunded")
    )
    refunds = cells.where("age is not null").groupBy("currency", "age").agg(F.sum("amount").alias("at_age"))
    old_enough = weeks.select(F.col("currency").alias("_c"), F.col("week").alias("_w"), F.col("amount").alias("_a"))
    shares = (
        refunds.join(old_enough, F.col("currency").eqNullSafe(F.col("_c")) & (F.col("_w") >= F.col("age")))
        .groupBy(F.col("currency").alias("_c"), "age")
        .agg(F.try_divide(F.max("at_age").cast("double"), F.sum("_a").cast("double")).alias("share"))
    )
    ahead = weeks.join(shares, F.col("currency").eqNullSafe(F.col("_c")) & (F.col("age") > F.col("week")), "left")
    found = ahead.groupBy("currency", "week", "rate", "amount", "refunded").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("to_come"))

    def dollars(amount: Column) -> Column:
        return F.coalesce(ratio_round(F.coalesce(amount, F.lit(0)), F.col("rate"), 2), F.lit(0)).cast("decimal(28,2)")

    return found.select(
        "currency",
        F.date_sub(F.lit(as_of), (F.col("week") * 7).cast("int")).alias("week_end"),
        dollars(F.col("amount")).alias("completed_usd"),
        dollars(F.col("refunded")).alias("refunded_usd"),
        F.coalesce(F.col("amount").cast("double") / F.col("rate").cast("double") * F.col("to_come"), F.lit(0.0)).alias("expected_usd"),
    )
