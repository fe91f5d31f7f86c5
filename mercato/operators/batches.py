"""Lineage of landed Silver batches: per-batch summaries, restatements and
the merge of successive batches into one current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import lifecycle as L
from mercato.operators.marts import KPI_COLUMNS, join_rates, kpi_measures, priced_amount, usable_rate
from mercato.plans import retail


def batch_summary(silver: DataFrame) -> DataFrame:
    """Per batch: records, distinct and restated ids, repeated records,
    events and the span of write times."""
    per_batch = silver.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(F.size("history_status")).alias("events"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    pairs = silver.select("id", "batch_id").distinct()
    first_batch = F.min("batch_id").over(Window.partitionBy("id"))
    restated = (
        pairs.select("batch_id", (F.col("batch_id") > first_batch).alias("_r"))
        .groupBy("batch_id")
        .agg(F.count_if("_r").alias("restated_ids"))
    )
    joined = per_batch.join(restated, "batch_id", "left")
    return joined.select(
        "batch_id",
        F.col("records").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.coalesce("restated_ids", F.lit(0)).cast("bigint").alias("restated_ids"),
        (F.col("records") - F.col("distinct_ids")).cast("bigint").alias("repeated_records"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "first_processed_at",
        "last_processed_at",
    )


def restatement_changes(silver: DataFrame) -> DataFrame:
    """Ids landed in two or more batches: how the record changed between
    its first and its last landing (newest record within a batch)."""
    newest_first = F.struct(F.col("batch_id"), -F.unix_micros("processed_at"))
    newest_last = F.struct(F.col("batch_id"), F.unix_micros("processed_at"))
    grouped = silver.groupBy("id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min_by("history_status", newest_first).alias("_first"),
        F.max_by("history_status", newest_last).alias("_last"),
    )
    multi = grouped.where(F.col("batches") >= 2)
    return multi.select(
        "id",
        F.col("batches").cast("bigint"),
        "first_batch_id",
        "last_batch_id",
        F.size("_first").cast("int").alias("first_events"),
        F.size("_last").cast("int").alias("last_events"),
        F.array_sort(F.array_except(F.array_distinct("_last"), F.coalesce("_first", F.array().cast("array<string>")))).alias(
            "added_statuses"
        ),
    )


def newer_than(candidate: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``candidate`` that are new ids or newer records of stored
    ids, compared on (batch_id, processed_at)."""
    s = stored.select("id", F.col("batch_id").alias("_sb"), F.col("processed_at").alias("_sp"))
    joined = candidate.join(s, "id", "left")
    newer = F.col("_sb").isNull() | (F.struct("batch_id", "processed_at") > F.struct("_sb", "_sp"))
    return joined.where(newer).drop("_sb", "_sp")


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch (or a run of consecutive batches) into a table keyed by id: insert new ids, replace a
    stored record when the batch's record is newer. Identical copies in the
    batch count once; re-applying a merged batch changes nothing."""
    w = Window.partitionBy("id").orderBy(F.col("batch_id").desc(), F.col("processed_at").desc())
    latest = batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    incoming = newer_than(latest, stored)
    kept = stored.join(incoming.select("id"), "id", "left_anti")
    return kept.unionByName(incoming)


def restated_amount_changes(silver: DataFrame) -> DataFrame:
    """Ids landed in several batches whose store, amount or currency differ
    between the first landing (smallest batch, newest record in it) and the
    last landing (greatest batch, newest record in it)."""
    value = F.struct("store", "raw_amount", "currency")
    grouped = silver.groupBy("id").agg(
        F.count_distinct("batch_id").alias("_batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min_by(value, F.struct(F.col("batch_id"), -F.unix_micros("processed_at"))).alias("_f"),
        F.max_by(value, F.struct(F.col("batch_id"), F.unix_micros("processed_at"))).alias("_l"),
    )
    changed = grouped.where((F.col("_batches") >= 2) & ~F.col("_f").eqNullSafe(F.col("_l")))
    return changed.select(
        "id",
        "first_batch_id",
        "last_batch_id",
        F.col("_f.store").alias("first_store"),
        F.col("_l.store").alias("last_store"),
        F.col("_f.raw_amount").alias("first_amount"),
        F.col("_l.raw_amount").alias("last_amount"),
        F.col("_f.currency").alias("first_currency"),
        F.col("_l.currency").alias("last_currency"),
    )


def transaction_versions(silver: DataFrame) -> DataFrame:
    """Every version of each landed record with the time it was valid.

    A record that repeats the one before it (in landing order) only confirms
    the running version. All steps share one shuffle by id.
    """
    in_order = Window.partitionBy("id").orderBy("batch_id", "processed_at")
    content = ["store", "raw_amount", "currency", "history_status", "history_date"]
    versions = (
        silver.withColumn("_content", F.struct(*content))
        .withColumn("_before", F.lag("_content").over(in_order))
        .where(~F.col("_before").eqNullSafe(F.col("_content")))
    )
    return versions.select(
        "id",
        F.row_number().over(in_order).alias("version"),
        *content,
        "batch_id",
        F.col("processed_at").alias("valid_from"),
        F.lead("processed_at").over(in_order).alias("valid_to"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    )


def gold_change_feed(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """What each landed batch inserted, updated or deleted in the Gold table.

    Gold is not rebuilt per batch. A record counts from its own batch until
    the batch that lands its id again, so it adds to the sums of its Gold key in
    the first and takes them back in the second. Running sums over a key's
    batches then give its measures after each of them.
    """
    in_order = Window.partitionBy("id").orderBy("batch_id", "processed_at")
    last_of_batch = (
        silver.withColumn("_next", F.lead("batch_id").over(in_order))
        .where(~F.col("_next").eqNullSafe(F.col("batch_id")))
    )
    spans = L.lifecycle(L.stage_silver(last_of_batch, keep=["_next"]), keep=["_next"])
    added = F.struct(F.col("batch_id"), F.lit(1).alias("sign"))
    taken_back = F.struct(F.col("_next").alias("batch_id"), F.lit(-1).alias("sign"))
    signed = (
        join_rates(spans, rates)
        .withColumn("_step", F.explode(F.array(added, taken_back)))
        .where("_step.batch_id is not null")
    )
    key = ["store_id", "sale_date", "currency"]
    sign = F.col("_step.sign")
    sums = {
        "rows": sign,
        "amount": priced_amount() * sign,
        "priced": F.when(priced_amount().isNotNull(), sign),
        "hours": F.col("conversion_time_hours") * sign,
        "timed": F.when(F.col("conversion_time_hours").isNotNull(), sign),
        "refunded": F.when(F.col("is_refunded"), sign),
    }
    steps = signed.groupBy(
        "store_id", F.to_date("created_at").alias("sale_date"), "currency", F.col("_step.batch_id").alias("batch_id")
    ).agg(F.max("rate_to_usd").alias("rate"), *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])

    by_batch = Window.partitionBy(*key).orderBy("batch_id")
    types = {"amount": "decimal(28,4)", "hours": "decimal(28,2)"}
    after = steps.select(
        *key, "batch_id", "rate", *[F.sum(name).over(by_batch).cast(types.get(name, "bigint")).alias(name) for name in sums]
    )
    measures = kpi_measures(
        rows=F.col("rows"),
        amount=F.when(F.col("priced") > 0, F.col("amount")),
        priced=F.col("priced"),
        rate=usable_rate(F.col("rate")),
        hours=F.col("hours"),
        timed=F.col("timed"),
        refunded=F.col("refunded"),
    )
    state = after.select(*key, "batch_id", F.when(F.col("rows") > 0, F.struct(*measures)).alias("now"))
    changed = state.withColumn("before", F.lag("now").over(by_batch)).where(~F.col("now").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return changed.select("batch_id", *key, change.alias("change"), *[F.col(f"now.{name}") for name in KPI_COLUMNS[3:]])


def revenue_entries(silver: DataFrame, balances: DataFrame) -> DataFrame:
    """What each landed batch adds to and takes from recognised revenue.

    A sale's revenue is its amount once it is completed, and nothing after a
    refund. ``balances`` holds the revenue ``(id, store, currency, revenue)`` that was
    booked before the first of these batches. A batch gives an entry per id,
    store and currency whose revenue it changes; a sale moved to another store is
    taken from the old one and given to the new. All steps by id share one shuffle.
    """
    earned = L.has_status(retail.COMPLETED) & ~L.has_status(retail.REFUNDED)
    revenue = F.when(earned, F.coalesce("raw_amount", F.lit(0))).otherwise(0).cast("decimal(28,4)")
    landed = L.stage_silver(silver).select(
        F.col("transaction_id").alias("id"), F.col("store_id").alias("store"), "currency", revenue.alias("revenue"), "batch_id", "processed_at"
    )
    in_order = Window.partitionBy("id").orderBy("batch_id", "processed_at")
    steps = (
        landed.unionByName(balances, allowMissingColumns=True)
        .withColumn("_next", F.lead("batch_id").over(in_order))
        .where(~F.col("_next").eqNullSafe(F.col("batch_id")))
        .withColumn("_old", F.lag(F.struct("store", "currency", "revenue")).over(in_order))
        .where("batch_id is not null")
    )
    before = F.coalesce("_old.revenue", F.lit(0).cast("decimal(28,4)"))
    kind = F.when(before == 0, "sale").when(F.col("revenue") == 0, "reversal").otherwise("correction")
    given = F.struct("store", "currency", F.col("revenue").alias("amount"))
    taken = F.struct(F.col("_old.store").alias("store"), F.col("_old.currency").alias("currency"), (-before).cast("decimal(28,4)").alias("amount"))
    same_place = F.struct("store", "currency").eqNullSafe(F.struct("_old.store", "_old.currency"))
    net = F.struct("store", "currency", (F.col("revenue") - before).cast("decimal(28,4)").alias("amount"))
    posted = F.when(same_place, F.array(net)).otherwise(F.array(given, taken))
    entries = steps.select("batch_id", "id", kind.alias("kind"), F.inline(posted)).where("amount <> 0")
    return entries.select("batch_id", "id", "store", "currency", "kind", "amount")
