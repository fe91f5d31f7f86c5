"""Nesting: one record per transaction with its sorted status history.

The Silver build is shaped so that the logs, the larger feed, are shuffled once
and grouped once, by transaction id:

1. ``one_row_per_key`` picks one sale per id (a window over the id).
2. ``drop_hot_orphans`` removes, without a shuffle, the logs of very hot ids
   that have no sale: such an id (a replaying terminal) can hold a third of
   all lines, and shuffling it would load one task with all of them.
3. Sales and the remaining logs are put under one another and grouped by id in a
   single pass, which needs no join; groups without a sale are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import cut_lineage

# An id is hot when it holds at least this share of all rows. At most
# 1 / HOT_KEY_SHARE = 100,000 ids can qualify, which bounds the broadcast.
HOT_KEY_SHARE = 0.00001


Keys = str | Sequence[str]


def _keys(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def one_row_per_key(df: DataFrame, key: Keys, order: Sequence[Column]) -> DataFrame:
    """Keep, per ``key``, the row that sorts first by ``order``."""
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def hot_keys(df: DataFrame, key: Keys, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the rows.

    Counting is a hash aggregate with map-side combine, so even a key with a
    third of the rows reaches the reducer as one partial count per task. Only
    the hot set, at most ``1 / share`` rows, is written. ``df`` is read twice,
    so pass staged rows.
    """
    counts = df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("_n"))
    return cut_lineage(counts.where(F.col("_n") >= df.count() * share).select(*_keys(key)))


def drop_hot_orphans(
    logs: DataFrame,
    parents: DataFrame,
    key: Keys,
    share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Remove the rows of hot keys that have no parent row, map-side.

    ``parents`` hold every key that has a parent row. The hot keys are found by a
    combined count and matched to ``parents`` with a broadcast of the hot
    set (size bounded by ``hot_keys``); the logs are then filtered with a
    broadcast anti join, which needs no shuffle of the logs.
    """
    keys = _keys(key)
    hot = hot_keys(logs, keys, share)
    sold = parents.select(*keys).join(F.broadcast(hot), keys, "left_semi").distinct()
    hot_orphans = hot.join(F.broadcast(sold), keys, "left_anti")
    return logs.join(F.broadcast(hot_orphans), keys, "left_anti")


def sort_history(events: Column) -> Column:
    """Sort an array of ``struct(date, status)`` by date, then status."""
    return F.sort_array(events)


def collect_history(logs: DataFrame, key: Keys, status: str, date: str, sale: str | None = None) -> DataFrame:
    """Per key, its events as parallel ``history_status`` / ``history_date``
    arrays sorted by date, ties by status; repeated events stay.

    With ``sale``, a column that is filled on one row per key and NULL on those of
    events, the same pass also returns that value.
    """
    keys = _keys(key)
    event = F.struct(F.col(date).alias("date"), F.col(status).alias("status"))
    found = [] if sale is None else [F.first(sale, ignorenulls=True).alias(sale)]
    events = F.collect_list(event if sale is None else F.when(F.col(sale).isNull(), event))
    # Dealt and sorted by key first, each key is gathered whole in one pass (see ``grouping_in_order``).
    # Ids often begin alike: with a hash in front, sorting them compares numbers.
    by_key = logs.repartition(*keys).withColumn("_hash", F.xxhash64(*keys)).sortWithinPartitions("_hash", *keys)
    grouped = by_key.groupBy("_hash", *keys).agg(sort_history(events).alias("_h"), *found)
    return grouped.select(
        *keys, *([] if sale is None else [sale]), F.col("_h.status").alias("history_status"), F.col("_h.date").alias("history_date")
    )


def attach_history(
    sales: DataFrame,
    logs: DataFrame,
    key: Keys = "transaction_id",
    hot_share: float = HOT_KEY_SHARE,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Sales (one row per key) with their sorted histories.

    A sale without logs gets empty arrays; logs without a sale vanish, and so do
    those with a NULL in their key. ``parents`` may name rows with the same keys that
    cost less to read than ``sales``; there, keys may repeat. Run it within
    ``grouping_in_order``, which saves sorting the events again.
    """
    keys = _keys(key)
    logs = drop_hot_orphans(logs.dropna(subset=keys), sales if parents is None else parents, keys, hot_share)
    sale = F.struct(*[name for name in sales.columns if name not in keys])
    events = logs.select(*keys, "status", "status_date")
    rows = sales.select(*keys, sale.alias("_sale")).unionByName(events, allowMissingColumns=True)
    histories = collect_history(rows, keys, "status", "status_date", sale="_sale")
    return histories.where(F.col("_sale").isNotNull()).select(*keys, "_sale.*", "history_status", "history_date")


def nest_record(df: DataFrame, processed_at: Column, batch_id: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Shape joined sales as Silver records, stamped with one run time and
    batch id (the same on every row, so reruns are identical). ``keep``
    columns are passed through in front."""
    return df.select(
        *keep,
        F.col("transaction_id").alias("id"),
        F.col("store_id").alias("store"),
        F.col("amount").cast("double").alias("raw_amount"),
        "currency",
        "history_status",
        "history_date",
        processed_at.cast("timestamp").alias("processed_at"),
        batch_id.cast("string").alias("batch_id"),
    )


def first_sale_per_id(valid_sales: DataFrame, key: Keys = "transaction_id") -> DataFrame:
    """The sale line with the smallest (file_name, line_no) of each id.

    Ids often begin alike: with a hash in front, sorting them compares numbers.
    """
    hashed = valid_sales.withColumn("_hash", F.xxhash64(*_keys(key)))
    return one_row_per_key(hashed, ["_hash", *_keys(key)], [F.col("file_name"), F.col("line_no")]).drop("_hash")


def cogroup_by_key(sales: DataFrame, logs: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Full outer grouping: one row per key with a list from each side.

    Each side is collected with partial aggregation before its shuffle; the
    join of the two grouped sides is by key, reusing both partitionings.
    Lists are sorted, so the result does not depend on arrival order.
    """
    s = sales.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("store_id", "sku", "amount", "currency"))).alias("sales")
    )
    lg = logs.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("status", "status_date"))).alias("logs"))
    joined = s.join(lg, key, "full")
    return joined.select(
        key,
        F.coalesce("sales", F.array().cast(s.schema["sales"].dataType)).alias("sales"),
        F.coalesce("logs", F.array().cast(lg.schema["logs"].dataType)).alias("logs"),
    )
