"""Report and lineage jobs: each reads the tables under ``folder`` and
returns its result as a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.numeric import ratio_round
from mercato.functions.text import blank_to_empty, file_day, instant_to_ntz
from mercato.operators import batches as B
from mercato.operators import lifecycle as L
from mercato.operators import nesting
from mercato.operators import reports as R
from mercato.operators import validate as V
from mercato.plans.ingest import routed_feeds, valid_logs, valid_sales
from mercato.plans.modelling import current_staged, gold, silver_landing
from mercato.schemas import SILVER_COLUMNS
from mercato.session import published_dir
from mercato.sources.tables import read_feed, read_rates, read_silver
from mercato.sources.versions import newest_version, next_version


def _lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return L.transaction_lifecycle(silver_landing(spark, folder))


def status_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.status_funnel_daily(current_staged(silver_landing(spark, folder)))


def conversion_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.conversion_time_percentiles(_lifecycle(spark, folder))


def rolling_store_revenue_7d(spark: SparkSession, folder: str) -> DataFrame:
    return R.rolling_store_revenue(gold(silver_landing(spark, folder), read_rates(spark, folder)), 7)


def top_stores_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_stores_by_revenue(gold(silver_landing(spark, folder), read_rates(spark, folder)), k)


def monthly_refund_rate(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_refund_rate(_lifecycle(spark, folder))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_revenue_anomalies(gold(silver_landing(spark, folder), read_rates(spark, folder)))


def sales_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_by_hour(_lifecycle(spark, folder), read_rates(spark, folder))


def stuck_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return R.stuck_transactions(current_staged(silver_landing(spark, folder)))


def refund_lag(spark: SparkSession, folder: str) -> DataFrame:
    return R.refund_lag(current_staged(silver_landing(spark, folder)))


def status_step_latency(spark: SparkSession, folder: str) -> DataFrame:
    return R.status_step_latency(current_staged(silver_landing(spark, folder)))


def history_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return R.history_anomalies(current_staged(silver_landing(spark, folder)))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return B.batch_summary(silver_landing(spark, folder))


def restatement_changes(spark: SparkSession, folder: str) -> DataFrame:
    return B.restatement_changes(silver_landing(spark, folder))


# --- feed reports -------------------------------------------------------------


def late_log_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid logs delivered at least a day after they happened, per status
    and days of delay: lines and distinct transactions."""
    logs = valid_logs(spark, folder)
    late = logs.select(
        "status",
        "transaction_id",
        F.datediff(file_day(F.col("file_name")), F.to_date(instant_to_ntz(F.col("status_date")))).alias("days_late"),
    ).where(F.col("days_late") >= 1)
    return late.groupBy("status", F.col("days_late").cast("int").alias("days_late")).agg(
        F.count(F.lit(1)).cast("bigint").alias("logs"),
        F.count_distinct("transaction_id").cast("bigint").alias("transactions"),
    )


def top_log_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most valid logs (ties by id). Counting is a
    combined hash aggregate; the top-k is a bounded ordered take."""
    counts = valid_logs(spark, folder).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("logs"),
        F.min("status_date").alias("first_seen"),
        F.max("status_date").alias("last_seen"),
    )
    top = counts.orderBy(F.col("logs").desc(), F.col("transaction_id").asc()).limit(k)
    w = Window.orderBy(F.col("logs").desc(), F.col("transaction_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "transaction_id",
        F.col("logs").cast("bigint"),
        "first_seen",
        "last_seen",
    )


def sku_revenue(spark: SparkSession, folder: str) -> DataFrame:
    first = nesting.first_sale_per_id(valid_sales(spark, folder))
    return first.groupBy("sku", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("amount").cast("decimal(28,4)").alias("revenue"),
    )


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    sales, logs = routed_feeds(spark, folder)
    rejects = V.union_rejects(V.rejects(sales, "sales"), V.rejects(logs, "logs"))
    return rejects.groupBy(
        "source",
        file_day(F.col("file_name")).alias("delivery_day"),
        F.substring_index("reason", ":", 1).alias("reason_class"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rejected"))


def feed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines received, valid, rejected and distinct ids.
    Both aggregates are one row per file, so their join is small."""
    sales, logs = routed_feeds(spark, folder)
    parts = []
    for source, name, routed in (("sales", "sale_feed", sales), ("logs", "status_feed", logs)):
        lines = read_feed(spark, folder, name).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
        routed_counts = routed.groupBy("file_name").agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.count_distinct(F.when(F.col("reason").isNull(), blank_to_empty(F.col("transaction_id")))).alias(
                "distinct_ids"
            ),
        )
        joined = lines.join(routed_counts, "file_name", "left").select(
            "file_name",
            F.lit(source).alias("source"),
            F.col("lines").cast("bigint"),
            (F.col("lines") - 1).cast("bigint").alias("data_lines"),
            F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        )
        parts.append(joined)
    return parts[0].unionByName(parts[1])


def reject_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    sales, _ = routed_feeds(spark, folder)
    rows = sales.where(F.col("store_id").isNotNull()).select(
        blank_to_empty(F.col("store_id")).alias("store_id"), F.col("reason").isNotNull().alias("_rej")
    )
    grouped = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.count_if("_rej").cast("bigint").alias("rejected")
    )
    return grouped.withColumn("reject_rate", ratio_round(F.col("rejected") * 100, F.col("lines"), 2, precision=5))


# --- approximate reports ------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ distinct counts: 0.5%
# gives 2^16 registers per group, several standard deviations inside the
# 3% and 5% error budgets of these reports.
DISTINCT_RSD = 0.005
# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_skus(spark: SparkSession, folder: str) -> DataFrame:
    vs = valid_sales(spark, folder)
    return vs.groupBy("store_id", F.trunc(file_day(F.col("file_name")), "month").alias("month")).agg(
        F.approx_count_distinct("sku", DISTINCT_RSD).cast("double").alias("approx_skus")
    )


def approx_distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    vl = valid_logs(spark, folder)
    return vl.groupBy(file_day(F.col("file_name")).alias("delivery_day")).agg(
        F.approx_count_distinct("transaction_id", DISTINCT_RSD).cast("double").alias("approx_ids")
    )


def approx_conversion_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    lc = _lifecycle(spark, folder).where(F.col("conversion_time_hours").isNotNull())
    q = F.percentile_approx(F.col("conversion_time_hours").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = lc.groupBy("currency").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return out.select("currency", "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate((50, 90, 99))])


def approx_top_skus(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most sold SKUs per currency. Line counts come from a hash
    aggregate with map-side combine, so they are exact (zero count error);
    the per-currency top-k is a window filtered on rank, which Spark limits
    per partition before it shuffles."""
    counts = valid_sales(spark, folder).groupBy("currency", "sku").agg(F.count(F.lit(1)).alias("approx_lines"))
    w = Window.partitionBy("currency").orderBy(F.col("approx_lines").desc(), F.col("sku").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("currency", F.col("rank").cast("int"), "sku", F.col("approx_lines").cast("bigint"))


# --- merging landed batches ---------------------------------------------------


def upsert_silver_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge landed batches, in ascending batch_id, into one Silver table
    keyed by id; a newer (batch_id, processed_at) replaces the stored record.

    A run merges all batches that are not in the table yet and publishes the next
    version of it. "Newer" is a total order, so this equals merging them one by
    one, with a single write of the table. What has been merged is noted after
    that write: a run that was stopped leaves the last noted version as it was,
    and the next one, in whatever process, starts from there. Without new batches
    nothing is written. If merged batches were landed anew with other rows, the
    table is built from the start.
    """
    out = out or published_dir(spark, folder, "upsert_silver_batches")
    landed = silver_landing(spark, folder).select(*SILVER_COLUMNS)
    stored, pending = spark.createDataFrame([], landed.schema), landed
    note = newest_version(spark, f"{out}/merged")
    if note:
        merged = spark.read.parquet(note).first()
        if landed.where(F.col("batch_id") <= merged["last_batch"]).count() == merged["records"]:
            stored = read_silver(spark, merged["path"])
            pending = landed.where(F.col("batch_id") > merged["last_batch"])
    last = pending.agg(F.max("batch_id")).first()[0]
    if last is None:
        return stored
    target = next_version(spark, f"{out}/silver")
    B.merge_batch(stored, pending).write.parquet(target)
    records = F.count(F.lit(1)).alias("records")
    noted = landed.where(F.col("batch_id") <= last).agg(records, F.lit(last).alias("last_batch"), F.lit(target).alias("path"))
    noted.write.parquet(next_version(spark, f"{out}/merged"))
    return read_silver(spark, target)


# --- delivery and restatement audits -----------------------------------------


def late_sale_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each sale's first CREATED event to the delivery day of the
    sales file that carried it, per store: finds tills that upload late.

    The kept sale line per id (as in the Silver build) is joined to the
    first CREATED time of the id's valid logs. Both sides hold one row per
    id, and the CREATED times come from a combined aggregate, so a replayed
    id with many logs reaches the join as one row.
    """
    first = nesting.first_sale_per_id(valid_sales(spark, folder)).select("transaction_id", "store_id", "file_name")
    created = (
        valid_logs(spark, folder)
        .where(F.col("status") == "CREATED")
        .groupBy("transaction_id")
        .agg(F.min("status_date").alias("_created"))
    )
    joined = first.join(created, "transaction_id")
    lag = F.datediff(file_day(F.col("file_name")), F.to_date(instant_to_ntz(F.col("_created"))))
    return joined.groupBy("store_id", lag.cast("int").alias("days_late")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sales")
    )


def restated_amount_changes(spark: SparkSession, folder: str) -> DataFrame:
    return B.restated_amount_changes(silver_landing(spark, folder))


def store_silent_days(spark: SparkSession, folder: str) -> DataFrame:
    """Outages and missing uploads: days on which a store that usually sells
    recorded nothing."""
    return R.store_silent_days(L.transaction_lifecycle(silver_landing(spark, folder)))


def transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """For auditors: every version of each transaction and when it was valid."""
    return B.transaction_versions(silver_landing(spark, folder))


def gold_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each nightly batch changed in the Gold table, to correct reports
    already sent."""
    return B.gold_change_feed(silver_landing(spark, folder), read_rates(spark, folder))


def open_sales_balance(spark: SparkSession, folder: str) -> DataFrame:
    """For closing a period: sales still open at the end of each day."""
    return R.open_sales_balance(current_staged(silver_landing(spark, folder)), read_rates(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's expected daily revenue for the next fourteen days, with a
    back-test over the last fourteen."""
    return R.revenue_forecast(gold(silver_landing(spark, folder), read_rates(spark, folder)))


def lost_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Completed transactions of which every delivered sales line was rejected,
    with the first of these lines, so that the revenue can be recovered."""
    sales, logs = routed_feeds(spark, folder)
    return R.lost_sales(sales, V.valid_logs(logs))


def product_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """For buyers: products refunded more often than chance explains. Silver drops
    the product code, so this reads both feeds."""
    return R.product_refunds(nesting.first_sale_per_id(valid_sales(spark, folder)), valid_logs(spark, folder))


def refund_reserve(spark: SparkSession, folder: str, as_of: str = "2026-06-30") -> DataFrame:
    """For closing a period: money to set aside for refunds still to come."""
    return R.refund_reserve(silver_landing(spark, folder), read_rates(spark, folder), dt.date.fromisoformat(as_of))
