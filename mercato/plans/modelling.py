"""Modelling jobs: landed Silver to staging, lifecycle, Gold and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import lifecycle as L
from mercato.operators import marts as M
from mercato.operators import quality as Q
from mercato.operators.nesting import one_row_per_key
from mercato.plans import retail
from mercato.session import cut_lineage, published_dir
from mercato.sources import sinks
from mercato.sources.tables import read_rates, read_table
from mercato.sources.versions import newest_version, point_table

# Names under which the models are published.
STG_VIEW = "stg_sales"
LIFECYCLE_VIEW = "int_sales_enriched"
GOLD_TABLE = "fct_sales"
RATES_TABLE = "ref_exchange_rates"
STORE_REVENUE_TABLE = "sales_metrics"
CHECKS_TABLE = "check_results"


def silver_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_landing")


def current_staged(silver: DataFrame) -> DataFrame:
    return L.stage_silver(L.current_records(silver))


def stage_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record staged, published as the view ``stg_sales``."""
    return sinks.materialize_view(L.stage_silver(silver_landing(spark, folder)), STG_VIEW)


def transaction_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle of current Silver, published as ``int_sales_enriched``."""
    return sinks.materialize_view(L.transaction_lifecycle(silver_landing(spark, folder)), LIFECYCLE_VIEW)


def gold(silver: DataFrame, rates: DataFrame) -> DataFrame:
    return M.daily_store_kpis(L.transaction_lifecycle(silver), rates)


def daily_store_kpis(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build Gold from landed Silver and replace the ``fct_sales`` table."""
    out = out or published_dir(spark, folder, "daily_store_kpis")
    kpis = M.gold_rows(L.transaction_lifecycle(silver_landing(spark, folder)), read_rates(spark, folder))
    return M.order_daily_kpis(sinks.materialize_table(kpis, GOLD_TABLE, f"{out}/{GOLD_TABLE}"))


def store_currency_revenue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The older mart over current Silver, written as ``sales_metrics``."""
    out = out or published_dir(spark, folder, "store_currency_revenue")
    revenue = M.store_currency_revenue(current_staged(silver_landing(spark, folder)))
    table = sinks.materialize_table(revenue, STORE_REVENUE_TABLE, f"{out}/{STORE_REVENUE_TABLE}")
    return table.orderBy(F.col("total_revenue").desc_nulls_first())


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    lc = L.transaction_lifecycle(silver_landing(spark, folder))
    return M.convert_currency(lc, read_rates(spark, folder))


def country_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    lc = L.transaction_lifecycle(silver_landing(spark, folder))
    return M.country_daily_kpis(lc, read_rates(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return M.preview_rows(gold(silver_landing(spark, folder), read_rates(spark, folder)))


def load_seed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replace the rates table with the seed rows."""
    out = out or published_dir(spark, folder, "load_seed")
    return sinks.load_seed(read_rates(spark, folder), RATES_TABLE, f"{out}/{RATES_TABLE}")


def unnest_history(spark: SparkSession, folder: str) -> DataFrame:
    ev = L.unnest_history(current_staged(silver_landing(spark, folder)))
    return ev.select("transaction_id", "position", "store_id", "currency", "status", "event_time")


def filter_events_by_status(spark: SparkSession, folder: str, status: str = retail.REFUNDED) -> DataFrame:
    return L.filter_events_by_status(current_staged(silver_landing(spark, folder)), status)


def first_status_time(spark: SparkSession, folder: str, status: str = retail.PENDING) -> DataFrame:
    return L.first_status_time(current_staged(silver_landing(spark, folder)), status)


def run_checks(staged_all: DataFrame, lifecycle: DataFrame, kpis: DataFrame, rates: DataFrame) -> DataFrame:
    """The eighteen declared checks over the four models."""
    models = {
        "stg_sales": staged_all,
        "int_sales_enriched": lifecycle,
        "fct_sales": kpis,
        "ref_exchange_rates": rates,
    }
    return Q.check_suite(models, retail.declared_checks(), rates=rates)


def record_checks(results: DataFrame, path: str) -> DataFrame:
    """Publish a run's check results as the table ``check_results``, with the
    mark ``run_failed`` on every row: whether any check of the run failed.
    Returns the published table. Failures withdraw nothing and never raise."""
    results = cut_lineage(results)
    failed = not results.where(~F.col("passed")).isEmpty()
    return sinks.materialize_table(results.withColumn("run_failed", F.lit(failed)), CHECKS_TABLE, path)


def last_run_failed(spark: SparkSession, path: str) -> bool | None:
    """Whether the last run whose checks were recorded under ``path`` failed, in
    whatever process it ran; None if there is none."""
    newest = newest_version(spark, path)
    return None if newest is None else spark.read.parquet(newest).first()["run_failed"]


def check_suite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the declared checks and record their results and the run's mark."""
    out = out or published_dir(spark, folder, "check_suite")
    silver = silver_landing(spark, folder)
    rates = read_rates(spark, folder)
    lc = cut_lineage(L.transaction_lifecycle(silver))
    results = run_checks(L.stage_silver(silver), lc, M.daily_store_kpis(lc, rates), rates)
    return record_checks(results, f"{out}/{CHECKS_TABLE}").drop("run_failed")


def run_check_log(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Check each landed batch as the nightly run that landed it saw it, and
    record the results in ``log``, a Parquet folder with one partition per run.

    Recording a run again replaces only its own partition, so the marks of
    failed runs stay. The default log lies in the warehouse, one per source
    folder, where later processes find it. Returns the log of the landed runs.
    """
    log = log or published_dir(spark, folder, "run_checks")
    silver = silver_landing(spark, folder)
    rates = read_rates(spark, folder)
    newest = one_row_per_key(silver, ["batch_id", "id"], [F.col("processed_at").desc()])
    life = cut_lineage(L.lifecycle(L.stage_silver(newest)))
    kpis = M.kpis_by(life, rates, ["batch_id", "store_id", "sale_date", "currency"])
    models = {"stg_sales": L.stage_silver(silver), "int_sales_enriched": life, "fct_sales": kpis}
    per_run = Q.check_suite(models, retail.declared_checks(), rates=rates, by=["batch_id"])
    # The rates are the same for every run: one row per check, put beside each run.
    same = Q.check_suite({"ref_exchange_rates": rates}, retail.declared_checks()).collect()
    runs = life.select("batch_id").distinct()
    of_rates = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.asDict().items()]) for row in same])
    results = cut_lineage(per_run.unionByName(runs.select("batch_id", F.inline(of_rates))))
    results.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(log)
    recorded = spark.read.schema(results.schema).parquet(log).join(runs, "batch_id", "left_semi")
    return Q.failing_runs(recorded, "batch_id").select(*results.columns, "run_failed", "failing_runs")


def check_unique_landed(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(L.stage_silver(silver_landing(spark, folder)), "transaction_id")


def restate_gold_dates(
    spark: SparkSession,
    folder: str,
    from_date: str = "2026-06-01",
    to_date: str = "2026-06-30",
    out: str | None = None,
) -> DataFrame:
    """Recompute Gold for sale dates in ``[from_date, to_date]`` and replace
    only those dates in ``fct_sales``.

    The new version of the table has the recomputed dates, and the rows of other
    dates and of the NULL-date group as they were; dates of the range that have
    no sales any more are gone. When there is no such table yet, it is first
    built in full.
    """
    silver = silver_landing(spark, folder)
    rates = read_rates(spark, folder)
    lo, hi = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    root = f"{out or published_dir(spark, folder, 'daily_store_kpis')}/{GOLD_TABLE}"
    if not spark.catalog.tableExists(GOLD_TABLE):
        newest = newest_version(spark, root)
        if newest:
            point_table(spark, GOLD_TABLE, newest)
        else:
            sinks.materialize_table(M.gold_rows(L.transaction_lifecycle(silver), rates), GOLD_TABLE, root)
    in_range = F.col("sale_date").between(F.lit(lo), F.lit(hi))
    life = L.transaction_lifecycle(silver).where(F.to_date("created_at").between(F.lit(lo), F.lit(hi)))
    others = spark.table(GOLD_TABLE).where(~F.coalesce(in_range, F.lit(False)))
    restated = others.unionByName(M.gold_rows(life, rates))
    return M.order_daily_kpis(sinks.materialize_table(restated, GOLD_TABLE, root).where(in_range))
