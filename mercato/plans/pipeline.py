"""The whole daily job, raw feeds to checked Gold, as one composed run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import lifecycle as L
from mercato.operators import marts as M
from mercato.operators import validate as V
from mercato.plans import ingest, landing, modelling, retail
from mercato.session import cut_lineage, published_dir
from mercato.sources import sinks
from mercato.sources.tables import read_rates, scan_text_lines


def raw_to_gold(
    spark: SparkSession,
    folder: str,
    batch_id: str = retail.DEFAULT_BATCH_ID,
    processed_at: str = retail.DEFAULT_PROCESSED_AT,
    out: str | None = None,
) -> DataFrame:
    """Feeds to Silver and audit, the landing table, the staging and
    lifecycle views, the Gold table and its 18 checks.

    Every output is replaced, never appended, so a rerun with the same
    parameters (or a retry of a failed attempt) leaves identical outputs.
    Check results are written to ``check_results`` with a mark that tells later
    processes whether the run failed; failures never withdraw Gold. Returns Gold
    in its published order.
    """
    out = out or published_dir(spark, folder, "raw_to_gold")
    silver = ingest.build_silver(spark, folder, batch_id, processed_at, out=f"{out}/ingest")
    sinks.materialize_table(landing.pack_landing(silver), landing.LANDING_TABLE, f"{out}/{landing.LANDING_TABLE}")
    rates = sinks.load_seed(read_rates(spark, folder), modelling.RATES_TABLE, f"{out}/{modelling.RATES_TABLE}")
    staged = sinks.materialize_view(L.stage_silver(silver), modelling.STG_VIEW)
    life = sinks.materialize_view(cut_lineage(L.lifecycle(staged)), modelling.LIFECYCLE_VIEW)
    gold = sinks.materialize_table(M.gold_rows(life, rates), modelling.GOLD_TABLE, f"{out}/{modelling.GOLD_TABLE}")
    modelling.record_checks(modelling.run_checks(staged, life, gold, rates), f"{out}/{modelling.CHECKS_TABLE}")
    return M.order_daily_kpis(gold)


def silver_from_text_files(
    spark: SparkSession,
    sales_files: str,
    log_files: str,
    batch_id: str | None = None,
    processed_at: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Ingest delivered CSV files: folders of sales files and status-log files
    to Silver, the reject audit and the relational landing table.

    The run's stamps come from one reading of the clock unless they are given.
    """
    clock = ingest.run_parameters()
    out = out or published_dir(spark, sales_files, "silver_from_text_files")
    sales = V.route_sales(scan_text_lines(spark, sales_files))
    logs = V.route_logs(scan_text_lines(spark, log_files))
    silver = ingest.publish_silver(sales, logs, batch_id or clock[0], processed_at or clock[1], out)
    sinks.materialize_table(landing.pack_landing(silver), landing.LANDING_TABLE, f"{out}/{landing.LANDING_TABLE}")
    return silver
