"""Jobs over the relational landing table, whose nested fields are JSON text.

Staging parses each text once into a VARIANT value, from which fields are read by
path; Python-style history text is repaired first. From there the landing rows
follow the same lifecycle, Gold and check operators as landed Silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import json as J
from mercato.operators import lifecycle as L
from mercato.operators import marts as M
from mercato.operators import quality as Q
from mercato.plans import modelling, retail
from mercato.session import cut_lineage, published_dir
from mercato.sources import sinks
from mercato.sources.tables import read_rates, read_table, spread

LANDING_TABLE = "raw_sales"
QUARANTINE_TABLE = "raw_sales_quarantine"


def landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table as it lies in ``folder``, to be parsed."""
    return spread(read_table(spark, folder, "landing_sales_json"), "id")


def pack_landing(silver: DataFrame) -> DataFrame:
    """Silver records as landing rows: three JSON text fields."""
    return silver.select(
        "id",
        "store",
        J.nested_to_json(F.struct("raw_amount", "currency")).alias("financials"),
        J.history_to_json(F.col("history_status"), F.col("history_date")).alias("status_history"),
        J.nested_to_json(F.struct("processed_at", "batch_id")).alias("metadata"),
    )


def load_landing_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy landed Silver into the relational landing table, replacing it."""
    out = out or published_dir(spark, folder, "load_landing_table")
    packed = pack_landing(read_table(spark, folder, "silver_landing"))
    return sinks.materialize_table(packed, LANDING_TABLE, f"{out}/{LANDING_TABLE}")


def _once(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` with further columns, each computed once for a row however many
    columns and filters read it: nothing above a generator is merged with the
    expressions below it."""
    return rows.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def read_texts(landing: DataFrame) -> DataFrame:
    """The landing rows with their text fields read: ``_f`` financials, ``_m``
    metadata and ``_h`` history, NULL where the text cannot be read."""
    body = F.col("_body")
    parsed = _once(
        _once(landing, _body=J.unwrap_json_string(F.col("status_history"))),
        _vf=J.parse_json(F.col("financials")),
        _vm=J.parse_json(F.col("metadata")),
        _vh=J.parse_history(body),
        _repr=J.is_repr_history(body),
    )
    return _once(
        parsed, _f=J.financials_of(F.col("_vf")), _m=J.metadata_of(F.col("_vm")), _h=J.history_of(F.col("_vh"), F.col("_repr"))
    )


def stage_landing(landing: DataFrame) -> DataFrame:
    """Typed staging columns from the landing table's text fields."""
    return read_texts(landing).select(
        F.col("id").alias("transaction_id"),
        F.col("store").alias("store_id"),
        F.col("_f.raw_amount").alias("raw_amount"),
        F.col("_f.currency").alias("currency"),
        F.col("_m.processed_at").alias("processed_at"),
        F.col("_m.batch_id").alias("batch_id"),
        F.transform("_h", lambda e: e["status"]).alias("history_status"),
        F.transform("_h", lambda e: e["date"]).alias("history_date"),
    )


def stage_landing_json(spark: SparkSession, folder: str) -> DataFrame:
    """Staged landing rows, published as the view ``stg_sales``."""
    return sinks.materialize_view(stage_landing(landing_rows(spark, folder)), modelling.STG_VIEW)


def landing_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return L.lifecycle(stage_landing(landing_rows(spark, folder)))


def lifecycle_from_landing_json(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.materialize_view(landing_lifecycle(spark, folder), modelling.LIFECYCLE_VIEW)


def gold_from_landing_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The modelling run over the landing table: seed the rates, publish
    staging and lifecycle views, replace ``fct_sales`` and run the checks.

    Failing checks are reported as rows and never raise.
    """
    out = out or published_dir(spark, folder, "gold_from_landing_json")
    rates = sinks.load_seed(read_rates(spark, folder), modelling.RATES_TABLE, f"{out}/{modelling.RATES_TABLE}")
    staged = sinks.materialize_view(cut_lineage(stage_landing(landing_rows(spark, folder))), modelling.STG_VIEW)
    life = sinks.materialize_view(L.lifecycle(staged), modelling.LIFECYCLE_VIEW)
    gold = sinks.materialize_table(M.gold_rows(life, rates), modelling.GOLD_TABLE, f"{out}/{modelling.GOLD_TABLE}")
    modelling.record_checks(modelling.run_checks(staged, life, gold, rates), f"{out}/{modelling.CHECKS_TABLE}")
    return M.order_daily_kpis(gold)


def check_not_null_store(spark: SparkSession, folder: str) -> DataFrame:
    staged = stage_landing(landing_rows(spark, folder))
    return Q.check_not_null(staged, "store_id", keep=["transaction_id"])


def check_accepted_currencies(spark: SparkSession, folder: str) -> DataFrame:
    staged = stage_landing(landing_rows(spark, folder))
    return Q.check_accepted_values(staged, "currency", retail.ACCEPTED_CURRENCIES)


def check_usd_positive(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_usd_positive(landing_lifecycle(spark, folder), read_rates(spark, folder))


def quarantine(landing: DataFrame) -> DataFrame:
    """One row per (id, problem) for text that staging cannot read."""
    fin, meta, hist = F.col("_f"), F.col("_m"), F.col("_h")
    problems = F.array(
        F.when(fin["raw_amount"].isNull() | fin["currency"].isNull(), F.struct(F.lit("financials").alias("problem"), F.col("financials").alias("raw"))),
        F.when(meta["processed_at"].isNull() | meta["batch_id"].isNull(), F.struct(F.lit("metadata").alias("problem"), F.col("metadata").alias("raw"))),
        F.when(
            F.col("status_history").isNotNull() & hist.isNull(),
            F.struct(F.lit("status_history").alias("problem"), F.col("status_history").alias("raw")),
        ),
        F.when(
            F.col("status_history").isNull(),
            F.struct(F.lit("status_history_missing").alias("problem"), F.lit(None).cast("string").alias("raw")),
        ),
    )
    flagged = read_texts(landing).select("id", F.filter(problems, lambda p: p.isNotNull()).alias("_p"))
    return flagged.select("id", F.inline("_p"))


def landing_json_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantined landing rows, written to their own table (replaced)."""
    out = out or published_dir(spark, folder, "landing_json_quarantine")
    rows = quarantine(landing_rows(spark, folder))
    return sinks.materialize_table(rows, QUARANTINE_TABLE, f"{out}/{QUARANTINE_TABLE}")
