"""Jobs that correct what was already published, without running it again: the
accounting journal and the replay of rejected sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import batches as B
from mercato.operators import nesting
from mercato.operators import validate as V
from mercato.plans import ingest, retail
from mercato.plans.modelling import silver_landing
from mercato.schemas import SILVER_COLUMNS
from mercato.session import cut_lineage, grouping_in_order, path_exists, published_dir
from mercato.sources import sinks
from mercato.sources.keyed_log import KeyedLog
from mercato.sources.tables import read_silver
from mercato.sources.versions import newest_version, next_version

JOURNAL = "batch_id string, id string, store string, currency string, kind string, amount decimal(28,4)"


def revenue_journal(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Post the landed batches to the accounting journal and return all of it.

    Only batches after the last posted one are posted, in ascending batch_id, and
    no earlier entry ever changes: what a batch corrects is booked as an entry of
    that batch. An id's entries add up to its revenue, so the journal itself tells
    what was booked before, and only the buckets of the new records' ids are read
    for it. Posting again adds nothing.
    """
    journal = KeyedLog(spark, f"{out or published_dir(spark, folder, 'revenue_journal')}/entries", "id", JOURNAL)
    last = journal.read().agg(F.max("batch_id")).first()[0]
    pending = silver_landing(spark, folder)
    booked = journal.read(buckets=[])
    if last is not None:
        pending = pending.where(F.col("batch_id") > last)
        booked = journal.read(buckets=journal.buckets_of(pending)).join(pending.select("id"), "id", "left_semi")
    balances = booked.groupBy("id", "store", "currency").agg(F.sum("amount").cast("decimal(28,4)").alias("revenue"))
    entries = cut_lineage(B.revenue_entries(pending, balances.where("revenue <> 0")))
    if not entries.isEmpty():
        journal.write(entries, journal.next_batch())
    return journal.read()


def _matching(table: DataFrame, few: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows of a large ``table`` whose ``key`` is (or with ``left_anti``, is not)
    among those of ``few`` rows. Only the few are held to look keys up; the table is
    not sorted."""
    return table.join(few.select(key).hint("shuffle_hash"), key, how)


def replay_rejects(
    spark: SparkSession,
    folder: str,
    added_currencies: Sequence[str] = ("USD",),
    batch_id: str | None = None,
    processed_at: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Bring sales into Silver that were rejected for a currency accepted since.

    ``added_currencies`` are all currencies accepted since ``build_silver`` ran; its
    output lies in ``out`` and is built first if there is none. Only lines rejected
    for their currency are parsed again. A recovered line counts where it is the
    first valid one of its id; these Silver rows, with their full history, are
    merged by id and returned. Recovered lines leave the audit. Replaying again
    publishes nothing new. Stamps come from the clock unless given.
    """
    clock = ingest.run_parameters()
    out = out or published_dir(spark, folder, "build_silver")
    if newest_version(spark, f"{out}/audit") is None or not path_exists(spark, f"{out}/_routed/_SUCCESS"):
        ingest.build_silver(spark, folder, out=out)
    valid, logs, rejects = ingest.read_routed(spark.read.parquet(f"{out}/_routed"))
    refused = rejects.where((F.col("source") == "sales") & F.startswith("reason", F.lit(retail.REASON_CURRENCY)))
    lines = refused.select("file_name", "line_no", F.col("raw").alias("line"))
    accepted = (*retail.ACCEPTED_CURRENCIES, *added_currencies)
    recovered = cut_lineage(V.route_sales(lines, accepted).where(F.col("reason").isNull()))

    sales = V.valid_sales(recovered).withColumn("recovered", F.lit(True))
    rivals = _matching(valid, sales, "transaction_id").withColumn("recovered", F.lit(False))
    first = cut_lineage(nesting.first_sale_per_id(sales.unionByName(rivals)).where("recovered"))
    stamps = ingest.run_time(processed_at or clock[1]), F.lit(batch_id or clock[0])
    events = cut_lineage(_matching(logs, first, "transaction_id"))
    with grouping_in_order(spark):
        rows = cut_lineage(nesting.nest_record(nesting.attach_history(first, events), *stamps))

    silver = read_silver(spark, newest_version(spark, f"{out}/silver"))
    content = F.struct(*SILVER_COLUMNS[:6])
    stored = _matching(silver, rows, "id").select("id", content.alias("_stored"))
    changed = cut_lineage(rows.join(stored, "id", "left").where(~F.col("_stored").eqNullSafe(content)).select(*SILVER_COLUMNS))
    if not changed.isEmpty():
        merged = _matching(silver, changed, "id", "left_anti").unionByName(changed)
        sinks.sink_nested_parquet(merged, next_version(spark, f"{out}/silver"))
    audit = sinks.read_reject_audit(spark, newest_version(spark, f"{out}/audit"))
    texts = recovered.select(F.lit("sales").alias("source"), F.col("line").alias("raw"))
    if not audit.join(texts, ["source", "raw"], "left_semi").isEmpty():
        sinks.sink_reject_audit(audit.join(texts, ["source", "raw"], "left_anti"), next_version(spark, f"{out}/audit"))
    return rows
