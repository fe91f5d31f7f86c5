"""The daily job run night after night, each night on the newly delivered files only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato import schemas
from mercato.functions.numeric import hours_between, ratio_round
from mercato.functions.text import file_day, instant_to_ntz_fast
from mercato.operators import lifecycle as L
from mercato.operators import marts as M
from mercato.operators import nesting
from mercato.plans import ingest, modelling, retail
from mercato.session import cut_lineage, grouping_in_order, published_dir
from mercato.sources import sinks
from mercato.sources.keyed_log import KeyedLog
from mercato.sources.tables import read_rates, read_table
from mercato.sources.versions import newest_version, next_version

# Silver with the place of the sales line that each record was made from.
KEPT_LINE = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
RECORDS = T.StructType([*schemas.SILVER.fields, *KEPT_LINE])
LOGS = "transaction_id string, status string, status_date timestamp"
REPORT = (
    "delivery_day date, rejected_lines bigint, new_transactions bigint, changed_transactions bigint, "
    "waiting_logs bigint, total_sales_usd decimal(28,2)"
)


def newest_records(records: DataFrame) -> DataFrame:
    """One record per id. A record is written anew with its old batch id when an equal
    sales line of an earlier file comes to stand for it."""
    return nesting.one_row_per_key(records, "id", [F.desc("batch_id"), F.col("file_name"), F.col("line_no")])


def silver_log(spark: SparkSession, out: str) -> KeyedLog:
    """Silver as the nights kept it; ``newest_records`` of it are the current ones."""
    return KeyedLog(spark, f"{out}/silver", "id", RECORDS, newest_records)


def _facts(state: Column) -> Column:
    """What Gold needs to know of a transaction in a nightly ``state``."""
    created, completed = [instant_to_ntz_fast(state[name]) for name in ("created", "completed")]
    return F.struct(
        state["sale"]["store_id"].alias("store_id"),
        F.to_date(created).alias("sale_date"),
        state["sale"]["currency"].alias("currency"),
        state["sale"]["amount"].cast("decimal(18,4)").alias("raw_amount"),
        hours_between(created, completed).alias("conversion_time_hours"),
        state["refunded"].alias("is_refunded"),
    )


def transaction_nights(sales: DataFrame, logs: DataFrame) -> DataFrame:
    """Each transaction's state after every night that delivered something of it.

    Both inputs have a ``day``; NULL marks what was known before. Lines are first
    reduced to one row per id and night, so an id with many logs is no burden.
    Columns: transaction_id, day, ``now`` and ``old`` (kept sale, number of logs, first
    creation and completion, whether refunded), and whether the id ``entered``
    Silver or ``changed`` in it that night.
    """
    line = F.struct("file_name", "line_no", "store_id", F.col("amount").cast("double").alias("amount"), "currency")
    events = sales.select("transaction_id", "day", line.alias("sale")).unionByName(
        logs.select("transaction_id", "day", "status", "status_date"), allowMissingColumns=True
    )

    def first(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("status_date")))

    # Ids often begin alike: with a hash in front, sorting them compares numbers.
    nights = events.groupBy(F.xxhash64("transaction_id").alias("_hash"), "transaction_id", "day").agg(
        F.min("sale").alias("sale"),
        F.count("status").alias("logs"),
        first(retail.CREATED).alias("created"),
        first(retail.COMPLETED).alias("completed"),
        F.coalesce(F.max(F.col("status") == retail.REFUNDED), F.lit(False)).alias("refunded"),
    )
    by_night = Window.partitionBy("transaction_id").orderBy("day")
    so_far = by_night.rowsBetween(Window.unboundedPreceding, 0)
    merged = {"sale": F.min, "logs": F.sum, "created": F.min, "completed": F.min, "refunded": F.max}
    now = F.struct(*[merge(name).over(so_far).alias(name) for name, merge in merged.items()])
    states = nights.select("transaction_id", "day", F.col("logs").alias("new_logs"), now.alias("now"))
    states = states.withColumn("old", F.lag("now").over(by_night)).where(F.col("day").isNotNull())
    value = [F.struct(*[F.col(f"{s}.sale.{name}").alias(name) for name in ("store_id", "amount", "currency")]) for s in ("now", "old")]
    known = F.coalesce(F.col("old.sale").isNotNull(), F.lit(False))
    return states.select(
        "transaction_id",
        "day",
        "now",
        "old",
        (F.col("now.sale").isNotNull() & ~known).alias("entered"),
        (known & ((F.col("new_logs") > 0) | ~value[0].eqNullSafe(value[1]))).alias("changed"),
    )


def revenue_by_night(sums: DataFrame, rates: DataFrame) -> DataFrame:
    """What each ``day`` adds to the sum of Gold's rounded revenues, from the nightly
    changes of the sums behind its rows; the NULL day holds all earlier nights."""
    by_night = Window.partitionBy(*M.GOLD_KEY).orderBy("day")
    running = [F.sum(name).over(by_night).cast(M.GOLD_SUMS[name]).alias(name) for name in ("amount", "amounts")]
    after = M.join_rates(sums.select(*M.GOLD_KEY, "day", *running), rates)
    usd = ratio_round(F.when(F.col("amounts") > 0, F.col("amount")), M.usable_rate(F.col("rate_to_usd")), 2)
    priced = after.withColumn("usd", F.coalesce(usd, F.lit(0).cast("decimal(28,2)")))
    change = F.col("usd") - F.coalesce(F.lag("usd").over(by_night), F.lit(0))
    return priced.select("day", change.alias("usd")).groupBy("day").agg(F.sum("usd").alias("usd"))


def nightly_runs(
    spark: SparkSession, folder: str, until: str | None = None, processed_at: str | None = None, out: str | None = None
) -> DataFrame:
    """Run every delivery day that has not been run yet, and return what each run did.

    After a run, Silver and Gold equal a full build from all files delivered so far:
    logs wait for a sale that comes on a later day, and a sale line of an earlier
    file name takes the place of the one kept. Only new files are parsed, and only
    the buckets of their ids are read. Several outstanding days, up to the ISO date
    ``until``, are caught up with in one pass over their files: each night's figures
    and its batch id, ``YYYYMMDD000000`` of the day, are those of a run of its own,
    while Gold is published and checked once, for the last of them.

    All state lies in ``out``. The report of the runs is written last and names the
    days that are done, so a run that was killed is repeated from the same state.
    """
    out = out or published_dir(spark, folder, "nightly_runs")
    report = newest_version(spark, f"{out}/runs")
    done = spark.read.parquet(report) if report else spark.createDataFrame([], REPORT)
    number, last, waited = 0, None, 0
    if report:
        number = int(report.rpartition("=")[2])
        last, waited = done.agg(F.max("delivery_day"), F.max_by("waiting_logs", "delivery_day")).first()
    files = [read_table(spark, folder, name).select("file_name") for name in ("sale_feed", "status_feed")]
    names = files[0].unionByName(files[1]).distinct()
    delivered = names.select(file_day(F.col("file_name")).alias("day")).distinct().collect()
    end = dt.date.fromisoformat(until) if until else dt.date.max
    days = sorted(row.day for row in delivered if row.day and row.day <= end and (last is None or row.day > last))
    if not days:
        return done.orderBy("delivery_day")

    silver, sums = silver_log(spark, out), KeyedLog(spark, f"{out}/sums", "store_id", M.SUMS_SCHEMA, M.added_sums)
    waiting = KeyedLog(spark, f"{out}/waiting", "transaction_id", LOGS)
    day = file_day(F.col("file_name")).alias("day")
    new_sales, new_logs, rejects = ingest.stage_routed(*ingest.routed_feeds(spark, folder, days), f"{out}/_routed")
    new_sales, new_logs = new_sales.select("*", day), new_logs.select("transaction_id", "status", "status_date", day)

    # What is known of the delivered ids: their records, and the logs that waited for a new sale.
    sold = cut_lineage(new_sales.select("transaction_id").distinct())
    ids = cut_lineage(sold.unionByName(new_logs.select("transaction_id").distinct()).distinct())
    by_id = ids.withColumnRenamed("transaction_id", "id")
    stored = silver.read(number, silver.buckets_of(by_id)).join(by_id, "id", "left_semi")
    records = cut_lineage(newest_records(stored).withColumnRenamed("id", "transaction_id"))
    events = F.inline(F.arrays_zip(F.col("history_status").alias("status"), F.col("history_date").alias("status_date")))
    entering = sold.join(records, "transaction_id", "left_anti")
    waited_for = waiting.read(number, waiting.buckets_of(entering)).join(entering, "transaction_id", "left_semi")
    before = F.lit(None).cast("date").alias("day")
    known_sales = records.select("file_name", "line_no", "transaction_id", F.col("store").alias("store_id"), F.col("raw_amount").alias("amount"), "currency", before)
    known_logs = records.select("transaction_id", events).unionByName(waited_for).select("*", before)
    columns = known_sales.columns
    all_logs = new_logs.unionByName(known_logs)
    all_sales = new_sales.withColumn("amount", F.col("amount").cast("double")).select(*columns).unionByName(known_sales)
    nights = cut_lineage(transaction_nights(all_sales, all_logs))

    touched = nights.where("entered or changed")
    signed = touched.select("day", _facts(F.col("now")).alias("facts"), F.lit(1).alias("sign")).unionByName(
        touched.where("changed").select("day", _facts(F.col("old")).alias("facts"), F.lit(-1).alias("sign"))
    )
    changes = cut_lineage(M.gold_sums(signed.select("day", "facts.*", "sign"), by=["day"]))
    rates = read_rates(spark, folder)
    earlier = M.added_sums(sums.read(number)).withColumn("day", before)

    # One row per night from here on.
    new_waiting = F.when(F.col("now.sale").isNull(), F.col("now.logs")).otherwise(0) - F.when(
        F.col("old.sale").isNull(), F.coalesce("old.logs", F.lit(0))
    ).otherwise(0)
    counts = nights.groupBy("day").agg(
        F.count_if("entered").alias("entered"), F.count_if("changed").alias("changed"), F.sum(new_waiting).alias("waiting")
    )
    rejected = rejects.groupBy(day).agg(F.count(F.lit(1)).alias("rejected"))
    run_days = spark.createDataFrame([(None,), *[(d,) for d in days]], "day date")
    figures = run_days
    for part in (counts, rejected, revenue_by_night(changes.unionByName(earlier), rates)):
        figures = figures.join(part.withColumnRenamed("day", "_day"), F.col("day").eqNullSafe(F.col("_day")), "left").drop("_day")
    so_far = Window.orderBy("day")
    runs = figures.fillna(0).select(
        F.col("day").alias("delivery_day"),
        F.col("rejected").alias("rejected_lines"),
        F.col("entered").alias("new_transactions"),
        F.col("changed").alias("changed_transactions"),
        (F.sum("waiting").over(so_far) + waited).cast("bigint").alias("waiting_logs"),
        F.sum("usd").over(so_far).cast("decimal(28,2)").alias("total_sales_usd"),
    )
    runs = cut_lineage(runs.where("delivery_day is not null"))

    rewritten = F.max(F.when(F.col("entered") | F.col("changed"), F.col("day"))).alias("day")
    latest = nights.where("now.sale is not null").groupBy("transaction_id").agg(rewritten, F.max_by("now.sale", "day").alias("sale"))
    latest = cut_lineage(latest.select("transaction_id", "day", "sale.*"))
    rebuilt = latest.where("day is not null")
    same = latest.where("day is null").select("transaction_id", "file_name", "line_no")
    moved = records.drop("file_name", "line_no").join(same, "transaction_id").withColumnRenamed("transaction_id", "id")
    run_at = ingest.run_time(processed_at or ingest.run_parameters()[1])
    batch = F.concat(F.date_format("day", "yyyyMMdd"), F.lit("000000"))
    nested = nesting.attach_history(rebuilt, all_logs.drop("day"))
    with grouping_in_order(spark):
        silver.write(nesting.nest_record(nested, run_at, batch, keep=["file_name", "line_no"]).unionByName(moved), number)
    waiting.write(new_logs.join(rebuilt, "transaction_id", "left_anti").join(records, "transaction_id", "left_anti"), number)
    sums.write(M.added_sums(changes), number)
    sinks.sink_reject_audit(rejects, f"{out}/audit/run={number:06d}")

    gold = M.gold_from_sums(M.added_sums(sums.read(number + 1)), rates)
    gold = sinks.materialize_table(gold, modelling.GOLD_TABLE, f"{out}/{modelling.GOLD_TABLE}")
    # Every staged row once, with all columns that the checks of staging and lifecycle read.
    life = cut_lineage(L.lifecycle(L.stage_silver(newest_records(silver.read(number + 1)))))
    modelling.record_checks(modelling.run_checks(life, life, gold, rates), f"{out}/{modelling.CHECKS_TABLE}")
    target = next_version(spark, f"{out}/runs")
    done.unionByName(runs).write.parquet(target)
    return spark.read.parquet(target).orderBy("delivery_day")
