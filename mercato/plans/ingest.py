"""Ingest jobs: raw feeds to validated rows, the reject audit and Silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import file_day
from mercato.operators import nesting
from mercato.operators import validate as V
from mercato.plans import retail
from mercato.schemas import SILVER_COLUMNS
from mercato.session import cut_lineage, grouping_in_order, published_dir
from mercato.sources import sinks
from mercato.sources.tables import read_feed, read_silver
from mercato.sources.versions import next_version


def run_parameters(now: dt.datetime | None = None) -> tuple[str, str]:
    """A run's ``(batch_id, processed_at)`` from one reading of the clock:
    the batch id is that UTC time as 14 digits, processed_at the same time
    in ISO form. Read once per run and passed to every job of the run."""
    at = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).replace(microsecond=0)
    return at.strftime("%Y%m%d%H%M%S"), at.strftime("%Y-%m-%dT%H:%M:%SZ")


def run_time(processed_at: str) -> Column:
    """A run's processed_at as a TIMESTAMP literal (ISO text with a zone)."""
    return F.lit(processed_at).cast("timestamp")


def routed_feeds(spark: SparkSession, folder: str, days: list[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both feeds, validated; with ``days``, only the files delivered on them."""
    feeds = [read_feed(spark, folder, name) for name in ("sale_feed", "status_feed")]
    if days is not None:
        feeds = [feed.where(file_day(F.col("file_name")).isin(days)) for feed in feeds]
    return V.route_sales(feeds[0]), V.route_logs(feeds[1])


def silver_records(valid_sales: DataFrame, valid_logs: DataFrame, batch_id: Column, processed_at: Column) -> DataFrame:
    """Valid sales and logs nested into Silver records, one per id."""
    first = nesting.first_sale_per_id(valid_sales)
    joined = nesting.attach_history(first, valid_logs, parents=valid_sales)
    return nesting.nest_record(joined, processed_at, batch_id)


def stage_routed(sales: DataFrame, logs: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write both routed feeds once into a staging table partitioned by feed
    and validity.

    Returns (valid sales, valid logs, rejects) read back from it: the valid
    partitions carry only typed fields, the rejected ones only reason and
    raw text. Both feeds are written by one job, and the write cuts the
    lineage, so a lost executor never forces the feeds to be parsed again.
    """
    both = (
        V.both_sides(sales, V.sales_columns())
        .withColumn("source", F.lit("sales"))
        .unionByName(V.both_sides(logs, V.logs_columns()).withColumn("source", F.lit("logs")), allowMissingColumns=True)
    )
    # Nearly every id and time is new, so dictionaries of them would be built in vain.
    plain = {f"parquet.enable.dictionary#{name}": "false" for name in ("transaction_id", "status_date")}
    both.write.mode("overwrite").options(**plain).partitionBy("source", "side").parquet(path)
    return read_routed(both.sparkSession.read.schema(both.schema).parquet(path))


def read_routed(back: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid sales, valid logs, rejects) of a staging table of routed feeds."""
    side = {
        (src, sd): back.where((F.col("source") == src) & (F.col("side") == sd)) for src in ("sales", "logs") for sd in ("valid", "rejected")
    }
    vs = side[("sales", "valid")].select("file_name", "line_no", *list(V.sales_columns()))
    vl = side[("logs", "valid")].select("file_name", "line_no", *list(V.logs_columns()))
    rejects = V.union_rejects(
        *[side[(n, "rejected")].select("source", "file_name", "line_no", "reason", "raw") for n in ("sales", "logs")]
    )
    return vs, vl, rejects


def build_silver(
    spark: SparkSession,
    folder: str,
    batch_id: str = retail.DEFAULT_BATCH_ID,
    processed_at: str = retail.DEFAULT_PROCESSED_AT,
    out: str | None = None,
) -> DataFrame:
    """Validate both feeds, write Silver and the reject audit, and return the
    Silver just written (read back, so lineage ends at the files).

    Each feed is parsed once, into a staging table partitioned by validity;
    Silver is built from its valid partition and the audit from its rejected
    one. Both are published as the newest version in place of the previous run's.
    """
    out = out or published_dir(spark, folder, "build_silver")
    return publish_silver(*routed_feeds(spark, folder), batch_id, processed_at, out)


def publish_silver(sales: DataFrame, logs: DataFrame, batch_id: str, processed_at: str, out: str) -> DataFrame:
    """Write Silver and the audit of two routed feeds as new versions under
    ``out``; returns Silver as written."""
    vs, vl, rejects = stage_routed(sales, logs, f"{out}/_routed")
    silver = silver_records(vs, vl, F.lit(batch_id), run_time(processed_at))
    spark = sales.sparkSession
    target = next_version(spark, f"{out}/silver")
    with grouping_in_order(spark):
        sinks.sink_nested_parquet(silver, target)
    sinks.sink_reject_audit(rejects, next_version(spark, f"{out}/audit"))
    return read_silver(spark, target)


def reject_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rejected lines of both feeds with source, reason and raw text; writes
    the audit CSV (the newest version counts) and returns the rows."""
    out = out or published_dir(spark, folder, "reject_audit")
    sales, logs = routed_feeds(spark, folder)
    audit = cut_lineage(V.union_rejects(V.rejects(sales, "sales"), V.rejects(logs, "logs")))
    sinks.sink_reject_audit(audit, next_version(spark, f"{out}/audit"))
    return audit


def split_valid_rejected(spark: SparkSession, folder: str) -> DataFrame:
    sales, logs = routed_feeds(spark, folder)
    return V.routing(sales, "sales").unionByName(V.routing(logs, "logs"))


def daily_batch_silver(
    spark: SparkSession,
    folder: str,
    processed_at: str = retail.DEFAULT_PROCESSED_AT,
    out: str | None = None,
    days: list[str] | None = None,
) -> DataFrame:
    """Replay the daily ingest: the files of each delivery day alone give
    that day's Silver batch, with batch_id ``YYYYMMDD000000`` of the day.

    All days are built in one job keyed by (delivery_day, transaction_id)
    and written partitioned by day. Given
    ``days`` (ISO dates), only their files are parsed and only their folders
    are replaced; the other days stay as they were. Returns every day.
    """
    out = out or published_dir(spark, folder, "daily_batch_silver")
    rebuilt = None if days is None else [dt.date.fromisoformat(day) for day in days]
    vs, vl, _ = stage_routed(*routed_feeds(spark, folder, rebuilt), f"{out}/_routed")
    vs = vs.withColumn("delivery_day", file_day(F.col("file_name")))
    vl = vl.withColumn("delivery_day", file_day(F.col("file_name")))
    batch = F.concat(F.date_format("delivery_day", "yyyyMMdd"), F.lit("000000"))
    first = nesting.first_sale_per_id(vs, ["delivery_day", "transaction_id"])
    joined = nesting.attach_history(first, vl, ["delivery_day", "transaction_id"], parents=vs)
    silver = nesting.nest_record(joined, run_time(processed_at), batch, keep=["delivery_day"])
    with grouping_in_order(spark):
        sinks.replace_days(silver, f"{out}/silver", "delivery_day", lambda day: rebuilt is None or day in rebuilt)
    back = spark.read.schema(silver.schema).parquet(f"{out}/silver")
    return back.select("delivery_day", *SILVER_COLUMNS)


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_sales(read_feed(spark, folder, "sale_feed"))


def valid_logs(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_status_logs(read_feed(spark, folder, "status_feed"))


def parse_sales_fields(spark: SparkSession, folder: str) -> DataFrame:
    return V.parse_csv_fields(read_feed(spark, folder, "sale_feed"), retail.SALES_FEED.fields)


def cogroup_feeds(spark: SparkSession, folder: str) -> DataFrame:
    vs = valid_sales(spark, folder)
    vl = valid_logs(spark, folder)
    return nesting.cogroup_by_key(vs, vl)


def orphan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid logs whose id matches no valid sale anywhere. Hot ids are
    matched map-side first so the anti join's shuffle stays balanced."""
    vs = valid_sales(spark, folder).select("transaction_id").distinct()
    vl = cut_lineage(valid_logs(spark, folder))
    hot = nesting.hot_keys(vl, "transaction_id")
    hot_orphan = hot.join(vs, "transaction_id", "left_anti")
    hot_rows = vl.join(F.broadcast(hot_orphan), "transaction_id", "left_semi")
    rest = vl.join(F.broadcast(hot), "transaction_id", "left_anti").join(vs, "transaction_id", "left_anti")
    return hot_rows.unionByName(rest).select("file_name", "line_no", "transaction_id", "status", "status_date")


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered as more than one valid sale line, the number of
    distinct versions and the line the Silver build keeps."""
    vs = valid_sales(spark, folder)
    grouped = vs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("store_id", "sku", "amount", "currency").alias("versions"),
        F.min(F.struct("file_name", "line_no")).alias("_kept"),
    )
    return grouped.where(F.col("lines") > 1).select(
        "transaction_id",
        F.col("lines").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.col("_kept.file_name").alias("kept_file_name"),
        F.col("_kept.line_no").alias("kept_line_no"),
    )
