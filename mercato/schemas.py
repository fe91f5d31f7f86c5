"""Declared schemas of the layers the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Silver as landed: one record per transaction with parallel history arrays.
SILVER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("raw_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("history_status", T.ArrayType(T.StringType())),
        T.StructField("history_date", T.ArrayType(T.TimestampType())),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

AUDIT = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_to_usd", T.DecimalType(12, 6)),
    ]
)

LANDING_JSON_COLUMNS = ("id", "store", "financials", "status_history", "metadata")

STAGING_COLUMNS = (
    "transaction_id",
    "store_id",
    "raw_amount",
    "currency",
    "processed_at",
    "batch_id",
    "history_status",
    "history_date",
)

LIFECYCLE_COLUMNS = (
    "transaction_id",
    "store_id",
    "raw_amount",
    "currency",
    "processed_at",
    "batch_id",
    "created_at",
    "completed_at",
    "conversion_time_hours",
    "is_refunded",
)

KPI_COLUMNS = (
    "store_id",
    "sale_date",
    "currency",
    "total_transactions",
    "total_sales_usd",
    "avg_conversion_time",
    "refund_rate",
    "ticket_promedio_usd",
)
