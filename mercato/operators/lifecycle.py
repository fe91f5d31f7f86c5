"""Staging and lifecycle measures of Silver records.

The measures are read straight off each record's history arrays, so deriving
the lifecycle needs no unnest, no self-join and no shuffle: it is a projection
of the staged rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.numeric import hours_between
from mercato.functions.text import instant_to_ntz_fast, instants_to_ntz
from mercato.operators.nesting import one_row_per_key
from mercato.plans import retail


def current_records(silver: DataFrame) -> DataFrame:
    """Current Silver: per id, the record with the greatest batch_id, then
    the greatest processed_at. Records equal in both are identical copies,
    so which one survives does not change the result."""
    return one_row_per_key(silver, "id", [F.col("batch_id").desc(), F.col("processed_at").desc()])


def stage_silver(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten Silver records into typed staging columns, after any columns
    to ``keep``.

    Amounts become ``decimal(18,4)`` (half up); every timestamp becomes the
    zoneless value of its UTC wall-clock time.
    """
    return silver.select(
        *keep,
        F.col("id").alias("transaction_id"),
        F.col("store").alias("store_id"),
        F.col("raw_amount").cast("decimal(18,4)").alias("raw_amount"),
        "currency",
        instant_to_ntz_fast(F.col("processed_at")).alias("processed_at"),
        "batch_id",
        "history_status",
        instants_to_ntz(F.col("history_date")).alias("history_date"),
    )


def first_time_of(status: str) -> Column:
    """Earliest history date whose status equals ``status``; NULL if none."""
    events = F.arrays_zip(F.col("history_status").alias("s"), F.col("history_date").alias("d"))
    return F.array_min(F.filter(events, lambda event: event["s"] == status))["d"]


def has_status(status: str) -> Column:
    """Whether any event has ``status``; false (never NULL) otherwise."""
    return F.coalesce(F.array_contains("history_status", F.lit(status)), F.lit(False))


def lifecycle(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per record: first CREATED and COMPLETED times, hours between them
    (half away from zero, 2 places, negative when completion comes first)
    and whether it was ever refunded, after any columns to ``keep``."""
    with_times = staged.select(
        *keep,
        "transaction_id",
        "store_id",
        "raw_amount",
        "currency",
        "processed_at",
        "batch_id",
        first_time_of(retail.CREATED).alias("created_at"),
        first_time_of(retail.COMPLETED).alias("completed_at"),
        has_status(retail.REFUNDED).alias("is_refunded"),
    )
    return with_times.select(
        *keep,
        "transaction_id",
        "store_id",
        "raw_amount",
        "currency",
        "processed_at",
        "batch_id",
        "created_at",
        "completed_at",
        hours_between(F.col("created_at"), F.col("completed_at")).alias("conversion_time_hours"),
        "is_refunded",
    )


def transaction_lifecycle(silver: DataFrame) -> DataFrame:
    """Lifecycle of current Silver, one row per transaction."""
    return lifecycle(stage_silver(current_records(silver)))


def unnest_history(staged: DataFrame) -> DataFrame:
    """One row per history event with its 1-based position; an empty
    history gives no rows."""
    events = staged.select(
        "transaction_id",
        "store_id",
        "currency",
        "raw_amount",
        F.posexplode(F.arrays_zip("history_status", "history_date")).alias("_pos", "_e"),
    )
    return events.select(
        "transaction_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "store_id",
        "currency",
        "raw_amount",
        F.col("_e.history_status").alias("status"),
        F.col("_e.history_date").alias("event_time"),
    )


def filter_events_by_status(staged: DataFrame, status: str) -> DataFrame:
    """Every history event of ``status`` (exact match), one row each."""
    events = unnest_history(staged)
    return events.where(F.col("status") == F.lit(status)).select(
        "transaction_id", "store_id", "currency", "raw_amount", "event_time"
    )


def first_status_time(staged: DataFrame, status: str) -> DataFrame:
    """Earliest time each record reached ``status`` and the hours from its
    first CREATED event; records without the status give no row."""
    times = staged.select(
        "transaction_id",
        first_time_of(status).alias("first_at"),
        first_time_of(retail.CREATED).alias("created_at"),
    ).where(F.col("first_at").isNotNull())
    return times.select(
        "transaction_id",
        "first_at",
        "created_at",
        hours_between(F.col("created_at"), F.col("first_at")).alias("hours_from_created"),
    )
