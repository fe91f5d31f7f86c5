"""Retail preset: the feed layouts, allow-lists and rule order of the sales
consolidation jobs. Every operator in ``mercato.operators`` is generic; this
module is the one place that names the retail specifics.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedLayout:
    """A delimited text feed: its source tag and positional field names."""

    source: str
    fields: tuple[str, ...]

    @property
    def header(self) -> str:
        return ",".join(self.fields)


SALES_FEED = FeedLayout("sales", ("transaction_id", "store_id", "sku", "amount", "currency"))
LOGS_FEED = FeedLayout("logs", ("transaction_id", "status_name", "status_date"))

# Currencies a sale may carry, compared exactly (case matters).
ACCEPTED_CURRENCIES = ("CLP", "PEN", "ARS")

# Lifecycle statuses a status log may carry, compared exactly.
ACCEPTED_STATUSES = ("CREATED", "PENDING", "COMPLETED", "REFUNDED")

CREATED, PENDING, COMPLETED, REFUNDED = ACCEPTED_STATUSES

# Required fields, checked in this order after the empty-line rule.
SALES_REQUIRED = ("transaction_id", "sku")
LOGS_REQUIRED = ("transaction_id", "status_name", "status_date")

# Amounts are exact decimals with four places.
AMOUNT_PRECISION, AMOUNT_SCALE = 18, 4

# Reason texts of the reject audit.
REASON_EMPTY_LINE = "CSV parse error: empty line"
REASON_MISSING = "Missing required field: "
REASON_CURRENCY = "Invalid currency: "
REASON_STATUS = "Invalid status: "
REASON_NOT_NUMBER = "Financial anomaly: not a number"
REASON_NOT_POSITIVE = "Financial anomaly: not positive"
REASON_DATE = "Invalid date: "


def declared_checks():
    """The eighteen checks declared on staging, lifecycle, Gold and rates."""
    from mercato.operators.quality import Check

    stg, life, fct, ref = "stg_sales", "int_sales_enriched", "fct_sales", "ref_exchange_rates"
    return (
        Check(stg, "not_null", "transaction_id"),
        Check(stg, "not_null", "store_id"),
        Check(stg, "not_null", "raw_amount"),
        Check(stg, "not_null", "currency"),
        Check(stg, "unique", "transaction_id"),
        Check(stg, "accepted_values", "currency", ACCEPTED_CURRENCIES),
        Check(life, "not_null", "transaction_id"),
        Check(life, "unique", "transaction_id"),
        Check(life, "not_null", "is_refunded"),
        Check(life, "amount_usd_positive", "amount_usd"),
        Check(fct, "not_null", "store_id"),
        Check(fct, "not_null", "sale_date"),
        Check(fct, "not_null", "total_sales_usd"),
        Check(fct, "not_null", "total_transactions"),
        Check(ref, "not_null", "currency"),
        Check(ref, "unique", "currency"),
        Check(ref, "accepted_values", "currency", ACCEPTED_CURRENCIES),
        Check(ref, "not_null", "rate_to_usd"),
    )


# Run parameters used when a job is started without them.
DEFAULT_BATCH_ID = "20260701031500"
DEFAULT_PROCESSED_AT = "2026-07-01T03:15:00Z"
