"""Validation of raw delimited feeds.

A feed is a DataFrame of delivered text lines ``(file_name, line_no, line)``.
Validation is one projection: each rule is a column that is NULL when the
rule passes and holds the reject reason when it fails, and the reason of a
line is the first non-NULL rule (``coalesce``), so every line is routed to
exactly one side without a second pass.

Fields are split, typed and judged in steps of their own, each value once per line.
Written as one expression they would make a method too long for the JVM to compile,
and every line would be interpreted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import (
    blank_to_empty,
    csv_fields,
    has_no_space,
    parse_decimal,
    parse_wallclock_utc,
)
from mercato.plans import retail

LINE_KEY = ("file_name", "line_no")


def data_lines(feed: DataFrame) -> DataFrame:
    """Drop the header: line 1 of every delivered file."""
    return feed.where(F.col("line_no") != 1)


def parse_csv_fields(feed: DataFrame, fields: Sequence[str], keep_line: bool = False) -> DataFrame:
    """Split each data line into named text fields, by position.

    Quotes are honoured, nothing is trimmed; a field absent from a short line
    is NULL, extra fields are dropped and an empty line gives '' for the
    first field.
    """
    kept = [*LINE_KEY, "line"] if keep_line else list(LINE_KEY)
    lines = data_lines(feed).select(*kept, csv_fields(F.col("line")).alias("_fields"))
    return lines.select(*kept, *[F.get("_fields", F.lit(i)).alias(name) for i, name in enumerate(fields)])


# --- rules: each returns a reason column, NULL when the rule passes ---------
#
# Rules read a line's fields as delivered, trimmed and typed: ``field``,
# ``trimmed(field)`` and ``typed(field)`` are columns of the line.


def trimmed(name: str) -> str:
    return f"trimmed_{name}"


def typed(name: str) -> str:
    return f"typed_{name}"


def reject_empty_line(line: Column) -> Column:
    return F.when(line == "", F.lit(retail.REASON_EMPTY_LINE))


def require_fields(names: Sequence[str]) -> list[Column]:
    """One rule per field: blank after trimming (or absent) is rejected."""
    return [F.when(F.col(trimmed(n)) == "", F.lit(retail.REASON_MISSING + n)) for n in names]


def require_allowed_values(name: str, values: Sequence[str], reason_prefix: str) -> Column:
    """Case-sensitive allow-list on the trimmed value; the reason quotes the
    untrimmed field ('' when absent)."""
    return F.when(~F.col(trimmed(name)).isin(list(values)), F.concat(F.lit(reason_prefix), F.coalesce(F.col(name), F.lit(""))))


def require_positive_number(name: str) -> Column:
    amount = F.col(typed(name))
    return F.when(amount.isNull(), F.lit(retail.REASON_NOT_NUMBER)).when(amount <= 0, F.lit(retail.REASON_NOT_POSITIVE))


def require_datetime(name: str, reason_prefix: str) -> Column:
    return F.when(F.col(typed(name)).isNull(), F.concat(F.lit(reason_prefix), F.coalesce(F.col(name), F.lit(""))))


def route(parsed: DataFrame, fields: Sequence[str], parsers: dict[str, Column], rules: Sequence[Column]) -> DataFrame:
    """Add ``reason``, the first failing rule (NULL for a valid line), and the typed
    ``fields``: their trimmed texts, or what their ``parsers`` make of these.

    The reason is passed on by a one-row ``inline`` generator: filters on it cannot be
    pushed below a generator's output, so a line is judged once however many outputs
    ask for its side.
    """
    lines = parsed.select("*", has_no_space(F.col("line")).alias("_dense"))
    texts = lines.select(
        "*", *[F.when(F.col("_dense"), F.coalesce(n, F.lit(""))).otherwise(blank_to_empty(F.col(n))).alias(trimmed(n)) for n in fields]
    )
    values = texts.select("*", *[parsers.get(n, F.col(trimmed(n))).alias(typed(n)) for n in fields])
    judged = values.select("*", F.coalesce(*rules).alias("_reason"))
    reason = F.inline(F.array(F.struct(F.col("_reason").alias("reason"))))
    return judged.select(*parsed.columns, reason, *[typed(n) for n in fields])


# --- the two retail feeds ---------------------------------------------------


def route_sales(feed: DataFrame, currencies: Sequence[str] = retail.ACCEPTED_CURRENCIES) -> DataFrame:
    """Sales lines with their parsed fields, reject ``reason`` and typed fields."""
    parsed = parse_csv_fields(feed, retail.SALES_FEED.fields, keep_line=True)
    parsers = {"amount": parse_decimal(F.col(trimmed("amount")), retail.AMOUNT_PRECISION, retail.AMOUNT_SCALE)}
    rules = [
        reject_empty_line(F.col("line")),
        *require_fields(retail.SALES_REQUIRED),
        require_allowed_values("currency", currencies, retail.REASON_CURRENCY),
        require_positive_number("amount"),
    ]
    return route(parsed, retail.SALES_FEED.fields, parsers, rules)


def route_logs(feed: DataFrame) -> DataFrame:
    """Status-log lines with their parsed fields, reject ``reason`` and typed fields
    (time read as UTC wall clock)."""
    parsed = parse_csv_fields(feed, retail.LOGS_FEED.fields, keep_line=True)
    parsers = {"status_date": parse_wallclock_utc(F.col(trimmed("status_date")))}
    rules = [
        reject_empty_line(F.col("line")),
        *require_fields(retail.LOGS_REQUIRED),
        require_allowed_values("status_name", retail.ACCEPTED_STATUSES, retail.REASON_STATUS),
        require_datetime("status_date", retail.REASON_DATE),
    ]
    return route(parsed, retail.LOGS_FEED.fields, parsers, rules)


def sales_columns() -> dict[str, Column]:
    """The typed fields of a valid routed sales line, by output name."""
    return {n: F.col(typed(n)) for n in ("transaction_id", "store_id", "sku", "amount", "currency")}


def logs_columns() -> dict[str, Column]:
    """The typed fields of a valid routed status-log line, by output name."""
    names = {"transaction_id": "transaction_id", "status": "status_name", "status_date": "status_date"}
    return {n: F.col(typed(field)) for n, field in names.items()}


def valid_sales(routed: DataFrame) -> DataFrame:
    """Trimmed, typed valid sales from routed sales lines."""
    typed = [c.alias(n) for n, c in sales_columns().items()]
    return routed.where(F.col("reason").isNull()).select("file_name", "line_no", *typed)


def valid_logs(routed: DataFrame) -> DataFrame:
    """Trimmed valid status events, their time read as UTC wall clock."""
    typed = [c.alias(n) for n, c in logs_columns().items()]
    return routed.where(F.col("reason").isNull()).select("file_name", "line_no", *typed)


def without_repeats(routed: DataFrame) -> DataFrame:
    """Routed lines with each value once, to be kept for several outputs: valid lines
    have their typed fields and no raw text, rejected ones their text only."""
    ok = F.col("reason").isNull()
    fields = [F.when(ok, F.col(name)).alias(name) for name in routed.columns if name.startswith(typed(""))]
    return routed.select(*LINE_KEY, "reason", F.when(~ok, F.col("line")).alias("line"), *fields)


def both_sides(routed: DataFrame, typed: dict[str, Column]) -> DataFrame:
    """Every line once with its ``side`` ('valid' or 'rejected'): typed
    fields on valid lines, ``reason`` and the raw text on rejected ones.
    Written partitioned by ``side``, one pass over a feed serves both the
    valid rows and the audit."""
    ok = F.col("reason").isNull()
    return routed.select(
        "file_name",
        "line_no",
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("side"),
        *[F.when(ok, c).alias(n) for n, c in typed.items()],
        "reason",
        F.when(~ok, F.col("line")).alias("raw"),
    )


def validate_sales(feed: DataFrame) -> DataFrame:
    return valid_sales(route_sales(feed))


def validate_status_logs(feed: DataFrame) -> DataFrame:
    return valid_logs(route_logs(feed))


def rejects(routed: DataFrame, source: str) -> DataFrame:
    """Rejected lines as ``(source, file_name, line_no, reason, raw)``."""
    return routed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "file_name", "line_no", "reason", F.col("line").alias("raw")
    )


def routing(routed: DataFrame, source: str) -> DataFrame:
    """Every line once, as ``(source, file_name, line_no, valid, reason)``."""
    return routed.select(
        F.lit(source).alias("source"),
        "file_name",
        "line_no",
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def union_rejects(sales_rejects: DataFrame, log_rejects: DataFrame) -> DataFrame:
    """Bag union of both feeds' rejects; repeated lines stay repeated."""
    return sales_rejects.unionByName(log_rejects)
