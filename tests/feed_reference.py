"""A plain-Python statement of the feed rules, line by line, used as the
brute-force reference for the Spark validation."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

SALES_FIELDS = ("transaction_id", "store_id", "sku", "amount", "currency")
LOGS_FIELDS = ("transaction_id", "status_name", "status_date")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATETIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def parse(line: str, names) -> list:
    if line == "":
        return [""] + [None] * (len(names) - 1)
    row = next(csv.reader([line]))
    row = row[: len(names)]
    return row + [None] * (len(names) - len(row))


def trim(v):
    return "" if v is None else v.strip()


def amount(text: str):
    if not NUMBER.fullmatch(text):
        return None
    return Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def wallclock(text: str):
    m = DATETIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, _ = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def route_sale(line: str):
    f = dict(zip(SALES_FIELDS, parse(line, SALES_FIELDS)))
    if line == "":
        return "CSV parse error: empty line", f
    for name in ("transaction_id", "sku"):
        if trim(f[name]) == "":
            return f"Missing required field: {name}", f
    if trim(f["currency"]) not in ("CLP", "PEN", "ARS"):
        return "Invalid currency: " + (f["currency"] or ""), f
    a = amount(trim(f["amount"]))
    if a is None:
        return "Financial anomaly: not a number", f
    if a <= 0:
        return "Financial anomaly: not positive", f
    return None, f


def route_log(line: str):
    f = dict(zip(LOGS_FIELDS, parse(line, LOGS_FIELDS)))
    if line == "":
        return "CSV parse error: empty line", f
    for name in LOGS_FIELDS:
        if trim(f[name]) == "":
            return f"Missing required field: {name}", f
    if trim(f["status_name"]) not in ("CREATED", "PENDING", "COMPLETED", "REFUNDED"):
        return "Invalid status: " + (f["status_name"] or ""), f
    if wallclock(trim(f["status_date"])) is None:
        return "Invalid date: " + (f["status_date"] or ""), f
    return None, f


def data_lines(path: str):
    import pyarrow.parquet as pq

    t = pq.read_table(path, columns=["file_name", "line_no", "line"]).to_pylist()
    return [r for r in t if r["line_no"] != 1]
