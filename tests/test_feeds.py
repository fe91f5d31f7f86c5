"""Feed validation against the line-by-line reference, on the sf0.01 feeds
and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

from collections import Counter

import pytest

from mercato.plans import ingest
from tests import feed_reference as ref
from tests.conftest import _norm, assert_same_rows, data_root, spark_rows


def folders():
    root = data_root()
    return [str(root / "sf0.01"), str(root / "odd")]


@pytest.mark.parametrize("folder", folders())
def test_validate_sales(spark, folder):
    want = Counter()
    for r in ref.data_lines(f"{folder}/sale_feed.parquet"):
        reason, f = ref.route_sale(r["line"])
        if reason is None:
            row = (r["file_name"], r["line_no"], ref.trim(f["transaction_id"]), ref.trim(f["store_id"]),
                   ref.trim(f["sku"]), ref.amount(ref.trim(f["amount"])), ref.trim(f["currency"]))
            want[tuple(_norm(x) for x in row)] += 1
    assert_same_rows(spark_rows(ingest.valid_sales(spark, folder)), want)


@pytest.mark.parametrize("folder", folders())
def test_validate_status_logs(spark, folder):
    want = Counter()
    for r in ref.data_lines(f"{folder}/status_feed.parquet"):
        reason, f = ref.route_log(r["line"])
        if reason is None:
            row = (r["file_name"], r["line_no"], ref.trim(f["transaction_id"]), ref.trim(f["status_name"]),
                   ref.wallclock(ref.trim(f["status_date"])))
            want[tuple(_norm(x) for x in row)] += 1
    assert_same_rows(spark_rows(ingest.valid_logs(spark, folder)), want)


@pytest.mark.parametrize("folder", folders())
def test_reject_audit(spark, folder, tmp_path):
    want = Counter()
    for source, name, route in (("sales", "sale_feed", ref.route_sale), ("logs", "status_feed", ref.route_log)):
        for r in ref.data_lines(f"{folder}/{name}.parquet"):
            reason, _ = route(r["line"])
            if reason is not None:
                want[(source, r["file_name"], r["line_no"], reason, r["line"])] += 1
    got = spark_rows(ingest.reject_audit(spark, folder, out=str(tmp_path)))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", folders())
def test_parse_csv_fields(spark, folder):
    want = Counter()
    for r in ref.data_lines(f"{folder}/sale_feed.parquet"):
        want[(r["file_name"], r["line_no"], *ref.parse(r["line"], ref.SALES_FIELDS))] += 1
    assert_same_rows(spark_rows(ingest.parse_sales_fields(spark, folder)), want)


@pytest.mark.parametrize("folder", folders())
def test_split_routes_every_line_once(spark, folder):
    rows = ingest.split_valid_rejected(spark, folder).collect()
    keys = Counter((r.source, r.file_name, r.line_no) for r in rows)
    n_lines = len(ref.data_lines(f"{folder}/sale_feed.parquet")) + len(ref.data_lines(f"{folder}/status_feed.parquet"))
    assert sum(keys.values()) == n_lines
    assert all(r.valid == (r.reason is None) for r in rows)
