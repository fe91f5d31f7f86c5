"""Feed-based jobs against brute-force Python versions built on the
line-by-line rules of ``feed_reference``."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mercato.plans import ingest, reports
from tests import feed_reference as ref
from tests.conftest import _norm, assert_same_rows, data_root, spark_rows


def _day(file_name: str) -> dt.date:
    return dt.datetime.strptime(file_name.rsplit("_", 1)[1][:8], "%Y%m%d").date()


class Feeds:
    def __init__(self, folder: str):
        self.sales_lines = ref.data_lines(f"{folder}/sale_feed.parquet")
        self.log_lines = ref.data_lines(f"{folder}/status_feed.parquet")
        self.sales, self.logs, self.sale_routes, self.log_routes = [], [], [], []
        for r in self.sales_lines:
            reason, f = ref.route_sale(r["line"])
            self.sale_routes.append((r, reason, f))
            if reason is None:
                self.sales.append(
                    dict(file_name=r["file_name"], line_no=r["line_no"], transaction_id=ref.trim(f["transaction_id"]),
                         store_id=ref.trim(f["store_id"]), sku=ref.trim(f["sku"]),
                         amount=ref.amount(ref.trim(f["amount"])), currency=ref.trim(f["currency"]))
                )
        for r in self.log_lines:
            reason, f = ref.route_log(r["line"])
            self.log_routes.append((r, reason, f))
            if reason is None:
                self.logs.append(
                    dict(file_name=r["file_name"], line_no=r["line_no"], transaction_id=ref.trim(f["transaction_id"]),
                         status=ref.trim(f["status_name"]), status_date=ref.wallclock(ref.trim(f["status_date"])))
                )

    def first_sales(self, key=lambda s: s["transaction_id"]):
        best = {}
        for s in self.sales:
            k = key(s)
            if k not in best or (s["file_name"], s["line_no"]) < (best[k]["file_name"], best[k]["line_no"]):
                best[k] = s
        return best


@pytest.fixture(scope="module")
def feeds():
    return Feeds(str(data_root() / "sf0.01"))


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


def _silver_row(sale, events, batch_id, processed_at):
    events = sorted((e["status_date"], e["status"]) for e in events)
    return (sale["transaction_id"], sale["store_id"], float(sale["amount"]), sale["currency"],
            [s for _, s in events], [d for d, _ in events], processed_at, batch_id)


def test_build_silver(spark, feeds, folder, tmp_path):
    got = spark_rows(ingest.build_silver(spark, folder, "B1", "2026-07-01T03:15:00Z", out=str(tmp_path)))
    by_id = defaultdict(list)
    for e in feeds.logs:
        by_id[e["transaction_id"]].append(e)
    at = dt.datetime(2026, 7, 1, 3, 15)
    want = Counter(
        tuple(_norm(x) for x in _silver_row(s, by_id.get(k, []), "B1", at)) for k, s in feeds.first_sales().items()
    )
    assert_same_rows(got, want)


def test_daily_batch_silver(spark, feeds, folder, tmp_path):
    got = spark_rows(ingest.daily_batch_silver(spark, folder, "2026-07-01T03:15:00Z", out=str(tmp_path)))
    by_key = defaultdict(list)
    for e in feeds.logs:
        by_key[(_day(e["file_name"]), e["transaction_id"])].append(e)
    at = dt.datetime(2026, 7, 1, 3, 15)
    first = feeds.first_sales(key=lambda s: (_day(s["file_name"]), s["transaction_id"]))
    want = Counter(
        tuple(_norm(x) for x in (k[0], *_silver_row(s, by_key.get(k, []), k[0].strftime("%Y%m%d") + "000000", at)))
        for k, s in first.items()
    )
    assert_same_rows(got, want)


def test_cogroup_by_key(spark, feeds, folder):
    sales, logs = defaultdict(list), defaultdict(list)
    for s in feeds.sales:
        sales[s["transaction_id"]].append((s["store_id"], s["sku"], s["amount"], s["currency"]))
    for e in feeds.logs:
        logs[e["transaction_id"]].append((e["status"], e["status_date"]))
    want = Counter()
    for k in set(sales) | set(logs):
        want[(k, tuple(sorted(_norm(x) for x in sales[k])), tuple(sorted(_norm(x) for x in logs[k])))] += 1
    got = Counter()
    for r in ingest.cogroup_feeds(spark, folder).collect():
        got[(r.transaction_id, tuple(sorted(_norm(x) for x in r.sales)), tuple(sorted(_norm(x) for x in r.logs)))] += 1
    assert_same_rows(got, want)


def test_orphan_logs(spark, feeds, folder):
    ids = {s["transaction_id"] for s in feeds.sales}
    want = Counter(tuple(_norm(x) for x in e.values()) for e in feeds.logs if e["transaction_id"] not in ids)
    assert_same_rows(spark_rows(ingest.orphan_logs(spark, folder)), want)


def test_duplicate_sales(spark, feeds, folder):
    groups = defaultdict(list)
    for s in feeds.sales:
        groups[s["transaction_id"]].append(s)
    first = feeds.first_sales()
    want = Counter()
    for k, rows in groups.items():
        if len(rows) > 1:
            versions = len({(r["store_id"], r["sku"], r["amount"], r["currency"]) for r in rows})
            want[(k, len(rows), versions, first[k]["file_name"], first[k]["line_no"])] += 1
    assert_same_rows(spark_rows(ingest.duplicate_sales(spark, folder)), want)


def test_late_log_arrivals(spark, feeds, folder):
    lines, ids = Counter(), defaultdict(set)
    for e in feeds.logs:
        late = (_day(e["file_name"]) - e["status_date"].date()).days
        if late >= 1:
            lines[(e["status"], late)] += 1
            ids[(e["status"], late)].add(e["transaction_id"])
    want = Counter((k[0], k[1], n, len(ids[k])) for k, n in lines.items())
    assert_same_rows(spark_rows(reports.late_log_arrivals(spark, folder)), want)


def test_top_log_keys(spark, feeds, folder):
    stats = {}
    for e in feeds.logs:
        n, lo, hi = stats.get(e["transaction_id"], (0, e["status_date"], e["status_date"]))
        stats[e["transaction_id"]] = (n + 1, min(lo, e["status_date"]), max(hi, e["status_date"]))
    top = sorted(stats.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    want = Counter(tuple(_norm(x) for x in (i + 1, k, n, lo, hi)) for i, (k, (n, lo, hi)) in enumerate(top))
    assert_same_rows(spark_rows(reports.top_log_keys(spark, folder)), want)


def test_sku_revenue(spark, feeds, folder):
    agg = defaultdict(lambda: [0, Decimal(0)])
    for s in feeds.first_sales().values():
        a = agg[(s["sku"], s["currency"])]
        a[0] += 1
        a[1] += s["amount"]
    want = Counter(tuple(_norm(x) for x in (k[0], k[1], n, v)) for k, (n, v) in agg.items())
    assert_same_rows(spark_rows(reports.sku_revenue(spark, folder)), want)


def test_reject_summary_and_reconciliation(spark, feeds, folder):
    summary = Counter()
    per_file = defaultdict(lambda: [0, 0, set()])
    for source, routes in (("sales", feeds.sale_routes), ("logs", feeds.log_routes)):
        for r, reason, f in routes:
            if reason is not None:
                summary[(source, _day(r["file_name"]).isoformat(), reason.split(":")[0])] += 1
                per_file[(r["file_name"], source)][1] += 1
            else:
                per_file[(r["file_name"], source)][0] += 1
                per_file[(r["file_name"], source)][2].add(ref.trim(f["transaction_id"]))
    want = Counter((k[0], k[1], k[2], n) for k, n in summary.items())
    assert_same_rows(spark_rows(reports.reject_summary(spark, folder)), want)
    recon = Counter()
    for (name, source), (v, rj, ids) in per_file.items():
        recon[(name, source, v + rj + 1, v + rj, v, rj, len(ids))] += 1
    assert_same_rows(spark_rows(reports.feed_file_reconciliation(spark, folder)), recon)


def test_reject_rate_by_store(spark, feeds, folder):
    agg = defaultdict(lambda: [0, 0])
    for r, reason, f in feeds.sale_routes:
        if f["store_id"] is None:
            continue
        a = agg[ref.trim(f["store_id"])]
        a[0] += 1
        a[1] += reason is not None
    want = Counter()
    for k, (n, rj) in agg.items():
        rate = (Decimal(rj * 100) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want[tuple(_norm(x) for x in (k, n, rj, rate))] += 1
    assert_same_rows(spark_rows(reports.reject_rate_by_store(spark, folder)), want)


def test_approximate_reports_within_bounds(spark, feeds, folder):
    skus = defaultdict(set)
    for s in feeds.sales:
        skus[(s["store_id"], _day(s["file_name"]).replace(day=1))].add(s["sku"])
    for r in reports.approx_distinct_skus(spark, folder).collect():
        exact = len(skus[(r.store_id, r.month)])
        assert abs(r.approx_skus - exact) <= 0.05 * exact
    ids = defaultdict(set)
    for e in feeds.logs:
        ids[_day(e["file_name"])].add(e["transaction_id"])
    got = {r.delivery_day: r.approx_ids for r in reports.approx_distinct_transactions(spark, folder).collect()}
    assert set(got) == set(ids)
    for day, est in got.items():
        assert abs(est - len(ids[day])) <= 0.03 * len(ids[day])
    counts = defaultdict(Counter)
    for s in feeds.sales:
        counts[s["currency"]][s["sku"]] += 1
    for r in reports.approx_top_skus(spark, folder).collect():
        n = sum(counts[r.currency].values())
        assert abs(r.approx_lines - counts[r.currency][r.sku]) <= math.ceil(0.001 * n)


def test_late_sale_arrivals(spark, feeds, folder):
    created = {}
    for e in feeds.logs:
        if e["status"] == "CREATED":
            k = e["transaction_id"]
            created[k] = min(created.get(k, e["status_date"]), e["status_date"])
    want = Counter()
    for k, s in feeds.first_sales().items():
        if k in created:
            want[(s["store_id"], (_day(s["file_name"]) - created[k].date()).days)] += 1
    want = Counter({(store, lag, n): 1 for (store, lag), n in want.items()})
    assert_same_rows(spark_rows(reports.late_sale_arrivals(spark, folder)), want)


def test_daily_batch_rerun_of_one_day_leaves_the_others(spark, folder, tmp_path):
    full = spark_rows(ingest.daily_batch_silver(spark, folder, "2026-07-01T03:15:00Z", out=str(tmp_path)))
    again = spark_rows(ingest.daily_batch_silver(spark, folder, "2026-07-01T03:15:00Z", out=str(tmp_path), days=["2026-03-02"]))
    assert_same_rows(again, full)
