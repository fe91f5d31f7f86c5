"""A small sample of sales and logs run through every layer, against results
derived by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import lifecycle as L
from mercato.operators import marts as M
from mercato.operators import nesting
from mercato.operators import quality as Q
from mercato.operators import validate as V
from mercato.plans import retail
from mercato.plans.ingest import silver_records

# Eight sales made up for this test; three of them are faulty on purpose.
SALES = [
    "transaction_id,store_id,sku,amount,currency",
    "A-11,ST-PE-LIM-004,SKU-7,740.00,PEN",
    "A-12,ST-PE-LIM-004,SKU-9,92.50,PEN",
    "A-13,ST-CL-VAP-002,SKU-7,19000,CLP",
    "A-14,ST-AR-COR-003,SKU-1,abc,ARS",
    "A-15,ST-AR-COR-003,SKU-2,64000.40,ARS",
    "A-16,,SKU-3,4750,CLP",
    "A-17,ST-CL-VAP-002,   ,800,CLP",
    "A-18,ST-CL-VAP-002,SKU-4,-1,CLP",
]

# Status logs made up for these sales, one of an unknown sale, one faulty.
LOGS = [
    "transaction_id,status_name,status_date",
    "A-11,CREATED,2026-03-02T08:00:00Z",
    "A-11,COMPLETED,2026-03-02T08:45:00Z",
    "A-12,REFUNDED,2026-03-09T16:20:00Z",
    "A-12,CREATED,2026-03-02T09:00:00Z",
    "A-12,PENDING,2026-03-02T09:01:00Z",
    "A-12,COMPLETED,2026-03-02T13:00:00Z",
    "A-13,PENDING,2026-03-02T10:00:00Z",
    "A-13,CREATED,2026-03-02T09:50:00Z",
    "A-14,CREATED,2026-03-02T11:00:00Z",
    "A-15,CREATED,2026-03-03T00:30:00Z",
    "A-15,COMPLETED,2026-03-03T00:36:00Z",
    "A-15,VOID,2026-03-04T00:00:00Z",
    "A-16,CREATED,2026-03-02T23:59:59Z",
    "A-99,COMPLETED,2026-03-02T12:00:00Z",
]


def feed(spark, file_name, lines):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def rates(spark, rows=(("CLP", "950"), ("PEN", "3.7"), ("ARS", "800"))):
    return spark.createDataFrame([(c, Decimal(r)) for c, r in rows], "currency string, rate_to_usd decimal(12,6)")


@pytest.fixture(scope="module")
def layers(spark):
    sales = V.route_sales(feed(spark, "hub-001/sales_20260620.csv", SALES))
    logs = V.route_logs(feed(spark, "hub-001/status_logs_20260620.csv", LOGS))
    silver = silver_records(
        V.valid_sales(sales), V.valid_logs(logs), F.lit("20260621000000"), F.lit("2026-06-21T00:00:00Z").cast("timestamp")
    )
    staged = L.stage_silver(silver)
    life = L.lifecycle(staged)
    return {"sales": sales, "logs": logs, "silver": silver, "staged": staged, "life": life}


def test_rejects_and_their_reasons(layers):
    got = sorted(
        (r.source, r.raw.split(",")[0], r.reason)
        for r in V.union_rejects(V.rejects(layers["sales"], "sales"), V.rejects(layers["logs"], "logs")).collect()
    )
    assert got == [
        ("logs", "A-15", "Invalid status: VOID"),
        ("sales", "A-14", "Financial anomaly: not a number"),
        ("sales", "A-17", "Missing required field: sku"),
        ("sales", "A-18", "Financial anomaly: not positive"),
    ]


def test_silver_has_one_row_per_valid_sale(layers):
    rows = {r.id: r for r in layers["silver"].collect()}
    assert sorted(rows) == ["A-11", "A-12", "A-13", "A-15", "A-16"]
    assert sum(len(r.history_status) for r in rows.values()) == 11
    assert rows["A-16"].store == ""
    assert rows["A-12"].history_status == ["CREATED", "PENDING", "COMPLETED", "REFUNDED"]
    assert {r.batch_id for r in rows.values()} == {"20260621000000"}


def test_two_valid_logs_are_orphans(layers):
    valid = V.valid_logs(layers["logs"])
    sale_ids = V.valid_sales(layers["sales"]).select("transaction_id")
    assert valid.join(sale_ids, "transaction_id", "left_anti").count() == 2


def test_lifecycle_hours(layers):
    got = {r.transaction_id: (r.conversion_time_hours, r.is_refunded) for r in layers["life"].collect()}
    assert got == {
        "A-11": (Decimal("0.75"), False),
        "A-12": (Decimal("4.00"), True),
        "A-13": (None, False),
        "A-15": (Decimal("0.10"), False),
        "A-16": (None, False),
    }


def test_daily_store_kpis(spark, layers):
    got = [tuple(r) for r in M.daily_store_kpis(layers["life"], rates(spark)).collect()]
    day = dt.date(2026, 3, 2)
    zero = Decimal("0.00")
    assert got == [
        ("ST-AR-COR-003", dt.date(2026, 3, 3), "ARS", 1, Decimal("80.00"), Decimal("0.10"), zero, Decimal("80.00")),
        ("ST-PE-LIM-004", day, "PEN", 2, Decimal("225.00"), Decimal("2.38"), Decimal("50.00"), Decimal("112.50")),
        ("ST-CL-VAP-002", day, "CLP", 1, Decimal("20.00"), None, zero, Decimal("20.00")),
        ("", day, "CLP", 1, Decimal("5.00"), None, zero, Decimal("5.00")),
    ]


def test_store_currency_revenue(layers):
    got = [tuple(r) for r in M.store_currency_revenue(layers["staged"]).collect()]
    assert got == [
        ("ST-AR-COR-003", "ARS", 1, Decimal("64000.4000")),
        ("ST-CL-VAP-002", "CLP", 1, Decimal("19000.0000")),
        ("", "CLP", 1, Decimal("4750.0000")),
        ("ST-PE-LIM-004", "PEN", 2, Decimal("832.5000")),
    ]


def test_all_eighteen_checks_pass(spark, layers):
    r = rates(spark)
    models = {
        "stg_sales": layers["staged"],
        "int_sales_enriched": layers["life"],
        "fct_sales": M.daily_store_kpis(layers["life"], r),
        "ref_exchange_rates": r,
    }
    results = Q.check_suite(models, retail.declared_checks(), rates=r).collect()
    assert len(results) == 18
    assert [x.check_name for x in results if not x.passed] == []


def test_first_sale_survives_any_partitioning(spark):
    lines = ["transaction_id,store_id,sku,amount,currency"] + [f"TX-9,ST-{i},P,{i + 1},CLP" for i in range(20)]
    sales = V.validate_sales(feed(spark, "hub-000/sales_20260101.csv", lines))
    for n in (1, 3, 7):
        kept = nesting.first_sale_per_id(sales.repartition(n)).collect()
        assert [(r.store_id, r.line_no) for r in kept] == [("ST-0", 2)]
