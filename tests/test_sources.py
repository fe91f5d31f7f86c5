"""Sources and sinks: raw CSV files read as numbered lines, and Silver
written under its declared schema."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators import validate as V
from mercato.sources import sinks
from mercato.sources.tables import scan_text_lines


def test_scan_text_lines_numbers_every_line(spark, tmp_path):
    # Made-up delivery files for the test: a header, a quoted field, an empty line.
    hub = tmp_path / "feeds" / "hub-001"
    hub.mkdir(parents=True)
    (hub / "sales_20260620.csv").write_text(
        'transaction_id,store_id,sku,amount,currency\nTX-1,S,"P,1",10,CLP\n\nTX-3,S,P,5,PEN\n'
    )
    (hub / "sales_20260621.csv").write_text("transaction_id,store_id,sku,amount,currency\r\nTX-4,S,P,1,ARS\r\n")
    lines = scan_text_lines(spark, str(tmp_path / "feeds"))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("hub-001/sales_20260620.csv", 1, "transaction_id,store_id,sku,amount,currency"),
        ("hub-001/sales_20260620.csv", 2, 'TX-1,S,"P,1",10,CLP'),
        ("hub-001/sales_20260620.csv", 3, ""),
        ("hub-001/sales_20260620.csv", 4, "TX-3,S,P,5,PEN"),
        ("hub-001/sales_20260621.csv", 1, "transaction_id,store_id,sku,amount,currency\r"),
        ("hub-001/sales_20260621.csv", 2, "TX-4,S,P,1,ARS\r"),
    ]
    reasons = {r.line_no: r.reason for r in V.route_sales(lines).where("file_name LIKE '%0620%'").collect()}
    assert reasons == {2: None, 3: "CSV parse error: empty line", 4: None}


def test_scan_text_lines_neither_stores_nor_moves_the_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\nTX-1\n")
    lines = scan_text_lines(spark, str(tmp_path))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ExistingRDD" not in plan
    assert sorted(map(tuple, lines.collect())) == [("a.csv", 1, "header"), ("a.csv", 2, "TX-1")]


def test_run_parameters_share_one_clock_reading():
    import datetime as dt

    from mercato.plans.ingest import run_parameters

    at = dt.datetime(2026, 7, 1, 3, 15, 0, 123456, tzinfo=dt.timezone(dt.timedelta(hours=-3)))
    assert run_parameters(at) == ("20260701061500", "2026-07-01T06:15:00Z")


def test_load_seed_csv_replaces_the_rates_table(spark, tmp_path):
    from decimal import Decimal

    from mercato.sources.sinks import load_seed_csv

    csv = tmp_path / "rates.csv"
    csv.write_text("currency,rate_to_usd\nCLP,950\nPEN,3.7\nARS,800\n")
    first = load_seed_csv(spark, str(csv), "ref_exchange_rates", str(tmp_path / "table")).collect()
    csv.write_text("currency,rate_to_usd\nCLP,931.25\n")
    second = load_seed_csv(spark, str(csv), "ref_exchange_rates", str(tmp_path / "table")).collect()
    assert sorted((r.currency, r.rate_to_usd) for r in first) == [
        ("ARS", Decimal("800.000000")), ("CLP", Decimal("950.000000")), ("PEN", Decimal("3.700000"))
    ]
    assert [(r.currency, r.rate_to_usd) for r in second] == [("CLP", Decimal("931.250000"))]


def test_a_replaced_day_gets_few_files_however_many_tasks_write(spark, tmp_path):
    rows = spark.range(400).select("id", F.expr("date_add(date'2026-06-01', int(id % 3))").alias("day")).repartition(8)
    sinks.replace_days(rows, str(tmp_path / "days"), "day", lambda day: True)
    assert spark.read.parquet(str(tmp_path / "days")).count() == 400
    assert len(list(tmp_path.glob("days/day=*/part-*.parquet"))) == 3
