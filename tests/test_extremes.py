"""Very long, cut-off and empty inputs, huge amounts and emptied dates. All
inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mercato import schemas
from mercato.functions.json import parse_history_text, read_financials
from mercato.functions.numeric import ratio_round
from mercato.operators import validate as V
from mercato.plans import ingest, modelling
from mercato.session import ensure_checkpoint_dir
from mercato.sources import sinks

LINE = "file_name string, line_no bigint, line string"
UTC = dt.timezone.utc


def test_quoted_fields_of_any_length(spark):
    long = "x" * 1_000_000
    rows = [("h/sales_20260101.csv", 2, f'T1,S,"{long}",5,CLP'), ("h/sales_20260101.csv", 3, f'T2,S,"{long}')]
    routed = V.route_sales(spark.createDataFrame(rows, LINE))
    assert [len(row.sku) for row in V.valid_sales(routed).collect()] == [len(long)]
    assert V.rejects(routed, "sales").count() == 1


def test_history_text_is_read_whole_or_not_at_all(spark):
    event = '{"status": "CREATED", "date": "2026-06-20 10:00:00+00:00"}'
    call = "[{'status': 'CREATED', 'date': datetime.datetime(2026, 6, 20, 10, 0, tzinfo=<UTC>)}]"
    texts = [f"[{event}]", call, f"[{event}] junk", f"[{event}], [{event}]", call[:-8] + "(" * 500_000, "", None]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    found = {row.i: row.h for row in table.select("i", parse_history_text(F.col("text")).alias("h")).collect()}
    assert [found[i] is not None for i in range(len(texts))] == [True, True, False, False, False, False, False]
    money = ['{"raw_amount": 5, "currency": "CLP"}', '{"raw_amount": 5, "currency": "CLP"} x']
    read = spark.createDataFrame([(text,) for text in money], "t string").select(read_financials(F.col("t")).alias("f"))
    assert sorted((row.f.currency or "") for row in read.collect()) == ["", "CLP"]


@pytest.mark.parametrize("places", [2, 6, 10])
def test_ratios_are_exact_over_the_whole_range(spark, places):
    pairs = [("99999999999999.9999", "3.7"), ("5000000000", "3.7"), ("-99999999999999.9999", "0.000001"), ("0.005", "1"), ("-0.005", "1")]
    table = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(18,4), d decimal(12,6)")
    if places == 10:
        table = table.where("d > 0.001")
    for row in table.select("n", "d", ratio_round(F.col("n"), F.col("d"), places, 28 if places == 10 else 30).alias("r")).collect():
        exact = abs(Fraction(row.n) / Fraction(row.d)) * 10**places
        expected = (exact + Fraction(1, 2)).__floor__() * (-1 if row.n < 0 else 1)
        assert Fraction(row.r) * 10**places == expected


def test_audit_keeps_carriage_returns(spark, tmp_path):
    rows = spark.createDataFrame([("sales", "r", 'a\rb,"c"'), ("logs", "r", "")], "source string, reason string, raw string")
    sinks.sink_reject_audit(rows, str(tmp_path / "audit"))
    back = sinks.read_reject_audit(spark, str(tmp_path / "audit"))
    assert sorted(row.raw for row in back.collect()) == ["", 'a\rb,"c"']


def write_feeds(spark, folder, sales, logs):
    for name, lines in (("sale_feed", sales), ("status_feed", logs)):
        rows = [(file, i + 1, line) for file, held in lines.items() for i, line in enumerate(held)]
        spark.createDataFrame(rows, LINE).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


SALES_HEAD, LOGS_HEAD = "transaction_id,store_id,sku,amount,currency", "transaction_id,status_name,status_date"


def test_feeds_with_only_headers_give_empty_silver(spark, tmp_path):
    write_feeds(spark, tmp_path, {"h/sales_20260101.csv": [SALES_HEAD]}, {"h/status_logs_20260101.csv": [LOGS_HEAD]})
    assert ingest.build_silver(spark, str(tmp_path), out=str(tmp_path / "out")).count() == 0
    assert ingest.daily_batch_silver(spark, str(tmp_path), out=str(tmp_path / "days")).count() == 0


def test_a_rerun_day_without_valid_sales_is_emptied(spark, tmp_path):
    days = {f"h/sales_2026010{d}.csv": [SALES_HEAD, f"T{d},S,P,5,CLP"] for d in (1, 2)}
    logs = {"h/status_logs_20260101.csv": [LOGS_HEAD]}
    write_feeds(spark, tmp_path, days, logs)
    assert ingest.daily_batch_silver(spark, str(tmp_path), out=str(tmp_path / "out")).count() == 2
    days["h/sales_20260102.csv"][1] = "T2,S,P,-5,CLP"
    write_feeds(spark, tmp_path, days, logs)
    again = ingest.daily_batch_silver(spark, str(tmp_path), out=str(tmp_path / "out"), days=["2026-01-02"])
    assert [row.id for row in again.collect()] == ["T1"]


def silver(spark, rows):
    """Silver records of (id, batch, creation date or None)."""
    values = [
        (i, "S", 950.0, "CLP", ["CREATED"] if day else [], [day] if day else [], dt.datetime(2026, 7, 1, tzinfo=UTC), batch)
        for i, batch, day in rows
    ]
    return spark.createDataFrame(values, "id string, store string, raw_amount double, currency string, "
        "history_status array<string>, history_date array<timestamp>, processed_at timestamp, batch_id string").select(*schemas.SILVER_COLUMNS)


def at(month, day):
    return dt.datetime(2026, month, day, 12, tzinfo=UTC)


def rates(spark):
    return spark.createDataFrame([("CLP", Decimal(950))], "currency string, rate_to_usd decimal(12,6)")


def test_restating_june_touches_only_june(spark, tmp_path):
    def land(rows):
        silver(spark, rows).write.mode("overwrite").parquet(f"{tmp_path}/silver_landing.parquet")

    ensure_checkpoint_dir(spark)
    rates(spark).write.parquet(f"{tmp_path}/fx_rates.parquet")
    land([("A", "1", at(5, 1)), ("B", "1", at(6, 1)), ("C", "1", at(6, 2))])
    modelling.daily_store_kpis(spark, str(tmp_path), out=str(tmp_path / "gold"))
    land([("D", "1", at(5, 1)), ("A", "1", at(5, 1)), ("B", "1", at(6, 2)), ("C", "1", at(6, 2))])
    june = modelling.restate_gold_dates(spark, str(tmp_path))
    assert [(row.sale_date.day, row.total_transactions) for row in june.collect()] == [(2, 2)]
    table = {row.sale_date: row.total_transactions for row in spark.table(modelling.GOLD_TABLE).collect()}
    assert table == {dt.date(2026, 5, 1): 1, dt.date(2026, 6, 2): 2}
