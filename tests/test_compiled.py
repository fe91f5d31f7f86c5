"""Costly steps stay small enough for the JVM to compile, and run once."""

from __future__ import annotations

import datetime as dt
import re

from mercato import schemas
from mercato.operators import lifecycle as L
from mercato.operators import reports as R
from mercato.operators import validate as V
from mercato.plans import reports

# HotSpot interprets longer methods for good.
LONGEST_METHOD = 8000


def plan(df, mode, capsys) -> str:
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        df.select("*").explain(mode=mode)
        return capsys.readouterr().out
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", adaptive)


def longest_method(df, capsys) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen", capsys))))


def feed(spark, folder, name, lines):
    rows = [("hub-000/feed_20260101.csv", i + 1, line) for i, line in enumerate(["header", *lines])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    df.write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_validation_is_compiled(spark, tmp_path, capsys):
    sales = V.validate_sales(feed(spark, tmp_path, "sale_feed", ['T1,"S ""1""",P, 5 ,CLP', "T2,S,P,x,CLP"]))
    logs = V.validate_status_logs(feed(spark, tmp_path, "status_feed", ["T1,CREATED,2026-01-01T10:00:00-03:00"]))
    assert [tuple(r)[2:] for r in sales.collect()] == [("T1", 'S "1"', "P", 5, "CLP")]
    assert logs.count() == 1
    assert longest_method(sales, capsys) < LONGEST_METHOD
    assert longest_method(logs, capsys) < LONGEST_METHOD


def test_step_latency_is_compiled_and_reads_histories_once(spark, capsys):
    at = [dt.datetime(2026, 1, 1, 10, minute, tzinfo=dt.timezone.utc) for minute in (0, 7, 9)]
    rows = [
        ("T1", "S", 1.0, "CLP", ["CREATED", "PENDING", "COMPLETED"], at, at[0], "1"),
        ("T2", "S", 1.0, "CLP", ["CREATED", "PENDING"], at[:2], at[0], "1"),
        ("T3", "S", 1.0, "CLP", ["PENDING"], at[:1], at[0], "1"),
    ]
    found = R.status_step_latency(L.stage_silver(spark.createDataFrame(rows, schemas.SILVER)))
    assert [tuple(r) for r in found.collect()] == [("S", 10, 2, 7, 1, 2)]
    assert longest_method(found, capsys) < LONGEST_METHOD
    assert plan(found, "simple", capsys).count("ExistingRDD") == 1


def test_product_refunds_parse_the_feeds_once(spark, tmp_path):
    feed(spark, tmp_path, "sale_feed", ["T1,S,P,5,CLP", "T2,S,P,5,CLP"])
    feed(spark, tmp_path, "status_feed", [f"{t},{s},2026-01-01T10:00:00Z" for t, s in (("T1", "COMPLETED"), ("T2", "COMPLETED"), ("T2", "REFUNDED"))])
    found = reports.product_refunds(spark, str(tmp_path))
    assert not found.inputFiles()
    assert [tuple(r)[:5] for r in found.collect()] == [("P", "CLP", 2, 1, 1.0)]
