"""The nightly runs against a replay of every delivery day in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mercato.functions.text import file_day
from mercato.operators import validate as V
from mercato.plans import ingest, modelling, nightly, pipeline, retail
from mercato.sources.tables import read_feed, read_rates
from tests.conftest import assert_same_rows, data_root, spark_rows
from tests.test_history_jobs import rounded


def replayed(spark, folder) -> list[tuple]:
    """(day, rejected, new, changed, waiting, total) of every night, from full states."""
    day = file_day(F.col("file_name")).alias("day")
    routed = V.route_sales(read_feed(spark, folder, "sale_feed")), V.route_logs(read_feed(spark, folder, "status_feed"))
    rejected = Counter(r.day for part in routed for r in part.where("reason is not null").select(day).collect())
    arrived = defaultdict(lambda: ([], []))
    for side, rows in enumerate((V.valid_sales(routed[0]), V.valid_logs(routed[1]))):
        for r in rows.select("*", day).collect():
            arrived[r.day][side].append(r)
    rates = {r.currency: r.rate_to_usd for r in read_rates(spark, folder).collect()}
    days = {r.day for name in ("sale_feed", "status_feed") for r in read_feed(spark, folder, name).select(day).distinct().collect()}
    sales, logs, before, report = {}, defaultdict(list), {}, []
    for night in sorted(days):
        for r in arrived[night][0]:
            sales[r.transaction_id] = min(sales.get(r.transaction_id, r), r, key=lambda line: (line.file_name, line.line_no))
        for r in arrived[night][1]:
            logs[r.transaction_id].append((r.status_date, r.status))
        now = {key: (r.store_id, r.amount, r.currency, len(logs[key])) for key, r in sales.items()}
        groups = defaultdict(list)
        for key, (store, amount, currency, _) in now.items():
            created = min((at for at, status in logs[key] if status == retail.CREATED), default=None)
            groups[store, created and created.date(), currency].append(amount)
        usd = [rounded(sum(amounts), rates.get(currency)) or 0 for (_, _, currency), amounts in groups.items()]
        changed = sum(now[key] != before[key] for key in before)
        waiting = sum(len(rows) for key, rows in logs.items() if key not in sales)
        report.append((night, rejected[night], len(now) - len(before), changed, waiting, sum(usd)))
        before = now
    return report


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_nights_equal_a_replay_and_end_at_the_full_build(spark, tables, tmp_path):
    folder, out = str(data_root() / tables), str(tmp_path / "out")
    expected = replayed(spark, folder)
    # One night, half of all nights in one pass, and the remaining ones.
    stops = [night[0] for night in expected]
    for stop in (stops[0], stops[len(stops) // 2], stops[-1]):
        found = [tuple(r) for r in nightly.nightly_runs(spark, folder, until=stop.isoformat(), out=out).collect()]
        assert found == expected[: stops.index(stop) + 1]
    silver = nightly.newest_records(nightly.silver_log(spark, out).read())
    content = ["id", "store", "raw_amount", "currency", "history_status", "history_date"]
    full = ingest.build_silver(spark, folder, out=str(tmp_path / "full"))
    assert_same_rows(spark_rows(silver.select(*content)), spark_rows(full.select(*content)))
    gold = spark_rows(spark.table(modelling.GOLD_TABLE))
    assert modelling.last_run_failed(spark, f"{out}/{modelling.CHECKS_TABLE}") is not None
    assert_same_rows(gold, spark_rows(pipeline.raw_to_gold(spark, folder, out=str(tmp_path / "gold"))))


def test_an_equal_line_of_an_earlier_file_keeps_its_place(spark, tmp_path):
    # Made-up deliveries: the kept line comes from b, then an equal one from a, then another one from aa.
    header, lines = ",".join(retail.SALES_FEED.fields), {"b": "T,S,P,5,CLP", "a": "T,S,P,5,CLP", "aa": "T,S,P,7,CLP"}
    sales = [(f"{hub}/sales_2026010{n}.csv", *line) for n, (hub, text) in enumerate(lines.items(), 1) for line in ((1, header), (2, text))]
    schema = "file_name string, line_no long, line string"
    spark.createDataFrame(sales, schema).write.parquet(str(tmp_path / "sale_feed.parquet"))
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "status_feed.parquet"))
    spark.createDataFrame([("CLP", 1.0)], "currency string, rate_to_usd double").write.parquet(str(tmp_path / "fx_rates.parquet"))
    for day in (1, 2, 3):
        report = nightly.nightly_runs(spark, str(tmp_path), until=dt.date(2026, 1, day).isoformat(), out=str(tmp_path / "out"))
    assert [(r.new_transactions, r.changed_transactions, int(r.total_sales_usd)) for r in report.collect()] == [(1, 0, 5), (0, 0, 5), (0, 0, 5)]
    (record,) = nightly.newest_records(nightly.silver_log(spark, str(tmp_path / "out")).read()).collect()
    assert (record.raw_amount, record.file_name[0:2], record.batch_id) == (5.0, "a/", "20260101000000")


def test_checks_after_a_run_read_silver_once(spark, tmp_path, monkeypatch):
    # Made-up feeds of one transaction.
    for name, line in (("sale_feed", "T1,S,P,5,CLP"), ("status_feed", "T1,CREATED,2026-01-01T10:00:00Z")):
        rows = [("hub-000/feed_20260101.csv", i + 1, text) for i, text in enumerate(["header", line])]
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("CLP", 900.0)], "currency string, rate_to_usd double").write.parquet(f"{tmp_path}/fx_rates.parquet")
    run_checks, read = modelling.run_checks, []
    monkeypatch.setattr(modelling, "run_checks", lambda *models: read.extend(m.inputFiles() for m in models[:2]) or run_checks(*models))
    assert nightly.nightly_runs(spark, str(tmp_path), out=f"{tmp_path}/out").first().new_transactions == 1
    assert read == [[], []]
