"""The accounting journal against a replay of every batch, and replayed rejects
against a build under the wider list of currencies."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mercato.operators import lifecycle as L
from mercato.operators import validate as V
from mercato.plans import corrections, ingest, retail
from mercato.sources import sinks
from mercato.sources.tables import read_feed, read_silver, read_table
from mercato.sources.versions import newest_version
from tests.conftest import assert_same_rows, data_root, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return str(data_root() / request.param)


def journal_of(records) -> set:
    """Entries of staged records, batch by batch."""
    batches = defaultdict(dict)
    for r in sorted(records, key=lambda r: (r.batch_id, r.processed_at)):
        batches[r.batch_id][r.transaction_id] = r
    booked, entries = {}, set()
    for batch in sorted(batches):
        for key, r in batches[batch].items():
            earned = retail.COMPLETED in r.history_status and retail.REFUNDED not in r.history_status
            now = (r.store_id, r.currency, (r.raw_amount or 0) if earned else 0)
            old = booked.get(key, (None, None, 0))
            kind = "sale" if not old[2] else "correction" if now[2] else "reversal"
            sums = defaultdict(int)
            sums[now[:2]] += now[2]
            sums[old[:2]] -= old[2]
            entries |= {(batch, key, *place, kind, amount) for place, amount in sums.items() if amount}
            booked[key] = now
    return entries


def test_journal_equals_a_replay_and_grows_by_new_batches_only(spark, folder, tmp_path):
    silver = read_table(spark, folder, "silver_landing")
    expected = journal_of(L.stage_silver(silver).collect())
    batches = sorted(row[0] for row in silver.select("batch_id").distinct().collect())
    out = str(tmp_path / "journal")
    for landed in (batches[len(batches) // 3], batches[len(batches) // 2], batches[-1], batches[-1]):
        source = tmp_path / landed
        silver.where(F.col("batch_id") <= landed).write.mode("overwrite").parquet(str(source / "silver_landing.parquet"))
        found = [tuple(r) for r in corrections.revenue_journal(spark, str(source), out).collect()]
        assert len(found) == len(set(found)) and set(found) == {e for e in expected if e[0] <= landed}
    assert {e[4] for e in expected} >= {"sale", "reversal"}


def test_a_sale_moved_to_another_store_is_booked_twice(spark, tmp_path):
    # Made-up records: completed, moved and raised, refunded, and repeated.
    rows = [
        ("b1", "A", 10.0, ["CREATED", "COMPLETED"]),
        ("b2", "B", 12.0, ["COMPLETED"]),
        ("b3", "B", 12.0, ["COMPLETED", "REFUNDED"]),
        ("b4", "B", 12.0, ["COMPLETED", "REFUNDED"]),
    ]
    silver = spark.createDataFrame(rows * 2, "batch_id string, store string, raw_amount double, history_status array<string>").selectExpr(
        "'t' id", "store", "raw_amount", "'CLP' currency", "history_status",
        "transform(history_status, s -> timestamp'2026-01-01') history_date", "timestamp'2026-01-01' processed_at", "batch_id",
    )
    silver.write.parquet(str(tmp_path / "silver_landing.parquet"))
    found = {(r.batch_id, r.store, r.kind, int(r.amount)) for r in corrections.revenue_journal(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found == {("b1", "A", "sale", 10), ("b2", "A", "correction", -10), ("b2", "B", "correction", 12), ("b3", "B", "reversal", -12)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replayed_rejects_equal_a_build_under_the_wider_list(spark, tables, tmp_path):
    folder = str(data_root() / tables)
    out = str(tmp_path / "narrow")
    added = ("USD", "usd")
    before = ingest.build_silver(spark, folder, out=out)
    rows = corrections.replay_rejects(spark, folder, added, "20270101000000", "2027-01-01T00:00:00Z", out)
    sales = V.route_sales(read_feed(spark, folder, "sale_feed"), (*retail.ACCEPTED_CURRENCIES, *added))
    logs = V.route_logs(read_feed(spark, folder, "status_feed"))
    wide = ingest.publish_silver(sales, logs, "20270101000000", "2027-01-01T00:00:00Z", str(tmp_path / "wide"))

    stamps = ("processed_at", "batch_id")
    merged = read_silver(spark, newest_version(spark, f"{out}/silver"))
    assert_same_rows(spark_rows(merged.drop(*stamps)), spark_rows(wide.drop(*stamps)))
    fresh = wide.drop(*stamps).exceptAll(before.drop(*stamps))
    assert_same_rows(spark_rows(rows.drop(*stamps)), spark_rows(fresh))
    assert rows.count() > 0 and {r.batch_id for r in rows.collect()} == {"20270101000000"}
    audits = [sinks.read_reject_audit(spark, newest_version(spark, f"{place}/audit")) for place in (out, str(tmp_path / "wide"))]
    assert_same_rows(spark_rows(audits[0]), spark_rows(audits[1]))

    published = [newest_version(spark, f"{out}/{name}") for name in ("silver", "audit")]
    again = corrections.replay_rejects(spark, folder, added, "20270102000000", "2027-01-02T00:00:00Z", out)
    assert_same_rows(spark_rows(again.drop(*stamps)), spark_rows(rows.drop(*stamps)))
    assert published == [newest_version(spark, f"{out}/{name}") for name in ("silver", "audit")]


def test_replay_looks_few_ids_up_without_sorting_the_large_table(spark):
    large = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "id string, n int")
    few = spark.createDataFrame([("A",), ("A",), (None,)], "id string")
    found, rest = corrections._matching(large, few, "id"), corrections._matching(large, few, "id", "left_anti")
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.n for r in found.collect()) == [1, 2] and sorted(r.n for r in rest.collect()) == [3, 4]
