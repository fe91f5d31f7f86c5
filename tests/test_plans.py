"""Physical plans: work stays in the JVM, filters reach the scan, the rates
join is broadcast and the lifecycle adds no shuffle."""

from __future__ import annotations

import pytest

from mercato.operators import lifecycle as L
from mercato.operators import marts as M
from mercato.plans import ingest, landing, modelling, reports
from mercato.sources.tables import read_rates
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        ingest.valid_sales,
        ingest.valid_logs,
        ingest.split_valid_rejected,
        ingest.cogroup_feeds,
        modelling.check_suite,
        modelling.convert_currency,
        landing.stage_landing_json,
        reports.conversion_time_percentiles,
        reports.daily_revenue_anomalies,
        reports.restatement_changes,
    ],
)
def test_no_python_evaluation(spark, folder, job):
    text = plan(job(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


def test_lifecycle_of_staged_rows_needs_no_exchange(spark, folder):
    staged = L.stage_silver(modelling.silver_landing(spark, folder))
    assert "Exchange" not in plan(L.lifecycle(staged))


def test_current_records_shuffle_once(spark, folder):
    text = plan(L.transaction_lifecycle(modelling.silver_landing(spark, folder)))
    assert text.count("Exchange hashpartitioning") == 1


def test_rates_join_is_broadcast(spark, folder):
    life = L.transaction_lifecycle(modelling.silver_landing(spark, folder))
    text = plan(M.join_rates(life, read_rates(spark, folder)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_header_filter_reaches_the_scan(spark, folder):
    text = plan(ingest.valid_logs(spark, folder))
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in text


def test_marts_read_no_history_columns_they_do_not_need(spark, folder):
    staged = modelling.current_staged(modelling.silver_landing(spark, folder))
    text = plan(M.store_currency_revenue(staged))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "history_status" not in scan and "history_date" not in scan


def test_feed_lines_are_split_once(spark, folder):
    text = plan(ingest.valid_sales(spark, folder))
    assert text.count("regexp_extract_all") == 3
