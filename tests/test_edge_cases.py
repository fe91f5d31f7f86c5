"""One small input per rule the sample data does not exercise. Every feed
line, id and store below is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercato.functions.json import parse_history_text
from mercato.functions.numeric import ratio_round
from mercato.operators import lifecycle as L
from mercato.operators import marts as M
from mercato.operators import quality as Q
from mercato.operators import validate as V
from mercato.plans.ingest import silver_records
from mercato.sources import sinks
from tests.test_golden import feed, rates

HEADER_S = "transaction_id,store_id,sku,amount,currency"
HEADER_L = "transaction_id,status_name,status_date"


def route_sales(spark, *lines):
    return {r.line_no: r.reason for r in V.route_sales(feed(spark, "hub-000/sales_20260101.csv", [HEADER_S, *lines])).collect()}


def route_logs(spark, *lines):
    return {r.line_no: r.reason for r in V.route_logs(feed(spark, "hub-000/status_logs_20260101.csv", [HEADER_L, *lines])).collect()}


def test_first_failing_rule_wins(spark):
    assert route_sales(spark, ",ST-1,P,abc,usd") == {2: "Missing required field: transaction_id"}


def test_currency_is_case_sensitive_and_trimmed(spark):
    got = route_sales(spark, "TX-1,S,P,10,clp", "TX-2,S,P,10,\tCLP　", "TX-3,S,P,10, PEN ")
    assert got == {2: "Invalid currency: clp", 3: None, 4: None}


def test_quoted_fields_and_short_and_long_rows(spark):
    got = route_sales(
        spark,
        'TX-1,S,"P,1 ""XL""",10,CLP',
        "",
        "TX-3,S,P,10",
        "TX-4,S,P,10,ARS,PROMO",
        'TX-5,S,P,"12,500",CLP',
    )
    assert got == {
        2: None,
        3: "CSV parse error: empty line",
        4: "Invalid currency: ",
        5: None,
        6: "Financial anomaly: not a number",
    }
    sku = V.validate_sales(feed(spark, "f_20260101.csv", [HEADER_S, 'TX-1,S,"P,1 ""XL""",10,CLP'])).first().sku
    assert sku == 'P,1 "XL"'


def test_every_file_drops_its_header(spark):
    a = feed(spark, "hub-000/sales_20260101.csv", [HEADER_S, "TX-1,S,P,1,CLP"])
    b = feed(spark, "hub-001/sales_20260101.csv", [HEADER_S, "TX-2,S,P,1,CLP"])
    assert V.route_sales(a.unionByName(b)).where("reason IS NOT NULL").count() == 0


def test_amounts(spark):
    got = route_sales(spark, *[f"TX-{i},S,P,{a},CLP" for i, a in enumerate(["nan", "inf", "1_000", "5d", "1e3", "-0.00004", "0.00005"])])
    assert list(got.values()) == [
        "Financial anomaly: not a number",
        "Financial anomaly: not a number",
        "Financial anomaly: not a number",
        "Financial anomaly: not a number",
        None,
        "Financial anomaly: not positive",
        None,
    ]
    sale = V.validate_sales(feed(spark, "f_20260101.csv", [HEADER_S, "TX-1,S,P,1e3,CLP"])).first()
    assert sale.amount == Decimal("1000.0000")


def test_dates(spark):
    got = route_logs(
        spark,
        "TX-1,CREATED,junk",
        "TX-2,CREATED,2026",
        "TX-3,CREATED,2026-02-30T00:00:00Z",
        "TX-4,CREATED,2026-06-20T10:00:00-03:00",
        "TX-5,CREATED,2026-06-20 10:00",
        "TX-6,CREATED,2026-06-20T10:00:00.123456+00:00",
    )
    assert got == {2: "Invalid date: junk", 3: "Invalid date: 2026", 4: "Invalid date: 2026-02-30T00:00:00Z", 5: None, 6: None, 7: None}
    logs = V.validate_status_logs(feed(spark, "f_20260101.csv", [HEADER_L, "TX-4,CREATED,2026-06-20T10:00:00-03:00"]))
    ntz = logs.select(F.col("status_date").cast("timestamp_ntz").alias("t")).first().t
    assert ntz == dt.datetime(2026, 6, 20, 10, 0)


def _lifecycle(spark, sales, logs):
    s = V.validate_sales(feed(spark, "s_20260620.csv", [HEADER_S, *sales]))
    lg = V.validate_status_logs(feed(spark, "l_20260620.csv", [HEADER_L, *logs]))
    silver = silver_records(s, lg, F.lit("b"), F.lit("2026-06-21T00:00:00Z").cast("timestamp"))
    return silver, L.lifecycle(L.stage_silver(silver))


def test_sale_without_logs(spark):
    silver, life = _lifecycle(spark, ["TX-1,S,P,10,CLP"], [])
    row = silver.first()
    assert row.history_status == [] and row.history_date == []
    lc = life.first()
    assert lc.created_at is None and lc.is_refunded is False
    gold = M.daily_store_kpis(life, rates(spark)).first()
    assert gold.sale_date is None


def test_repeated_created_and_completed_first(spark):
    _, life = _lifecycle(
        spark,
        ["TX-1,S,P,10,CLP"],
        ["TX-1,CREATED,2026-06-20T12:00:00Z", "TX-1,CREATED,2026-06-20T10:00:00Z", "TX-1,COMPLETED,2026-06-20T09:00:00Z"],
    )
    lc = life.first()
    assert lc.created_at == dt.datetime(2026, 6, 20, 10, 0)
    assert lc.conversion_time_hours == Decimal("-1.00")


def test_rounding_of_hours_and_averages(spark):
    _, life = _lifecycle(
        spark,
        ["TX-1,S,P,4.00,ARS", "TX-2,S,P,4.00,ARS"],
        [
            "TX-1,CREATED,2026-06-20T10:00:00Z",
            "TX-1,COMPLETED,2026-06-20T10:00:18Z",
            "TX-2,CREATED,2026-06-20T10:00:00Z",
            "TX-2,COMPLETED,2026-06-20T10:00:00Z",
        ],
    )
    hours = sorted(r.conversion_time_hours for r in life.collect())
    assert hours == [Decimal("0.00"), Decimal("0.01")]
    gold = M.daily_store_kpis(life, rates(spark)).first()
    assert gold.avg_conversion_time == Decimal("0.01")
    assert gold.total_sales_usd == Decimal("0.01")
    assert gold.ticket_promedio_usd == Decimal("0.01")


def test_missing_and_zero_rates(spark):
    _, life = _lifecycle(spark, ["TX-1,S,P,10,ARS", "TX-2,S,P,10,PEN"], ["TX-1,CREATED,2026-06-20T10:00:00Z"])
    r = rates(spark, (("CLP", "950"), ("PEN", "0")))
    gold = {g.currency: g for g in M.daily_store_kpis(life, r).collect()}
    assert gold["ARS"].total_transactions == 1 and gold["ARS"].total_sales_usd is None
    assert gold["PEN"].total_sales_usd is None
    assert sorted(x.transaction_id for x in Q.check_usd_positive(life, r).collect()) == ["TX-1", "TX-2"]


def test_history_text_shapes(spark):
    repr_text = (
        "[{'status': 'CREATED', 'date': datetime.datetime(2026, 6, 20, 10, 0, tzinfo=<UTC>)}\n"
        " {'status': 'COMPLETED', 'date': datetime.datetime(2026, 6, 20, 10, 30, 15, 250000, tzinfo=<UTC>)}]"
    )
    wrapped = '"' + repr_text.replace("\n", "\\n").replace('"', '\\"') + '"'
    as_json = '[{"status": "CREATED", "date": "2026-06-20 10:00:00+00:00"}, {"status": "COMPLETED", "date": "2026-06-20 10:30:15.25-03:00"}]'
    rows = [(1, repr_text), (2, wrapped), (3, as_json), (4, "[]"), (5, repr_text[:60]), (6, None), (7, '[{"status": "CREATED", "date": "junk"}]')]
    df = spark.createDataFrame(rows, "k int, t string").select("k", parse_history_text(F.col("t")).alias("h"))
    got = {r.k: None if r.h is None else [(e.status, e.date) for e in r.h] for r in df.collect()}
    full = [("CREATED", dt.datetime(2026, 6, 20, 10, 0)), ("COMPLETED", dt.datetime(2026, 6, 20, 10, 30, 15, 250000))]
    assert got[1] == full and got[2] == full and got[3] == full
    assert got[4] == []
    assert got[5] is None and got[6] is None and got[7] is None


def test_audit_round_trip_keeps_commas_quotes_and_padding(spark, tmp_path):
    raw = ['TX-1,S,"P,1 ""XL""",-1,CLP', "  TX-2 ,S,P,0,CLP\t", ""]
    routed = V.route_sales(feed(spark, "f_20260101.csv", [HEADER_S, *raw]))
    path = str(tmp_path / "audit")
    sinks.sink_reject_audit(V.rejects(routed, "sales"), path)
    back = sorted(r.raw for r in sinks.read_reject_audit(spark, path).collect())
    assert back == sorted(raw)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=20),
    st.integers(min_value=1, max_value=10**9),
)
def test_ratio_round_is_exact(spark, nums, den):
    rows = [(Decimal(n).scaleb(-4), Decimal(den).scaleb(-6)) for n in nums]
    df = spark.createDataFrame(rows, "n decimal(18,4), d decimal(12,6)")
    got = [r.q for r in df.select(ratio_round(F.col("n"), F.col("d"), 2).alias("q")).collect()]
    want = []
    for n, d in rows:
        q = _exact(abs(n), d)
        want.append(-q if n < 0 else q)
    assert got == want


def _exact(n: Decimal, d: Decimal) -> Decimal:
    from fractions import Fraction

    f = Fraction(n) / Fraction(d) * 100
    q = (2 * f.numerator + f.denominator) // (2 * f.denominator)
    return Decimal(q).scaleb(-2).quantize(Decimal("0.01"))


def test_hot_orphan_ids_are_dropped_before_the_shuffle(spark):
    from mercato.operators import nesting

    # Made-up feed: one replayed id without a sale holds most of the logs,
    # another frequent id has a sale and keeps its whole history.
    logs = ["TX-0,CREATED,2026-06-20T10:00:00Z"] * 40 + ["TX-1,CREATED,2026-06-20T10:00:00Z"] * 12
    logs += ["TX-2,CREATED,2026-06-20T11:00:00Z", "TX-2,COMPLETED,2026-06-20T12:00:00Z"]
    s = V.validate_sales(feed(spark, "s_20260620.csv", [HEADER_S, "TX-1,S,P,10,CLP", "TX-2,S,P,5,PEN"]))
    lg = V.validate_status_logs(feed(spark, "l_20260620.csv", [HEADER_L, *logs]))
    hot = sorted(r[0] for r in nesting.hot_keys(lg, "transaction_id", share=0.1).collect())
    assert hot == ["TX-0", "TX-1"]
    plain = nesting.attach_history(s, lg, hot_share=2.0)
    guarded = nesting.attach_history(s, lg, hot_share=0.1)
    assert "BroadcastHashJoin" in guarded._jdf.queryExecution().executedPlan().toString()
    rows = {r.transaction_id: len(r.history_status) for r in guarded.collect()}
    assert rows == {"TX-1": 12, "TX-2": 2}
    assert sorted(map(tuple, guarded.collect())) == sorted(map(tuple, plain.collect()))


def test_histories_are_attached_in_one_grouping_without_a_sort_merge_join(spark):
    from mercato.operators import nesting

    # Made-up rows: a sale with two logs, one without any, and a key that is partly NULL.
    sales = spark.createDataFrame([("D", "A", 1), ("D", "B", 2), (None, "A", 3)], "day string, id string, n int")
    logs = [("D", "A", "Z", 2), ("D", "A", "Y", 2), ("D", "C", "Y", 1), (None, "A", "Y", 1)]
    events = spark.createDataFrame(logs, "day string, id string, status string, s int").selectExpr("day", "id", "status", "timestamp_seconds(s) status_date")
    found = nesting.attach_history(sales, events, ["day", "id"])
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.n: (r.day, r.id, r.history_status) for r in found.collect()} == {1: ("D", "A", ["Y", "Z"]), 2: ("D", "B", []), 3: (None, "A", [])}


def test_histories_are_gathered_in_one_sorted_pass(spark):
    from mercato.operators import nesting
    from mercato.session import grouping_in_order

    setting = "spark.sql.execution.replaceHashWithSortAgg"
    before = spark.conf.get(setting)
    logs = spark.range(6).selectExpr("string(id % 2) id", "string(9 - id) status", "timestamp_seconds(id div 4) at")
    with grouping_in_order(spark):
        found = nesting.collect_history(logs, "id", "status", "at")
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = {r.id: r.history_status for r in found.collect()}
    assert plan.count("Aggregate(") == plan.count("SortAggregate(") == 1
    assert rows == {"0": ["7", "9", "5"], "1": ["6", "8", "4"]}
    assert spark.conf.get(setting) == before
