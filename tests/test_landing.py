"""Landing-table jobs against a Python reading of the same text, and the
round trip of Silver through the landing table."""

from __future__ import annotations

import ast
import datetime as dt
import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from mercato.plans import landing, modelling, pipeline
from tests import feed_reference as ref
from tests.conftest import _norm, assert_same_rows, data_root, spark_rows

CALL = re.compile(r"datetime\.datetime\(([0-9,\s]*?)\s*(?:,\s*tzinfo=[^)]*)?\)")


def parse_history(text):
    if text is None:
        return None
    t = text.strip()
    if t.startswith('"'):
        try:
            t = json.loads(t)
        except ValueError:
            return None
        if not isinstance(t, str):
            return None
        t = t.strip()
    if not t.startswith("["):
        return None
    try:
        if "datetime.datetime(" in t or t.startswith("[{'"):
            items = ast.literal_eval(re.sub(r"\}\s*,?\s*\{", "}, {", CALL.sub(lambda m: "(" + m.group(1) + ",)", t)))
            out = []
            for e in items:
                parts = e.get("date")
                if e.get("status") is None or not isinstance(parts, tuple) or not 5 <= len(parts) <= 7:
                    return None
                out.append((e["status"], dt.datetime(*parts)))
            return out
        items = json.loads(t)
        out = []
        for e in items:
            when = ref.wallclock((e.get("date") or "").strip())
            if e.get("status") is None or when is None:
                return None
            out.append((e["status"], when))
        return out
    except (ValueError, SyntaxError, TypeError, AttributeError):
        return None


def parse_object(text, fields):
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return {f: None for f in fields}
    if not isinstance(obj, dict):
        return {f: None for f in fields}
    return {f: obj.get(f) for f in fields}


def staged_reference(folder):
    rows = pq.read_table(f"{folder}/landing_sales_json.parquet").to_pylist()
    out = []
    for r in rows:
        fin = parse_object(r["financials"], ("raw_amount", "currency"))
        meta = parse_object(r["metadata"], ("processed_at", "batch_id"))
        amount = None if fin["raw_amount"] is None else Decimal(str(fin["raw_amount"])).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        hist = parse_history(r["status_history"])
        out.append(
            dict(
                transaction_id=r["id"], store_id=r["store"], raw_amount=amount, currency=fin["currency"],
                processed_at=None if meta["processed_at"] is None else ref.wallclock(meta["processed_at"].strip()),
                batch_id=meta["batch_id"],
                history_status=None if hist is None else [s for s, _ in hist],
                history_date=None if hist is None else [d for _, d in hist],
                _raw=r,
            )
        )
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_root() / request.param)


def test_stage_landing_json(spark, folder):
    want = Counter(tuple(_norm(v) for k, v in r.items() if k != "_raw") for r in staged_reference(folder))
    assert_same_rows(spark_rows(landing.stage_landing_json(spark, folder)), want)


def test_quarantine(spark, folder, tmp_path):
    want = Counter()
    for r in staged_reference(folder):
        raw = r["_raw"]
        if r["raw_amount"] is None or r["currency"] is None:
            want[(raw["id"], "financials", raw["financials"])] += 1
        if r["processed_at"] is None or r["batch_id"] is None:
            want[(raw["id"], "metadata", raw["metadata"])] += 1
        if raw["status_history"] is None:
            want[(raw["id"], "status_history_missing", None)] += 1
        elif r["history_status"] is None:
            want[(raw["id"], "status_history", raw["status_history"])] += 1
    assert_same_rows(spark_rows(landing.landing_json_quarantine(spark, folder, out=str(tmp_path))), want)


def test_landing_table_round_trip(spark, tmp_path):
    folder = str(data_root() / "sf0.01")
    packed = landing.load_landing_table(spark, folder, out=str(tmp_path)).collect()
    original = pq.read_table(f"{folder}/silver_landing.parquet").to_pylist()
    back = Counter()
    for r in packed:
        fin, meta, hist = json.loads(r.financials), json.loads(r.metadata), json.loads(r.status_history)
        back[_norm((
            r.id, r.store, fin["raw_amount"], fin["currency"],
            [e["status"] for e in hist], [dt.datetime.fromisoformat(e["date"]) for e in hist],
            dt.datetime.fromisoformat(meta["processed_at"]), meta["batch_id"],
        ))] += 1
    want = Counter(_norm(tuple(r.values())) for r in original)
    assert_same_rows(back, want)


def test_gold_from_landing_matches_gold_of_its_lifecycle(spark, tmp_path):
    folder = str(data_root() / "sf0.01")
    from mercato.operators import marts as M
    from mercato.sources.tables import read_rates

    got = spark_rows(landing.gold_from_landing_json(spark, folder, out=str(tmp_path)))
    want = spark_rows(M.daily_store_kpis(landing.landing_lifecycle(spark, folder), read_rates(spark, folder)))
    assert_same_rows(got, want)
    results = spark.table("check_results").collect()
    assert len(results) == 18


def test_raw_to_gold_equals_gold_of_built_silver(spark, tmp_path):
    folder = str(data_root() / "sf0.01")
    from mercato.operators import lifecycle as L
    from mercato.operators import marts as M
    from mercato.plans import ingest
    from mercato.sources.tables import read_rates

    got = spark_rows(pipeline.raw_to_gold(spark, folder, out=str(tmp_path / "a")))
    silver = ingest.build_silver(spark, folder, out=str(tmp_path / "b"))
    want = spark_rows(M.daily_store_kpis(L.lifecycle(L.stage_silver(silver)), read_rates(spark, folder)))
    assert_same_rows(got, want)
    again = spark_rows(pipeline.raw_to_gold(spark, folder, out=str(tmp_path / "a")))
    assert_same_rows(again, got)


def test_restate_gold_dates_replaces_only_the_range(spark, tmp_path):
    folder = str(data_root() / "sf0.01")
    full = modelling.daily_store_kpis(spark, folder, out=str(tmp_path / "full")).collect()
    lo, hi = dt.date(2026, 6, 1), dt.date(2026, 6, 30)
    got = spark_rows(modelling.restate_gold_dates(spark, folder, out=str(tmp_path / "r")))
    want = Counter(tuple(_norm(x) for x in r) for r in full if r.sale_date is not None and lo <= r.sale_date <= hi)
    assert_same_rows(got, want)
    table = spark_rows(spark.table("fct_sales").select(*full[0].__fields__))
    assert_same_rows(table, Counter(tuple(_norm(x) for x in r) for r in full))
