"""Jobs that follow records over batches or days, each compared with a plain
Python version that replays every batch or day."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from mercato.operators import lifecycle as L
from mercato.operators import validate as V
from mercato.plans import ingest, modelling, reports, retail
from mercato.sources.tables import read_rates, read_table
from tests.conftest import assert_same_rows, data_root, spark_rows

ONE_DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return str(data_root() / request.param)


def rounded(top, bottom, places: int = 2) -> Decimal | None:
    if top is None or not bottom:
        return None
    with localcontext() as exact:
        exact.prec = 60
        return (Decimal(top) / Decimal(bottom)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def landed(spark, folder):
    """Landed records in landing order, as (batch, staged row, lifecycle row)."""
    silver = read_table(spark, folder, "silver_landing")
    staged = L.stage_silver(silver)
    rows = L.lifecycle(staged.select("*"), keep=["history_status", "history_date"]).collect()
    return sorted(rows, key=lambda r: (r.batch_id, r.processed_at))


def gold_of(records, rates) -> dict:
    groups = defaultdict(list)
    for r in records:
        groups[r.store_id, r.created_at and r.created_at.date(), r.currency].append(r)
    gold = {}
    for key, rows in groups.items():
        rate = rates.get(key[2])
        amounts = [r.raw_amount for r in rows if rate and r.raw_amount is not None]
        hours = [r.conversion_time_hours for r in rows if r.conversion_time_hours is not None]
        total = sum(amounts) if amounts else None
        gold[key] = (
            len(rows),
            rounded(total, rate),
            rounded(sum(hours), len(hours)),
            rounded(100 * sum(r.is_refunded for r in rows), len(rows)),
            rounded(total, rate and rate * len(amounts)),
        )
    return gold


def test_gold_changes_equal_the_difference_of_full_builds(spark, folder):
    rates = {r.currency: r.rate_to_usd for r in read_rates(spark, folder).collect()}
    by_batch = defaultdict(list)
    for record in landed(spark, folder):
        by_batch[record.batch_id].append(record)
    current, before, expected = {}, {}, set()
    touched = defaultdict(dict)
    for batch in sorted(by_batch):
        for record in by_batch[batch]:
            old = current.get(record.transaction_id)
            for r in (old, record):
                if r is not None:
                    key = (r.store_id, r.created_at and r.created_at.date(), r.currency)
                    touched[batch][key] = True
            current[record.transaction_id] = record
        inside = [
            r for r in current.values() if (r.store_id, r.created_at and r.created_at.date(), r.currency) in touched[batch]
        ]
        now = gold_of(inside, rates)
        for key in touched[batch]:
            old, new = before.get(key), now.get(key)
            if old != new:
                change = "insert" if old is None else "delete" if new is None else "update"
                expected.add((batch, *key, change, *(new or (None,) * 5)))
            before[key] = new
    found = [tuple(r) for r in reports.gold_change_feed(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {row[4] for row in found} >= {"insert", "update"}


def test_versions_equal_a_replay_of_each_record(spark, folder):
    history = defaultdict(list)
    for r in sorted(read_table(spark, folder, "silver_landing").collect(), key=lambda r: (r.batch_id, r.processed_at)):
        content = (r.store, r.raw_amount, r.currency, tuple(r.history_status), tuple(r.history_date))
        if not history[r.id] or history[r.id][-1][0] != content:
            history[r.id].append((content, r.batch_id, r.processed_at))
    expected = Counter()
    for key, versions in history.items():
        ends = [start for _, _, start in versions[1:]] + [None]
        for number, ((content, batch, start), end) in enumerate(zip(versions, ends), 1):
            expected[(key, number, *content, batch, start, end, number == len(versions))] += 1
    found = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in reports.transaction_versions(spark, folder).collect()
    )
    assert found == expected and max(key[1] for key in found) > 1


def test_open_balance_equals_a_count_on_every_day(spark, folder):
    rates = {r.currency: r.rate_to_usd for r in read_rates(spark, folder).collect()}
    current = {r.transaction_id: r for r in landed(spark, folder)}
    last = max(day for r in current.values() for day in r.history_date).date()
    held = defaultdict(list)
    for r in current.values():
        if r.created_at is None:
            continue
        closing = [d.date() for s, d in zip(r.history_status, r.history_date) if s in (retail.COMPLETED, retail.REFUNDED)]
        day = r.created_at.date()
        while day <= last and not (closing and min(closing) <= day):
            held[r.store_id, r.currency, day].append(r.raw_amount)
            day += ONE_DAY
    expected = {
        (*key, len(amounts), rounded(sum(amounts), rates.get(key[1]))) for key, amounts in held.items()
    }
    found = [tuple(r) for r in reports.open_sales_balance(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_run_log_keeps_the_marks_of_each_batch(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    log = str(tmp_path / "log")
    found = modelling.run_check_log(spark, folder, log).collect()
    batches = sorted({r.batch_id for r in found})
    assert len(found) == 18 * len(batches)

    # Three of the runs checked alone, as the nightly run does.
    silver, rates = read_table(spark, folder, "silver_landing"), read_rates(spark, folder)
    for batch in batches[:: len(batches) // 2]:
        alone = silver.where(silver.batch_id == batch)
        life = L.transaction_lifecycle(alone)
        checks = modelling.run_checks(L.stage_silver(alone), life, modelling.gold(alone, rates), rates)
        assert {tuple(r) for r in checks.collect()} == {tuple(r)[1:6] for r in found if r.batch_id == batch}

    streaks = Counter()
    for r in sorted(found, key=lambda r: r.batch_id):
        check = (r.model, r.check_name, r.column_name)
        streaks[check] = 0 if r.passed else streaks[check] + 1
        assert r.failing_runs == streaks[check]
        assert r.run_failed == any(not other.passed for other in found if other.batch_id == r.batch_id)
    assert set(modelling.run_check_log(spark, folder, log).collect()) == set(found)
    assert spark.read.parquet(log).count() == len(found)


def test_lost_sales_equal_a_search_by_id(spark, folder):
    sales, logs = ingest.routed_feeds(spark, folder)
    valid = {r.transaction_id for r in V.valid_sales(sales).collect()}
    rejected = defaultdict(list)
    typed = V.sales_columns()
    lines = sales.where("reason is not null").select(
        "file_name", "line_no", "reason", "line", *[typed[n].alias(n) for n in ("store_id", "currency", "amount", "transaction_id")]
    )
    for r in lines.collect():
        rejected[r.transaction_id].append(tuple(r)[:7])
    events = defaultdict(list)
    for r in V.valid_logs(logs).collect():
        events[r.transaction_id].append((r.status, r.status_date))
    expected = set()
    for key, found in rejected.items():
        completed = [at for status, at in events[key] if status == "COMPLETED"]
        if key and key not in valid and completed:
            first = min(found, key=lambda line: line[:2])
            amount = first[6] if first[6] is not None and first[6] > 0 else None
            refunded = any(status == "REFUNDED" for status, _ in events[key])
            expected.add((key, len(found), *first[:6], amount, min(completed), refunded))
    found = [tuple(r) for r in reports.lost_sales(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_forecast_beats_its_quality_bound(spark, sf001):
    rows = reports.revenue_forecast(spark, sf001).collect()
    gold = modelling.gold(read_table(spark, sf001, "silver_landing"), read_rates(spark, sf001)).collect()
    last = max(r.sale_date for r in gold if r.sale_date)
    revenue = {(r.store_id, r.currency, r.sale_date): float(r.total_sales_usd or 0) for r in gold}
    stores = {key[:2] for key, usd in revenue.items() if key[2] and usd > 0 and key[2] <= last - 14 * ONE_DAY}
    days = [last + n * ONE_DAY for n in range(-13, 15)]
    assert {(r.store_id, r.currency, r.day) for r in rows} == {(*s, d) for s in stores for d in days} and len(rows) == len(stores) * 28
    assert all(r.forecast_usd >= 0 and (r.day > last) == (r.actual_usd is None) == (not r.is_backtest) for r in rows)
    expected, actual, mean = Counter(), Counter(), Counter()
    for r in rows:
        if r.is_backtest:
            assert float(r.actual_usd) == revenue.get((r.store_id, r.currency, r.day), 0.0)
            expected[r.currency, r.day] += r.forecast_usd
            actual[r.currency, r.day] += float(r.actual_usd)
    for (store, currency, day), usd in revenue.items():
        if (store, currency) in stores and day and last - 41 * ONE_DAY <= day <= last - 14 * ONE_DAY:
            mean[currency] += usd / 28
    missed = sum(abs(expected[k] - actual[k]) for k in actual)
    assert missed <= 1.25 * sum(abs(mean[k[0]] - actual[k]) for k in actual)


def test_text_files_give_the_silver_of_their_lines(spark, tmp_path):
    # Made-up deliveries: a file with only a header and a carriage return inside a field.
    from mercato.plans import pipeline
    from mercato.sources.tables import scan_text_lines

    header = ",".join(retail.SALES_FEED.fields)
    many = [f"TX-{n % 900},S{n},P,{n + 1},CLP" for n in range(3000)]
    files = {"sales/hub 1/a+b.csv": [header, *many], "sales/z.csv": [header], "logs/l.csv": [",".join(retail.LOGS_FEED.fields), "TX-5,CREATED,2026-06-20T10:00:00Z\r"]}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = scan_text_lines(spark, str(tmp_path / "sales"))
        expected = Counter(("hub 1/a+b.csv", n, line) for n, line in enumerate([header, *many], 1))
        assert_same_rows(spark_rows(read), expected + Counter([("z.csv", 1, header)]))
        silver = pipeline.silver_from_text_files(spark, str(tmp_path / "sales"), str(tmp_path / "logs"), out=str(tmp_path / "out"))
        rows = {r.id: r for r in silver.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 900 and rows["TX-5"].store == "S5" and rows["TX-5"].history_status == ["CREATED"]
    assert len({(r.batch_id, r.processed_at) for r in rows.values()}) == 1
    assert spark.table("raw_sales").count() == 900
