"""Reports without reference SQL, against pandas or exact computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from mercato.operators import lifecycle as L
from mercato.plans import modelling, reports
from mercato.sources.tables import read_rates
from tests.conftest import data_root


def test_daily_revenue_anomalies(spark):
    folder = str(data_root() / "sf0.01")
    gold = modelling.gold(modelling.silver_landing(spark, folder), read_rates(spark, folder)).toPandas()
    gold = gold[gold.sale_date.notna() & gold.total_sales_usd.notna()]
    want = {}
    for (store, cur), g in gold.groupby(["store_id", "currency"]):
        s = g.set_index(pd.to_datetime(g.sale_date)).total_sales_usd.astype(float)
        s = s.reindex(pd.date_range(s.index.min(), s.index.max(), freq="D"), fill_value=0.0)
        v = s.to_numpy()
        for i in range(28, len(v)):
            base = v[i - 28 : i]
            mean, std = base.mean(), base.std()
            if std > 0 and abs(v[i] - mean) > 3 * std:
                want[(store, cur, s.index[i].date())] = (v[i], mean, std)
    got = {(r.store_id, r.currency, r.sale_date): r for r in reports.daily_revenue_anomalies(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (rev, mean, std) in want.items():
        r = got[k]
        assert math.isclose(float(r.revenue), rev, rel_tol=1e-12)
        assert math.isclose(r.baseline_mean, mean, rel_tol=1e-9)
        assert math.isclose(r.baseline_std, std, rel_tol=1e-9)
        assert math.isclose(r.z, (rev - mean) / std, rel_tol=1e-9)


def test_approx_conversion_quantiles_rank_error(spark):
    folder = str(data_root() / "sf0.01")
    life = L.transaction_lifecycle(modelling.silver_landing(spark, folder)).where("conversion_time_hours IS NOT NULL")
    values = {}
    for r in life.select("currency", "conversion_time_hours").collect():
        values.setdefault(r.currency, []).append(float(r.conversion_time_hours))
    for r in reports.approx_conversion_quantiles(spark, folder).collect():
        v = np.sort(np.array(values[r.currency]))
        n = len(v)
        assert r.n == n
        for x, est in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(x / 100 * n)
            ranks = np.nonzero(v == est)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_load_seed_replaces_rows(spark, tmp_path):
    folder = str(data_root() / "sf0.01")
    first = modelling.load_seed(spark, folder, out=str(tmp_path)).collect()
    again = modelling.load_seed(spark, folder, out=str(tmp_path)).collect()
    assert sorted(first) == sorted(again) == sorted(read_rates(spark, folder).collect())


def test_upsert_resumes_after_the_last_committed_batch(spark, tmp_path):
    from mercato.plans import reports as jobs
    from mercato.session import list_dir

    folder = str(data_root() / "sf0.01")
    landed = modelling.silver_landing(spark, folder)
    landed.where("batch_id < '20260401'").write.parquet(str(tmp_path / "early" / "silver_landing.parquet"))
    out = str(tmp_path / "upsert")
    jobs.upsert_silver_batches(spark, str(tmp_path / "early"), out=out).collect()
    resumed = sorted(map(tuple, jobs.upsert_silver_batches(spark, folder, out=out).collect()))
    versions = sorted(list_dir(spark, f"{out}/silver"))
    assert len(versions) == 2
    assert resumed == sorted(map(tuple, jobs.upsert_silver_batches(spark, folder, out=str(tmp_path / "fresh")).collect()))
    assert resumed == sorted(map(tuple, jobs.upsert_silver_batches(spark, folder, out=out).collect()))
    assert sorted(list_dir(spark, f"{out}/silver")) == versions
