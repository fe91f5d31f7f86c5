"""Silent store days compared with a day-by-day Python version."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from mercato.operators import lifecycle as L
from mercato.plans import reports
from mercato.sources.tables import read_table


def test_silent_days_equal_a_day_by_day_search(spark, sf001):
    sold = defaultdict(set)
    for row in L.transaction_lifecycle(read_table(spark, sf001, "silver_landing")).collect():
        if row.created_at is not None and row.store_id:
            sold[row.store_id, row.currency].add(row.created_at.date())
    one = dt.timedelta(days=1)
    expected = set()
    for (store, currency), days in sold.items():
        others = defaultdict(int)
        for (_, other), held in sold.items():
            if other == currency:
                for day in held:
                    others[day] += 1
        for day, selling in others.items():
            before = [d for d in days if d < day]
            if day not in days and before and len([d for d in days if max(before) - 27 * one <= d <= max(before)]) >= 24:
                expected.add((store, currency, day, max(before), selling))
    found = [tuple(row) for row in reports.store_silent_days(spark, sf001).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
