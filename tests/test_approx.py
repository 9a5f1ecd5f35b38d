"""The approximate KPIs against brute-force exact answers on the sf0.01
tables: percentiles within their rank error, distinct counts within their
relative error and exact for small sets."""

import bisect
import os
from collections import defaultdict

import pytest

from fulfilment import jobs


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="module")
def fact(spark, folder):
    return jobs.fact(spark, folder).select(
        "business_unit", "lead_time_days", "actual_delivery_date", "customer_id"
    ).collect()


def test_lead_time_percentiles_within_rank_error(spark, folder, fact):
    values = defaultdict(list)
    for r in fact:
        if r.lead_time_days is not None:
            values[r.business_unit].append(r.lead_time_days)
    got = {r.business_unit: r for r in jobs.lead_time_percentiles_approx(spark, folder).collect()}
    assert set(got) == set(values)
    for unit, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[unit]
        assert row.items == n
        for f, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi, "the percentile must be one of the values"
            # some rank of v lies within 1% of n of f*n
            assert lo - 0.01 * n <= f * n <= hi + 0.01 * n


def test_distinct_customers_within_error(spark, folder, fact):
    exact = defaultdict(set)
    for r in fact:
        if r.actual_delivery_date is not None:
            key = (r.business_unit, r.actual_delivery_date.replace(day=1))
            exact[key]
            if r.customer_id is not None:
                exact[key].add(r.customer_id)
    got = {(r.business_unit, r.month): r.customers for r in jobs.distinct_customers_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, customers in exact.items():
        n = len(customers)
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n
