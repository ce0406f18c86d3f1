"""Queries without a single exact answer, checked against exact figures and bounds."""

import tempfile
from collections import Counter, defaultdict

import pytest

from accrual.plans import queries as q
from tests.conftest import duck

EXACT_ACTIVE = """
SELECT event_date, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events FROM clean GROUP BY event_date"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _clean_sql(tail: str) -> str:
    from accrual.plans.reference_sql import CLEAN_EVENTS_CTE

    return CLEAN_EVENTS_CTE + tail


def test_active_users_estimate_is_within_five_percent(spark, data_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck(data_dir, _clean_sql(EXACT_ACTIVE))}
    got = {r.event_date: r for r in q.approx_daily_active_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, (users, events) in exact.items():
        assert got[day].events == events
        assert abs(got[day].active_users - users) <= 0.05 * users


def _rank_ok(values, q_, v):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (q_ - 0.01) * n and below <= (q_ + 0.01) * n


def test_amount_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    amounts = defaultdict(list)
    for t, a in duck(data_dir, _clean_sql("SELECT transaction_type, CAST(amount AS DOUBLE) FROM clean")):
        if t is not None:
            amounts[t].append(a)
    rows = q.approx_amount_quantiles(spark, data_dir).collect()
    assert {r.transaction_type for r in rows} == set(amounts)
    for r in rows:
        vals = amounts[r.transaction_type]
        assert r.rows == len(vals) and r.min_amount == min(vals) and r.max_amount == max(vals)
        for q_, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q_, v)


def test_profile_head_is_the_lowest_sequence_numbers(spark, data_dir):
    head = q.profile_head(spark, data_dir).collect()
    seqs = sorted(r[0] for r in duck(data_dir, "SELECT cdc_sequence_num FROM wallet_cdc"))
    assert [r.cdc_sequence_num for r in head] == seqs[:5]
    assert len(head[0]) == 10


def test_profile_schema_counts_add_up_with_nulls(spark, data_dir):
    schema = {r.column_name: r for r in q.profile_schema(spark, data_dir).collect()}
    nulls = {r.column_name: r.nulls for r in q.profile_nulls(spark, data_dir).collect()}
    rows = q.profile_row_count(spark, data_dir).first().rows
    assert [schema[c].position for c in ("event_time", "memo")] == [1, 10]
    assert {r.data_type for r in schema.values()} == {"string", "bigint", "timestamp"}
    assert all(schema[c].non_null + nulls[c] == rows for c in schema)
