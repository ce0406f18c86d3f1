"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import contextlib
import io
import tempfile

import pytest

from accrual.operators import profiling
from accrual.plans import queries as q
from tests import fixtures as fx

LAZY_QUERIES = [
    q.cdc_ingest, q.flat_rate_ledger, q.typed_ledger, q.interest_payouts, q.eligibility_report,
    q.stable_balances_query, q.negative_balances_query, q.replay_free_history, q.signed_wallet_history,
    q.calendar_interest, q.calendar_interest_gap, q.rate_schedule, q.busiest_wallets, q.top_interest_earners,
    q.monthly_user_interest, q.wallet_daily_statement, q.wallet_activity_summary, q.daily_ledger_totals,
    q.ledger_totals, q.wallet_state_as_of, q.late_arrivals, q.cdc_apply_changes, q.quality_metrics,
    q.profile_nulls, q.profile_schema, q.profile_daily_volume, q.duplicate_events, q.approx_daily_active_users,
    q.approx_amount_quantiles, q.approx_balance_distribution,
    q.account_balances, q.interest_withheld, q.late_event_corrections,
    q.account_statement,
]


@pytest.fixture(scope="module")
def folder(spark):
    return fx.write_tables(
        spark, tempfile.mkdtemp(prefix="accrual-plans-"), rates=fx.RATE_ROWS,
        snapshots=[(1, fx.EDGE_EVENTS[0][8].date(), 1.0)],
    )


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda f: f.__name__)
def test_plan_has_no_python_and_no_cartesian_product(spark, folder, query):
    plan = _plan(query(spark, folder))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_balance_plan_reads_only_needed_columns_and_shuffles_twice(spark, folder):
    plan = _plan(q.flat_rate_ledger(spark, folder))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("memo" not in s and "ingested_at" not in s for s in scans)
    exchanges = [line for line in plan.splitlines() if line.startswith("(") and ") Exchange" in line]
    assert len(exchanges) == 2
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_carried_state_uses_hash_aggregation(spark, folder):
    assert "SortAggregate" not in _plan(q.wallet_state_as_of(spark, folder))


@pytest.mark.parametrize("query", [q.ledger_totals, q.daily_ledger_totals], ids=lambda f: f.__name__)
def test_ledger_totals_read_the_feed_once(spark, folder, query):
    scans = [line for line in _plan(query(spark, folder)).splitlines() if line.startswith("ReadSchema")]
    assert sum("transaction_type" in s or "amount" in s for s in scans) == 1


def test_copies_are_found_by_sequence_number_first(spark, folder):
    scans = [line for line in _plan(q.duplicate_events(spark, folder)).splitlines() if line.startswith("ReadSchema")]
    assert any("memo" not in s for s in scans)


def test_copies_and_first_rows_with_null_and_shared_sequence_numbers(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, None), (2, None), (2, None), (3, "e")]
    raw = spark.createDataFrame(rows, "cdc_sequence_num long, memo string")
    found = {tuple(r) for r in profiling.duplicate_records(raw).collect()}
    assert found == {(None, "a", 2), (2, None, 3)}
    assert [r[0] for r in profiling.head(raw, 5).collect()] == [None, None, None, 1, 1]
    assert [r[0] for r in profiling.head(raw, 2).collect()] == [None, None]
    assert profiling.head(raw.limit(0), 5).collect() == []
