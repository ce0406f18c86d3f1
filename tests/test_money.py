"""Amounts and rates of any size and spelling: kept exactly, or an error that names the record."""

import tempfile
from datetime import datetime, timezone

import pytest

from accrual.plans import queries as q
from tests import fixtures as fx

_LANDED = datetime(2025, 6, 1, tzinfo=timezone.utc)


def test_large_rates_pay_and_conflicts_are_all_named(spark):
    events = [fx._row(1, 1, 1, "DEPOSIT", "200"), fx._row(2, 2, 1, "DEPOSIT", "1")]
    rates = [("2025-05-01", "150.5", _LANDED), ("2025-05-02\n", "9", _LANDED)]
    folder = fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-money-"), events=events, rates=rates)
    paid = {r.date.day: r.interest_amount for r in q.interest_payouts(spark, folder).collect()}
    assert paid == {1: 30100.0, 2: 0.201}
    days = [f"2025-05-{d:02d}" for d in range(1, 31)]
    fx.write_tables(spark, (other := tempfile.mkdtemp(prefix="accrual-money-")), events=events, rates=[(d, r, _LANDED) for d in days for r in ("1", "2")])
    with pytest.raises(ValueError, match=", ".join(days)):
        q.interest_payouts(spark, other)


def test_calendar_gap_has_only_users_with_a_payout(spark):
    # The second user's only day above 100 follows an outflow day under both rules.
    events = [
        fx._row(1, 1, 1, "DEPOSIT", "200"),
        fx._row(2, 1, 2, "DEPOSIT", "300"), fx._row(3, 1, 2, "WITHDRAWAL", "-250", time="11:00:00"),
        fx._row(4, 2, 2, "DEPOSIT", "100"),
    ]
    folder = fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-money-"), events=events)
    assert {r.user_id for r in q.calendar_interest_gap(spark, folder).collect()} == {1}
