"""Jobs that write: reruns are idempotent, stops resume, incremental runs equal full runs."""

import tempfile
import uuid
from datetime import date

import pytest
from accrual.plans import queries as q
from tests import fixtures as fx
from tests.conftest import bag


@pytest.fixture(scope="module")
def rated_dir(spark):
    return fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-jobs-"), rates=fx.RATE_ROWS)


def _contents(spark, store):
    return bag(store.read_history(spark).collect()), bag(store.read_ledger(spark).collect())


def test_state_as_of_matches_the_last_history_row(spark, rated_dir):
    state = {r.user_id: r for r in q.wallet_state_as_of(spark, rated_dir, "2025-05-04").collect()}
    assert (state[1].last_date, state[1].balance, state[1].last_day_outflow) == (date(2025, 5, 2), 150.0, True)
    assert (state[3].last_date, state[3].balance, state[3].last_day_outflow) == (date(2025, 5, 4), 300.0, False)
    assert set(state) == {1, 2, 3, 4, 5}


def _interest_by_key(rows):
    return {(r.user_id, r.date.day): (r.balance, r.interest_amount) for r in rows}
