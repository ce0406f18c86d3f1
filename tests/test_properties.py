"""Properties of the rules: input order does not matter, and the two plan shapes agree."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from accrual.config import DEFAULT_POLICY
from accrual.operators.balances import balance_days, wallet_history
from accrual.operators.ingest import clean_events
from accrual.operators.interest import flag_eligibility, history_days, ledger, payouts
from tests import fixtures as fx
from tests.conftest import bag

TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER_OUT", "TRANSFER_IN", None, "withdrawal"]


def _events(spark, rows):
    return clean_events(spark.createDataFrame(rows, fx.RAW_SCHEMA))


# Made-up wallets: a few users, a week of days, amounts in cents with both signs.
wallet_rows = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(1, 7),
        st.sampled_from(TYPES),
        st.integers(-30000, 30000),
    ),
    min_size=1,
    max_size=25,
)


def _raw(rows):
    return [fx._row(i, day, user, ttype, f"{cents / 100:.2f}") for i, (user, day, ttype, cents) in enumerate(rows)]


@settings(max_examples=12, deadline=None)
@given(wallet_rows, st.randoms(use_true_random=False))
def test_results_do_not_depend_on_input_order(spark, rows, rnd):
    raw = _raw(rows)
    shuffled = list(raw)
    rnd.shuffle(shuffled)
    a, b = _events(spark, raw), _events(spark, shuffled)
    assert bag(wallet_history(a).collect()) == bag(wallet_history(b).collect())
    days_a, days_b = balance_days(a), balance_days(b)
    assert bag(ledger(a, payouts(days_a, None)).collect()) == bag(ledger(b, payouts(days_b, None)).collect())


@settings(max_examples=12, deadline=None)
@given(wallet_rows)
def test_last_balance_is_the_sum_of_amounts_and_the_ledger_counts_add_up(spark, rows):
    events = _events(spark, _raw(rows))
    history = wallet_history(events).collect()
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in history if r.user_id == user), key=lambda r: r.date)
        total = sum(c for u, _, _, c in rows if u == user) / 100
        assert float(mine[-1].balance) == round(total, 2)
    days = balance_days(events)
    paid = payouts(days, None)
    assert ledger(events, paid).count() == events.count() + paid.count()


@settings(max_examples=10, deadline=None)
@given(wallet_rows)
def test_supplied_history_form_agrees_with_the_fused_form(spark, rows):
    events = _events(spark, _raw(rows))
    fused = flag_eligibility(balance_days(events), DEFAULT_POLICY).select("user_id", "date", "eligible")
    supplied = history_days(wallet_history(events), events, DEFAULT_POLICY)
    joined = flag_eligibility(supplied, DEFAULT_POLICY).select("user_id", "date", "eligible")
    assert bag(fused.collect()) == bag(joined.collect())
