"""Statements, liabilities, account shares and nightly accuracy. All rows are made up for the tests."""

import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from accrual.operators.ingest import clean_events
from accrual.operators.statements import busy_wallets, transaction_statement, wallet_spans
from accrual.plans import queries as q
from tests import fixtures as fx


def _records(n: int, landed_late: bool):
    """One wallet with nine tenths of all records, some at the same time, and records out of order."""
    draw = random.Random(7)
    rows = []
    for k in range(n):
        at = datetime(2025, 5, 1, tzinfo=timezone.utc) + timedelta(seconds=draw.randrange(0, 12 * 86_400, 600))
        kind = draw.choice(["DEPOSIT", "DEPOSIT", "REFUND", "WITHDRAWAL"])
        amount = draw.randint(1, 300) * (-1 if kind == "WITHDRAWAL" else 1)
        landed = at + timedelta(hours=draw.choice([0, 0, 1, 30, 200])) if landed_late else at
        user = 1 if draw.random() < 0.9 else draw.randint(2, 9)
        rows.append((
            at.strftime("%Y-%m-%d %H:%M:%S"), user, draw.choice([None, 10, 20]), str(amount), kind, "INSERT", k, "core_ledger", landed, None,
        ))
    draw.shuffle(rows)
    return [*rows, *rows[:20]]


@pytest.fixture(scope="module")
def folder(spark):
    return fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-statements-"), _records(1500, True), fx.RATE_ROWS)


def test_a_busy_wallet_is_spread_over_tasks(spark, folder):
    events = clean_events(spark.read.parquet(f"{folder}/wallet_cdc.parquet"))
    want = defaultdict(list)
    for r in sorted(events.collect(), key=lambda r: (r.event_time, r.cdc_sequence_num)):
        before = want[r.user_id][-1][3] if want[r.user_id] else 0
        want[r.user_id].append((len(want[r.user_id]) + 1, r.event_time, r.cdc_sequence_num, before + r.amount))
    busy = busy_wallets(wallet_spans(events), range_events=50)
    assert [r.user_id for r in busy.collect()] == [1]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        lines = transaction_statement(events, busy)
        tasks = [sum(1 for r in rows if r.user_id == 1) for rows in lines.rdd.glom().collect()]
        got = defaultdict(list)
        for r in lines.collect():
            got[r.user_id].append((r.line, r.event_time, r.cdc_sequence_num, r.balance))
    finally:
        spark.conf.unset(setting)
    assert {u: sorted(rows) for u, rows in got.items()} == want
    assert max(tasks) < 0.6 * sum(tasks) and sum(t > 0 for t in tasks) > 2


def test_money_leaves_in_the_order_it_came(spark, folder):
    days = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in clean_events(spark.read.parquet(f"{folder}/wallet_cdc.parquet")).collect():
        days[r.user_id][r.event_date][r.amount < 0] += abs(int(r.amount))
    want = defaultdict(lambda: [0, set()])
    for user, moves in days.items():
        came = [d for d in sorted(moves) for _ in range(moves[d][0])]
        left = [d for d in sorted(moves) for _ in range(moves[d][1])]
        for k, day in enumerate(came):
            pair = want[day, max(day, left[k]) if k < len(left) else None]
            pair[0] += 1
            pair[1].add(user)
    got = {(r.in_date, r.out_date): (r.amount, r.wallets) for r in q.money_retention(spark, folder).collect()}
    assert got == {pair: (amount, len(users)) for pair, (amount, users) in want.items()}


def test_liabilities_add_up_to_all_amounts(spark, folder):
    events = q.cdc_ingest(spark, folder).collect()
    rows = sorted(q.daily_wallet_liabilities(spark, folder).collect())
    assert (rows[-1].date - rows[0].date).days + 1 == len(rows)
    for r in rows:
        assert r.owed + r.overdrawn == pytest.approx(sum(e.amount for e in events if e.event_date <= r.date))
        assert r.wallets == len({e.user_id for e in events if e.event_date <= r.date})


def test_account_shares_add_up_to_the_payout(spark, folder):
    shares = defaultdict(list)
    for r in q.account_interest_split(spark, folder).collect():
        shares[r.user_id, r.date].append(r)
    payouts = q.interest_payouts(spark, folder).collect()
    assert len(payouts) == len(shares) > 0
    for p in payouts:
        own = shares[p.user_id, p.date]
        assert sum(r.account_balance for r in own) == pytest.approx(p.balance)
        assert sum(r.share for r in own) == pytest.approx(1)
        assert sum(r.interest_amount for r in own) == pytest.approx(p.interest_amount)


def test_runs_are_right_when_nothing_lands_late(spark, folder):
    late = q.nightly_run_accuracy(spark, folder).collect()
    assert any(r.users_to_correct for r in late) and any(r.events_seen < r.events for r in late)
    timely = fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-timely-"), _records(300, False), fx.RATE_ROWS)
    # Times are multiples of ten minutes, so no record lands in a day's last minute.
    for r in q.nightly_run_accuracy(spark, timely).collect():
        assert (r.events, r.interest_due, 0) == (r.events_seen, r.interest_paid, r.users_to_correct)
