"""The balance, eligibility and ledger rules on hand-worked rows."""

import tempfile
from datetime import date

import pytest

from accrual.operators.balances import wallet_history
from accrual.operators.interest import history_days, ledger, payouts
from accrual.plans import queries as q
from tests import fixtures as fx


@pytest.fixture(scope="module")
def flat_dir(spark):
    return fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-flat-"))


@pytest.fixture(scope="module")
def rated_dir(spark):
    return fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-rated-"), rates=fx.RATE_ROWS)


def test_ingest_keeps_replays_deletes_and_odd_types_and_drops_unusable_rows(spark, flat_dir):
    rows = q.cdc_ingest(spark, flat_dir).collect()
    assert len(rows) == 16
    assert sorted(r.cdc_sequence_num for r in rows if r.user_id == 4) == [12, 12, 13]
    assert {r.transaction_type for r in rows if r.user_id == 3} == {"DEPOSIT", "TRANSFER_OUT", None, "withdrawal"}
    assert all(r.event_date == r.event_time.date() for r in rows)


def test_flat_rate_ledger_totals(spark, flat_dir):
    rows = q.flat_rate_ledger(spark, flat_dir).collect()
    assert len(rows) == 25
    typed = q.typed_ledger(spark, flat_dir).collect()
    paid = {(r.user_id, r.date.day): r.interest_amount for r in typed if r.entry_type == "interest"}
    expected = {k: v[1] for k, v in fx.EXPECTED_HISTORY.items() if v[1] is not None}
    assert paid == pytest.approx(expected, rel=1e-12)
    assert sum(paid.values()) == pytest.approx(2.00001, rel=1e-12)


def test_published_rate_replaces_the_flat_rate_on_its_day_only(spark, rated_dir):
    paid = {(r.user_id, r.date.day): r for r in q.interest_payouts(spark, rated_dir).collect()}
    assert paid[(1, 1)].interest_amount == pytest.approx(0.4)
    assert paid[(1, 1)].rate_is_default is False
    assert paid[(1, 2)].interest_amount == pytest.approx(0.15)
    assert paid[(1, 2)].rate_is_default is True


def test_stable_balances(spark, flat_dir):
    got = {(r.user_id, r.date.day) for r in q.stable_balances_query(spark, flat_dir).collect()}
    assert got == {k for k, v in fx.EXPECTED_HISTORY.items() if v[2]}


def test_eligibility_report_explains_each_row(spark, flat_dir):
    rows = {(r.user_id, r.date.day): r for r in q.eligibility_report(spark, flat_dir).collect()}
    assert rows[(1, 1)].prev_outflow is None and rows[(1, 1)].eligible
    assert rows[(1, 2)].has_outflow and rows[(1, 2)].eligible
    assert rows[(1, 5)].prev_outflow and not rows[(1, 5)].eligible
    assert not rows[(2, 1)].above_threshold
    assert rows[(3, 3)].prev_outflow is False


def test_conflicting_rates_fail_naming_the_date(spark):
    folder = fx.write_tables(
        spark,
        tempfile.mkdtemp(prefix="accrual-conflict-"),
        rates=[("2025-05-01", "0.002", None), ("2025-05-01", "0.003", None), ("2025-05-02", "4.6E-4", None),
               ("2025-05-02", "0.00046", None)],
    )
    with pytest.raises(ValueError, match="2025-05-01"):
        q.interest_payouts(spark, folder).collect()


def test_equal_rates_written_differently_collapse(spark):
    folder = fx.write_tables(
        spark,
        tempfile.mkdtemp(prefix="accrual-equal-"),
        rates=[("2025-05-02", "4.6E-4", None), ("2025-05-02", "0.00046", None)],
    )
    rows = q.daily_rates(spark, folder).collect()
    assert [(r.date, r.rate) for r in rows] == [(date(2025, 5, 2), pytest.approx(0.00046))]


def test_missing_rate_table_means_flat_rate(spark, flat_dir):
    assert q.daily_rates(spark, flat_dir).count() == 0
    schedule = q.rate_schedule(spark, flat_dir).collect()
    assert len(schedule) == 6 and all(r.is_default and r.rate == 0.001 for r in schedule)


def test_rate_table_without_rate_column_means_flat_rate(spark):
    folder = tempfile.mkdtemp(prefix="accrual-norate-")
    fx.write_tables(spark, folder)
    spark.createDataFrame([("2025-05-01", "x")], "date string, other string").write.parquet(
        f"{folder}/daily_rates.parquet"
    )
    assert q.daily_rates(spark, folder).count() == 0


def test_signed_history_makes_unsigned_withdrawals_reduce_the_balance(spark):
    events = [fx._row(1, 1, 7, "DEPOSIT", "200"), fx._row(2, 2, 7, "WITHDRAWAL", "50"),
              fx._row(3, 1, 8, "DEPOSIT", "200"), fx._row(4, 2, 8, "WITHDRAWAL", "-50")]
    folder = fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-signed-"), events=events)
    got = {(r.user_id, r.date.day): r.balance for r in q.signed_wallet_history(spark, folder).collect()}
    assert got == {(7, 1): 200.0, (7, 2): 150.0, (8, 1): 200.0, (8, 2): 150.0}
    once = q.signed_amounts_query(spark, folder)
    assert sorted(r.amount for r in once.collect()) == [-50.0, -50.0, 200.0, 200.0]


def test_quality_metrics_count_every_reason(spark, flat_dir):
    got = {r.metric: r.rows for r in q.quality_metrics(spark, flat_dir).collect()}
    # Edge rows: one NULL type and one lower-case type are rejected for their type.
    assert got == {
        "rows_read": 22, "rows_valid": 14, "rows_rejected": 8, "bad_event_time": 2,
        "missing_user_id": 1, "bad_amount": 3, "bad_transaction_type": 2,
    }


def test_calendar_interest_matches_a_day_by_day_walk(spark, flat_dir):
    got = {(r.user_id, r.date.day): r.interest_amount for r in q.calendar_interest(spark, flat_dir).collect()}
    # Walk every calendar day from each user's first day to the last event day (May 6).
    net = {}
    outflow_days = set()
    for r in fx.EDGE_EVENTS:
        day, user, ttype, amount = int(r[0][8:10]), r[1], r[4], float(r[3])
        net[(user, day)] = net.get((user, day), 0.0) + amount
        if ttype in ("WITHDRAWAL", "TRANSFER_OUT"):
            outflow_days.add((user, day))
    expected = {}
    for user in {u for u, _ in net}:
        first = min(d for u, d in net if u == user)
        balance = 0.0
        for day in range(first, 7):
            balance += net.get((user, day), 0.0)
            blocked = day > first and (user, day - 1) in outflow_days
            if round(balance, 2) > 100 and not blocked:
                expected[(user, day)] = balance * 0.001
    assert got == pytest.approx(expected, rel=1e-9)
    gap = {r.user_id: r for r in q.calendar_interest_gap(spark, flat_dir).collect()}
    for user, row in gap.items():
        cal = sum(v for (u, _), v in expected.items() if u == user)
        assert row.calendar_interest == pytest.approx(cal, rel=1e-9)
        assert row.difference == pytest.approx(row.calendar_interest - row.row_interest, rel=1e-9)


def test_time_and_amount_text_rules(spark):
    from accrual.functions.parsing import parse_amount, parse_event_time, utc_date

    # Made-up feed values covering each accepted and rejected layout.
    times = ["2025-05-01T23:30:00-02:00", "2025-05-01 10:00:00", "2025-05-01T10:00:00.123456Z",
             "2025-02-30 12:00:00", "2025-05-01T10:00:00.1234567Z", "31/03/2025 09:15", "2025-05-01 24:00:00", ""]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [(r.d, r.ts is not None) for r in df.select(
        parse_event_time("t").alias("ts"), utc_date(parse_event_time("t")).alias("d")).collect()]
    assert got[0] == (date(2025, 5, 2), True)
    assert got[1] == (date(2025, 5, 1), True)
    assert got[2] == (date(2025, 5, 1), True)
    assert [ok for _, ok in got[3:]] == [False] * 5
    amounts = ["12345e-2", " 12.60 ", "-5", "1,250.00", "12.50 EUR", "--5", "NaN", "", "10.123"]
    df = spark.createDataFrame([(a,) for a in amounts], "a string")
    got = [r.v for r in df.select(parse_amount("a").cast("string").alias("v")).collect()]
    assert [None if v is None else float(v) for v in got] == [123.45, 12.6, -5.0, None, None, None, None, None, 10.123]


def test_apply_changes_takes_the_last_record_of_each_transaction(spark):
    events = [
        fx._row(1, 1, 9, "DEPOSIT", "100.00"),
        fx._row(2, 1, 9, "DEPOSIT", "120.00", op="UPDATE"),
        fx._row(3, 2, 9, "DEPOSIT", "50.00"),
        fx._row(4, 2, 9, "DEPOSIT", "50.00", op="DELETE"),
        fx._row(4, 2, 9, "DEPOSIT", "50.00", op="DELETE"),
        fx._row(5, 3, 9, "WITHDRAWAL", "-10.00"),
    ]
    # Two separate deposits that happen to share time, user, account and type.
    events += [fx._row(6, 4, 9, "DEPOSIT", "30.00"), fx._row(7, 4, 9, "DEPOSIT", "30.00"),
               fx._row(8, 4, 9, "DEPOSIT", "35.00", op="UPDATE")]
    folder = fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-changes-"), events=events)
    got = q.cdc_apply_changes(spark, folder).collect()
    rows = {r.event_date.day: r for r in got if r.event_date.day != 4}
    assert set(rows) == {1, 3}
    assert rows[1].amount == 120.0 and rows[1].cdc_operation == "UPDATE" and rows[1].first_sequence_num == 1
    assert rows[1].records == 2
    assert rows[3].amount == -10.0
    fourth = sorted((r.first_sequence_num, r.amount) for r in got if r.event_date.day == 4)
    assert fourth == [(6, 30.0), (7, 35.0)]


def test_top_k_reports_rank_ties_by_user(spark, flat_dir):
    busiest = q.busiest_wallets(spark, flat_dir).collect()
    assert [(r.rank, r.user_id, r.events) for r in busiest][:3] == [(1, 3, 5), (2, 1, 4), (3, 4, 3)]
    assert sum(r.share for r in busiest) == pytest.approx(1.0)
    top = q.top_interest_earners(spark, flat_dir).collect()
    assert [r.user_id for r in top] == [3, 1, 4, 5, 2]


def test_value_counts_and_table_counts(spark, flat_dir):
    from accrual.operators.profiling import value_counts
    from accrual.operators.reports import table_row_counts

    raw = spark.read.parquet(f"{flat_dir}/wallet_cdc.parquet")
    kept = {r.transaction_type: r.rows for r in value_counts(raw, "transaction_type").collect()}
    everything = {r.transaction_type: r.rows for r in value_counts(raw, "transaction_type", dropna=False).collect()}
    assert None not in kept and everything[None] == 1
    assert sum(everything.values()) == 22
    counts = {r.table_name: r.rows for r in table_row_counts({"raw": raw, "clean": q.cdc_ingest(spark, flat_dir)}).collect()}
    assert counts == {"raw": 22, "clean": 16}


def test_history_of_events_with_text_dates_and_no_type(spark):
    events = spark.createDataFrame([(4, "2025-05-03", 80.0), (4, "2025-05-04", 45.5), (4, "2025-05-04", -5.5)], "user_id long, event_date string, amount double")
    rows = wallet_history(events).orderBy("date").collect()
    assert [tuple(r) for r in rows] == [(4, date(2025, 5, 3), 80.0), (4, date(2025, 5, 4), 120.0)]


def test_interest_on_a_supplied_history_with_text_dates(spark):
    history = spark.createDataFrame([(4, "2025-05-03", 300.0), (4, "2025-05-04", 300.0)], "user_id long, date string, balance double")
    events = spark.createDataFrame([(4, "2025-05-03", 300.0, "DEPOSIT")], "user_id long, event_date string, amount double, transaction_type string")
    rows = ledger(events, payouts(history_days(history, events), None), typed=True).collect()
    assert sorted((r.entry_type, float(r.interest_amount)) for r in rows) == [("event", 300.0), ("interest", 0.3), ("interest", 0.3)]
