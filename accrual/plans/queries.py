"""Named queries over a data folder holding the wallet tables.

Each function takes a SparkSession and the folder that holds
``wallet_cdc.parquet``, ``balance_snapshots.parquet`` and
``daily_rates.parquet`` (the inputs as the jobs receive them) and returns a
DataFrame with money as doubles. Queries whose job writes tables write them
under a fresh folder below the session's shared folder (see
accrual.config.shared_folder) and return what they read back.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from accrual.config import DEFAULT_POLICY, materialize, run_folder
from accrual.functions.money import doubles_for_output
from accrual.functions.parsing import parse_event_time
from accrual.operators import approx, calendar, hindsight, profiling, quality, reports, statements
from accrual.operators.accounts import split_interest
from accrual.operators.balances import (
    HISTORY_COLUMNS,
    account_days,
    balance_days,
    negative_balances,
    stable_balances,
    wallet_history,
)
from accrual.operators.balances import account_balances as account_balances_op
from accrual.operators.balances import account_statement as account_statement_op
from accrual.operators.ingest import (
    CLEAN_COLUMNS,
    accepted,
    apply_changes,
    clean_events,
    validate_records,
    quarantined,
    signed_amounts,
    without_replays,
)
from accrual.operators.interest import (
    LEDGER_COLUMNS,
    PAYOUT_COLUMNS,
    event_entries,
    flag_eligibility,
    history_days,
    ledger,
    payouts,
    with_interest,
)
from accrual.operators.liabilities import daily_liabilities
from accrual.operators.rates import rate_calendar, rate_problems
from accrual.operators.retention import money_retention as money_retention_op
from accrual.plans.examples import count_examples
from accrual.plans.rates import load_daily_rates, rate_args
from accrual.sources.cdc import read_cdc
from accrual.sources.tables import replace_table
from accrual.streaming import aggregates as stream_aggs
from accrual.streaming.sources import change_record_stream

CDC_TABLE = "wallet_cdc"
SNAPSHOT_TABLE = "balance_snapshots"
RATES_TABLE = "daily_rates"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _out(df: DataFrame) -> DataFrame:
    return df.select(*doubles_for_output(df.schema))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cdc(spark, table_path(data_dir, CDC_TABLE))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(_raw(spark, data_dir))


def _rates(spark: SparkSession, data_dir: str):
    return rate_args(load_daily_rates(spark, table_path(data_dir, RATES_TABLE)))


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_days(_events(spark, data_dir), DEFAULT_POLICY.outflow_types)


def _payouts(spark: SparkSession, data_dir: str, with_rates: bool = True) -> DataFrame:
    table, rows = _rates(spark, data_dir) if with_rates else (None, None)
    return payouts(_days(spark, data_dir), table, DEFAULT_POLICY, rows)


def _ledger(spark: SparkSession, data_dir: str, typed: bool = False, with_rates: bool = True) -> DataFrame:
    return ledger(_events(spark, data_dir), _payouts(spark, data_dir, with_rates), typed=typed)


# Ingestion and validation ----------------------------------------------------


def cdc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events: parsed time and amount, required columns, unusable rows dropped."""
    return clean_events(_raw(spark, data_dir), DoubleType()).select(*CLEAN_COLUMNS)


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw records with their reasons; valid ones are written as clean events."""
    raw = _raw(spark, data_dir)
    out = run_folder(spark, "cdc-quarantine")
    replace_table(accepted(raw), f"{out}/clean_events", "event_date", rebalance=True)
    replace_table(quarantined(raw), f"{out}/quarantine", None)
    return spark.read.parquet(f"{out}/quarantine")


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_metrics(validate_records(_raw(spark, data_dir)))


def signed_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(signed_amounts(_events(spark, data_dir)).select(*CLEAN_COLUMNS))


def cdc_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(apply_changes(_events(spark, data_dir)))


# Balances ----------------------------------------------------------------------


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many end-of-day balances and users the history holds.

    Only a user's first row has no previous row, so users are counted without a distinct aggregate.
    """
    return _days(spark, data_dir).agg(
        F.count("*").alias("history_rows"), F.count_if(F.col("prev_outflow").isNull()).alias("users")
    )


def replay_free_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(wallet_history(without_replays(_events(spark, data_dir))))


def signed_wallet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(wallet_history(signed_amounts(_events(spark, data_dir))))


def stable_balances_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(stable_balances(wallet_history(_events(spark, data_dir)), DEFAULT_POLICY.threshold))


def negative_balances_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(negative_balances(wallet_history(_events(spark, data_dir))))


def wallet_state_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-05-31") -> DataFrame:
    return _out(reports.wallet_state_as_of(_events(spark, data_dir), as_of))


def late_arrivals(spark: SparkSession, data_dir: str, cutoff: str = "2025-05-20 00:00:00") -> DataFrame:
    """Users whose events landed after the last run's cutoff, and from which day."""
    events = clean_events(_raw(spark, data_dir), extra_columns=("ingested_at",))
    return reports.late_arrivals(events, cutoff)


def late_event_corrections(spark: SparkSession, data_dir: str, cutoff: str = "2025-05-20 00:00:00") -> DataFrame:
    """History rows and payouts that events landing after ``cutoff`` change, to publish as corrections.

    For each user with a late event (see late_arrivals), every history row
    from the first affected day on, with its balance and payout (NULL when it
    does not pay). Balance days are aggregated and windowed for all users
    first and only then joined to the late users, so no raw event is shuffled
    by user and a very active wallet cannot overload one task.
    """
    events = clean_events(_raw(spark, data_dir), extra_columns=("ingested_at",))
    late = reports.late_arrivals(events, cutoff).select("user_id", "first_affected_date")
    table, rows = _rates(spark, data_dir)
    rated = with_interest(balance_days(events), table, DEFAULT_POLICY, rows)
    changed = rated.join(late, "user_id").where(F.col("date") >= F.col("first_affected_date"))
    return _out(
        changed.select(
            "user_id",
            "date",
            "balance",
            F.when(F.col("eligible"), F.col("interest")).alias("interest_amount"),
        )
    )


def transaction_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wallet movement in time order with the balance right after it."""
    events = _events(spark, data_dir)
    busy = statements.busy_wallets(materialize(spark, statements.wallet_spans(events)))
    return _out(statements.transaction_statement(events, busy))


def daily_wallet_liabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all wallets together are owed at the end of each calendar day, idle ones included."""
    return _out(daily_liabilities(_days(spark, data_dir)))


def money_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the money that came in on each day left the wallets again."""
    return _out(money_retention_op(_events(spark, data_dir)))


def approx_balance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(approx.approx_balance_distribution(wallet_history(_events(spark, data_dir)), DEFAULT_POLICY.threshold))


# Rates -------------------------------------------------------------------------


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rates (date, rate); empty when there is no usable rate table."""
    table, _ = _rates(spark, data_dir)
    if table is None:
        return spark.createDataFrame([], "date date, rate double")
    return _out(table)


def rate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(data_dir, RATES_TABLE))
    return rate_problems(raw)


def rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate in force on every day from the first to the last clean event date."""
    events = _events(spark, data_dir)
    period = events.agg(F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
    table, rows = _rates(spark, data_dir)
    cal = rate_calendar(period, table, DEFAULT_POLICY.default_rate, rows)
    return _out(cal.select("date", "rate", F.col("rate_is_default").alias("is_default")))


# Interest and the ledger ------------------------------------------------------


def flat_rate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events plus payouts at the flat rate, without a rate table; nothing is written."""
    return _out(_ledger(spark, data_dir, with_rates=False))


def interest_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(_payouts(spark, data_dir).select(*PAYOUT_COLUMNS))


def eligibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.eligibility_report(flag_eligibility(_days(spark, data_dir), DEFAULT_POLICY)))


def typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(_ledger(spark, data_dir, typed=True))


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(_ledger(spark, data_dir).where(F.col("interest_amount") > F.lit(100)))


def ledger_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any n ledger rows. Event rows do, and reading stops once n are found; payouts are computed only
    when there are fewer events."""
    events = event_entries(_events(spark, data_dir)).select(*LEDGER_COLUMNS).limit(n)
    return _out(events if events.count() == n else _ledger(spark, data_dir).limit(n))


def daily_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.daily_ledger_totals(_rated_days(spark, data_dir)))


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.ledger_totals(_rated_days(spark, data_dir)))


def monthly_user_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.monthly_user_interest(_payouts(spark, data_dir)))


def top_interest_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.top_interest_earners(_payouts(spark, data_dir)))


def _rated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    table, rows = _rates(spark, data_dir)
    return with_interest(_days(spark, data_dir), table, DEFAULT_POLICY, rows)


def wallet_daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.wallet_daily_statement(_rated_days(spark, data_dir)))


def interest_withheld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month: interest that balances above the threshold missed because of an outflow."""
    return _out(reports.interest_withheld(_rated_days(spark, data_dir)))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day balance per account within each wallet."""
    return _out(account_balances_op(_events(spark, data_dir)))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and active day: opening, net and closing balance and event count."""
    return _out(account_statement_op(_events(spark, data_dir)))


def account_interest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interest payout shared out to the wallet's accounts by that day's balances."""
    return _out(split_interest(_payouts(spark, data_dir), account_days(_events(spark, data_dir))))


def nightly_run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: what the 23:59 run missed, paid and should have paid, and how many users need a correction."""
    events = clean_events(_raw(spark, data_dir), extra_columns=("ingested_at",))
    table, rows = _rates(spark, data_dir)
    return _out(hindsight.nightly_accuracy(events, table, DEFAULT_POLICY, rows))


def wallet_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.wallet_activity_summary(_rated_days(spark, data_dir)))


def busiest_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.busiest_wallets(_events(spark, data_dir)))


def unsigned_outflows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(reports.unsigned_outflows_by_source(_events(spark, data_dir)))


# Calendar-day interest ---------------------------------------------------------


def _last_day(days: DataFrame):
    return days.select(F.max("date")).scalar()


def calendar_interest(spark: SparkSession, data_dir: str, end_date: str | None = None) -> DataFrame:
    days = materialize(spark, _days(spark, data_dir))
    end = end_date if end_date else _last_day(days)
    table, rows = _rates(spark, data_dir)
    spans = calendar.balance_spans(days, end)
    return _out(calendar.calendar_payouts(spans, table, DEFAULT_POLICY, rows))


def calendar_interest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: calendar-day interest minus active-day interest, from per-span sums.

    Both rules, the period bounds and the end date read the same balance days,
    which are therefore computed once and checkpointed. The period bounds are
    one row; its length decides whether the rate calendar is broadcast.
    """
    days = materialize(spark, _days(spark, data_dir))
    table, rows = _rates(spark, data_dir)
    bounds = days.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day")).first()
    if bounds["first_day"] is None:
        return spark.createDataFrame([], "user_id bigint, row_interest double, calendar_interest double, difference double")
    period_days = (bounds["last_day"] - bounds["first_day"]).days + 1
    period = spark.createDataFrame([(bounds["first_day"], bounds["last_day"])], "first_day date, last_day date")
    cal = rate_calendar(period, table, DEFAULT_POLICY.default_rate, rows)
    spans = calendar.balance_spans(days, F.lit(bounds["last_day"]))
    cal_totals = calendar.calendar_totals(spans, cal, DEFAULT_POLICY, period_days)
    row_totals = payouts(days, table, DEFAULT_POLICY, rows).groupBy("user_id").agg(
        F.sum("interest_amount").alias("interest")
    )
    both = row_totals.select("user_id", F.col("interest").alias("r"), F.lit(None).alias("c")).unionByName(
        cal_totals.select("user_id", F.lit(None).alias("r"), F.col("interest").alias("c"))
    )
    zero = F.lit(0)
    summed = both.groupBy("user_id").agg(
        F.coalesce(F.sum("r"), zero).alias("row_interest"), F.coalesce(F.sum("c"), zero).alias("calendar_interest")
    )
    return _out(summed.withColumn("difference", F.col("calendar_interest") - F.col("row_interest")))


# Approximate monitoring --------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_events(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _out(approx.approx_amount_quantiles(_events(spark, data_dir)))


# Profiling of the raw feed -----------------------------------------------------


def profile_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.head(_raw(spark, data_dir), 5)


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.row_count(_raw(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_nulls(_raw(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_schema(_raw(spark, data_dir))


def profile_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(_raw(spark, data_dir), "transaction_type")


def profile_cdc_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(_raw(spark, data_dir), "cdc_operation")


def profile_source_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(_raw(spark, data_dir), "source_system")


def profile_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.daily_volume(_raw(spark, data_dir))


def profile_source_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.source_daily_volume(_raw(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_records(_raw(spark, data_dir))


# Incremental processing --------------------------------------------------------



# Streaming -----------------------------------------------------------------------


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change-record table read as a stream of files.

    A table stored as a folder is streamed as it is; a single-file table is
    streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, CDC_TABLE)
    schema = spark.read.parquet(path).schema
    if "://" not in path and os.path.isfile(path):
        return change_record_stream(spark, os.path.dirname(path), schema, file_pattern=os.path.basename(path))
    return change_record_stream(spark, path, schema)


def streaming_wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user balance kept by a streaming aggregation; current rows once all input is in."""
    root = run_folder(spark, "streaming-wallet-balances")
    updates = stream_aggs.wallet_balances(_record_stream(spark, data_dir))
    stream_aggs.start_changelog(updates, f"{root}/changelog", f"{root}/_checkpoint").awaitTermination()
    return _out(stream_aggs.current_rows(spark, f"{root}/changelog", "user_id", updates.schema))


def streaming_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and sum per event day; current rows once all input is in."""
    root = run_folder(spark, "streaming-daily-volume")
    updates = stream_aggs.daily_volume(_record_stream(spark, data_dir))
    stream_aggs.start_changelog(updates, f"{root}/changelog", f"{root}/_checkpoint").awaitTermination()
    return _out(stream_aggs.current_rows(spark, f"{root}/changelog", "event_date", updates.schema))
