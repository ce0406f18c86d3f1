"""Small wallet tables built by the tests, with hand-worked expected values.

All rows are made up for the tests. Times are in May 2025, UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

RAW_SCHEMA = (
    "event_time string, user_id bigint, account_id bigint, amount string, transaction_type string, "
    "cdc_operation string, cdc_sequence_num bigint, source_system string, ingested_at timestamp, memo string"
)

_LANDED = datetime(2025, 6, 1, tzinfo=timezone.utc)


def _row(seq, day, user, ttype, amount, op="INSERT", time="10:00:00", source="core_ledger"):
    return (f"2025-05-{day:02d} {time}", user, user * 10, amount, ttype, op, seq, source, _LANDED, None)


# (user, day, type, amount): the balance rules in miniature. Expected end-of-day
# balance and flat-rate interest are listed in EXPECTED_HISTORY.
EDGE_EVENTS = [
    _row(1, 1, 1, "DEPOSIT", "200.00"),
    _row(2, 2, 1, "WITHDRAWAL", "-50.00"),
    _row(3, 5, 1, "DEPOSIT", "10.00"),
    _row(4, 6, 1, "DEPOSIT", "40.00"),
    _row(5, 1, 2, "DEPOSIT", "100.00"),
    _row(6, 2, 2, "DEPOSIT", "0.01"),
    _row(7, 1, 3, "DEPOSIT", "500.00"),
    _row(8, 1, 3, "TRANSFER_OUT", "-100.00", time="11:00:00"),
    _row(9, 2, 3, None, "-50.00"),
    _row(10, 3, 3, "withdrawal", "-50.00"),
    _row(11, 4, 3, "DEPOSIT", "0.00"),
    _row(12, 1, 4, "DEPOSIT", "80.00"),
    _row(12, 1, 4, "DEPOSIT", "80.00"),
    _row(13, 1, 4, "DEPOSIT", "80.00", op="DELETE"),
    _row(14, 1, 5, "DEPOSIT", "90.00"),
    _row(15, 2, 5, "WITHDRAWAL", "20.00", source="partner_api"),
]

# Rows ingestion must drop: a bad time, no time, no user, and three bad amounts.
DROPPED_EVENTS = [
    ("not-a-time", 6, 60, "10.00", "DEPOSIT", "INSERT", 100, "web_portal", _LANDED, None),
    (None, 6, 60, "10.00", "DEPOSIT", "INSERT", 101, "web_portal", _LANDED, None),
    ("2025-05-01 10:00:00", None, 60, "10.00", "DEPOSIT", "INSERT", 102, "web_portal", _LANDED, None),
    ("2025-05-01 10:00:00", 6, 60, "n/a", "DEPOSIT", "INSERT", 103, "web_portal", _LANDED, None),
    ("2025-05-01 10:00:00", 6, 60, None, "DEPOSIT", "INSERT", 104, "web_portal", _LANDED, None),
    ("2025-05-01 10:00:00", 6, 60, "NaN", "DEPOSIT", "INSERT", 105, "web_portal", _LANDED, None),
]

# (user, day) -> (balance, flat-rate interest or None, stable)
EXPECTED_HISTORY = {
    (1, 1): (200.00, 0.2, False),
    (1, 2): (150.00, 0.15, True),
    (1, 5): (160.00, None, False),
    (1, 6): (200.00, 0.2, True),
    (2, 1): (100.00, None, False),
    (2, 2): (100.01, 0.10001, True),
    (3, 1): (400.00, 0.4, False),
    (3, 2): (350.00, None, False),
    (3, 3): (300.00, 0.3, True),
    (3, 4): (300.00, 0.3, True),
    (4, 1): (240.00, 0.24, True),
    (5, 1): (90.00, None, False),
    (5, 2): (110.00, 0.11, True),
}

# Rates: only the first row is usable.
RATE_ROWS = [
    ("2025-05-01", "0.002", _LANDED),
    ("bad", "0.5", _LANDED),
    ("2025-05-02", None, _LANDED),
]

RATES_SCHEMA = "date string, rate string, published_at timestamp"
SNAPSHOT_SCHEMA = "user_id bigint, date date, balance double"


def write_tables(spark, folder: str, events=None, rates=None, snapshots=None) -> str:
    """Write the given rows as the wallet tables under ``folder`` and return it."""
    spark.createDataFrame(events if events is not None else EDGE_EVENTS + DROPPED_EVENTS, RAW_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/wallet_cdc.parquet")
    if rates is not None:
        spark.createDataFrame(rates, RATES_SCHEMA).coalesce(1).write.parquet(f"{folder}/daily_rates.parquet")
    if snapshots is not None:
        spark.createDataFrame(snapshots, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/balance_snapshots.parquet"
        )
    return folder
