"""Readers and the shared folder."""

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from accrual.config import run_folder, shared_folder
from accrual.functions.parsing import parse_event_time
from accrual.operators.rates import rate_problems
from accrual.plans.rates import load_daily_rates
from accrual.sources.cdc import read_cdc
from tests import fixtures as fx


def test_missing_event_columns_are_named(spark):
    folder = tempfile.mkdtemp(prefix="accrual-cols-")
    spark.createDataFrame([(1, "x")], "user_id bigint, memo string").write.parquet(f"{folder}/cdc")
    with pytest.raises(ValueError, match="event_time, account_id, amount"):
        read_cdc(spark, f"{folder}/cdc")


def test_extra_event_columns_are_ignored(spark):
    from accrual.plans import queries as q

    folder = fx.write_tables(spark, tempfile.mkdtemp(prefix="accrual-extra-"))
    assert q.cdc_ingest(spark, folder).columns[-1] == "event_date"
    assert "memo" not in q.cdc_ingest(spark, folder).columns


def test_missing_or_empty_rate_tables_mean_the_flat_rate(spark):
    assert load_daily_rates(spark, None) is None
    assert load_daily_rates(spark, "") is None
    assert load_daily_rates(spark, "/nonexistent/daily_rates") is None
    empty = tempfile.mkdtemp(prefix="accrual-empty-")
    assert load_daily_rates(spark, empty) is None


def test_run_folders_live_under_the_session_checkpoint_folder(spark):
    root = shared_folder(spark)
    checkpoint = spark.conf.get("spark.checkpoint.dir")
    assert root.startswith("file:" + checkpoint) or root.startswith(checkpoint)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root)
    assert not os.path.exists(a.removeprefix("file:"))


def test_timestamp_columns_keep_their_instants_in_any_session_zone(spark):
    at = datetime(2025, 5, 1, 23, 30, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(at, "2025-05-01 23:30:00")], "stamp timestamp, text string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = rows.select(*[F.unix_micros(parse_event_time(c)) for c in ("stamp", "text")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(micros) == (int(at.timestamp()) * 1_000_000,) * 2


def test_a_rate_out_of_range_is_reported_and_not_raised(spark):
    raw = spark.createDataFrame(
        [("2025-05-01", "1e25"), ("2025-05-01", "0.1"), ("2025-05-02", "1e25"), ("x", "1"), ("2025-05-03", "y")], "date string, rate string"
    )
    found = {(r.date, r.rate, r.reason) for r in rate_problems(raw).collect()}
    assert found == {("2025-05-01", "1e25", "conflict"), ("2025-05-01", "0.1", "conflict"), ("x", "1", "bad_date"), ("2025-05-03", "y", "bad_rate")}
