"""Streaming jobs: files arriving over several runs give the batch result, once."""

import tempfile
from accrual.streaming import aggregates as aggs
from accrual.streaming.sources import change_record_stream
from tests import fixtures as fx


def _deliver(spark, landing, rows, name):
    spark.createDataFrame(rows, fx.RAW_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def _parts():
    rows = fx.EDGE_EVENTS + fx.DROPPED_EVENTS
    return [rows[:7], rows[7:15], rows[15:]]


def _schema(spark):
    return spark.createDataFrame([], fx.RAW_SCHEMA).schema


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_running_balances_stream_equals_batch_totals(spark):
    root = tempfile.mkdtemp(prefix="accrual-balances-")
    landing = f"{root}/landing"
    for i, part in enumerate(_parts()):
        _deliver(spark, landing, part, f"batch-{i}")
        updates = aggs.wallet_balances(change_record_stream(spark, f"{landing}/*", _schema(spark)))
        _run(aggs.start_changelog(updates, f"{root}/changelog", f"{root}/checkpoint"))
    got = {r.user_id: (float(r.balance), r.events) for r in aggs.current_rows(spark, f"{root}/changelog", "user_id").collect()}
    assert got == {1: (200.0, 4), 2: (100.01, 2), 3: (300.0, 5), 4: (240.0, 3), 5: (110.0, 2)}
