"""What the corpus operators share: their input and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accrual.config import run_folder
from accrual.llm.words import release_memory

#: Most rows of a few numbers each that are broadcast, some ten megabytes.
BROADCAST_ROWS = 500_000
#: Whole texts sent to a Python worker at once, some megabytes.
TEXTS_AT_ONCE = 1000


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents: a null text is empty, a row without an id is left
    out, and other columns are dropped, whatever their names."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).where(F.col("doc_id").isNotNull())


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps scan the files instead of repeating the work, and a lost executor costs no more
    than the tasks it ran.
    """
    path = run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside sends at most ``TEXTS_AT_ONCE`` rows to a Python worker at once; the session's
    own setting holds again afterwards. Whole texts are long, and both sides keep a batch in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = spark.conf.get(name)
    if not 0 < int(own) <= TEXTS_AT_ONCE:
        spark.conf.set(name, TEXTS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(name, own)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows from the driver, one at least. It travels as Arrow data: from a list of tuples Spark would
    start more Python workers on every executor, which stay for a while."""
    columns = [pa.array(c) for c in zip(*rows, strict=True)]
    return spark.createDataFrame(pa.table(columns, names=StructType.fromDDL(schema).names), schema)


def join_rows(docs: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents with narrow ``rows`` by ``doc_id``.

    Up to ``BROADCAST_ROWS`` rows, counted first, are sent to the texts, which then stay where they
    are; more are joined by a shuffle. ``rows`` is read twice.
    """
    small = rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(rows) if small else rows, "doc_id", how)


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` for ``mapInArrow``, with its memory given back at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run
