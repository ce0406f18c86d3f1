"""Streaming reads of the raw change-record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Files per micro-batch unless the caller says otherwise: a stream started over
# a folder that already holds a large backlog works through it in bounded
# batches instead of one batch of everything.
DEFAULT_FILES_PER_TRIGGER = 1000


def change_record_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream of raw records.

    A streaming source needs its schema up front; callers usually take it from
    a batch read of an existing file. file_pattern limits the files picked up
    (a glob on the file name); max_files_per_trigger bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
