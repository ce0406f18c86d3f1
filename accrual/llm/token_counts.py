"""Token counts of whole texts, without keeping their ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.common import texts
from accrual.llm.tokens import ENCODED_BYTES, counter
from accrual.llm.words import slices

#: Longer texts don't fit the usual context of 512 tokens.
TOKEN_LIMIT = 512


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the path of a ``tokenizers`` file that every executor can open. Texts go
    through the library in batches of about equal bytes, long ones cut at white space; only
    lengths come back. A null or empty text has 0 tokens. A repeated row is counted again.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary)
        for batch in batches:
            column = batch.column("text")
            counts: list[int] = []
            for first, last in slices(column, ENCODED_BYTES):
                counts += count(column.slice(first, last - first))
            sizes = pc.binary_length(column).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = texts(docs).mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
