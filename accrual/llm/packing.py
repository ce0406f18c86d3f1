"""Packing of tokenised documents into as few fixed-size training sequences as possible.

How the lengths go together is decided from their histogram, which has one row for each length up
to the capacity however many documents there are. Spark then numbers the pieces of each length and
looks up the place of each number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.llm.common import small_table, store, text_batches, texts
from accrual.llm.tokens import ENCODED_BYTES, encoder
from accrual.llm.words import slices

CAPACITY = 4096
#: Pieces of one length are numbered in groups of about this share of all pieces.
GROUP_SHARE = 1 / 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encode_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, ended by ``end_id``, into pieces of at most ``capacity`` ids.

    Per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers. An empty text is one
    piece that holds the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        step = 4 * capacity
        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc_id").to_pylist()
            for first, last in slices(column, ENCODED_BYTES):
                rows = []
                encoded = encode(column.slice(first, last - first))
                for doc_id, tokens in zip(ids[first:last], encoded, strict=True):
                    tokens += end
                    for k, at in enumerate(range(0, len(tokens), step)):
                        part = tokens[at : at + step]
                        rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return texts(docs).mapInArrow(pieces, PIECES)


_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def plan_sequences(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length into sequences.

    Lengths above a third of the capacity fit at most twice into a sequence: from the longest down,
    each is matched with the longest that still fits beside it. The others, from the longest down,
    go where they leave the smallest gap.

    Returns runs of equal placements: the ``n`` pieces of ``length`` numbered from ``first`` fill
    sequences from ``sequence`` on, ``each`` of them in every one, starting at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: sequences that have it, as (first, how many)
    sizes: list[int] = []  # the gaps in use, ascending
    sequences = 0

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, used[length], n, sequence, each, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        n = left[length]
        at = bisect_left(large, capacity - length + 1) - 1
        if at < 0:
            put(length, n, sequences, 1, 0)
            leave(capacity - length, sequences, n)
            sequences += n
        elif (other := large[at]) == length:
            put(length, n - n % 2, sequences, 2, 0)
            leave(capacity - 2 * length, sequences, n // 2)
            sequences += n // 2
            if n % 2:
                large_rest = [x for x in large[:at] if x <= capacity - length]
                if large_rest:
                    put(length, 1, sequences, 1, 0)
                    put(large_rest[-1], 1, sequences, 1, length)
                    leave(capacity - length - large_rest[-1], sequences, 1)
                else:
                    put(length, 1, sequences, 1, 0)
                    leave(capacity - length, sequences, 1)
                sequences += 1
        else:
            n = min(n, left[other])
            put(length, n, sequences, 1, 0)
            put(other, n, sequences, 1, length)
            leave(capacity - length - other, sequences, n)
            sequences += n
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = capacity // length
                new = -(-left[length] // each)
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = min(gap // length, left[length])
            full = min(n, left[length] // each)
            put(length, full * each, first, each, capacity - gap)
            leave(gap - each * length, first, full)
            leave(gap, first + full, n - full)
    return pd.DataFrame(runs, columns=["length", "first", "n", "sequence", "each", "offset"])


def number_by_length(pieces: DataFrame, counts: Mapping[int, int], order: list[str]) -> Column:
    """``pieces`` with ``number``: from 0 within each length, in a fixed order.

    Frequent lengths are numbered in several groups, so that no task gets them whole.
    """
    total = sum(counts.values())
    groups = {n: max(1, round(c / total / GROUP_SHARE)) for n, c in counts.items()}
    split = F.broadcast(small_table(pieces.sparkSession, list(groups.items()), "length long, groups int"))
    dealt = pieces.join(split, "length").withColumn(
        "group", F.pmod(F.xxhash64(*order), F.col("groups"))
    )
    before = dealt.groupBy("length", "group").count().withColumn(
        "before",
        F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count"),
    )
    within = Window.partitionBy("length", "group").orderBy(*order)
    return (
        dealt.withColumn("within", F.row_number().over(within) - 1)
        .join(before.drop("count"), ["length", "group"])
        .withColumn("number", F.col("within") + F.col("before"))
        .drop("groups", "group", "within", "before")
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Within a sequence the pieces lie end to end from offset 0. ``order`` names columns that tell
    the pieces apart; equal rows still get places of their own. ``pieces`` is read three times, so
    pass a stored table. No pieces: no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = pieces.select(F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if not counts:
        return pieces.join(schema, F.lit(False))
    runs = plan_sequences(counts, capacity).sort_values(["length", "first"])
    lengths = runs["length"].to_numpy()
    columns = {c: runs[c].to_numpy() for c in ("first", "sequence", "each", "offset")}
    begins = np.concatenate(([0], np.cumsum(runs["n"].to_numpy())))
    starts = dict(zip(lengths[::-1].tolist(), begins[:-1][::-1].tolist(), strict=True))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = length.map(starts).to_numpy() + number.to_numpy()
        run = np.searchsorted(begins, at, side="right") - 1
        k = number.to_numpy() - columns["first"][run]
        each = columns["each"][run]
        return pd.DataFrame({
            "sequence_id": columns["sequence"][run] + k // each,
            "offset": columns["offset"][run] + k % each * length.to_numpy(),
        })

    numbered = number_by_length(pieces, counts, list(order))
    return numbered.withColumn("place", place("length", "number")).select(
        *pieces.columns, "place.sequence_id", "place.offset"
    )


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode the documents and pack them: the columns of ``encode_pieces`` and of ``pack``."""
    with text_batches(docs.sparkSession):
        pieces = store(encode_pieces(docs, vocabulary, end_id, capacity), "pieces")
    return pack(pieces, capacity)
