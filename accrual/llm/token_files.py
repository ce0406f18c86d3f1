"""Token ids of a corpus in files, with constant-time access by document.

A folder of token files is a Parquet table with one row per shard. A shard holds the ids of
consecutive documents end to end (``payload``) and a minimal perfect hash index that maps a
document's key to its place there:

====================  ==========================================================================
part, shard           position in the corpus order, which ascends by ``doc_id``
first_doc             smallest ``doc_id`` of the shard; with it a key finds its shard
start                 ids of the part before the shard
n_ids                 ids in the shard
payload               the ids, little-endian, in 2 bytes each if the vocabulary allows, else in 4
doc_ids               the keys in order, for readers that want every document
seeds, slots          the index: one seed per 4 keys; per key a fingerprint, offset and length
====================  ==========================================================================

An index probe hashes the key twice and compares its fingerprint, so absent keys are noticed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accrual.llm.common import texts
from accrual.llm.tokens import ENCODED_BYTES, encoder
from accrual.llm.words import mix, slices

#: Ids after which a shard ends. A longer document gets a shard of its own.
SHARD_IDS = 4 << 20

SHARDS = (
    "part int, shard int, first_doc long, start long, n_ids long, width int, "
    "payload binary, doc_ids array<long>, seeds binary, slots binary"
)
_SLOT = np.dtype([("fingerprint", "<u4"), ("offset", "<u8"), ("length", "<u8")])
_KEYS_PER_SEED = 4
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _hash(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    return mix(keys + np.asarray(seeds, dtype=np.int64).astype(np.uint64) * _SPREAD)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds that send ``keys`` (distinct, unsigned 64-bit) to the slots 0 to ``len(keys) - 1``.

    Keys are dealt into buckets. From the largest bucket down, each gets the first seed that
    sends its keys to free slots; a bucket of one key names its slot instead, as a negative number.
    """
    n = len(keys)
    buckets = (_hash(keys, 0) % np.uint64(-(-n // _KEYS_PER_SEED))).astype(np.int64)
    seeds = np.zeros(-(-n // _KEYS_PER_SEED), dtype="<i4")
    free = np.ones(n, dtype=bool)
    order = np.argsort(buckets, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
    members.sort(key=len, reverse=True)
    single = next((k for k, m in enumerate(members) if len(m) == 1), len(members))
    for m in members[:single]:
        tried = 1
        while not seeds[buckets[m[0]]]:
            trial = np.arange(tried, tried + 64)
            slots = (_hash(keys[m][None, :], trial[:, None]) % np.uint64(n)).astype(np.int64)
            apart = (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
            fits = np.flatnonzero(apart & free[slots].all(axis=1))
            if len(fits):
                seeds[buckets[m[0]]] = trial[fits[0]]
                free[slots[fits[0]]] = False
            tried += 64
    for m, slot in zip(members[single:], np.flatnonzero(free), strict=True):
        seeds[buckets[m[0]]] = -slot - 1
    return seeds


def slots_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key. An unknown key gets any slot."""
    seed = seeds[(_hash(keys, 0) % np.uint64(len(seeds))).astype(np.int64)].astype(np.int64)
    return np.where(seed < 0, -seed - 1, (_hash(keys, seed) % np.uint64(n)).astype(np.int64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, -1) >> np.uint64(32)).astype("<u4")


def index_documents(doc_ids: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """``seeds`` and ``slots`` for documents that lie end to end."""
    keys = doc_ids.astype(np.int64).view(np.uint64)
    seeds = perfect_hash(keys)
    slots = np.zeros(len(keys), dtype=_SLOT)
    at = slots_of(keys, seeds, len(keys))
    slots["fingerprint"][at] = _fingerprints(keys)
    slots["offset"][at] = np.cumsum(lengths) - lengths
    slots["length"][at] = lengths
    return seeds.tobytes(), slots.tobytes()


def find(doc_ids: np.ndarray, seeds: bytes, slots: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether a shard has each document, and its offset and length there."""
    keys = np.asarray(doc_ids, dtype=np.int64).view(np.uint64)
    table = np.frombuffer(slots, dtype=_SLOT)
    found = table[slots_of(keys, np.frombuffer(seeds, dtype="<i4"), len(table))]
    return (
        found["fingerprint"] == _fingerprints(keys),
        found["offset"].astype(np.int64),
        found["length"].astype(np.int64),
    )


def write_token_files(
    docs: DataFrame, vocabulary: str, end_id: int, folder: str, shard_ids: int = SHARD_IDS
) -> None:
    """Encode the documents and write their ids, each document's ended by ``end_id``, to ``folder``.

    A null or empty text is its end id alone. Rows that share a ``doc_id`` are stored end to end,
    in text order, as one document.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        kind = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype="<u4").tobytes()
        part, shard, start, held = TaskContext.get().partitionId(), 0, 0, 0
        keys: list[int] = []
        lengths: list[int] = []
        payload: list[bytes] = []

        def finished() -> pa.RecordBatch:
            seeds, slots = index_documents(np.array(keys), np.array(lengths))
            row = {
                "part": part, "shard": shard, "first_doc": keys[0], "start": start,
                "n_ids": held, "width": int(kind[-1]), "payload": b"".join(payload),
                "doc_ids": list(keys), "seeds": seeds, "slots": slots,
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SHARDS)

        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc_id").to_pylist()
            for first, last in slices(column, ENCODED_BYTES):
                encoded = encode(column.slice(first, last - first))
                for doc_id, tokens in zip(ids[first:last], encoded, strict=True):
                    data = np.frombuffer(tokens + end, dtype="<u4").astype(kind)
                    if keys and keys[-1] == doc_id:
                        lengths[-1] += len(data)
                    else:
                        if held >= shard_ids:
                            yield finished()
                            shard, start, held = shard + 1, start + held, 0
                            keys, lengths, payload = [], [], []
                        keys.append(doc_id)
                        lengths.append(len(data))
                    held += len(data)
                    payload.append(data.tobytes())
        if keys:
            yield finished()

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(folder)


_ARROW_SHARDS = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_doc", pa.int64()), ("start", pa.int64()),
    ("n_ids", pa.int64()), ("width", pa.int32()), ("payload", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("seeds", pa.binary()), ("slots", pa.binary()),
])


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back through the index of its shard.

    Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["payload"], dtype=f"<u{row['width']}").astype("<u4")
                known, offsets, lengths = find(row["doc_ids"], row["seeds"], row["slots"])
                if not known.all():
                    raise ValueError(f"damaged index in part {row['part']}, shard {row['shard']}")
                sums = [
                    zlib.crc32(ids[a : a + n]) for a, n in zip(offsets, lengths, strict=True)
                ]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + offsets), pa.array(lengths), pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARDS).parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (
        shards.drop("first_doc", "shard", "n_ids")
        .select("part", "start", "width", "payload", "doc_ids", "seeds", "slots")
        .mapInArrow(digests, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
        .join(before, "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def lookup(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The ids of the documents that ``keys`` names in ``doc_id``: ``doc_id``, ``ids``.

    Absent and null keys give no row; a repeated key gives one. The start and file of every shard (a few bytes for
    millions of ids) are held on the driver to send each key to its shard. Only files with such a shard are opened.
    """
    shards = spark.read.schema(SHARDS).parquet(folder)
    files = {r[0]: unquote(r[1]) for r in shards.select("first_doc", "_metadata.file_path").collect()}
    firsts = np.array(sorted(files), dtype=np.int64)

    @F.pandas_udf("long")
    def home(key: pd.Series) -> pd.Series:
        return pd.Series(firsts[np.maximum(np.searchsorted(firsts, key, side="right") - 1, 0)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["payload"], dtype=f"<u{row['width']}")
                known, offsets, lengths = find(row["wanted"], row["seeds"], row["slots"])
                hits = [
                    (k, ids[a : a + n].tolist())
                    for k, ok, a, n in zip(row["wanted"], known, offsets, lengths, strict=True)
                    if ok
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in hits], pa.int64()),
                     pa.array([i for _, i in hits], pa.list_(pa.int64()))],
                    ["doc_id", "ids"],
                )

    if not len(firsts):
        return keys.select(F.col("doc_id").cast("long"), F.lit(None).cast("array<long>").alias("ids")).limit(0)
    wanted = (
        keys.select(F.col("doc_id").cast("long").alias("key")).where("key is not null").distinct()
        .groupBy(home("key").alias("first_doc")).agg(F.collect_list("key").alias("wanted"))
    )
    homes = [r[0] for r in wanted.select("first_doc").collect()]
    if homes:
        shards = spark.read.schema(SHARDS).parquet(*sorted({files[h] for h in homes}))
    return (
        shards.where(F.col("first_doc").isin(homes))
        .select("first_doc", "width", "payload", "seeds", "slots").join(wanted, "first_doc")
        .mapInArrow(read, "doc_id long, ids array<long>")
    )
