"""Exact top-k search by inner product over integer vectors, block by block.

Vectors lie in blocks of neighbouring ids. A block keeps the largest and smallest value of each
component, so the best score that any of its vectors can reach is known without reading them. Each
query takes the blocks in the order of that bound and stops once the bound is below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.llm.common import store

#: Vectors in a block, in a tile of blocks, and queries that meet a tile together.
BLOCK = 256
TILE = 8192
QUERIES = 1024

_TILES = "query boolean, tile long, dim int, ids binary, vectors binary"
_TILE_TYPES = pa.schema([
    ("query", pa.bool_()), ("tile", pa.int64()), ("dim", pa.int32()),
    ("ids", pa.binary()), ("vectors", pa.binary()),
])


def quantised(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if one is null, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, whole)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, by falling score and rising id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_tile(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, block: int = BLOCK
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best vectors for each query but the one with its own id. Places that
    stay empty hold the score ``-inf``. Integer values give exact scores up to 2**53."""
    starts = np.arange(0, len(ids), block)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        following = order[active, step]
        # A vector that equals the k-th score can still win by its smaller id.
        hopeful = bounds[active, following] >= scores[active, -1]
        active, following = active[hopeful], following[hopeful]
        if not len(active):
            break
        for b in np.unique(following):
            own = active[following == b]
            part = slice(starts[b], starts[b] + block)
            new = queries[own] @ vectors[part].T
            new[query_ids[own][:, None] == ids[part][None, :]] = -np.inf
            scores[own], found[own] = _best(
                np.concatenate((scores[own], new), axis=1),
                np.concatenate((found[own], np.broadcast_to(ids[part], new.shape)), axis=1),
                k,
            )
    return scores, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. ``is_query`` marks the queries.
    Equal scores rank by smaller ``vec_id``. A query never finds its own id, nor vectors of another
    length. Null vectors and ids take no part; rows that repeat an id count once.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).where("vec_id is not null and vector is not null")

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[bool, int], tuple[list, list]] = {}

        def packed(query: bool, dim: int) -> pa.RecordBatch:
            ids, values = waiting.pop((query, dim))
            row = {
                "query": query, "tile": ids[0], "dim": dim, "ids": np.array(ids, "<i8").tobytes(),
                "vectors": np.concatenate(values or [np.zeros(0)]).astype("<i8").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_TILE_TYPES)

        last = None
        for batch in batches:
            column = batch.column("vector")
            flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            for k_, (vec_id, query) in enumerate(zip(batch.column("vec_id").to_pylist(), batch.column("query").to_pylist(), strict=True)):
                if vec_id == last:
                    continue
                last = vec_id
                vector = flat[offsets[k_] : offsets[k_ + 1]]
                for kind, most in ((False, TILE), (True, QUERIES))[: 1 + query]:
                    ids, values = waiting.setdefault((kind, len(vector)), ([], []))
                    ids.append(vec_id)
                    values.append(vector)
                    if len(ids) == most:
                        yield packed(kind, len(vector))
        for key in list(waiting):
            yield packed(*key)

    stored = store(
        rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id", "vector").mapInArrow(tiles, _TILES),
        "vector-tiles",
    )
    against = stored.where("not query").select("dim", "tile", "ids", "vectors")
    queries = stored.where("query").select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # Each pack of queries is sent to each tile by name: packs and tiles are few and large.
    names = against.groupBy("dim").agg(F.collect_list("tile").alias("tiles"))
    pairs = (
        queries.join(names, "dim").withColumn("tile", F.explode("tiles")).drop("tiles")
        .join(against, ["dim", "tile"])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = (np.frombuffer(pair[c], "<i8") for c in ("ids", "query_ids"))
                values, queries = (
                    np.frombuffer(pair[c], "<i8").reshape(n, pair["dim"]).astype(float)
                    for c, n in (("vectors", len(ids)), ("queries", len(query_ids)))
                )
                scores, found = search_tile(queries, query_ids, values, ids, k)
                real = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, k)[real.ravel()]), pa.array(found[real]), pa.array(scores[real].astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
