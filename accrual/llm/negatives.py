"""Hard negatives for contrastive training: for an anchor and a positive, the rows of other labels that
score just below the positive.

Both searches are threshold joins by inner product. Vectors lie in tiles. A tile's inverted index leaves
out a vector's first components as long as their norm bounds what they can add. Scores are accumulated
over the indexed components; what is left is bounded by the norms, and only rows whose bound reaches
the threshold are scored in full. The threshold falls until an anchor's windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.llm.common import store

#: Vectors in a tile, and anchors that meet a tile together.
TILE = 4096
ANCHORS = 512
#: Components whose posting lists are kept together.
STEP = 8
#: How far the threshold has fallen from a window's top to its bottom, round by round.
FALL = (0.125, 0.25, 0.5, 1.0)

_TILES = pa.schema([
    ("anchors", pa.bool_()), ("tile", pa.int64()), ("dim", pa.int32()), ("labels", pa.list_(pa.int64())),
    ("ids", pa.binary()), ("label_of", pa.binary()), ("vectors", pa.binary()),
])
_FOUND = "tile long, anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class TileIndex:
    """An inverted index over the components of ``vectors``.

    Vector r is left out of the posting lists of its first ``skipped[r]`` groups of ``STEP`` components,
    whose norm is below ``reach``: for an anchor of norm 1 they add less than that. Vectors lie by
    rising ``skipped``, so each posting list is a range from the first one on.
    """

    def __init__(self, vectors: np.ndarray, reach: float) -> None:
        cuts = np.arange(0, vectors.shape[1] + STEP, STEP).clip(max=vectors.shape[1])
        squares = np.zeros((len(vectors), len(cuts)))
        np.cumsum(np.add.reduceat(vectors**2, cuts[:-1], axis=1) if vectors.shape[1] else squares[:, 1:], axis=1, out=squares[:, 1:])
        norms = np.sqrt(squares)
        skipped = (norms[:, 1:] < reach).sum(axis=1)
        self.order = np.argsort(skipped, kind="stable")
        self.skipped, self.cuts = skipped[self.order], cuts
        self.vectors = vectors[self.order]
        self.left_out = norms[self.order, self.skipped]
        self.norms = norms[self.order, -1]

    def partial_scores(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each anchor's score over the indexed components of each vector, and the most that the others
        can add."""
        scores = np.zeros((len(anchors), len(self.vectors)))
        for g in range(len(self.cuts) - 1):
            listed = np.searchsorted(self.skipped, g, side="right")
            part = slice(self.cuts[g], self.cuts[g + 1])
            scores[:, :listed] += anchors[:, part] @ self.vectors[:listed, part].T
        before = np.sqrt(np.concatenate((np.zeros((len(anchors), 1)), np.cumsum(anchors**2, axis=1)), axis=1))
        return scores, before[:, self.cuts[self.skipped]] * self.left_out

    def rest(self, anchors: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """What the components that aren't indexed add to the scores of single pairs."""
        added = np.zeros(len(rows))
        for g in range(int(self.skipped.max(initial=0))):
            open_ = np.flatnonzero(self.skipped[columns] > g)
            part = slice(self.cuts[g], self.cuts[g + 1])
            added[open_] += np.einsum("ij,ij->i", anchors[rows[open_], part], self.vectors[columns[open_], part])
        return added


def fill_windows(
    anchors: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, ids: np.ndarray, top: np.ndarray, bottom: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For window w of anchor a, the ``k`` allowed vectors with the highest scores from ``bottom[a, w]`` to
    ``top[a, w]``, ties by smaller id. Gives anchor, window, vector and score of each hit.

    Windows may be endless. Those with a top below their bottom stay empty. Values are integers, so
    scores are exact up to 2**53.
    """
    norms = np.linalg.norm(anchors, axis=1)
    # One above what any pair scores, so that rounded norms cut nothing off.
    most = (norms * np.linalg.norm(vectors, axis=1).max(initial=0))[:, None] * (1 + 1e-9) + 1
    high, low = np.minimum(top, most), np.maximum(bottom, -most)
    first = np.where(high >= low, high - FALL[0] * (high - low), np.inf).min(axis=1)
    index = TileIndex(vectors, float((first / np.maximum(norms, 1)).min(initial=np.inf)))
    ids, allowed = ids[index.order], allowed[:, index.order]
    partial, most_left = index.partial_scores(anchors)
    bound = np.where(allowed, partial + most_left * (1 + 1e-9) + 1e-6, -np.inf)
    scores = np.full(bound.shape, -np.inf)
    open_ = high >= low
    for fall in FALL:
        threshold = np.where(open_, np.where(fall == 1, low, high - fall * (high - low)), np.inf)
        least = threshold.min(axis=1)
        rows, columns = np.nonzero(bound >= least[:, None])
        scores[rows, columns] = partial[rows, columns] + index.rest(anchors, rows, columns)
        bound[rows, columns] = -np.inf
        for w in range(top.shape[1]):
            active = np.flatnonzero(open_[:, w])
            inside = (scores[active] >= threshold[active, w, None]) & (scores[active] <= high[active, w, None])
            open_[active[inside.sum(axis=1) >= k], w] = False
        if not open_.any():
            break
    hits = []
    for w in range(top.shape[1]):
        inside = np.where((scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, -np.inf)
        # The k-th score of each anchor; only vectors that reach it are sorted.
        kth = np.partition(inside, -k, axis=1)[:, -k] if inside.shape[1] > k else np.full(len(inside), -np.inf)
        rows, columns = np.nonzero((inside >= kth[:, None]) & (inside > -np.inf))
        order = np.lexsort((ids[columns], -inside[rows, columns], rows))
        rows, columns = rows[order], columns[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, columns = rows[place < k], columns[place < k]
        hits.append((rows, np.full(len(rows), w), index.order[columns], inside[rows, columns]))
    return tuple(np.concatenate(x) for x in zip(*hits, strict=True))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows in tiles, and their anchors in packs."""
    waiting: dict[tuple[bool, int], list] = {}

    def packed(key: tuple[bool, int]) -> pa.RecordBatch:
        ids, labels, values = zip(*waiting.pop(key), strict=True)
        row = {
            "anchors": key[0], "tile": ids[0], "dim": key[1], "labels": sorted(set(labels)),
            "ids": np.array(ids, "<i8").tobytes(), "label_of": np.array(labels, "<i8").tobytes(),
            "vectors": np.concatenate(values).astype("<i8").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=_TILES)

    for batch in batches:
        column = batch.column("vector")
        flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        names = (batch.column(c).to_pylist() for c in ("vec_id", "label", "anchor"))
        for k, (vec_id, label, anchor) in enumerate(zip(*names, strict=True)):
            vector = flat[offsets[k] : offsets[k + 1]]
            for kind, most in ((False, TILE), (True, ANCHORS))[: 1 + anchor]:
                rows = waiting.setdefault((kind, len(vector)), [])
                rows.append((vec_id, label, vector))
                if len(rows) == most:
                    yield packed((kind, len(vector)))
    for key in list(waiting):
        yield packed(key)


def _search(batches: Iterator[pa.RecordBatch], k: int, lowest: int | None, highest: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of a tile for each anchor of a pack: rows of its own label, or with ``windows`` those
    of other labels between ``lowest`` and ``highest`` hundredths of each positive's score."""
    for batch in batches:
        for pair in batch.to_pylist():
            anchor_ids, own, ids, labels = (np.frombuffer(pair[c], "<i8") for c in ("anchor_ids", "anchor_labels", "ids", "label_of"))
            anchors, vectors = (
                np.frombuffer(pair[c], "<i8").reshape(n, pair["dim"]).astype(float)
                for c, n in (("anchor_vectors", len(anchor_ids)), ("vectors", len(ids)))
            )
            same = own[:, None] == labels[None, :]
            if lowest is None:
                positives = np.zeros((len(anchors), 1), np.int64)
                scores, allowed = positives, same & (anchor_ids[:, None] != ids[None, :])
                top, bottom = np.full((len(anchors), 1), np.inf), np.full((len(anchors), 1), -np.inf)
            else:
                at = {a: n for n, a in enumerate(anchor_ids.tolist())}
                width = max(w["place"] for w in pair["windows"])
                positives, scores = np.zeros((2, len(anchors), width), np.int64)
                top, bottom = np.full((len(anchors), width), -np.inf), np.full((len(anchors), width), np.inf)
                for w in pair["windows"]:
                    cell, score = (at[w["anchor_id"]], w["place"] - 1), w["positive_score"]
                    positives[cell], scores[cell] = w["positive_id"], score
                    top[cell], bottom[cell] = highest * score // 100, -(-lowest * score // 100)
                allowed = ~same
            a, w, v, found = fill_windows(anchors, vectors, allowed, ids, top, bottom, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (
                    np.full(len(a), pair["pack"]), anchor_ids[a], positives[a, w], scores[a, w], ids[v], found.astype(np.int64))],
                ["tile", "anchor_id", "positive_id", "positive_score", "vec_id", "score"],
            )


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100
) -> DataFrame:
    """Hard negatives: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of integers. An anchor's positives are the rows
    of its label with the highest inner products. Its negatives for each are the rows of other labels
    that score best between ``lowest`` and ``highest`` hundredths of the positive's score. Equal scores rank
    by smaller ``vec_id``; a positive that scores below 0 has no such range. Rows with a null take no
    part, nor do pairs of vectors with different lengths. Of rows that repeat an id one counts, that
    with the smallest label and vector.
    """
    clean = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    once = clean.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    stored = store(
        # Rows of a label lie together, so that an anchor's positives are in few tiles.
        once.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id").mapInArrow(
            _tiles, "anchors boolean, tile long, dim int, labels array<long>, ids binary, label_of binary, vectors binary"
        ),
        "labelled-tiles",
    )
    tiles = stored.where("not anchors").drop("anchors")
    packs = stored.where("anchors").select(
        F.col("tile").alias("pack"), "dim", F.col("labels").alias("own"), F.col("ids").alias("anchor_ids"),
        F.col("label_of").alias("anchor_labels"), F.col("vectors").alias("anchor_vectors"),
    )
    shared = (
        packs.select("pack", "dim", F.explode("own").alias("label"))
        .join(tiles.select("tile", "dim", F.explode("labels").alias("label")), ["dim", "label"])
        .select("pack", "tile", "dim").distinct()
    )
    near = packs.join(shared, ["pack", "dim"]).join(tiles, ["tile", "dim"]).drop("own", "labels")
    chosen = store(
        _best(near.mapInArrow(lambda b: _search(b, positives, None, highest), _FOUND), positives).select(
            F.col("tile").alias("pack"), "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.col("rank").alias("place"),
        ),
        "positives",
    )
    # A pack's positives are few: each anchor has at most ``positives`` of them.
    windows = chosen.where("positive_score >= 0").groupBy("pack").agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "positive_score", "place")).alias("windows")
    )
    # Each pack is sent once to every tile, by a number that the tile's name gives.
    slots = max(1, tiles.count())
    other = (
        packs.join(windows, "pack").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
        .join(tiles.withColumn("slot", F.pmod(F.xxhash64("tile", "dim"), F.lit(slots)).cast("int")), ["slot", "dim"])
        .where(~((F.size("own") == 1) & (F.col("own") == F.col("labels")))).drop("own", "labels", "slot")
    )
    hard = _best(other.mapInArrow(lambda b: _search(b, negatives, lowest, highest), _FOUND), negatives)
    return hard.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
