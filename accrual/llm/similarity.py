"""Near-duplicate documents by the Jaccard similarity of their word n-grams, without loss.

Documents that are similar enough share one of their first few n-grams in any common order, so only
documents that share one are compared. N-grams of rare words come first in that order and those that many
documents hold come last; few documents then meet by chance or because of a common passage.

Documents that meet are compared by signature trees. A leaf holds a few documents of similar size; a
node holds the union of their token bitmaps and the range of their sizes. Two nodes are followed
down only while a document of one could overlap enough with a document of the other, and not once
all of theirs are connected. This gives clusters that no similar pair leaves, and a second traversal
with whole n-gram sets finds the true links in each cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.llm.common import join_rows, lean, store, texts
from accrual.llm.components import connected_components
from accrual.llm.words import Words, mix, slices

#: Share of documents from which an n-gram counts as common, and documents counted together.
COMMON_SHARE = 1 / 400
COUNTED_TOGETHER = 4000
#: Share of documents from which a word counts as common.
COMMON_WORD_SHARE = 1 / 2000
#: Fewest bits of a token bitmap. Longer sets have as many as their tokens, rounded up to a power of
#: two, so that bitmaps tell long documents apart as well as short ones.
LEAST_BITS = 256
#: Documents in a leaf, and nodes below a node.
LEAF = 16
FAN_OUT = 4
#: Larger groups are compared in parts of half this size, each part with each other: by their bitmaps so many
#: documents, and by their n-grams documents of so many n-grams together.
GROUP_DOCUMENTS = 8192
GROUP_NGRAMS = 2_000_000

#: Factors that tell the places in a short text apart.
_PLACES = mix(np.arange(1, 64, dtype=np.uint64)) | np.uint64(1)


def _ngrams(words: Words, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct n-grams as ascending 64-bit hashes, and the numbers of the words at
    which they begin."""
    grams, bounds = words.windows(size)
    for k, count in enumerate(np.diff(words.bounds)):
        first = words.bounds[k]
        if count >= size:
            found, at = np.unique(grams[bounds[k] : bounds[k + 1]], return_index=True)
            yield found, first + at
        elif count:
            short = words.ids[first : first + count]
            yield mix((short * _PLACES[:count]).sum(keepdims=True) + np.uint64(count)), np.array([first])
        else:
            yield np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)


def ngram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as ascending 64-bit hashes, letters A-Z in lower case. A
    text of fewer words has its whole sequence as one; a text without words has none."""
    for first, last in slices(column):
        for grams, _ in _ngrams(Words(column.slice(first, last - first), lower=True), size):
            yield grams


def ordered_ngrams(column: pa.Array, size: int, common: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's n-grams as of ``ngram_sets``, and their places in an order that all documents share: first
    those with few common words, last the common n-grams, by hash among equals."""
    for first, last in slices(column):
        words = Words(column.slice(first, last - first), lower=True)
        often = np.concatenate(([0], np.cumsum(np.isin(words.ids, common[0]))))
        for grams, at in _ngrams(words, size):
            rank = often[np.minimum(at + size, len(often) - 1)] - often[at]
            rank[np.isin(grams, common[size], assume_unique=True)] = size + 1
            yield grams, np.argsort(rank, kind="stable")


def common_ngrams(docs: DataFrame, size: int) -> dict[int, np.ndarray]:
    """Under ``size`` the n-grams in at least ``COMMON_SHARE`` of all documents, and under 0 the words in at
    least ``COMMON_WORD_SHARE`` of them.

    What reaches that share does so among some documents counted together, so only that is added up. There
    are at most ``1 / share`` times as many as a document has on average.
    """
    shares = {size: COMMON_SHARE, 0: COMMON_WORD_SHARE}

    def counted(sets: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for kind, waiting in sets.items():
            grams, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts >= max(2, len(waiting) * shares[kind])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(often.sum(), kind, np.int32)), pa.array(grams[often].view(np.int64)), pa.array(counts[often])],
                ["size", "gram", "n"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, list[np.ndarray]] = {size: [], 0: []}
        for batch in batches:
            column = batch.column("text")
            for first, last in slices(column):
                words = Words(column.slice(first, last - first), lower=True)
                for k, (grams, _) in enumerate(_ngrams(words, size)):
                    sets[size].append(grams)
                    sets[0].append(np.unique(words.ids[words.bounds[k] : words.bounds[k + 1]]))
                    if len(sets[0]) == COUNTED_TOGETHER:
                        yield from counted(sets)
                        sets = {size: [], 0: []}
        if sets[0]:
            yield from counted(sets)

    documents = docs.count()
    least = F.when(F.col("size") == 0, documents * COMMON_WORD_SHARE).otherwise(documents * COMMON_SHARE)
    often = (
        docs.select("text").mapInArrow(lean(count), "size int, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= F.greatest(least, F.lit(20))).select("size", "gram").toPandas()
    )
    return {kind: np.sort(often.gram[often["size"] == kind].to_numpy(np.int64).view(np.uint64)) for kind in shares}


def _bitmap(grams: np.ndarray) -> bytes:
    width = max(LEAST_BITS, 1 << (len(grams) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(grams % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _folded(bitmap: bytes, width: int) -> bytes:
    """The bitmap as it would be with ``width`` bits, which is its own width or half of it."""
    if len(bitmap) * 8 == width:
        return bitmap
    half = np.frombuffer(bitmap, np.uint8).reshape(2, -1)
    return (half[0] | half[1]).tobytes()


class SignatureTree:
    """Documents by size, and above them levels of nodes. ``levels[0]`` are the leaves."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, percent: int) -> None:
        self.sizes, self.bitmaps, self.percent = sizes, bitmaps, percent
        #: Tokens that share a bit with another: what the common bits of two documents may hide.
        self.hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = []
        cuts = np.arange(0, len(sizes), LEAF)
        low, high, hidden = (f.reduceat(x, cuts) for f, x in (
            (np.minimum, sizes), (np.maximum, sizes), (np.maximum, self.hidden)))
        union = np.bitwise_or.reduceat(bitmaps, cuts)
        while True:
            self.levels.append((low, high, hidden, union))
            if len(low) == 1:
                break
            cuts = np.arange(0, len(low), FAN_OUT)
            low, high, hidden = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)
            union = np.bitwise_or.reduceat(union, cuts)
        self.label = np.arange(len(sizes))

    def _may_link(self, low_a, high_a, hidden_a, union_a, low_b, high_b, hidden_b, union_b) -> np.ndarray:
        """Whether the largest possible overlap is enough for the smallest possible sizes."""
        p = self.percent
        common = np.bitwise_count(union_a & union_b).sum(axis=-1, dtype=np.int64) + np.minimum(hidden_a, hidden_b)
        enough = common * (100 + p) >= p * (low_a + low_b)
        return enough & (100 * high_a >= p * low_b) & (100 * high_b >= p * low_a)

    def connect(self, linked: Callable[[int, int], bool] | None = None) -> None:
        """Give connected documents one ``label``. Without ``linked``, all that may link count as
        linked."""
        waiting = [(len(self.levels) - 1, 0, 0)]
        while waiting:
            level, a, b = waiting.pop()
            width = LEAF * FAN_OUT**level
            own, other = self.label[a * width : (a + 1) * width], self.label[b * width : (b + 1) * width]
            if (own == other[0]).all() and (other == other[0]).all():
                continue
            if a != b and not self._may_link(*(x[a] for x in self.levels[level]), *(x[b] for x in self.levels[level])):
                continue
            if level:
                below = len(self.levels[level - 1][0])
                waiting += [
                    (level - 1, x, y)
                    for x in range(a * FAN_OUT, min((a + 1) * FAN_OUT, below))
                    for y in range(b * FAN_OUT, min((b + 1) * FAN_OUT, below))
                    if x <= y
                ]
                continue
            rows, columns = slice(a * width, (a + 1) * width), slice(b * width, (b + 1) * width)
            one = [x[rows][:, None] for x in (self.sizes, self.sizes, self.hidden, self.bitmaps)]
            two = [x[columns][None, :] for x in (self.sizes, self.sizes, self.hidden, self.bitmaps)]
            for i, j in np.argwhere(self._may_link(*one, *two) & (own[:, None] != other[None, :])):
                i, j = i + rows.start, j + columns.start
                if self.label[i] != self.label[j] and (linked is None or linked(i, j)):
                    self.label[self.label == self.label[j]] = self.label[i]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``task``, which come one after the other."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if first == last:
                continue
            if waiting and waiting[0].column("task")[0].as_py() != task[first]:
                yield pa.concat_batches(waiting)
                waiting = []
            waiting.append(batch.slice(first, last - first))
    if waiting:
        yield pa.concat_batches(waiting)


def _outermost(meetings: DataFrame) -> DataFrame:
    """The groups without those that lie inside another one, whose documents meet there anyway.

    A group lies inside another one if that is the largest group of each of its documents.
    """
    own = Window.partitionBy("doc_id")
    inside = (
        meetings.withColumn("largest", F.max(F.struct("members", "group")).over(own)["group"])
        .groupBy("group").agg(F.min("largest").alias("low"), F.max("largest").alias("high"))
        .where("low = high and low <> group").select("group")
    )
    return meetings.join(inside, "group", "left_anti")


def _tasks(rows: DataFrame, group: str, size: str, most: int) -> DataFrame:
    """Deal the rows of each group to a ``task``; those of a large group in parts, so that each pair
    of its parts meets in a task. Tasks whose hashes agree only make a comparison more."""
    parts = F.when(F.col(size) <= most, 1).otherwise(F.ceil(F.col(size) * 2 / most)).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), parts)
    others = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda x: F.xxhash64(group, F.least(x.cast("long"), part.cast("long")), F.greatest(x.cast("long"), part.cast("long"))),
    )
    dealt = rows.withColumn("task", F.explode(others)).drop(group, size)
    return dealt.repartition("task").sortWithinPartitions("task")


def _connect(
    ids: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], percent: int,
    linked: Callable[[int, int], bool] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Links that tie connected documents together, one for each document but the first.

    There is a tree for each width of bitmap. It also gets those of twice the width that are small
    enough to be similar to one of its own.
    """
    widths = np.array([len(b) * 8 for b in bitmaps])
    for width in np.unique(widths).tolist():
        own = np.flatnonzero((widths == width) | ((widths == 2 * width) & (percent * sizes <= 100 * width)))
        own = own[np.argsort(sizes[own], kind="stable")]
        folded = b"".join(_folded(bitmaps[k], width) for k in own)
        tree = SignatureTree(sizes[own], np.frombuffer(folded, np.uint64).reshape(len(own), -1), percent)
        tree.connect(linked and (lambda i, j, own=own: linked(own[i], own[j])))
        tied = np.flatnonzero(tree.label != np.arange(len(own)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[own[tied]]), pa.array(ids[own[tree.label[tied]]])], ["a", "b"])


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links lead to, its own included.

    Two documents link when the Jaccard similarity of their sets of distinct ``size``-word n-grams is
    at least ``percent`` hundredths. A null, empty or blank text has no n-grams and no links. Rows that
    repeat a ``doc_id`` link like any others, and all get the smallest component of their id.
    """
    docs = texts(docs)
    common = common_ngrams(docs, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, j - i) for b in batches for i, j in slices(b.column("text"))):
            rows = []
            for grams, order in ordered_ngrams(batch.column("text"), size, common):
                n = len(grams)
                prefix = grams[order[: n - -(-percent * n // 100) + 1 if n else 0]]
                digest = blake2b(grams.tobytes(), digest_size=16).digest()
                rows.append((n, digest, prefix.view(np.int64), _bitmap(grams)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _KINDS, strict=True))],
                ["doc_id", "n", "digest", "keys", "bitmap"],
            )

    described = store(
        docs.mapInArrow(lean(describe), "doc_id long, n long, digest binary, keys array<long>, bitmap binary"), "ngrams"
    )
    # Equal sets are linked without a comparison; the first document stands for them.
    full = described.where("n > 0")
    same = full.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = store(full.select("doc_id", "digest").join(same, "digest").select("doc_id", "first"), "equal-sets")
    firsts = full.join(copies.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")

    keyed = firsts.select(F.explode("keys").alias("key"), "doc_id").repartition("key")
    # Keys that the same documents share make one group.
    shared = (
        keyed.groupBy("key").agg(F.count("*").alias("members"), F.sum(F.shiftright(F.xxhash64("doc_id"), 16)).alias("group"))
        .where("members > 1")
    )
    meetings = _outermost(store(keyed.join(shared, "key").select("group", "members", "doc_id").distinct(), "meetings"))
    signatures = firsts.select("doc_id", "n", "bitmap")

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            yield from _connect(
                group.column("doc_id").to_numpy(), group.column("n").to_numpy(), group.column("bitmap").to_pylist(), percent
            )

    candidates = _tasks(meetings.join(signatures, "doc_id"), "group", "members", GROUP_DOCUMENTS).mapInArrow(lean(cluster), "a long, b long")
    clusters = store(connected_components(candidates), "clusters")
    weighed = clusters.join(described.select(F.col("doc_id").alias("node"), "n"), "node")
    sized = clusters.join(weighed.groupBy("component").agg(F.sum("n").alias("ngrams")), "component")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            sets = list(ngram_sets(group.column("text"), size))
            def linked(i: int, j: int, sets=sets) -> bool:
                a, b = sets[i], sets[j]
                if len(a) > len(b):
                    a, b = b, a
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                overlap = int((b[at] == a).sum())
                return 100 * overlap >= percent * (len(a) + len(b) - overlap)

            sizes = np.array([len(s) for s in sets])
            yield from _connect(group.column("doc_id").to_numpy(), sizes, list(map(_bitmap, sets)), percent, linked)

    members = sized.select(F.col("node").alias("doc_id"), "component", "ngrams")
    compared = _tasks(
        join_rows(docs, members), "component", "ngrams", GROUP_NGRAMS
    ).mapInArrow(lean(link), "a long, b long")
    components = connected_components(compared.union(copies.select("doc_id", "first")))
    return described.select("doc_id", F.col("n").alias("n_shingles")).join(
        components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


_KINDS = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
