"""Removal of passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Documents are cut into blocks of ``BLOCK_WORDS`` words that overlap by a passage less one word. A block is
factored against the blocks of earlier documents that first hold one of its phrases, runs of
``PASSAGE_WORDS`` words: from a phrase that an index of those blocks holds, a factor is extended word by word as
far as the earlier text agrees. The phrases that cross a factor's end are looked up one by one, so no
passage is lost between two factors. Words are compared themselves, each by its own 64-bit hash.

Few phrases need a lookup. The smallest hash among the ``ANCHOR_WORDS``-word runs of a phrase is its
anchor; equal phrases have equal anchors, so a phrase whose anchor stands in one document only can't
repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.common import join_rows, lean, store, texts
from accrual.llm.words import Words, slices

PASSAGE_WORDS = 50
ANCHOR_WORDS = 10
BLOCK_WORDS = 256
#: Keys that are broadcast instead of shuffled, at most, and reference blocks (some 2 KB each).
FREQUENT_KEYS = 50_000
FREQUENT_BLOCKS = 2_000


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span :])


def phrase_anchors(words: Words, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each phrase of ``size`` words, and each text's first phrase (with a last end)."""
    runs, bounds = words.windows(anchor)
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    if not firsts[-1]:
        return np.zeros(0, np.int64), firsts
    starts = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], counts)
    return _sliding_min(runs, size - anchor + 1)[starts].view(np.int64), firsts


def _join(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def factor(words: np.ndarray, references: list[np.ndarray], size: int) -> list[tuple[int, int]]:
    """Parse ``words`` greedily into factors [first, end) of at least ``size`` words that stand in a reference.

    Every run of ``size`` words that stands in a reference lies in one of the factors, which may overlap.
    """
    index = {
        reference[at : at + size].tobytes(): (reference, at)
        for reference in references for at in range(len(reference) - size + 1)
    }
    factors, first = [], 0
    while first + size <= len(words):
        found = index.get(words[first : first + size].tobytes())
        if found is None:
            first += 1
            continue
        reference, at = found
        length = min(len(words) - first, len(reference) - at)
        other = words[first : first + length] != reference[at : at + length]
        length = int(other.argmax()) if other.any() else length
        factors.append((first, first + length))
        first += length - size + 1
    return factors


def _look_up(rows: DataFrame, index: DataFrame, key: str, most: int) -> DataFrame:
    """Join ``rows`` with ``index`` by ``key``. The index counts the rows of each key in ``n``.

    Fewer than ``most`` keys can have more than that fraction of all rows. They are broadcast, so their rows
    stay where they are, and no task gets all rows of a frequent key.
    """
    total = index.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") > total // most
    frequent, others = F.broadcast(index.where(often).drop("n")), index.where(~often).drop("n")
    return rows.join(frequent, key).unionByName(
        rows.join(frequent.select(key), key, "left_anti").join(others, key)
    )


def remove_repeats(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Remove each word of a run of ``size`` words that also starts in a document with a smaller
    ``doc_id``. Runs are judged on the input, not on what other removals leave.

    Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept
    words joined by one space. ``removed`` lists the removed spans as [first word, end word). A null
    text has no words. Rows that repeat an id and text come out once each; those that repeat only
    the id are parsed on their own, and neither counts as earlier than the other.
    """
    anchor = min(ANCHOR_WORDS, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                words = Words(part.column("text"))
                anchors, bounds = phrase_anchors(words, size, anchor)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([_join(t.encode().split()) for t in part.column("text").to_pylist()], pa.binary()),
                        pa.array(np.diff(words.bounds).astype(np.int64)),
                        pa.array([np.unique(anchors[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "digest", "n_words", "anchors"],
                )

    described = store(
        texts(docs).mapInArrow(describe, "doc_id long, digest binary, n_words long, anchors array<long>"),
        "anchors",
    )
    # All phrases of a later copy are known from the first, so only first copies are parsed.
    copies = described.groupBy("digest").agg(F.min("doc_id").alias("first_copy"))
    plain = described.select("doc_id", "digest", "n_words", "anchors").join(copies, "digest")
    firsts = store(
        plain.where(F.col("doc_id") == F.col("first_copy")).dropDuplicates(["digest"])
        .select("doc_id", "digest", F.explode("anchors").alias("anchor")),
        "first-copies",
    )
    shared = store(
        firsts.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
        .where("a < b").select("anchor", "n"),
        "shared-anchors",
    )
    suspects = store(
        _look_up(firsts, shared, "anchor", FREQUENT_KEYS).groupBy("doc_id", "digest").agg(F.collect_list("anchor").alias("anchors")),
        "suspects",
    )

    def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                words = Words(part.column("text"))
                anchors, bounds = phrase_anchors(words, size, anchor)
                hashes, _ = words.windows(size)
                rows = zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "digest")), part.column("anchors"), strict=True)
                found = []
                for k, (doc_id, text, digest, shared_anchors) in enumerate(rows):
                    if _join(text.encode().split()) != digest:
                        continue
                    own = slice(bounds[k], bounds[k + 1])
                    at = np.flatnonzero(np.isin(anchors[own], shared_anchors.values.to_numpy()))
                    blocks, starts = np.unique(at // BLOCK_WORDS, return_index=True)
                    ids = words.ids[words.bounds[k] : words.bounds[k + 1]]
                    for block, phrases in zip(blocks.tolist(), np.split(hashes[own][at], starts[1:]), strict=False):
                        begin = block * BLOCK_WORDS
                        content = ids[begin : begin + BLOCK_WORDS + size - 1].tobytes()
                        found.append((doc_id, digest, block, content, phrases.view(np.int64)))
                columns = zip(*found, strict=True) if found else [()] * len(_BLOCKS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, _BLOCKS, strict=True)], schema=_BLOCKS
                )

    blocks = store(
        join_rows(texts(docs), suspects.select("doc_id").distinct(), "left_semi").join(suspects, "doc_id").mapInArrow(
            cut_blocks, "doc_id long, digest binary, block long, words binary, phrases array<long>"
        ).dropDuplicates(["doc_id", "digest", "block"]),
        "blocks",
    )
    place = F.struct("doc_id", "digest", "block")
    phrases = blocks.select(place.alias("place"), F.explode("phrases").alias("phrase"))
    index = store(
        phrases.groupBy("phrase")
        .agg(F.min("place").alias("reference"), F.max("place.doc_id").alias("last"), F.count("*").alias("n"))
        .where("reference.doc_id < last").drop("last"),
        "phrase-index",
    )
    needed = store(
        _look_up(phrases, index, "phrase", FREQUENT_KEYS)
        .where("place.doc_id > reference.doc_id").select("place", "reference").distinct(),
        "needed-blocks",
    )
    contents = blocks.select(place.alias("place"), "words")
    references = store(
        needed.groupBy("reference").agg(F.count("*").alias("n"))
        .join(contents.select(F.col("place").alias("reference"), F.col("words").alias("known")), "reference"),
        "reference-blocks",
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                known = [np.frombuffer(r, np.uint64) for r in row["known"]]
                begin = row["place"]["block"] * BLOCK_WORDS
                factors = factor(np.frombuffer(row["words"], np.uint64), known, size)
                rows.append({
                    "doc_id": row["place"]["doc_id"], "digest": row["place"]["digest"],
                    "factors": [[begin + a, begin + b] for a, b in factors],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=_FACTORS)

    factors = store(
        _look_up(needed, references, "reference", FREQUENT_BLOCKS)
        .groupBy("place").agg(F.collect_list("known").alias("known")).join(contents, "place")
        .mapInArrow(lean(parse), "doc_id long, digest binary, factors array<array<long>>")
        .groupBy("doc_id", "digest").agg(F.flatten(F.collect_list("factors")).alias("factors")),
        "factors",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                if not row["factors"] or _join(words) != row["digest"]:
                    continue
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                firsts, ends = np.array(row["factors"]).T
                np.add.at(edges, firsts, 1)
                np.add.at(edges, ends, -1)
                covered = np.cumsum(edges)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0]))))
                kept = [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]
                rows.append({
                    "doc_id": row["doc_id"], "digest": row["digest"], "n_removed": int(covered.sum()),
                    "kept": _join(kept), "removed": turns.reshape(-1, 2).tolist(),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=_CUT)

    cuts = join_rows(texts(docs), factors.select("doc_id").distinct(), "left_semi").join(factors, "doc_id").mapInArrow(
        lean(cut), "doc_id long, digest binary, n_removed long, kept binary, removed array<array<long>>"
    ).dropDuplicates(["doc_id", "digest"])
    later_copy = (F.col("doc_id") > F.col("first_copy")) & (F.col("n_words") >= size)
    return (
        plain.drop("anchors").join(cuts, ["doc_id", "digest"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(later_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.lower(F.hex(F.when(later_copy, F.unhex(F.sha2(F.lit(""), 256))).otherwise(F.coalesce("kept", "digest")))).alias("kept_sha256"),
            F.when(later_copy, F.array(F.array(F.lit(0).cast("long"), "n_words")))
            .otherwise(F.coalesce("removed", F.array().cast("array<array<long>>"))).alias("removed"),
        )
    )


_BLOCKS = pa.schema([
    ("doc_id", pa.int64()), ("digest", pa.binary()), ("block", pa.int64()), ("words", pa.binary()),
    ("phrases", pa.list_(pa.int64())),
])
_FACTORS = pa.schema([
    ("doc_id", pa.int64()), ("digest", pa.binary()), ("factors", pa.list_(pa.list_(pa.int64()))),
])
_CUT = pa.schema([
    ("doc_id", pa.int64()), ("digest", pa.binary()), ("n_removed", pa.int64()), ("kept", pa.binary()),
    ("removed", pa.list_(pa.list_(pa.int64()))),
])
