"""Text quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. Its label depends on how its characters and words are made up,
on the same features of the lines next to it, and on the neighbours' labels. The share of good
lines by length, calibrated, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.llm.common import texts
from accrual.llm.words import Words, slices

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 6000
#: Documents with at least this score are predicted to be good.
GOOD_SCORE = 0.3

_CLASSES = 8
_CLASS = np.full(256, 7, dtype=np.uint8)  # other symbols
for _k, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), b" \t\r\v\f", b".,;:'\"", b"!?-()/", range(128, 256))
):
    _CLASS[list(_bytes)] = _k
_NEWLINE = 10


@dataclass
class Lines:
    """The lines of some texts that aren't blank: ``features`` and ``lengths`` of each, and each
    text's first line in ``bounds`` (with a last end)."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def read_lines(column: pa.Array) -> Lines:
    """Split texts at newlines and describe each line by the shares of its character classes, the
    lengths of the line and its words, and how many of its word pairs the text repeats."""
    words = Words(column)
    data = words.data
    cuts = np.unique(np.concatenate((np.flatnonzero(data == _NEWLINE) + 1, words.offsets)))
    starts, ends = cuts[:-1], cuts[1:]
    firsts = np.searchsorted(words.starts, starts)
    n_words = np.searchsorted(words.starts, ends) - firsts
    keep = n_words > 0
    starts, ends, firsts, n_words = starts[keep], ends[keep], firsts[keep], n_words[keep]
    lengths = (ends - starts).astype(float)

    def per_line(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[b] - sums[a]

    kinds = _CLASS[data]
    shares = [per_line(kinds == k, starts, ends) / lengths for k in range(_CLASSES)]
    pairs, pair_bounds = words.windows(2)
    text_of = np.repeat(np.arange(len(column)), np.diff(pair_bounds)).astype(np.uint64)
    _, back, times = np.unique(pairs + text_of * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.starts) + 1)
    at = np.arange(len(pairs)) + np.repeat(words.bounds[:-1] - pair_bounds[:-1], np.diff(pair_bounds))
    repeated[at] = times[back] > 1
    features = np.stack([
        *shares,
        np.log1p(lengths) / 5,
        np.log(lengths / n_words) / 2,
        per_line(repeated, firsts, firsts + n_words) / n_words,
    ], axis=1)
    return Lines(features, lengths, np.searchsorted(starts, words.offsets))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its text (else 0), and 1."""
    x = lines.features
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    inner = lines.bounds[(lines.bounds > 0) & (lines.bounds < len(x))]
    before[inner] = 0
    after[inner - 1] = 0
    return np.concatenate((x, before, after, np.ones((len(x), 1))), axis=1)


def _chains(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Line numbers that can be worked on at once: every text's first line, then every second..."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    firsts, counts = bounds[:-1][order], counts[order]
    for step in range(int(counts[0]) if len(counts) else 0):
        yield firsts[: np.searchsorted(-counts, -step)] + step


def marginals(unary: np.ndarray, pair: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts: each line's chance of being good, and the expected number of
    neighbours by their two labels. ``unary``: log odds of good; ``pair``: log weights of labels."""
    scores = np.stack((np.zeros_like(unary), unary), axis=1)
    forward, backward = scores.copy(), np.zeros_like(scores)
    steps = list(_chains(bounds))
    for here in steps[1:]:
        came = forward[here - 1][:, :, None] + pair
        forward[here] += np.logaddexp(came[:, 0], came[:, 1])
    for here in reversed(steps[1:]):
        goes = pair + (backward[here] + scores[here])[:, None, :]
        backward[here - 1] = np.logaddexp(goes[:, :, 0], goes[:, :, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    later = np.concatenate([*steps[1:], np.zeros(0, np.int64)]).astype(np.int64)
    joint = forward[later - 1][:, :, None] + pair + (backward[later] + scores[later])[:, None, :]
    return np.exp(both[:, 1] - total), np.exp(joint - total[later][:, None, None]).sum(axis=0)


class _Adam:
    """Gradient ascent with a step size of its own for each weight."""

    def __init__(self, size: int, rate: float) -> None:
        self.mean, self.square, self.t, self.rate = np.zeros(size), np.zeros(size), 0, rate

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.t += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        scale = np.sqrt(self.square / (1 - 0.99**self.t)) + 1e-8
        return self.rate * self.mean / (1 - 0.9**self.t) / scale


@dataclass
class QualityModel:
    """``weights`` of the line features, ``pair`` weights of neighbouring labels, ``scale`` and
    ``shift`` from the share of good text to the log odds of a good document, and the score of a
    text without lines."""

    weights: np.ndarray
    pair: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    blank: float = 0.5

    @classmethod
    def fit(cls, lines: Lines, good: np.ndarray, steps: int = 150) -> QualityModel:
        """Fit on texts whose lines all take their text's label; half of the weight goes to each
        label, so that rare bad texts count."""
        x, of_line = with_neighbours(lines), np.repeat(good, np.diff(lines.bounds)).astype(float)
        share = float(good.mean()) if len(good) else 0.5
        model = cls(np.zeros(x.shape[1]), np.zeros((2, 2)), blank=share)
        if not len(x) or good.all() or not good.any():  # nothing to tell apart
            model.scale, model.shift = 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))
            return model
        later = np.setdiff1d(np.arange(len(x)), lines.bounds)
        seen = np.zeros((2, 2))
        seen[1, 1], seen[0, 0] = of_line[later].sum(), (1 - of_line[later]).sum()
        adam = _Adam(x.shape[1] + 4, 0.1)
        for _ in range(steps):
            p, joint = marginals(x @ model.weights, model.pair, lines.bounds)
            gradient = np.concatenate((x.T @ (of_line - p), (seen - joint).ravel())) / len(x)
            change = adam.step(gradient - 1e-4 * np.concatenate((model.weights, model.pair.ravel())))
            model.weights = model.weights + change[:-4]
            model.pair = model.pair + change[-4:].reshape(2, 2)
        share = model.good_share(lines)
        full = np.diff(lines.bounds) > 0
        share, label = share[full], good[full].astype(float)
        adam, odds = _Adam(2, 0.1), np.array([4.0, 0.0])
        for _ in range(400):
            miss = label - 1 / (1 + np.exp(-(odds[0] * share + odds[1])))
            odds = odds + adam.step(np.array([miss @ share, miss.sum()]) / len(share) - 1e-4 * odds)
        model.scale, model.shift = map(float, odds)
        return model

    def good_share(self, lines: Lines) -> np.ndarray:
        """Each text's share of good lines, weighted by length; 0 without lines."""
        p, _ = marginals(with_neighbours(lines) @ self.weights, self.pair, lines.bounds)
        sums = np.concatenate(([[0, 0]], np.cumsum(np.stack((p * lines.lengths, lines.lengths), axis=1), axis=0)))
        good, length = (sums[lines.bounds[1:]] - sums[lines.bounds[:-1]]).T
        return good / np.maximum(length, 1)

    def score(self, lines: Lines) -> np.ndarray:
        scores = 1 / (1 + np.exp(-(self.scale * self.good_share(lines) + self.shift)))
        return np.where(np.diff(lines.bounds) > 0, scores, self.blank)


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``documents`` of the documents that ``labels`` marks in ``quality`` (1 good,
    0 bad; null: unmarked), chosen by a hash of their ids.

    Features are computed where the texts are; the driver gets the lines' numbers only.
    """
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = (
        marked.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                lines = read_lines(part.column("text"))
                cut = lambda x, b=lines.bounds: [x[i:j].astype("<f8").tobytes() for i, j in zip(b[:-1], b[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.array(cut(lines.features), pa.binary()), pa.array(cut(lines.lengths), pa.binary())],
                    ["doc_id", "quality", "features", "lengths"],
                )

    rows = (
        texts(docs).join(F.broadcast(chosen), "doc_id")
        .mapInArrow(describe, "doc_id long, quality int, features binary, lengths binary").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["features"]))
    lengths = [np.frombuffer(r["lengths"], "<f8") for r in rows]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in lengths]))).astype(np.int64)
    width = _CLASSES + 3
    features = np.frombuffer(b"".join(r["features"] for r in rows), "<f8").reshape(-1, width)
    good = np.array([r["quality"] for r in rows], dtype=int) == 1
    return QualityModel.fit(Lines(features, np.concatenate([np.zeros(0), *lengths]), bounds), good)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The score of each text, 0 to 1, higher is better. A null, empty or blank text gets the share
    of good training documents."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        scores = [model.score(read_lines(column.slice(a, b - a))) for a, b in slices(column)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, model: QualityModel, good_score: float = GOOD_SCORE) -> DataFrame:
    """Per document: ``doc_id``, ``score`` as of ``quality_score``, and ``predicted``: 1 from
    ``good_score`` on, else 0."""
    scored = texts(docs).select("doc_id", quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_score).cast("int"))
