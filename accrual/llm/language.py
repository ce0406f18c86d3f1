"""Language identification with a bit-sliced Bloom filter of n-grams.

The filter is one table whose entries have a bit for each language. A lookup of an n-gram combines
a few entries and returns every language whose training texts hold it. A text is in the language
that most of its n-grams belong to, once the expected false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.llm.common import texts
from accrual.llm.words import SLICE_BYTES, slices, text_bytes

#: Labelled documents that a language is learned from, about. More don't change the filter much.
TRAINING_DOCUMENTS = 1500
#: Entries of the filter as a power of two.
TABLE_BITS = 20
UNKNOWN = "und"

_HASHES = tuple(np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
#: Letters in lower case, bytes of other alphabets as they are, anything else a space.
_FOLD = np.array(
    [c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)],
    dtype=np.uint8,
)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that nothing is learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def _folded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The folded bytes of all rows, three spaces before and after each, and each row's first byte
    (with a last end)."""
    spaces = pa.scalar("   ", column.type)
    data, offsets = text_bytes(pc.binary_join_element_wise(spaces, column.fill_null(""), pa.scalar("", column.type)))
    return np.concatenate((_FOLD[data], np.full(3, 32, np.uint8))), offsets


def _grams(folded: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """All runs of 4 bytes as numbers, in parts of ``SLICE_BYTES``, each with the place of its first."""
    for first in range(0, len(folded) - 3, SLICE_BYTES):
        part = folded[first : first + SLICE_BYTES + 3].astype(np.uint32)
        yield first, part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24


def _places(grams: np.ndarray, table_bits: int) -> Iterator[np.ndarray]:
    """The table entries of each n-gram, one array for each hash function."""
    for factor in _HASHES:
        yield (grams * factor) >> np.uint32(32 - table_bits)


@dataclass
class LanguageFilter:
    """``table`` has a row for each hash value and a column of bits for each 8 or 64 languages."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def of_entries(
        cls, languages: list[str], places: np.ndarray, words: np.ndarray, bits: np.ndarray,
        table_bits: int = TABLE_BITS,
    ) -> LanguageFilter:
        """A filter whose entry ``place`` has the ``bits`` of 64 languages, those from 64 * ``word`` on."""
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        table = np.zeros((1 << table_bits, max(1, -(-len(languages) // 64))), dtype=kind)
        table[places, words] = bits.astype(kind)
        return cls(languages, table)

    def supports(self, column: pa.Array) -> np.ndarray:
        """For each row and language the share of n-grams that the language holds, without the
        share that the filter would report for unknown n-grams."""
        folded, bounds = _folded(column)
        table_bits = len(self.table).bit_length() - 1
        hits = np.zeros((len(column), len(self.languages)))
        for first, grams in _grams(folded):
            places = list(_places(grams, table_bits))
            ends = np.clip(bounds - first, 0, len(grams))
            for k in range(len(self.languages)):
                if k % 64 == 0:
                    found = np.bitwise_and.reduce([self.table[at, k // 64] for at in places])
                seen = np.concatenate(([0], np.cumsum((found & self._bit(k)) != 0)))
                hits[:, k] += seen[ends[1:]] - seen[ends[:-1]]
        false = self._false_positives
        return np.clip((hits / np.diff(bounds)[:, None] - false) / np.maximum(1 - false, 1e-9), 0, 1)

    def _bit(self, language: int) -> np.integer:
        return self.table.dtype.type(1 << language % 64)

    @cached_property
    def _false_positives(self) -> np.ndarray:
        """For each language the chance that the filter reports an n-gram it has never seen."""
        filled = [np.mean((self.table[:, k // 64] & self._bit(k)) != 0) for k in range(len(self.languages))]
        return np.array(filled) ** len(_HASHES)


def learn_languages(
    docs: DataFrame, documents: int = TRAINING_DOCUMENTS, table_bits: int = TABLE_BITS
) -> LanguageFilter:
    """Learn from documents with ``doc_id``, ``text`` and ``lang``.

    Of each language about ``documents`` texts, chosen by a hash of their ids, give all their
    n-grams. Each task fills its own part of the filter and Spark combines the entries, so the
    driver gets at most the table, whatever the texts' number and length.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        none = np.zeros(0, np.int64)
        return LanguageFilter.of_entries([], none, none, none, table_bits)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, documents / n))])
    sample = labelled.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << table_bits, -(-len(languages) // 64)), dtype=np.uint64)
        for batch in batches:
            langs = batch.column("lang")
            for k, language in enumerate(languages):
                texts_of = batch.column("text").filter(pc.equal(langs, language))
                for first, last in slices(texts_of):
                    for _, grams in _grams(_folded(texts_of.slice(first, last - first))[0]):
                        for at in _places(grams, table_bits):
                            table[at, k // 64] |= np.uint64(1 << k % 64)
        places, words = np.nonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(words), pa.array(table[places, words].view(np.int64))],
            ["place", "word", "bits"],
        )

    entries = (
        sample.select("text", "lang")
        .mapInArrow(fill, "place long, word long, bits long")
        .groupBy("place", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    columns = [entries.column(name).to_numpy() for name in ("place", "word", "bits")]
    return LanguageFilter.of_entries(languages, *columns, table_bits)


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred`` and ``score``, the language's share of the support
    of the two likeliest.

    A null text and a text without letters are ``und`` with score 0. Ties go to the language that
    comes first by name.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted: list[str] = []
            scores: list[float] = []
            for first, last in slices(batch.column("text")):
                part = batch.column("text").slice(first, last - first)
                shares = languages.supports(part)
                for text, row in zip(part.to_pylist(), shares, strict=True):
                    letters = languages.languages and any(map(str.isalpha, text))
                    best = int(np.argmax(row)) if letters else 0
                    both = row[np.argsort(-row)[:2]].sum()
                    predicted.append(languages.languages[best] if letters else UNKNOWN)
                    scores.append(float(row[best] / both) if letters and both else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return texts(docs).mapInArrow(identify, "doc_id long, lang_pred string, score double")
