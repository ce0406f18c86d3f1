"""Token ids and token counts of whole texts, with any vocabulary file of the ``tokenizers``
library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Set
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from accrual.llm.words import is_space, text_bytes

#: Encoded pieces remembered by a worker, and the longest piece worth remembering, in bytes.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
#: Pieces that the library encodes at once; what it returns is hundreds of times their size.
ENCODED_PIECES = 8192
#: Bytes of text worth encoding at once: the more, the fewer pieces are looked up again.
ENCODED_BYTES = 4 << 20

#: Characters besides the ASCII ones that some libraries count as white space; texts with them are
#: not cut.
_UNUSUAL_SPACE = (
    "[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]"
)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Characters before which a word may be cut, if the vocabulary's pre-tokenizer parts them from it.
_MARKS = ".,;:!?"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def parted_marks(tokenizer: Tokenizer) -> str:
    """Those of ``_MARKS`` that never share a pre-token or an added token with a letter before them."""
    split, added = tokenizer.pre_tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return "".join(
        m for m in _MARKS
        if split and len(split.pre_tokenize_str("a" + m)) == 2 and not any(m in token for token in added)
    )


def cut(column: pa.Array, marks: str = "") -> tuple[pa.Array, np.ndarray]:
    """The texts' pieces, and the number of each text's first piece (with a last end).

    A piece is white space and the text after it. No pre-token of a byte-level or word-level BPE
    reaches from text into following white space, so these are the places where a text can be cut
    safely. Those of ``marks`` that follow an ASCII letter begin a piece too: a word is then the same
    piece with and without a comma after it.
    """
    data, offsets = text_bytes(column)
    space = is_space(data)
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    if marks:
        mark = np.zeros(256, dtype=bool)
        mark[list(marks.encode())] = True
        starts[1:-1] |= mark[data[1:]] & _LETTER[data[:-1]]
    for row in np.flatnonzero(pc.match_substring_regex(column, _UNUSUAL_SPACE).to_numpy(zero_copy_only=False)):
        starts[offsets[row] : offsets[row + 1]] = False
    starts[offsets] = True
    at = np.flatnonzero(starts)
    buffers = [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, buffers), np.searchsorted(at, offsets)


class _Remembered(Set):
    """Pieces and their results in two Arrow columns, which take a fraction of the memory of a
    dictionary of Python objects."""

    _from_iterable = set

    def __init__(self, kind: pa.DataType) -> None:
        self.pieces, self.results = pa.array([], pa.binary()), pa.array([], kind)

    def __len__(self) -> int:
        return len(self.pieces)

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.pieces.to_pylist())

    def __contains__(self, piece: object) -> bool:
        return piece in self.pieces.to_pylist()

    def add(self, pieces: pa.Array, results: pa.Array) -> None:
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.results = pa.concat_arrays([self.results, results])

    def find(self, wanted: pa.Array, missing: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Which of the ``wanted`` pieces that are ``missing`` are here, and their results. They are
        no longer missing then."""
        at = pc.fill_null(pc.index_in(self.pieces, value_set=wanted), -1).to_numpy()
        rows = np.flatnonzero(at >= 0)
        rows = rows[missing[at[rows]]]
        missing[at[rows]] = False
        return at[rows], self.results.take(pa.array(rows))


class _Pieces:
    """Encodes texts piece by piece and remembers the result of frequent pieces.

    A text's ids are those of its pieces in a row, so the result equals
    ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    #: Arrow type of a piece's result.
    kind: pa.DataType

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = parted_marks(self.tokenizer)
        self.known, self.earlier = _Remembered(self.kind), _Remembered(self.kind)

    def results(self, encodings: list) -> pa.Array:
        raise NotImplementedError

    def totals(self, results: pa.Array, pieces: np.ndarray, bounds: np.ndarray) -> list:
        raise NotImplementedError

    def __call__(self, texts: pa.Array) -> list:
        """What ``totals`` makes of each text's pieces. Null counts as empty."""
        pieces, bounds = cut(texts.fill_null(""), self.marks)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        if len(self.known) > REMEMBERED // 2:
            # Pieces that come up again move on; the others are forgotten at the next change.
            self.earlier, self.known = self.known, _Remembered(self.kind)
        missing = np.ones(len(distinct), dtype=bool)
        known, known_results = self.known.find(distinct, missing)
        again, again_results = self.earlier.find(distinct, missing)
        new = np.flatnonzero(missing)
        unknown, parts = distinct.take(pa.array(new)), [again_results]
        for first in range(0, len(new), ENCODED_PIECES):
            part = [p.decode() for p in unknown.slice(first, ENCODED_PIECES).to_pylist()]
            parts.append(self.results(self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))
        added, added_results = np.concatenate((again, new)), pa.concat_arrays(parts)
        short = pc.less_equal(pc.binary_length(distinct.take(pa.array(added))), LONGEST_REMEMBERED)
        self.known.add(distinct.take(pa.array(added).filter(short)), added_results.filter(short))
        place = np.empty(len(distinct), dtype=np.int64)
        place[np.concatenate((known, added))] = np.arange(len(distinct))
        return self.totals(
            pa.concat_arrays([known_results, added_results]), place[coded.indices.to_numpy()], bounds
        )


class Counter(_Pieces):
    """The number of ids of each text."""

    kind = pa.int64()

    def results(self, encodings: list) -> pa.Array:
        return pa.array(map(len, encodings), self.kind)

    def totals(self, results: pa.Array, pieces: np.ndarray, bounds: np.ndarray) -> list[int]:
        before = np.concatenate(([0], np.cumsum(results.to_numpy()[pieces])))
        return np.diff(before[bounds]).tolist()


class Encoder(_Pieces):
    """The ids of each text as little-endian unsigned 32-bit integers."""

    kind = pa.large_binary()

    def results(self, encodings: list) -> pa.Array:
        ids = np.fromiter(chain.from_iterable(e.ids for e in encodings), dtype="<u4")
        ends = np.fromiter(accumulate((4 * len(e) for e in encodings), initial=0), dtype=np.int64)
        return pa.Array.from_buffers(self.kind, len(encodings), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def totals(self, results: pa.Array, pieces: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        data, offsets = text_bytes(results.take(pa.array(pieces)))
        edges = offsets[bounds]
        return [data[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The worker's counter for a vocabulary file, loaded once."""
    return Counter(path)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return Encoder(path)
