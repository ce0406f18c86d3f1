"""Spelling variants against a comparison of all pairs of words. The words are made up for the tests."""

import random
from collections import defaultdict

from accrual.llm.spellings import frequent_words, group_spellings, letter_runs, near_words


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _words() -> dict[str, int]:
    draw = random.Random(2)
    words = {"".join(draw.choices("abcé", k=draw.randint(1, 7))): draw.choice([1, 2, 5, 30, 200]) for _ in range(250)}
    long_ = "".join(draw.choices("abcdefg", k=32))
    for w in (long_, long_ + "x", long_ + "xy", "x" + long_, long_[:9] + "z" + long_[9:], long_[:20] + long_[21:], long_ * 90, long_ * 90 + "q", "a" * 33, "a" * 34, "a" * 32):
        words[w] = draw.choice([1, 9, 50])
    return words


def test_groups_match_all_pairs(spark):
    words = _words()
    near = defaultdict(set)
    for a in words:
        near[a] |= {b for b in words if _near(a, b)}
    form = {}
    for a in words:
        best = min(near[a], key=lambda b: (-words[b], b), default=None)
        form[a] = best if best and words[best] >= 5 * words[a] else None

    def root(a):
        return root(form[a]) if form[a] else a

    rows = [(w, n, "clash") for w, n in words.items()] + [(None, 5, None), ("", 5, None)]
    frame = spark.createDataFrame(rows, "word string, n long, form string").repartition(3)
    assert {tuple(r) for r in near_words(frame.where("word <> ''")).collect()} == {(a, b) for a in words for b in near[a]}
    got = group_spellings(frame)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = [(a, form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ x2y\nAÇa", "x"), (2, None, "x"), (3, "", "x"), (4, "12", "x")], "doc_id long, text string, run string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, r) for r in ("don", "t", "ÉtÉ", "x", "y", "aÇa")]


def test_frequent_words_and_no_words(spark):
    words = spark.createDataFrame([("abcdef",)] * 5 + [("abcdeg",)] * 4 + [("abc",)] * 9 + [(None,)], "word string")
    assert [tuple(r) for r in frequent_words(words).collect()] == [("abcdef", 5)]
    assert group_spellings(frequent_words(words.limit(0))).collect() == []
