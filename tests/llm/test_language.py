"""The language filter against exact n-gram sets. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from accrual.llm.language import learn_languages

SCHEMA = "doc_id long, text string, lang string"


def _exact_grams(text: str) -> list[bytes]:
    folded = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in text.lower().encode())
    padded = b"   " + folded + b"   "
    return [padded[k : k + 4] for k in range(len(padded) - 3)]


def _rows(languages: int, texts: int) -> list[tuple]:
    draw = random.Random(3)
    rows = []
    for k in range(languages):
        letters = draw.sample("abcdefghijklmnopqrstuvwxyzéßñ", 8)
        for _ in range(texts):
            words = ["".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(draw.randint(1, 60))]
            rows.append((len(rows), ", ".join(words), f"l{k:02d}"))
    return rows


def _compare(spark, rows, asked):
    exact: dict[str, set] = {}
    for _, text, lang in rows:
        exact.setdefault(lang, set()).update(_exact_grams(text))
    learned = learn_languages(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert learned.languages == sorted(exact)
    expected = [[np.mean([g in exact[lang] for g in _exact_grams(text)]) for lang in sorted(exact)] for text in asked]
    np.testing.assert_allclose(learned.supports(pa.array(asked)), expected, atol=0.03)


def test_every_ngram_of_the_texts_is_known(spark):
    rows = _rows(3, 40)
    _compare(spark, rows, [r[1] for r in rows[::9]] + ["", "Zebra 12 + x", "été " * 10])


def test_more_languages_than_one_word_of_bits_holds(spark):
    rows = _rows(70, 3)
    _compare(spark, rows, [r[1] for r in rows[::20]])


def test_a_text_longer_than_one_part(spark):
    rows = _rows(2, 20)
    _compare(spark, rows, [f"{rows[0][1]} {rows[-1][1]} ".ljust(1000) * 2500, rows[3][1]])
