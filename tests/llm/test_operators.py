"""Corpus operators against brute force over small made-up documents.

The rows include nulls, empty and blank texts, repeated rows, copies, near copies, a text much longer
than the others, and extra columns whose names clash with results.
"""

import hashlib
import random
import re
import tempfile
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accrual.llm import (
    exact_dedup, language, mixing, packing, passages, quality, similarity, token_counts, token_files, tokens, top_k,
)
from accrual.llm.common import small_table, text_batches
from accrual.llm.components import connected_components
from accrual.llm.tokens import counter, encoder, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, digest string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 9))) for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=70))
    near = texts[3].split() + draw.choices(words, k=150)
    return [
        *texts, None, "", " \t\n", "one", "one two", "ONE  two", texts[0], texts[0].replace(" ", "\n\t"), texts[1],
        *(f"{' '.join(draw.choices(words, k=20))} {passage} {k}" for k in range(5)),
        *(" ".join([*near[:k], "changed", *near[k + 1 :]]) for k in range(0, 40, 5)),
        " ".join(draw.choices(words, k=20_000)), "été 日本語 <|endoftext|> 12", "x" * 5000,
    ]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", f"s{k % 3}" if k % 7 else None, "clash", "clash") for k, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def _ids(texts, name, end):
    encoded = Tokenizer.from_file(vocabulary(name)).encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    return {k: np.array([*e.ids, end], "<u4") for k, e in zip(texts, encoded, strict=True)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    odd = ["a\x1cb  c <|endoftext|> d", "  x", "x  ", "a    b", "don't\n\n\nfoo 12 ..! \t\t", "", None, "Σ ΑΣ", "\r\n\r\n a", "e ́", "a\xa0 b", "\u3000 c \u2003d", " ", "é" * 70]
    whole = Tokenizer.from_file(vocabulary(name))
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in odd]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(vocabulary(name))(pa.array(odd))] == want
    assert counter(vocabulary(name))(pa.array(odd)) == list(map(len, want))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_mark_follows_it(name):
    whole, encode = Tokenizer.from_file(vocabulary(name)), tokens.Encoder(vocabulary(name))
    encode(pa.array(["a word"]))
    before = set(encode.known)
    odd = ["a word, word. word!", "a.b e.g., x?!y don't.s a.\u0301 é. 3.5 <|endoftext|>.a a:<|endoftext|>", "a;", ".a", "a .. b"]
    got = encode(pa.array(odd[:1]))
    assert set(encode.known) - before == {b",", b".", b"!"}
    got += encode(pa.array(odd[1:]))
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_pieces_that_recur_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 8)
    encode = tokens.Counter(vocabulary("byte_bpe_50k.json"))
    for k in range(20):
        encode(pa.array([f"often again x{k} y{k} z{k}"]))
        assert {b"often", b" again"} <= set(encode.known)
        assert len(encode.known) + len(encode.earlier) <= 20
    assert b" x0" not in encode.known | encode.earlier


def test_remembered_pieces_take_little_memory():
    encode, n = tokens.Encoder(vocabulary("word_bpe_49k.json")), 50_000
    text = pa.array([" ".join(f"w{k}q" for k in range(n))])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    encode(text)
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert len(encode.known) == n
    assert taken < 64 * n


def test_small_tables_start_no_python_workers(spark, capsys):
    rows = [(1, ["a", None], None), (2, None, 1.5), (3, [], 2.0)]
    table = small_table(spark, rows, "k int, names array<string>, x double")
    assert [tuple(r) for r in table.collect()] == rows
    table.explain()
    assert "LocalTableScan" in capsys.readouterr().out


def test_text_batches_are_small_and_leave_the_setting(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = spark.conf.get(name)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    with text_batches(spark):
        got = [r.n for r in spark.range(0, 5000, 1, 2).mapInArrow(sizes, "n long").collect()]
    assert sum(got) == 5000 and max(got) <= 1000
    assert spark.conf.get(name) == own


def test_token_counts(docs, nothing, texts):
    want = {k: len(i) - 1 for k, i in _ids(texts, "byte_bpe_50k.json", 0).items()}
    rows = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        k: (len((texts[k] or "").encode()), n, n > 512) for k, n in want.items()
    }
    assert token_counts.count_tokens(nothing, vocabulary("byte_bpe_50k.json")).count() == 0


def test_plans_place_every_piece_without_overlap():
    for seed in range(60):
        draw = random.Random(seed)
        capacity = draw.choice([10, 17, 100, 4096])
        counts = {n: draw.choice([1, 2, 3, 50]) for n in draw.sample(range(1, capacity + 1), min(capacity, 30))}
        sequences, placed = defaultdict(list), Counter()
        for length, first, n, sequence, each, offset in packing.plan_sequences(counts, capacity).itertuples(index=False):
            assert first == placed[length]
            placed[length] += n
            for k in range(n):
                sequences[sequence + k // each].append((offset + k % each * length, length))
        assert placed == counts
        for parts in sequences.values():
            parts.sort()
            assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
            assert sum(n for _, n in parts) <= capacity


def test_packing(docs, nothing, texts):
    want = _ids(texts, "word_bpe_49k.json", 1)
    twice = docs.union(docs.where("doc_id = 3"))
    rows = packing.pack_documents(twice, vocabulary("word_bpe_49k.json"), 1, 512).collect()
    pieces, sequences = Counter(), defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == Counter(
        (k, at // 512, at, len(i[at : at + 512]), zlib.crc32(i[at : at + 512].tobytes()))
        for k, i in [*want.items(), (3, want[3])] for at in range(0, len(i), 512)
    )
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    assert packing.pack_documents(nothing, vocabulary("word_bpe_49k.json"), 1).count() == 0


def test_token_files_return_what_was_written(spark, docs, texts):
    folder = tempfile.mkdtemp(prefix="accrual-tokens-") + "/files"
    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), 0, folder, shard_ids=5000)
    want, start = _ids(texts, "byte_bpe_50k.json", 0), 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.document_digests(spark, folder).collect()}
    for k in sorted(want):
        assert got.pop(k) == (start, len(want[k]), zlib.crc32(want[k].tobytes()))
        start += len(want[k])
    assert not got
    keys = spark.createDataFrame([(5,), (7,), (5,), (None,), (10**9,), (-3,)], "doc_id long")
    found = {r.doc_id: r.ids for r in token_files.lookup(spark, folder, keys).collect()}
    assert found == {k: want[k].tolist() for k in (5, 7)}


def test_a_token_lookup_opens_only_the_files_with_its_documents(spark, docs):
    folder = tempfile.mkdtemp(prefix="accrual-tokens-") + "/my files"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), 0, folder, shard_ids=5000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = token_files.lookup(spark, folder, spark.createDataFrame([(5,)], "doc_id long"))
    assert [r.doc_id for r in found.collect()] == [5]
    assert len(found.inputFiles()) == 1 < len(spark.read.parquet(folder).inputFiles())


@pytest.mark.parametrize("salt_rows", [1000, 1])
def test_exact_copies(docs, nothing, texts, salt_rows, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SALT_ROWS", salt_rows)
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(k)
    want = {
        (k, min(m), len(m), k == min(m), hashlib.sha256(t.encode()).hexdigest()) for t, m in groups.items() for k in m
    }
    assert {tuple(r) for r in exact_dedup.find_copies(docs).collect()} == want
    assert exact_dedup.find_copies(nothing).count() == 0
    repeated = exact_dedup.find_copies(docs.where("doc_id = 9").union(docs.where("doc_id = 9"))).collect()
    assert [r.group_size for r in repeated] == [2, 2] and sum(r.kept for r in repeated) == 1
    two_texts = docs.where("doc_id < 3").unionByName(docs.where("doc_id < 3").withColumn("text", F.lit("another")))
    assert sorted(r.group_size for r in exact_dedup.find_copies(two_texts).collect()) == [1, 1, 1, 3, 3, 3]


def test_near_duplicates(docs, nothing, texts):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for k, t in texts.items():
            words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")]
            runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or [tuple(words)] * bool(words)
            sets[k] = set(runs)
        component = {k: k for k in sets}
        for a in sets:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    old, new = max(component[a], component[b]), min(component[a], component[b])
                    component = {k: new if c == old else c for k, c in component.items()}
        rows = similarity.similar_documents(docs, size, percent).collect()
        assert {tuple(r) for r in rows} == {(k, len(s), component[k]) for k, s in sets.items()}
    assert similarity.similar_documents(nothing).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    want = {(k, 0) for k in range(41)} | {(80, 80), (90, 80)}
    assert {tuple(r) for r in connected_components(links).collect()} == want


def test_factors_hold_every_known_run():
    for seed in range(200):
        draw = np.random.default_rng(seed)
        texts = [draw.integers(0, 3, draw.integers(0, 60)).astype(np.uint64) for _ in range(4)]
        texts[0] = np.concatenate([texts[0], texts[1][5:30], texts[2][:20], texts[1][2:9]])
        size = int(draw.integers(1, 8))
        known = {tuple(t[i : i + size]) for t in texts[1:] for i in range(len(t) - size + 1)}
        want = {i + k for i in range(len(texts[0]) - size + 1) if tuple(texts[0][i : i + size]) in known for k in range(size)}
        assert {i for a, b in passages.factor(texts[0], texts[1:], size) for i in range(a, b)} == want


@pytest.mark.parametrize("frequent", [50_000, 3])
def test_repeated_passages(docs, nothing, texts, frequent, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT_KEYS", frequent)
    monkeypatch.setattr(passages, "FREQUENT_BLOCKS", frequent)
    first, want = {}, set()
    for k, t in texts.items():
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), k) < k:
                gone[i : i + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want.add((k, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    rows = passages.remove_repeats(docs).collect()
    assert {tuple(r)[:4] for r in rows} == want and any(0 < w[2] < w[1] for w in want)
    assert all(sum(b - a for a, b in r.removed) == r.n_removed for r in rows)
    assert passages.remove_repeats(nothing).count() == 0


def test_top_k(spark):
    draw = np.random.default_rng(3)
    vectors = {k: v for k, v in enumerate(draw.integers(-9, 9, (700, 6)).tolist())}
    rows = [*vectors.items(), (3, vectors[3]), (900, None), (None, [1] * 6), (901, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = set()
    for q in range(0, 700, 50):
        scores = sorted((-int(np.dot(vectors[q], v)), k) for k, v in vectors.items() if k != q)[:5]
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_k.top_k(frame, F.col("vec_id") % 50 == 0).collect()} == want
    odd = spark.createDataFrame([([0.5, -0.001],), ([1.0, None],), ([float("nan"), 1.0],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(top_k.quantised("v")).collect()] == [[128, -1], None, None, None]


def test_mixing_meets_overlapping_quotas_and_repeats_evenly(spark):
    assert mixing.share_by_weight({"a": 10, "b": 100, None: 0}, {"a": 3, "b": 1, None: 2}, 90, 2) == {"a": 20, "b": 70, None: 0}
    groups = [(frozenset("a"), 100), (frozenset("ab"), 100), (frozenset("b"), 10)]
    assert mixing.route(groups, {"a": 100, "b": 110}, 2) == [100, 100, 10]
    rows = [(k, k % 9, ["a"] if k % 2 else ["b", None]) for k in range(400)]
    items = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    quotas = {"a": 1000, "b": 300, None: 200}
    mixed = mixing.mix_sources(items, quotas).collect()
    words = Counter()
    for r in mixed:
        words["a" if r.sources == ["a"] else "b"] += r.size * r.copies
    assert len(mixed) == 400 and abs(words["a"] - 1000) < 9 and abs(words["b"] - 500) < 9
    assert Counter(map(str, mixed)) == Counter(map(str, mixing.mix_sources(items.repartition(7), quotas).collect()))
    assert mixing.mix_sources(items.limit(0), quotas).count() == 0


def test_learned_models_on_held_out_documents(spark, data_root, nothing):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    out = language.held_out("doc_id")
    languages = language.learn_languages(docs.where(~out))
    found = language.identify_languages(docs, languages).join(docs.where(out).select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = quality.learn_quality(docs, labels.where(~out))
    scored = quality.score_quality(docs, model).join(labels.where(out), "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "\n \n"), (5, "the and of " * 20_000)], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(odd, languages).orderBy("doc_id").collect()][:4] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert language.identify_languages(nothing, language.learn_languages(nothing)).count() == 0
    assert quality.score_quality(odd, quality.learn_quality(nothing, labels)).count() == 5


def test_pipeline_stages_keep_the_columns_and_drop_copies(spark, texts, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs = docs.union(docs.limit(3))
    for _, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, f"{data_root}/sf0.001")
        assert after.columns == docs.columns and 0 < after.count()
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert once.count() == once.select("doc_id").distinct().count() == once.select("text").distinct().count()
