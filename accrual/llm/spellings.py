"""Spelling variants: words that differ by one letter, grouped under the most frequent of them.

The words form a trie, kept as a table of nodes: a node is a beginning of a word. A state is a word,
the letters of it that are read and the node reached. States with their edit behind them advance level
by level by a join with the nodes; they end as neighbours where word and node end together. Before its
edit a word stands at its own beginnings, so such states need no table.

Near the root nearly every letter leads on. So each word is entered twice, forwards and backwards, and
the edit is made in its latter half, where few words share the beginning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.config import run_folder
from accrual.llm.common import store

#: Letters of a word.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Longest words that the trie holds, a level for each letter.
TRIE_LETTERS = 32
#: Bits that tell which letters follow a node.
MASK_BITS = 63


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` for each run of letters in the documents' texts, A to Z in lower case. A null
    text has none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("run"))


def frequent_words(words: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """``word`` and ``n`` for each word of at least ``letters`` letters that occurs ``times`` times."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _letter(text: str, before: Column | int) -> Column:
    """The letter with ``before`` others ahead of it; empty behind the end."""
    return F.substring(text, before + 1, F.lit(1))


def _bit(letter: Column) -> Column:
    """The letter's bit in a mask, and no bit for no letter. Letters may share one."""
    place = F.pmod(F.crc32(letter.cast("binary")), F.lit(MASK_BITS)).cast("int")
    return F.when(letter == "", F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), place))


def _leads_on(read: str) -> Column:
    """Whether the node has the word's next letter below it, or ends a word where the word ends."""
    following = _letter("entry", F.col(read))
    return F.when(following == "", F.col("ends")).otherwise(F.col("mask").bitwiseAND(_bit(following)) != 0)


def _trie_pairs(words: DataFrame) -> DataFrame:
    """``a`` and ``b`` for near words of at most ``TRIE_LETTERS`` letters, one way round, some repeated."""
    # The first letter of an entry tells its direction. ``half`` is where its latter half begins.
    size = F.length("word")
    forwards = words.select(F.concat(F.lit(">"), "word").alias("entry"), (F.floor(size / 2) + 1).cast("int").alias("half"))
    backwards = words.select(F.concat(F.lit("<"), F.reverse("word")).alias("entry"), (F.ceil(size / 2) + 1).cast("int").alias("half"))
    entries = store(forwards.union(backwards).withColumn("size", F.length("entry")), "entries")
    # Edits are made in the latter half, so the walk never stands at shorter beginnings of a word.
    depth = F.explode(F.sequence(F.greatest(F.floor((F.col("size") - 1) / 2).cast("int"), F.lit(1)), F.col("size")))
    nodes = (
        entries.select("entry", "size", depth.alias("depth"))
        .groupBy("depth", F.substring("entry", F.lit(1), F.col("depth")).alias("node"))
        .agg(F.bit_or(_bit(_letter("entry", F.col("depth")))).alias("mask"), F.bool_or(F.col("depth") == F.col("size")).alias("ends"))
    )
    nodes = store(nodes, "trie")
    span = entries.agg(F.min("half"), F.max("size")).first()
    if span[0] is None:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    walked, reached = run_folder(words.sparkSession, "walked"), None
    for level in range(span[0], span[1] + 1):
        below = nodes.where(F.col("depth") == level + 1).drop("depth")
        open_ = entries.where((F.col("half") <= level) & (F.col("size") > level))
        own, start = _letter("entry", F.lit(level)), F.substring("entry", F.lit(1), F.lit(level))
        # Leave out a letter, the last of equal ones.
        states = open_.where(own != _letter("entry", F.lit(level + 1))).select(
            "entry", "size", F.lit(level + 1).alias("read"), start.alias("at")
        )
        # A word whose last letter is left out is already at its neighbour.
        words_here = nodes.where((F.col("depth") == level) & F.col("ends")).select(F.col("node").alias("at"))
        ended = states.where("read = size").join(words_here, "at", "left_semi").select("entry", "size", "read", F.col("at").alias("node"))
        if reached is not None:
            states = states.union(reached.select("entry", "size", "read", "node"))
        advanced = (
            states.where("read < size").withColumn("node", F.concat("at", _letter("entry", F.col("read")))).drop("at")
            .join(below, "node").select("entry", "size", (F.col("read") + 1).alias("read"), "node", "mask", "ends")
        )
        # Put a greater letter for one; the other word finds the lesser.
        replaced = (
            open_.withColumn("at", start)
            .join(below.withColumn("at", F.substring("node", F.lit(1), F.lit(level))), "at")
            .where(_letter("node", F.lit(level)) > own)
            .select("entry", "size", F.lit(level + 1).alias("read"), "node", "mask", "ends")
        )
        step = advanced.union(replaced).where(_leads_on("read")).drop("mask", "ends").union(ended)
        step.write.parquet(f"{walked}/level={level}")
        reached = words.sparkSession.read.schema(step.schema).parquet(f"{walked}/level={level}")
    pairs = words.sparkSession.read.schema(step.schema).parquet(walked).where("read = size")

    def word(entry: str) -> Column:
        letters = F.substring(entry, F.lit(2), F.length(entry))
        return F.when(F.col(entry).startswith("<"), F.reverse(letters)).otherwise(letters)

    return pairs.select(word("entry").alias("a"), word("node").alias("b"))


def _long_pairs(words: DataFrame) -> DataFrame:
    """Near words of which one exceeds ``TRIE_LETTERS``. One edit leaves the first or the last letters, half as
    many as that, as they are."""
    half = TRIE_LETTERS // 2
    ends = words.where(F.length("word") >= TRIE_LETTERS).select(
        F.col("word").alias("a"), F.length("word").alias("size"),
        F.explode(F.array(F.concat(F.lit(">"), F.left("word", F.lit(half))), F.concat(F.lit("<"), F.right("word", F.lit(half))))).alias("end"),
    )
    others = ends.select(F.col("a").alias("b"), "end", F.explode(F.array("size", F.col("size") + 1)).alias("size"))
    return ends.join(others, ["end", "size"]).where(
        (F.col("size") > TRIE_LETTERS) & (F.levenshtein("a", "b", 1) == 1)
    ).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all pairs of different ``words`` that one inserted, deleted or replaced letter
    tells apart, both ways round."""
    words = words.select("word")
    pairs = _trie_pairs(words.where(F.length("word") <= TRIE_LETTERS)).union(_long_pairs(words))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead to. Each round doubles the steps taken; as forms are
    ever more frequent, they lead in no circle."""
    roots = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        following = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = following.drop("moved")
        if following.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """For each of the ``words`` (``word`` and how often it occurs, ``n``) its near words and its usual form.

    ``form`` is the most frequent near word (the first in code-point order among equals), if it occurs
    ``times`` times as often, else null; ``form_n`` is how often it occurs. ``root`` is where forms lead in
    the end, the word itself without any. ``n_near`` counts near words. Null and empty words are left
    out; a word on several rows counts with the sum of them.
    """
    words = store(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = near_words(words)
    best = (
        near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    )
    judged = store(
        words.join(best, "word", "left").withColumn("usual", -F.col("best.minus") >= F.col("n") * times).select(
            "word", F.when(F.col("usual"), F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("usual"), -F.col("best.minus")).alias("form_n"),
        ),
        "forms",
    )
    roots = _follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
