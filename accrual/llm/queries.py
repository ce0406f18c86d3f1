"""The corpus operators applied to whole tables, with the settings of a production run.

Each query takes a session and a folder that holds ``documents.parquet``, ``embeddings.parquet``,
``labels.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.config import run_folder
from accrual.llm import (
    exact_dedup,
    language,
    mixing,
    packing,
    pages,
    passages,
    quality,
    similarity,
    token_counts,
    token_files,
    top_k,
)
from accrual.llm.common import small_table
from accrual.llm.tokens import vocabulary

#: How much the sources count in a mix, in the order of their names and repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the first document with the same text, white space aside."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings by inner product, for every 50th embedding."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantised("embedding").alias("vector")
    )
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files; read back where each lies and a checksum of its ids."""
    files = run_folder(spark, "token-files")
    docs = _table(spark, folder, "documents")
    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), 0, files)
    return token_files.document_digests(spark, files)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = language.held_out("doc_id")
    model = quality.learn_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(docs: DataFrame, share: float, most: int) -> DataFrame:
    """Mix documents so that sources get words by ``SOURCE_WEIGHTS``, ``share`` times all words
    together and ``most`` times its size for one source at most.

    Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and ``copies``.
    """
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size")).where("doc_id is not null")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k, s in enumerate(order)}
    targets = mixing.share_by_weight(sizes, weights, share * sum(sizes.values()), most)
    mixed = mixing.mix_sources(sized.select("doc_id", "size", F.array("source").alias("sources")), targets, most)
    facts = small_table(
        docs.sparkSession,
        [(s, sizes[s], targets[s]) for s in order],
        "source string, source_size long, target double",
    )
    return mixed.join(F.broadcast(facts), F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", "copies"
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    mixed = source_mix(_table(spark, folder, "documents"), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word n-grams."""
    return similarity.similar_documents(_table(spark, folder, "documents"), size=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    held_out = language.held_out("doc_id")
    languages = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, languages).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier documents."""
    return passages.remove_repeats(_table(spark, folder, "documents")).drop("removed")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_pages(_table(spark, folder, "pages"))
