"""From raw documents to packed training sequences, in five stages.

Each stage is a function of a session, the documents that the stage before it kept, and the folder of
the input tables. What it returns is written as Parquet and read again for the next stage, so a lost
executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.config import run_folder
from accrual.llm import exact_dedup, packing, quality, queries, similarity
from accrual.llm.common import join_rows, store
from accrual.llm.tokens import vocabulary


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from ``labels`` and from the
    documents that reach this stage."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score("text", model) >= quality.GOOD_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text, once if its row is repeated. Documents without an id
    go."""
    kept = store(exact_dedup.find_copies(docs).where("kept").select("doc_id"), "kept")
    repeated = store(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    first = join_rows(docs, kept, "left_semi")
    plain = _unused(docs, "plain")
    once = join_rows(first, repeated, "left_semi").withColumn(plain, exact_dedup.one_space("text"))
    return (
        join_rows(first, repeated, "left_anti").select(docs.columns)
        .union(once.dropDuplicates(["doc_id", plain]).select(docs.columns))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its 5-word n-grams."""
    groups = similarity.similar_documents(docs, size=5, percent=80)
    first = store(groups.where("doc_id = component_id").select("doc_id"), "kept")
    return join_rows(docs, first, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until their sources have the words that their weights ask for. A document
    that the mix takes twice comes out twice."""
    mixed = queries.source_mix(docs, share=1.75, most=2)
    times, copy = _unused(docs, "times"), _unused(docs, "copy")
    copies = store(mixed.where("copies > 0").select("doc_id", F.col("copies").alias(times)), "copies")
    repeated = join_rows(docs, copies).withColumn(copy, F.explode(F.sequence(F.lit(1), times)))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
