"""Exact deduplication of texts, safe for a text that a large share of the rows repeats.

Copies are combined where they are read, then in groups of one digest and salt, then across salts.
Rows are combined only when their whole texts are equal, never on the digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.llm.common import store, texts

#: A digest with more copies than this, and than this share of all rows, is dealt over salts.
SALT_ROWS = 1000
SALT_SHARE = 1e-5


def one_space(text: Column | str) -> Column:
    """Each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame) -> DataFrame:
    """Per document the copy that stays: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts that differ only in the length and kind of white space are equal. The smallest
    ``doc_id`` of equal texts stays. A null text is empty. Rows that repeat a ``doc_id`` all count
    in ``group_size``, and one of them at most is ``kept``.
    """
    rows = texts(docs).select("doc_id", one_space("text").alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))

    counts = rows.groupBy("digest").count()
    total = docs.count()
    # At most 1 / SALT_SHARE digests can be that frequent, whatever the number of rows.
    size = max(SALT_ROWS, int(total * SALT_SHARE))
    frequent = store(
        counts.where(F.col("count") > size).select(
            "digest", F.ceil(F.col("count") / size).cast("int").alias("salts")
        ),
        "frequent-digests",
    )

    salted = rows.join(F.broadcast(frequent), "digest", "left").withColumn(
        "salt", F.when(F.col("salts").isNotNull(), F.pmod(F.xxhash64("doc_id"), "salts"))
    )
    groups = store(
        salted.groupBy("digest", "salt", "text")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
        .select(
            "digest",
            "salt",
            F.when(F.col("salt").isNotNull(), F.col("text")).alias("text"),
            F.col("members")[0].alias("winner"),
            "members",
        ),
        "salted-groups",
    )

    winners = groups.where(F.col("salt").isNotNull())
    across = (
        winners.groupBy("digest", "text")
        .agg(
            F.min("winner").alias("keep_id"),
            F.sum(F.size("members")).alias("group_size"),
            F.collect_list("winner").alias("winners"),
        )
        .select("digest", F.explode("winners").alias("winner"), "keep_id", "group_size")
    )
    alone = groups.where(F.col("salt").isNull()).select(
        "digest", "members", F.col("winner").alias("keep_id"), F.size("members").cast("long").alias("group_size")
    )
    together = winners.join(across, ["digest", "winner"]).select("digest", "members", "keep_id", "group_size")
    return (
        alone.union(together)
        .select("digest", "keep_id", "group_size", F.posexplode("members").alias("place", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            ((F.col("place") == 0) & (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
