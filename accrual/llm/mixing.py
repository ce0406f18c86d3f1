"""Mixing of overlapping sources to target sizes by minimum-cost flow.

A document may belong to several sources. Documents with the same sources form a group; the flow
routes the words of each group to source quotas, and each further repetition of a group costs more
than the one before, so repeats spread evenly. Spark then picks the documents of each group by a
seeded hash.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from math import ceil, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.llm.common import small_table, store

#: Documents that are weighed one by one where a group's budget ends, if the group isn't huge.
FINE_DOCUMENTS = 1000


def share_by_weight(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Share ``total`` among sources by weight. No source gets more than ``most`` times its size;
    what is above goes to the others by weight."""
    targets: dict = {}
    open_sources = [s for s in sizes if weights[s] > 0]
    while open_sources:
        unit = max(total - sum(targets.values()), 0) / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * unit > most * sizes[s]]
        if not full:
            targets |= {s: weights[s] * unit for s in open_sources}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        open_sources = [s for s in open_sources if s not in targets]
    return {s: targets.get(s, 0.0) for s in sizes}


def route(groups: Sequence[tuple[frozenset, int]], quotas: Mapping, most: int) -> list[int]:
    """Words that each group gives, so that the quotas are met as far as they can be.

    ``groups`` are pairs of sources and size. The k-th repetition of a word costs k, and the flow
    meets the quotas at the least cost: it repeats nothing while fresh words are left.
    """
    start, end = "start", "end"
    edges: list[list] = []  # to, capacity left, cost; the reverse edge is its neighbour
    of: dict = {}

    def join(a, b, capacity: int, cost: int) -> None:
        for here, there, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            of.setdefault(here, []).append(len(edges))
            edges.append([there, room, price])

    for k, (sources, size) in enumerate(groups):
        for copy in range(most):
            join(start, k, size, copy)
        for source in sources:
            join(k, ("source", source), most * size, 0)
    for source, quota in quotas.items():
        join(("source", source), end, quota, 0)
    while True:
        cost, came, waiting = {start: 0}, {}, deque([start])
        while waiting:
            here = waiting.popleft()
            for e in of.get(here, ()):
                there, room, price = edges[e]
                if room and cost[here] + price < cost.get(there, float("inf")):
                    cost[there], came[there] = cost[here] + price, e
                    waiting.append(there)
        if end not in cost:
            break
        path, at = [], end
        while at != start:
            path.append(came[at])
            at = edges[came[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return [
        sum(edges[e ^ 1][1] for e in of.get(start, ()) if edges[e][0] == k)
        for k in range(len(groups))
    ]


def fill(sizes: Sequence[int], budget: int) -> list[bool]:
    """Which documents to take, in order, so that their sizes come near the budget."""
    taken = []
    for size in sizes:
        taken.append(size <= budget)
        budget -= size * taken[-1]
    rest = [(abs(budget - size), k) for k, size in enumerate(sizes) if not taken[k]]
    if rest and min(rest)[0] < budget:
        taken[min(rest)[1]] = True
    return taken


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(items: DataFrame, quotas: Mapping, most: int = 2, seed: int = 0) -> DataFrame:
    """How often to take each document: ``doc_id``, ``size``, ``sources`` (sorted) and ``copies``
    (0 to ``most``).

    ``items`` has ``doc_id``, ``size`` (words) and ``sources`` (an array; null elements name the
    null source, a null array none). ``quotas`` gives the words wanted from each source. The driver
    handles one row for each combination of sources. Within a group every document is taken equally
    often but for one copy, which those get that come first by a hash of ``doc_id`` and the seed.
    The same input and seed give the same mix.
    """
    rows = store(
        items.select("doc_id", "size", F.array_sort(F.array_distinct("sources")).alias("sources")),
        "mix",
    )
    found = rows.groupBy("sources").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: str(r["sources"]))
    words = route(
        [(frozenset(r["sources"] or ()), r["size"]) for r in found],
        {s: round(q) for s, q in quotas.items()},
        most,
    )
    plan = [
        (
            r["sources"],
            *(divmod(w, r["size"]) if r["size"] else (0, 0)),
            ceil(r["n"] / max(FINE_DOCUMENTS, sqrt(r["n"]))),
        )
        for r, w in zip(found, words, strict=True)
    ]
    if not plan:
        return rows.withColumn("copies", F.lit(0))
    plan_table = small_table(
        rows.sparkSession,
        [(k, *p) for k, p in enumerate(plan)],
        f"group int, sources {rows.schema['sources'].dataType.simpleString()}, base int, budget long, buckets int",
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = (
        rows.join(F.broadcast(plan_table), rows["sources"].eqNullSafe(plan_table["sources"]))
        .drop(plan_table["sources"])
        .withColumn("order", order)
        .withColumn("bucket", F.pmod("order", "buckets"))
        .select("doc_id", "size", "sources", "group", "base", "budget", "bucket", "order")
    )
    upto = F.sum("words").over(Window.partitionBy("group").orderBy("bucket"))
    buckets = (
        dealt.groupBy("group", "bucket", "budget").agg(F.sum("size").alias("words"))
        .withColumn("left", F.col("budget") - (upto - F.col("words")))
        .select("group", "bucket", "left", (F.col("words") <= F.col("left")).alias("whole"))
    )
    placed = dealt.join(buckets, ["group", "bucket"])
    at_end = ~F.col("whole") & (F.col("left") > 0)

    def last_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id", "size"])
        more = fill(rows["size"].tolist(), int(rows["left"].iloc[0]))
        return rows[["doc_id", "size", "sources"]].assign(copies=rows["base"] + more)

    schema = f"doc_id long, size long, sources {rows.schema['sources'].dataType.simpleString()}, copies int"
    fine = placed.where(at_end).groupBy("group").applyInPandas(last_bucket, schema)
    return placed.where(~at_end).select(
        "doc_id", "size", "sources", (F.col("base") + F.col("whole").cast("int")).alias("copies")
    ).union(fine)
