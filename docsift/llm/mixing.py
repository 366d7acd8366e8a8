"""Mixing sources to target weights, in whole blocks of equal length."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docsift.llm.storage import stored
from docsift.llm.words import word_count

SHARD_WORDS = 2_000_000
MOST_SHARDS = 1 << 16  # of a source; beyond it shards grow, not what reaches Spark's driver


def target_words(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share all words by weight; no source gets over ``most`` times its size, the rest is shared again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i] if full else weights[i] * unit)
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def apportion(votes: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: seats go one after the other to the highest quotient votes / (2 * seats so far + 1)."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # Rounded shares are what some divisor gives; from there a few seats with the next quotients are given or taken.
    won = [math.floor(v * seats / total + 0.5) for v in votes]
    more = seats - sum(won)
    step = 1 if more > 0 else -1
    quotient = lambda i: votes[i] / (2 * won[i] + step)
    heap = [(-step * quotient(i), i) for i in range(len(votes)) if votes[i] and (step > 0 or won[i])]
    heapq.heapify(heap)
    for _ in range(abs(more)):
        _, i = heapq.heappop(heap)
        won[i] += step
        if step > 0 or won[i]:
            heapq.heappush(heap, (-step * quotient(i), i))
    return won


def _quotas(votes: list[float], block: int) -> list[int]:
    """Words for each vote: whole blocks, and what is left of the total as the last, shorter one."""
    total = round(sum(votes))
    blocks = math.ceil(total / block)
    quotas = [seats * block for seats in apportion(votes, blocks)]
    if missing := blocks * block - total:
        before = apportion(votes, blocks - 1)
        last = next(i for i, seats in enumerate(before) if seats * block < quotas[i])
        quotas[last] -= missing
    return quotas


def _mixed(docs: DataFrame, weights: tuple[float, ...], most: float, block: int, seed: int) -> DataFrame:
    """Columns row (a struct of all columns of docs), size, source_size, target and taken (see ``mix_sources``)."""
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.col("source").cast("string").alias("name"),
                       word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"),
                       F.xxhash64(F.lit(seed), F.col("doc_id")).alias("drawn"))
    totals = rows.groupBy("name").agg(F.sum("size")).collect()
    counts = spark.createDataFrame([(source, min(MOST_SHARDS, math.ceil((n or 0) / SHARD_WORDS)) or 1) for source, n in totals],
                                   "source string, shards long")
    counts = stored(counts, "sources")  # Spark knows the size of a stored table and sends a small one to all tasks
    rows = (rows.join(counts, F.col("name").eqNullSafe(F.col("source")))
            .withColumn("shard", F.pmod(F.shiftright("drawn", 8), F.col("shards"))).drop("source", "shards"))
    shards = rows.groupBy("name", "shard").agg(F.sum("size").alias("n")).collect()
    shards = sorted(shards, key=lambda r: (r["name"] is None, r["name"] or "", r["shard"]))
    names = list(dict.fromkeys(r["name"] for r in shards))
    sizes = dict.fromkeys(names, 0)
    for r in shards:
        sizes[r["name"]] += r["n"]
    targets = dict(zip(names, target_words(list(sizes.values()), [weights[i % len(weights)] for i in range(len(names))],
                                           most)))
    votes = [targets[r["name"]] * r["n"] / max(1, sizes[r["name"]]) for r in shards]
    plan = [(r["name"], r["shard"], r["n"], sizes[r["name"]], targets[r["name"]], min(quota, int(most * r["n"])))
            for r, quota in zip(shards, _quotas(votes, block))]
    plan = spark.createDataFrame(plan, "key string, part long, words long, source_size long, target double, quota long")
    plan = stored(plan, "quotas")
    before = F.sum("size").over(Window.partitionBy("name", "shard").orderBy("drawn", "doc_id", "size", "text_hash")
                                .rowsBetween(Window.unboundedPreceding, -1))
    joined = rows.withColumn("before", F.coalesce(before, F.lit(0))).join(
        plan, F.col("name").eqNullSafe(F.col("key")) & (F.col("shard") == F.col("part")))
    rounds = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(F.lit(0))
    rest = F.greatest(F.lit(0), F.least("size", F.col("quota") - rounds * F.col("words") - F.col("before")))
    return joined.select("row", "size", "source_size", "target", (rounds * F.col("size") + rest).cast("long").alias("taken"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, block: int = 64,
                seed: int = 42) -> DataFrame:
    """How many words of each document a mix takes that gives the sources their target weights.

    Sources in the order of their names' code points, null last, weigh ``weights``, repeated as often as needed. They
    share as many words as all documents have (see ``target_words``). Each source is dealt over shards, their number by
    its own size, so that small sources are not scattered in large corpora. Sainte-Laguë apportionment gives every shard
    of every source a whole number of blocks of ``block`` words; the very last block holds what is left. In a shard the
    documents stand in an order drawn with ``seed``, and its quota takes blocks from the beginning, as often through
    the whole shard as it needs. So one document per shard may be taken in part, always its beginning.

    Returns the columns of docs and size (words), source_size, target (of the source) and taken (repeats counted, at
    most ``most`` times size). Columns of docs with these four names are replaced. Null texts and texts without words
    have size 0 and are never taken. Reruns give the same result; rows that share an id are told apart by their texts,
    and equal rows each count. An empty table gives an empty result. The totals per source and shard, one row for some
    million words, are all that reaches Spark's driver.
    """
    mix = _mixed(docs, weights, most, block, seed)
    return mix.select(*[f"row.`{c}`" for c in docs.columns if c not in ("size", "source_size", "target", "taken")],
                      "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, block: int = 64,
                    seed: int = 42) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, with the columns of docs, whatever their names.

    A document taken in part gives one row more, with the first words of its text and, if there is such a column,
    n_chars set to their length. Documents without words are not in the mix.
    """
    mix, size = _mixed(docs, weights, most, block, seed), F.greatest("size", F.lit(1))
    whole = F.floor(F.col("taken") / size).cast("int")
    part = (F.col("taken") - whole * F.col("size")).cast("int")
    words = F.regexp_extract_all("row.text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"))
    begun = F.when(part > 0, F.array(F.array_join(F.slice(words, 1, part), ""))).otherwise(F.array().cast("array<string>"))
    out = mix.select("row", F.explode(F.concat(F.array_repeat("row.text", whole), begun)).alias("mixed"))
    new = {"text": F.col("mixed")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("mixed").cast(docs.schema["n_chars"].dataType)
    return out.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
