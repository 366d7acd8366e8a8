"""Sorting, ranks, paging and multi-valued sort modes.

A rank over a whole table must not come from an unpartitioned window (that
moves every row into one task). :func:`global_rank` instead range-partitions
on the full sort order (which ends with the document key, so ties split
evenly), numbers rows inside each partition, and adds the row counts of the
earlier partitions, a small table with one number per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.sources.tables import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_partitions(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a 0-based, gap-free row number in the DataFrame's current partition
    order (partition by partition, rows in their order inside each). The rows are
    written once: a second pass over the plan could divide them differently."""
    staged = stored(df.withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    staged = staged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    # One row per partition: few enough for a single task and for every task to hold.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    off = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).select(
        "_pid", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    return (staged.join(F.broadcast(off), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_pid", "_local", "_offset"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based rank of every row in a total order (the order must end with a
    unique key so that ranks are distinct and deterministic)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return number_partitions(ranged, "_r").withColumn(name, (F.col("_r") + 1).cast("long")).drop("_r")


def key_order(key=("index_name", "doc_type", "doc_id")) -> list[Column]:
    return [F.col(k).asc() for k in key]


# --- multi-valued sort modes ---------------------------------------------------

def _non_null(values: Column) -> Column:
    return F.filter(values, lambda x: x.isNotNull())


def sort_value(values: Column, mode: str) -> Column:
    """Reduce an array for sorting: avg (default), min, max or sum over its
    non-null elements; null when there are none."""
    a = _non_null(values)
    has = F.coalesce(F.size(a), F.lit(0)) > 0
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    if mode == "avg":
        v = total / F.size(a)
    elif mode == "sum":
        v = total
    elif mode == "min":
        v = F.array_min(a).cast("double")
    elif mode == "max":
        v = F.array_max(a).cast("double")
    else:
        raise ValueError(f"unknown sort mode {mode!r}")
    return F.when(has, v)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """First k rows per group. ``row_number() <= k`` lets Spark keep only k rows
    per group in every map task before the shuffle, so a huge group costs no
    more than a small one."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
