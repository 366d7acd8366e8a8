"""Whole-table ranks and sort modes agree with plain Python sorting."""

import random

from pyspark.sql import functions as F

from docsift.operators.ranking import global_rank, number_partitions, sort_value


def test_global_rank_is_a_dense_total_order(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.choice([None, 1, 2, 3]), rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, a int, b double").repartition(7)
    order = [F.col("a").desc_nulls_last(), F.col("b").asc(), F.col("k").asc()]
    got = {r["k"]: r["rank"] for r in global_rank(df, order, partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_number_partitions_counts_every_row_once(spark):
    df = spark.range(0, 1000, 1, 9)
    got = sorted(r["_row"] for r in number_partitions(df).collect())
    assert got == list(range(1000))


def test_sort_modes_on_arrays(spark):
    df = spark.createDataFrame([("A", [1.0, 9.0]), ("B", [4.0, 4.0, 4.0]), ("C", [6.0]), ("D", []),
                                ("E", None), ("F", [None, 2.0])], "id string, v array<double>")

    def order(mode):
        vals = df.select("id", sort_value(F.col("v"), mode).alias("s")).collect()
        return "".join(r["id"] for r in sorted(vals, key=lambda r: (r["s"] is None, r["s"] or 0, r["id"])))

    assert order("avg") == "FBACDE"
    assert order("max") == "FBCADE"
    assert order("min") == "AFBCDE"
    assert order("sum") == "FCABDE"


def test_ranks_of_a_million_rows(spark):
    rows = spark.range(1_000_000).select("id", F.xxhash64("id").alias("h"))
    ranks = global_rank(rows, [F.col("h").asc(), F.col("id").asc()])
    got = ranks.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (1_000_000, 1, 1_000_000)
