"""Per-group ranking of every row equals a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.operators.ranking import rank_within, top_k_within


def skewed(spark):
    # one hot group with a third of the rows, many small groups, tied values
    rows = [(1, i % 7, f"k{i:05d}") for i in range(3000)]
    rows += [(g, (g * i) % 5, f"k{g}-{i}") for g in range(2, 300) for i in range(20)]
    return spark.createDataFrame(rows, "g int, v int, key string")


def plain(df, cols):
    w = Window.partitionBy("g").orderBy(*cols)
    return {(r.g, r.key): r.rk for r in df.withColumn("rk", F.row_number().over(w)).collect()}


def test_rank_equals_window(spark):
    df = skewed(spark)
    order = [F.col("v").desc(), F.col("key").asc()]
    want = plain(df, order)
    got = {(r.g, r.key): r.rk for r in rank_within(df, ["g"], order, "rk").collect()}
    assert got == want


def test_null_groups_are_ranked(spark):
    df = spark.createDataFrame([(g, i, f"k{g}{i}") for g in (None, 1) for i in range(5)], "g int, v int, key string")
    order = [F.col("v").asc()]
    got = {(r.g, r.key): r.rk for r in rank_within(df, ["g"], order, "rk").collect()}
    assert got == plain(df, order) and len(got) == 10


def test_rank_without_groups(spark):
    df = skewed(spark)
    got = [r.rk for r in rank_within(df, [], [F.col("key").asc()], "rk").orderBy("key").collect()]
    assert got == list(range(1, df.count() + 1))


def test_top_k_within(spark):
    df = skewed(spark)
    got = top_k_within(df, ["g"], [F.col("v").desc(), F.col("key").asc()], "rk", 3)
    assert got.filter("g = 1").count() == 3
    assert got.groupBy("g").count().agg(F.max("count")).first()[0] == 3


def test_salted_join_equals_plain_join(spark):
    from lendscope.operators.skew import salted_join

    # one hot key with most of the facts, a few cold keys, one key without a match
    facts = spark.createDataFrame(
        [("hot", i, float(i)) for i in range(2000)] + [(f"k{i}", i, 1.0) for i in range(50)] + [("none", 1, 2.0)],
        "k string, n int, v double",
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"D{i}") for i in range(50)], "k string, label string")
    for how in ("inner", "left"):
        want = sorted(facts.join(dim, "k", how).collect())
        got = sorted(salted_join(facts, dim, "k", how, hot_rows=100, salts=8).collect())
        assert got == want, how
