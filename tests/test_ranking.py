import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import positions_within_groups, top_distinct_values, with_global_position


def _hot_group_rows(spark):
    rnd = random.Random(3)
    # made up for the test: one order holding most rows, small orders, ties, NaN and NULL prices
    rows = [("hot", f"p{rnd.randint(0, 50):03d}", rnd.choice([1.0, 2.5, float("nan"), None, rnd.random()]))
            for _ in range(3000)]
    rows += [(f"o{i % 40}", f"p{i:03d}", float(i % 7)) for i in range(400)]
    return spark.createDataFrame(rows, "order_id string, product_id string, price double")


def test_positions_match_a_window_when_a_group_spans_partitions(spark):
    df = _hot_group_rows(spark)
    order = [F.col("price").desc_nulls_last(), F.col("product_id")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        got = positions_within_groups(df, ["order_id"], order)
        spans = got.where("order_id = 'hot'").select(F.spark_partition_id()).distinct().count()
        got_rows = got.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert spans > 1
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("order_id").orderBy(*order)))

    def norm(r):
        return (r.order_id, r.position, r.product_id, "nan" if r.price != r.price else r.price)

    assert sorted(map(norm, got_rows), key=lambda x: (x[0], x[1])) == sorted(map(norm, want.collect()), key=lambda x: (x[0], x[1]))


def test_global_position_is_a_total_order(spark):
    df = spark.createDataFrame([(i % 97, f"k{i}") for i in range(2000)], "v int, k string")
    rows = with_global_position(df, [F.col("v").desc(), F.col("k")]).collect()
    assert sorted(r.position for r in rows) == list(range(1, 2001))
    ordered = sorted(rows, key=lambda r: r.position)
    assert ordered == sorted(rows, key=lambda r: (-r.v, r.k))


def test_top_distinct_values_keep_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", None)], "k string, n int")
    assert {(r.k, r.rank) for r in top_distinct_values(df, "n", 2).collect()} == {("a", 1), ("b", 1), ("c", 2)}
