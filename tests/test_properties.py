from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.operators.aggregate import word_count
from tallyframe.operators.joins import lookup_join, shuffle_join
from tallyframe.plans import traffic
from tests.conftest import lines_df

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

field = st.sampled_from(["", " ", "12", "-3", "12a", "9" * 25, "x", "1590", "1361", "13800"])
record = st.lists(field, min_size=0, max_size=13).map("\t".join)
text_line = st.lists(st.sampled_from(["a", "b", "", "Ä", "a,", "\t"]), max_size=6).map(" ".join)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=30))
def test_traffic_laws(spark, lines):
    df = lines_df(spark, lines)
    q = traffic.line_quality(df).first()
    assert q.legal + q.illegal == q.total == len(lines)
    totals = traffic.phone_totals(df).withColumn("bucket", traffic.bucket_column())
    per_bucket = {r.bucket: r.c for r in totals.groupBy("bucket").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert sum(per_bucket.values()) == totals.count()
    assert set(per_bucket) <= {0, 1, 2}


@SETTINGS
@given(st.lists(text_line, min_size=1, max_size=30), st.integers(min_value=1, max_value=7))
def test_word_counts_do_not_depend_on_partitioning(spark, lines, parts):
    df = lines_df(spark, lines)
    a = {tuple(r) for r in word_count(df, "line").collect()}
    b = {tuple(r) for r in word_count(df.repartition(parts), "line").collect()}
    assert a == b
    assert sum(n for _, n in a) == sum(len([w for w in ln.split(" ") if w]) for ln in lines)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2", "o3"]), st.sampled_from(["k1", "k2", "k3", "k4", None])),
                max_size=20))
def test_lookup_equals_inner_join_on_a_unique_dimension(spark, orders):
    fact = spark.createDataFrame(orders, "order_id string, product_id string")
    dim = spark.createDataFrame([("k1", "one"), ("k2", "two")], "product_id string, name string")
    a = sorted(map(tuple, lookup_join(fact, dim, "product_id", "drop").select("order_id", "product_id", "name").collect()))
    b = sorted(map(tuple, shuffle_join(fact, dim, "product_id").select("order_id", "product_id", "name").collect()))
    assert a == b
