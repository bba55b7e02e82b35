import pytest
from pyspark.sql import functions as F
from tallyframe.operators.ranking import cluster_sort

# made up for the test: listing lines whose field 3 is a district; the last line is short
LINES = ["1,x,x,north", "2,x,x,north", "3,x,x,东区", "4,x,x,west", "5,x"]
SPEC = {"id": (0, "bigint"), "district": (3, "string")}


def test_cluster_sort_keeps_groups_contiguous_and_ordered(spark):
    rows = [(f"o{i % 5}", float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "order_id string, price double")
    parts = cluster_sort(df, ["order_id"], [F.col("price").desc()], 3).rdd.glom().collect()
    seen = set()
    for part in parts:
        prev = None
        for r in part:
            if prev is None or r.order_id != prev.order_id:
                assert r.order_id not in seen
                seen.add(r.order_id)
            else:
                assert r.price <= prev.price
            prev = r
    assert len(seen) == 5
