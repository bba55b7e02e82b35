import math

import pytest

from tallyframe.operators.joins import lookup_join
from tallyframe.plans import shop

ORDER_SCHEMA = "order_id string, order_date string, product_id string, amount int"
PRODUCT_SCHEMA = "product_id string, name string, category_id string, price int"


@pytest.fixture
def orders(spark):
    # made up for the test: three order lines, one naming an unknown product
    return spark.createDataFrame([("o1", "20240101", "k1", 2), ("o2", "20240102", "k1", 5),
                                  ("o3", "20240102", "k9", 1)], ORDER_SCHEMA)


@pytest.fixture
def products(spark):
    return spark.createDataFrame([("k1", "kettle", "c1", 30), ("k2", "茶杯", "c1", 4)], PRODUCT_SCHEMA)


def test_lookup_join_policies(spark, orders, products):
    dim = products.select("product_id", "name")
    assert lookup_join(orders, dim, "product_id", "keep").count() == 3
    assert lookup_join(orders, dim, "product_id", "drop").count() == 2
    with pytest.raises(Exception):
        lookup_join(orders, dim, "product_id", "error").collect()


def test_lookup_join_broadcasts_by_the_bytes_of_the_dimension(spark, orders, products):
    def plan():
        joined = shop.order_names(orders, products)
        joined.collect()  # the join is chosen once the size of the dimension is measured
        return joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]

    assert "BroadcastHashJoin" in plan()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")
    try:
        assert "BroadcastHashJoin" not in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_shuffle_join_union_and_cogroup(spark, orders, products):
    assert shop.order_product_pairs(orders, products).count() == 2
    assert shop.tagged_union(orders, products).count() == 5
    sizes = {r.product_id: (len(r.orders), len(r.products))
             for r in shop.order_product_groups(orders, products).collect()}
    assert sizes == {"k1": (2, 1), "k2": (0, 1), "k9": (1, 0)}


def test_orphans(spark, orders, products):
    extra = spark.createDataFrame([("o4", None, None, 1), ("o5", None, "k1 ", 1)], ORDER_SCHEMA)
    got = sorted(r.order_id for r in shop.unknown_product_lines(orders.unionByName(extra), products).collect())
    assert got == ["o3", "o4", "o5"]


def test_product_dedup_prefers_smallest_row_with_nulls_last(spark):
    prods = spark.createDataFrame([("p1", "b", "c1", 5), ("p1", "a", "c2", None), ("p1", "a", "c2", 3),
                                   ("p2", None, "c1", 1), ("p2", "z", "c1", 1), ("p3", "x", "c1", 1),
                                   ("p3", "x", "c1", 1)], PRODUCT_SCHEMA)
    got = {r.product_id: tuple(r)[1:] for r in shop.unique_products(prods).collect()}
    assert got == {"p1": ("a", "c2", 3, 3, True), "p2": ("z", "c1", 1, 2, True), "p3": ("x", "c1", 1, 2, False)}


def test_top_item_orders_nan_first_null_last(spark):
    basket = spark.createDataFrame([("o1", "k1", 9.5), ("o1", "k2", 100.0), ("o2", "k4", 7.0), ("o2", "k3", 7.0),
                                    ("o3", "k1", 1.0), ("o4", "k5", None), ("o4", "k6", float("nan")),
                                    ("o5", "k8", None), ("o5", "k7", None)],
                                   "order_id string, product_id string, price double")
    got = {r.order_id: (r.product_id, r.price) for r in shop.top_items(basket).collect()}
    assert got["o1"] == ("k2", 100.0) and got["o2"] == ("k3", 7.0) and got["o3"] == ("k1", 1.0)
    assert got["o4"][0] == "k6" and math.isnan(got["o4"][1])
    assert got["o5"] == ("k7", None)
    top3 = {(r.order_id, r.position): r.product_id for r in shop.top_n_items(basket, 3).collect()}
    assert top3[("o4", 1)] == "k6" and top3[("o4", 2)] == "k5"


def test_top_item_plan_has_partial_aggregation(spark):
    basket = spark.createDataFrame([("o1", "k1", 1.0)], "order_id string, product_id string, price double")
    plan = shop.top_items(basket)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_order_day_formats(spark):
    df = spark.createDataFrame([("1", "20240131", "k", 1), ("1", "2024-01-31", "k", None), ("2", "00000000", "k", 1),
                                ("3", None, "k", 1), ("4", "20240230", "k", 1)], ORDER_SCHEMA)
    got = [tuple(r) for r in shop.daily_orders(df).collect()]
    assert len(got) == 1 and got[0][1:] == (1, 2, 1)


def test_delimited_round_trip(spark, scratch):
    basket = spark.createDataFrame([("o1", "k1", 0.1), ("o1", "k1", 0.1), ("o2", None, None),
                                    ("o3", "k2", float("nan")), ("o4", "k3", 1e-7)],
                                   "order_id string, product_id string, price double")
    back = shop.export_basket(basket, scratch + "/out").collect()
    assert sorted(map(repr, back)) == sorted(map(repr, basket.collect()))
    with pytest.raises(Exception):
        shop.export_basket(basket, scratch + "/out")
    bad = spark.createDataFrame([("o\t1", "k", 1.0)], "order_id string, product_id string, price double")
    with pytest.raises(Exception):
        shop.export_basket(bad, scratch + "/bad")


def test_revenue_classes(spark):
    # made up for the test: units sold and prices that put products on both sides of each border
    prods = [("a", "A", None, 10), ("a\u00a0", "B", None, 99), ("b", None, None, 10), ("c", "C", None, 1), ("d", "D", None, 1), ("e", "E", None, None), ("f", "F", None, 5)]
    sales = [("a ", 7), ("a", 1), (" b", 1), ("c", 5), ("d", 5), ("e", 9), ("f", -1), ("f", None), (None, 3), ("z", 8)]
    orders = spark.createDataFrame([("1", None, p, n) for p, n in sales], "order_id string, order_date string, product_id string, amount int")
    table = spark.createDataFrame(prods, "product_id string, name string, category_id string, price int")
    got = {r.product_id: (r.revenue, r.above_share, r.revenue_class) for r in shop.revenue_classes(orders, table).collect()}
    assert got == {"a": (80, 0, "A"), "b": (10, 0.8, "B"), "c": (5, 0.9, "B"), "d": (5, 0.9, "B"), "e": (0, 1, "C"), "f": (-5, 1, "C")}
    assert {(r.above_share, r.revenue_class) for r in shop.revenue_classes(orders.limit(0), table).collect()} == {(None, "C")}
    assert shop.revenue_classes(orders, table.limit(0)).count() == 0
