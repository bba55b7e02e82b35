"""Order and product analytics over ``shop_orders`` (order_id, order_date, product_id, amount),
``products`` (product_id, name, category_id, price) and ``basket_lines`` (order_id,
product_id, price).

The product list is small and may repeat an id; it is made unique first, choosing the row
smallest by (name, category_id, price) with NULLs last, and then joined to the order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import anti_join, cogroup, lookup_join, shuffle_join, union_tagged
from tallyframe.operators.pairs import frequent_pairs
from tallyframe.operators.ranking import first_per_key, positions_within_groups, running_total, top_distinct_values, top_n_per_group
from tallyframe.session import checkpoint_root, new_work_dir
from tallyframe.sources.tables import read_table, store_table

PRODUCT_COLUMNS = ["name", "category_id", "price"]


def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def basket_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_lines")


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.coalesce(F.col(c), F.lit("") if c != "price" else F.lit(0))]


def unique_products(prods: DataFrame) -> DataFrame:
    """One row per product_id, the smallest by (name, category_id, price) with NULLs last,
    plus ``copies`` (rows with that id) and ``conflicting`` (rows differ)."""
    order = [k for c in PRODUCT_COLUMNS for k in _nulls_last(c)]
    best = F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(order)],
                          *[F.col(c) for c in PRODUCT_COLUMNS])).alias("_best")
    return prods.groupBy("product_id").agg(
        best, F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*PRODUCT_COLUMNS)).alias("_variants"),
    ).select("product_id", *[F.col(f"_best.{c}").alias(c) for c in PRODUCT_COLUMNS], "copies",
             (F.col("_variants") > 1).alias("conflicting"))


def product_dimension_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The unique product table as stored; ``conflicting`` marks ids whose rows differ."""
    return store_table(unique_products(products(spark, root)), f"{new_work_dir(spark, 'products')}/unique")


def product_dimension(prods: DataFrame) -> DataFrame:
    """The unique product rows without the bookkeeping columns."""
    return first_per_key(prods, ["product_id"],
                         [k for c in PRODUCT_COLUMNS for k in _nulls_last(c)], PRODUCT_COLUMNS)


def order_names(orders: DataFrame, prods: DataFrame, on_missing: str = "keep") -> DataFrame:
    """Every order line with its product name; Spark broadcasts the names if their bytes allow it."""
    dim = product_dimension(prods).select("product_id", "name")
    return lookup_join(orders, dim, "product_id", on_missing=on_missing).select(
        "order_id", "order_date", "product_id", "amount", "name")


def order_product_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    return order_names(shop_orders(spark, root), products(spark, root))


def unknown_product_lines(orders: DataFrame, prods: DataFrame) -> DataFrame:
    """Order lines whose product_id is NULL or names no product."""
    return anti_join(orders, prods.select("product_id"), "product_id")


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return unknown_product_lines(shop_orders(spark, root), products(spark, root))


def order_product_pairs(orders: DataFrame, prods: DataFrame) -> DataFrame:
    return shuffle_join(orders, prods.select("product_id", "name"), "product_id").select(
        "order_id", "order_date", "amount", "product_id", "name")


def order_product_shuffle_join(spark: SparkSession, root: str) -> DataFrame:
    return order_product_pairs(shop_orders(spark, root), products(spark, root))


def order_product_groups(orders: DataFrame, prods: DataFrame) -> DataFrame:
    return cogroup(orders.select("product_id", "order_id", "order_date", "amount"),
                   prods.select("product_id", *PRODUCT_COLUMNS), "product_id", "orders", "products")


def order_product_cogroup(spark: SparkSession, root: str) -> DataFrame:
    return order_product_groups(shop_orders(spark, root), products(spark, root))


def tagged_union(orders: DataFrame, prods: DataFrame) -> DataFrame:
    out = union_tagged({"orders": orders, "products": prods})
    return out.select("source", "product_id", "order_id", "order_date", "amount", "name",
                      "category_id", "price")


def orders_products_tagged_union(spark: SparkSession, root: str) -> DataFrame:
    return tagged_union(shop_orders(spark, root), products(spark, root))


def product_line_counts(orders: DataFrame, prods: DataFrame, k: int = 10) -> DataFrame:
    counts = (orders.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("lines")))
    top = top_distinct_values(counts, "lines", k)
    dim = product_dimension(prods).select("product_id", "name")
    return top.join(dim, "product_id", "left").select("product_id", "name", "lines", "rank")


def product_order_counts_top_k(spark: SparkSession, root: str) -> DataFrame:
    return product_line_counts(shop_orders(spark, root), products(spark, root), 10)


def _joined_lines(orders: DataFrame, prods: DataFrame) -> DataFrame:
    """Order lines joined to the unique product rows; unmatched lines dropped."""
    dim = product_dimension(prods)
    return lookup_join(orders, dim, "product_id", on_missing="drop")


def category_top_products(orders: DataFrame, prods: DataFrame) -> DataFrame:
    counts = (_joined_lines(orders, prods).groupBy("category_id", "product_id", "name")
              .agg(F.count(F.lit(1)).alias("lines")))
    best = first_per_key(counts, ["category_id"], [-F.col("lines"), F.col("product_id")],
                         ["product_id", "name", "lines"])
    return best.select("category_id", "product_id", "name", "lines")


def top_product_per_category(spark: SparkSession, root: str) -> DataFrame:
    return category_top_products(shop_orders(spark, root), products(spark, root))


def category_amounts(orders: DataFrame, prods: DataFrame) -> DataFrame:
    rows = _joined_lines(orders.where(F.col("amount").isNotNull()), prods)
    revenue = F.coalesce(F.sum(F.col("amount").cast("bigint") * F.col("price")), F.lit(0))
    return rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("bigint").alias("units"),
        revenue.cast("bigint").alias("revenue"))


def category_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return category_amounts(shop_orders(spark, root), products(spark, root))


#: White space of all scripts, at either end of a text.
ENDS = (r"^{0}+|{0}+\z").format(r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def revenue_classes(orders: DataFrame, prods: DataFrame) -> DataFrame:
    """``product_id, name, revenue, above_share, revenue_class`` for every product, sold or not.

    Class A brings the first 80% of revenue, B the next 15% and C the rest. ``above_share`` is the share of
    products that bring more than this one, NULL if nothing brings any. Order lines are summed per
    product before they meet its price; shares are added up over distinct revenues, in sorted pieces.
    """
    checkpoint_root(orders.sparkSession)
    trimmed = F.regexp_replace("product_id", ENDS, "")
    units = orders.withColumn("product_id", trimmed).groupBy("product_id").agg(F.sum("amount").alias("units"))
    revenue = F.coalesce(F.col("units") * F.col("price"), F.lit(0)).cast("bigint").alias("revenue")
    sold = product_dimension(prods.withColumn("product_id", trimmed)).join(units, "product_id", "left").select("product_id", "name", revenue).checkpoint()
    levels = sold.groupBy("revenue").agg(F.sum(F.greatest("revenue", F.lit(0))).alias("gained"))
    levels = levels.orderBy(F.desc("revenue")).withColumn("piece", F.spark_partition_id()).checkpoint()
    shares = running_total(levels, [], "piece", F.desc("revenue"), "gained", "reached")
    everything = levels.agg(F.sum("gained").alias("everything"), F.first(F.lit(1)).alias("_one"))  # a single row
    above = F.when(F.col("everything") > 0, (F.col("reached") - F.col("gained")) / F.col("everything")).alias("above_share")
    shares = shares.withColumn("_one", F.lit(1)).join(F.broadcast(everything), "_one").select("revenue", above)
    share = F.col("above_share")
    kind = F.when((F.col("revenue") > 0) & (share < 0.8), "A").when((F.col("revenue") > 0) & (share < 0.95), "B").otherwise("C")
    return sold.join(shares, "revenue").select("product_id", "name", "revenue", "above_share", kind.alias("revenue_class"))


def product_revenue_classes(spark: SparkSession, root: str) -> DataFrame:
    return revenue_classes(shop_orders(spark, root), products(spark, root))


def order_day(c: str = "order_date") -> Column:
    """``yyyyMMdd`` or ``yyyy-MM-dd`` as a date; NULL when it is neither a valid date."""
    col = F.col(c)
    compact = F.when(col.rlike("^[0-9]{8}\\z"), F.try_to_date(col, "yyyyMMdd"))
    dashed = F.when(col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.try_to_date(col, "yyyy-MM-dd"))
    return F.coalesce(compact, dashed)


def daily_orders(orders: DataFrame) -> DataFrame:
    df = orders.withColumn("order_day", order_day()).where(F.col("order_day").isNotNull())
    return df.groupBy("order_day").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("units"))


def daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily_orders(shop_orders(spark, root))


# --- basket lines ----------------------------------------------------------------------------

def _price_order() -> list[Column]:
    """Price descending with NaN highest and NULL lowest, then product_id ascending."""
    return [F.col("price").desc_nulls_last(), F.col("product_id").asc()]


def top_items(basket: DataFrame) -> DataFrame:
    """The most expensive item per order (NaN highest, NULL lowest, then smallest product)."""
    price = F.col("price")
    keys = [price.isNull(),                                        # NULL prices rank last
            ~F.coalesce(F.isnan(price), F.lit(False)),             # NaN ranks first
            -F.coalesce(F.when(~F.isnan(price), price), F.lit(0.0)),
            F.col("product_id")]
    return first_per_key(basket, ["order_id"], keys, ["product_id", "price"]).select(
        "order_id", "product_id", "price")


def top_item_per_order(spark: SparkSession, root: str) -> DataFrame:
    return top_items(basket_lines(spark, root))


def top_n_items(basket: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(basket.distinct(), ["order_id"], _price_order(), n)
    return ranked.select("order_id", F.col("position").cast("int").alias("position"), "product_id", "price")


def top3_items_per_order(spark: SparkSession, root: str) -> DataFrame:
    return top_n_items(basket_lines(spark, root), 3)


def item_positions(basket: DataFrame) -> DataFrame:
    """Every item with its position inside its order; the result is sorted by order and
    position, so written files hold each order contiguously and in position order, and a
    very large order is spread over several files instead of one task."""
    ranked = positions_within_groups(basket, ["order_id"], _price_order())
    return ranked.select("order_id", "product_id", "price", "position")


def order_items_secondary_sort(spark: SparkSession, root: str) -> DataFrame:
    """Files in which every order is contiguous and in position order, read back."""
    return store_table(item_positions(basket_lines(spark, root)), f"{new_work_dir(spark, 'order-items')}/sorted")


def order_totals(basket: DataFrame) -> DataFrame:
    return basket.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count("price").alias("priced"),
        F.sum("price").alias("total"), F.max("price").alias("top_price"))


def basket_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return order_totals(basket_lines(spark, root))


def bought_together(lines: DataFrame, per_mille: int = 1, wide: int = 128) -> DataFrame:
    """``product_id, also_bought, orders, confidence, lift`` for products that share ``per_mille`` thousandths of the orders.

    Each pair has a row in both directions. ``confidence`` is the share of the product's orders that
    also hold the other one, ``lift`` how many times that exceeds the other's share of all orders.
    """
    pairs = frequent_pairs(lines, "order_id", "product_id", per_mille, wide)
    way = lambda x, y: F.struct(F.col(f"item_{x}").alias("product_id"), F.col(f"item_{y}").alias("also_bought"), F.col(f"groups_{x}").alias("own"))
    # products of doubles don't depend on the order of the two, so lift is equal in both directions
    lift = F.col("together").cast("double") * F.col("groups") / (F.col("groups_a").cast("double") * F.col("groups_b"))
    both = pairs.select(F.inline(F.array(way("a", "b"), way("b", "a"))), F.col("together").alias("orders"), lift.alias("lift"))
    return both.select("product_id", "also_bought", "orders", (F.col("orders") / F.col("own")).alias("confidence"), "lift")


def basket_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(basket_lines(spark, root))


# --- SQL statements of the same results, used as checks ------------------------------------

_DEDUP = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY name ASC NULLS LAST,
                                        category_id ASC NULLS LAST, price ASC NULLS LAST) AS rn
           FROM products),
c AS (SELECT product_id, count(*)::BIGINT AS copies,
             count(DISTINCT (name, category_id, price)) > 1 AS conflicting FROM products GROUP BY 1),
p AS (SELECT r.product_id, r.name, r.category_id, r.price, c.copies, c.conflicting
      FROM r JOIN c USING (product_id) WHERE rn = 1)
"""

PRODUCT_DIMENSION_DEDUP_SQL = _DEDUP + "SELECT * FROM p"

ORDER_PRODUCT_LOOKUP_JOIN_SQL = _DEDUP + """
SELECT o.order_id, o.order_date, o.product_id, o.amount, p.name
FROM shop_orders o LEFT JOIN p ON o.product_id = p.product_id"""

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM shop_orders o
WHERE o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)"""

ORDER_PRODUCT_SHUFFLE_JOIN_SQL = """
SELECT o.order_id, o.order_date, o.amount, o.product_id, p.name
FROM shop_orders o JOIN products p ON o.product_id = p.product_id"""

ORDERS_PRODUCTS_TAGGED_UNION_SQL = """
SELECT 'orders' AS source, product_id, order_id, order_date, amount,
       NULL::VARCHAR AS name, NULL::VARCHAR AS category_id, NULL::INTEGER AS price FROM shop_orders
UNION ALL
SELECT 'products', product_id, NULL, NULL, NULL, name, category_id, price FROM products"""

PRODUCT_ORDER_COUNTS_TOP_K_SQL = _DEDUP + """
SELECT c.product_id, p.name, c.lines, c.rank::INTEGER AS rank FROM (
  SELECT product_id, lines, dense_rank() OVER (ORDER BY lines DESC) AS rank
  FROM (SELECT product_id, count(*)::BIGINT AS lines FROM shop_orders WHERE product_id IS NOT NULL GROUP BY 1)) c
LEFT JOIN p USING (product_id) WHERE c.rank <= 10"""

TOP_PRODUCT_PER_CATEGORY_SQL = _DEDUP + """
SELECT category_id, product_id, name, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY lines DESC, product_id) AS rn
  FROM (SELECT p.category_id, p.product_id, p.name, count(*)::BIGINT AS lines
        FROM shop_orders o JOIN p ON o.product_id = p.product_id GROUP BY 1, 2, 3)) WHERE rn = 1"""

CATEGORY_ORDER_AMOUNTS_SQL = _DEDUP + """
SELECT p.category_id, count(*)::BIGINT AS lines, sum(o.amount)::BIGINT AS units,
       coalesce(sum(o.amount::BIGINT * p.price), 0)::BIGINT AS revenue
FROM shop_orders o JOIN p ON o.product_id = p.product_id WHERE o.amount IS NOT NULL GROUP BY 1"""

PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH p AS (SELECT regexp_replace(product_id, '{ENDS}', '', 'g') AS id, * FROM products),
u AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, category_id NULLS LAST, price NULLS LAST) AS rn FROM p),
o AS (SELECT regexp_replace(product_id, '{ENDS}', '', 'g') AS id, sum(amount) AS units FROM shop_orders GROUP BY 1),
s AS (SELECT u.id AS product_id, name, coalesce(units * price, 0)::BIGINT AS revenue FROM u LEFT JOIN o ON u.id = o.id WHERE rn = 1),
a AS (SELECT *, (SELECT sum(revenue) FROM s WHERE revenue > 0) AS everything,
             coalesce(sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS above FROM s)
SELECT product_id, name, revenue, above::DOUBLE / everything AS above_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN above::DOUBLE / everything < 0.8 THEN 'A'
            WHEN above::DOUBLE / everything < 0.95 THEN 'B' ELSE 'C' END AS revenue_class FROM a"""

DAILY_ORDER_COUNTS_SQL = """
WITH d AS (SELECT *, coalesce(
    CASE WHEN regexp_matches(order_date, '^[0-9]{8}$') THEN try_strptime(order_date, '%Y%m%d')::DATE END,
    CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END)
    AS order_day FROM shop_orders)
SELECT order_day, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
       coalesce(sum(amount), 0)::BIGINT AS units
FROM d WHERE order_day IS NOT NULL GROUP BY 1"""

TOP_ITEM_PER_ORDER_SQL = """
SELECT order_id, arg_min(product_id, k) AS product_id, arg_min(price, k) AS price FROM (
  SELECT *, (price IS NULL, NOT coalesce(isnan(price), false),
             -coalesce(CASE WHEN NOT isnan(price) THEN price END, 0), product_id) AS k
  FROM basket_lines) GROUP BY 1"""

TOP3_ITEMS_PER_ORDER_SQL = """
SELECT order_id, position::INTEGER AS position, product_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST, product_id) AS position
  FROM (SELECT DISTINCT * FROM basket_lines)) WHERE position <= 3"""

ORDER_ITEMS_SECONDARY_SORT_SQL = """
SELECT order_id, product_id, price,
       row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST, product_id)::BIGINT AS position
FROM basket_lines"""

BASKET_ORDER_TOTALS_SQL = """
SELECT order_id, count(*)::BIGINT AS items, count(price)::BIGINT AS priced, sum(price) AS total,
       max(price) AS top_price FROM basket_lines GROUP BY 1"""

ORDER_PRODUCT_COGROUP_SQL = """
WITH o AS (SELECT product_id, list({'order_id': order_id, 'order_date': order_date, 'amount': amount}
                                   ORDER BY order_id NULLS FIRST, order_date NULLS FIRST, amount NULLS FIRST) AS orders
           FROM shop_orders WHERE product_id IS NOT NULL GROUP BY 1),
p AS (SELECT product_id, list({'name': name, 'category_id': category_id, 'price': price}
                              ORDER BY name NULLS FIRST, category_id NULLS FIRST, price NULLS FIRST) AS products
      FROM products WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, coalesce(o.orders, []) AS orders, coalesce(p.products, []) AS products
FROM o FULL JOIN p USING (product_id)"""


# --- delimited export --------------------------------------------------------------------

BASKET_SCHEMA = [("order_id", "string"), ("product_id", "string"), ("price", "double")]


def export_basket(basket: DataFrame, output: str, mode: str = "errorifexists") -> DataFrame:
    """Write basket lines as headerless tab-separated text (NULL as ``\\N``) and return the
    written files read back and parsed."""
    from tallyframe.sources.delimited import read_delimited, write_delimited

    write_delimited(basket, output, [c for c, _ in BASKET_SCHEMA], mode=mode)
    return read_delimited(basket.sparkSession, output, BASKET_SCHEMA)


def delimited_text_export(spark: SparkSession, root: str) -> DataFrame:
    from tallyframe.session import checkpoint_root, new_work_dir

    return export_basket(basket_lines(spark, root), new_work_dir(spark, "basket-text") + "/items")


DELIMITED_TEXT_EXPORT_SQL = "SELECT order_id, product_id, price FROM basket_lines"

BASKET_PRODUCT_PAIRS_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM basket_lines),
t AS (SELECT count(DISTINCT order_id) AS orders FROM h),
p AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
b AS (SELECT a.product_id AS x, b.product_id AS y, count(*) AS n FROM h AS a JOIN h AS b USING (order_id)
      WHERE a.product_id <> b.product_id GROUP BY 1, 2)
SELECT x AS product_id, y AS also_bought, b.n::BIGINT AS orders, b.n / px.n AS confidence,
       b.n / px.n / (py.n / t.orders) AS lift
FROM b JOIN p AS px ON px.product_id = x JOIN p AS py ON py.product_id = y, t WHERE 1000 * b.n >= t.orders"""
