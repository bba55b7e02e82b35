"""Laws that must hold on the smallest real tables."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import shop, text, traffic, weblog


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_term_counts_sum_to_rows(spark, root):
    log = weblog.search_log(spark, root)
    total = weblog.term_counts(log).agg(F.sum("n")).first()[0]
    assert total == log.where(F.col("query").isNotNull()).count()


def test_traffic_laws(spark, root):
    lines = traffic.flow_lines(spark, root)
    q = traffic.line_quality(lines).first()
    assert q.total == lines.count() == q.legal + q.illegal
    totals = traffic.phone_totals(lines).agg(F.sum("up_bytes")).first()[0]
    by_host = traffic.host_totals(lines).agg(F.sum("up_bytes")).first()[0]
    assert totals == by_host
    quarantined = traffic.quarantine_report(lines).agg(F.sum("lines")).first()[0]
    assert quarantined == q.illegal


def test_word_laws(spark, root):
    lines = text.text_lines(spark, root)
    counts = {r.word: r.n for r in text.word_count(lines, "line").collect()}
    with_len = {r.word: r.n for r in text.word_count(lines, "line", with_length=True).collect()}
    assert counts == with_len
    assert sum(counts.values()) == text.tokenize(lines, "line").count()


def test_join_laws(spark, root):
    orders, prods = shop.shop_orders(spark, root), shop.products(spark, root)
    assert shop.order_names(orders, prods).count() == orders.count()
    matched = orders.join(prods.select("product_id").distinct(), "product_id", "left_semi").count()
    assert shop.unknown_product_lines(orders, prods).count() + matched == orders.count()
