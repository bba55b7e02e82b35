"""Jobs that keep their results as tables."""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException

from tallyframe.plans import shop, traffic
from tallyframe.sources.tables import store_table
from tests.conftest import lines_df


def record(millis, phone, up=1):
    return "\t".join([str(millis), phone, "ap", "10.0.0.1", "a.example", "news", str(up), "2", "3", "4", "200"])


def test_records_and_quarantine_are_stored_and_counted(spark, scratch):
    lines = lines_df(spark, [record(0, "1590001"), "", "a\tb", record(5, "1360002", "x"), record("x", "1360002")])
    out = os.path.join(scratch, "flow")
    assert traffic.store_records(lines, out).first().asDict() == {"legal": 2, "illegal": 3, "total": 5}
    stored = spark.read.parquet(f"{out}/records").orderBy("byte_offset").collect()
    assert [(r.phone, r.epoch_ms, r.status) for r in stored] == [("1590001", 0, 200), ("1360002", None, 200)]
    rejected = spark.read.parquet(f"{out}/quarantine").orderBy("byte_offset").collect()
    assert [r.reason for r in rejected] == ["blank", "too_few_fields", "bad_measure"]
    with pytest.raises(AnalysisException):
        traffic.store_records(lines, out)


def test_daily_totals_have_a_folder_per_day(spark, scratch):
    day = 86_400_000
    lines = lines_df(spark, [record(0, "1"), record(day - 1, "1"), record(day, "1"), record(day, "2"), record("", "3")])
    out = os.path.join(scratch, "days")
    stored = store_table(traffic.daily_phone_totals(lines), out, "day")
    first, second = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
    assert sorted((r.day, r.phone, r.lines) for r in stored.collect()) == [(first, "1", 2), (second, "1", 1), (second, "2", 1)]
    assert sorted(d for d in os.listdir(out) if d.startswith("day=")) == ["day=1970-01-01", "day=1970-01-02"]
    nothing = store_table(traffic.daily_phone_totals(lines.limit(0)), os.path.join(scratch, "none"), "day")
    assert nothing.count() == 0 and nothing.columns == stored.columns


def test_unique_products_are_stored_with_their_conflicts(spark, scratch):
    rows = [("p", "b", "c", 1), ("p", "a", "c", 1), ("q", "x", None, None), ("q", "x", None, None)]
    prods = spark.createDataFrame(rows, "product_id string, name string, category_id string, price int")
    stored = store_table(shop.unique_products(prods), os.path.join(scratch, "products")).orderBy("product_id").collect()
    assert [(r.product_id, r.name, r.copies, r.conflicting) for r in stored] == [("p", "a", 2, True), ("q", "x", 2, False)]
