"""Command-line jobs: ``python -m tallyframe <job> --input PATH --output PATH``.

Raw-file jobs (traffic records, listings, free text) read every file under ``--input`` line
by line; table jobs (search log, orders, products, baskets, follow edges) read a parquet
table. Outputs are headerless tab-separated text unless stated. Every job that writes a new
output refuses an existing folder; the ingest jobs write parquet tables.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import friends, housing, shop, text, traffic, weblog, wordtable
from tallyframe.session import build_session
from tallyframe.sources.delimited import write_delimited
from tallyframe.sources.lines import read_lines, read_text
from tallyframe.sources.tables import store_table


def _lines(spark: SparkSession, args) -> DataFrame:
    return read_text(spark, args.input)


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _report(obj) -> None:
    print(json.dumps(obj, default=str))


def run(job: str, args, spark: SparkSession) -> None:
    out = args.output
    if job == "traffic-totals":
        traffic.run_totals(_lines(spark, args), out)
    elif job == "traffic-ranking":
        traffic.run_ranking(_lines(spark, args), out)
    elif job == "traffic-routed":
        _report(traffic.run_routed_export(_lines(spark, args), out).first().asDict())
    elif job == "traffic-report":
        _report(traffic.run_report(_lines(spark, args), out).first().asDict())
    elif job == "traffic-ingest":
        _report(traffic.store_records(read_lines(spark, args.input), out).first().asDict())
    elif job == "traffic-daily":
        store_table(traffic.daily_phone_totals(_lines(spark, args)), out, "day")
    elif job == "listing-ingest":
        _report(housing.store_listings(read_lines(spark, args.input), out).first().asDict())
    elif job == "word-count":
        text.run_word_count(_lines(spark, args), out)
    elif job == "word-length-count":
        text.run_word_length_count(_lines(spark, args), out)
    elif job == "word-listing":
        text.run_token_listing(_lines(spark, args), out)
    elif job == "district-count":
        housing.run_district_count(_lines(spark, args), out)
    elif job == "district-routed":
        housing.run_district_routed(_lines(spark, args), out, args.districts.split(","))
    elif job == "term-frequency":
        write_delimited(weblog.term_counts(_table(spark, args.input)), out, free_text="query")
    elif job == "hourly-views":
        write_delimited(weblog.hourly_views(_table(spark, args.input)), out)
    elif job == "hourly-visitors":
        write_delimited(weblog.hourly_visitors(_table(spark, args.input)), out)
    elif job == "top-terms":
        top = weblog.top_terms(_table(spark, args.input), args.k).orderBy(F.desc("n"), "query")
        write_delimited(top, out, ["query", "n"], free_text="query")
    elif job == "first-query":
        write_delimited(weblog.first_queries(_table(spark, args.input)), out, ["user_id", "query"], free_text="query")
    elif job == "lookup-join":
        orders, prods = _table(spark, args.input), _table(spark, args.products)
        unknown = shop.unknown_product_lines(orders, prods).count()
        if unknown and args.fail_on_missing:
            raise SystemExit(f"{unknown} order lines name no product")
        write_delimited(shop.order_names(orders, prods), out)
        _report({"unknown_product_lines": unknown})
    elif job == "cogroup":
        groups = shop.order_product_groups(_table(spark, args.input), _table(spark, args.products))
        groups.write.json(out)
    elif job == "top-item":
        write_delimited(shop.top_items(_table(spark, args.input)), out)
    elif job == "basket-sort":
        store_table(shop.item_positions(_table(spark, args.input)), out)
    elif job == "product-dedup":
        conflicts = store_table(shop.unique_products(_table(spark, args.input)), out).where("conflicting")
        _report({"conflicting_ids": conflicts.count()})
    elif job == "suggestions":
        friends.run_suggestions(_table(spark, args.input), out)
    elif job == "word-table-export":
        wordtable.export_word_table(wordtable.read_word_table(spark, args.input), out)
    elif job == "word-table-import":
        _report({"rows_added": wordtable.import_word_lines(spark, args.input, out)})
    elif job == "word-table-round-trip":
        wordtable.round_trip(spark, args.input, out)
    else:
        raise SystemExit(f"unknown job {job!r}")


JOBS = ["traffic-totals", "traffic-ranking", "traffic-routed", "traffic-report", "traffic-ingest",
        "traffic-daily", "listing-ingest", "basket-sort", "product-dedup", "word-count",
        "word-length-count", "word-listing", "district-count", "district-routed", "term-frequency",
        "hourly-views", "hourly-visitors", "top-terms", "first-query", "lookup-join", "cogroup",
        "top-item", "suggestions", "word-table-export", "word-table-import", "word-table-round-trip"]


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m tallyframe", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=JOBS)
    p.add_argument("--input", required=True, help="input folder or table (for word-table-import: the text folder)")
    p.add_argument("--output", required=True, help="output folder (for word-table-import: the target table)")
    p.add_argument("--products", help="product table, for lookup-join and cogroup")
    p.add_argument("--districts", default="", help="comma-separated districts routed to output 1")
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--fail-on-missing", action="store_true")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master)
    try:
        run(args.job, args, spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
