"""CSV loading, table refreshes and strict casts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercantile.functions.columns import parse_time_text
from mercantile.operators import quality
from mercantile.plans import jobs, refresh
from mercantile.plans.layers import Layers
from mercantile.sources.csv_files import load_raw_files, read_raw_csv
from mercantile.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables
from mercantile.sources.tables import write_csv


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up review comments with commas, quotes, line breaks, emoji and edge spaces.
    rows = [
        ("r1", "o1", 5, None, "ótimo, chegou \"rápido\"", "2021-01-01 00:00:00", "2021-01-02 10:11:12"),
        ("r2", "o2", None, "", " espaço ", "2021-01-03 00:00:00", None),
        ("r3", "o3", 1, "TÍTULO", "linha 1\r\nlinha 2\nlinha 3 😀", "2021-01-04 00:00:00", "n/a"),
        ("r3", "o3", 1, "TÍTULO", "linha 1\r\nlinha 2\nlinha 3 😀", "2021-01-04 00:00:00", "n/a"),
    ]
    source = spark.createDataFrame(rows, RAW_SCHEMAS["raw_reviews"])
    reordered = source.select(*reversed(source.columns), F.lit("x").alias("extra"))
    write_csv(reordered, str(scratch / "csv" / "raw_reviews"))
    loaded = read_raw_csv(spark, str(scratch / "csv" / "raw_reviews"), "raw_reviews")
    assert loaded.columns == [f.name for f in RAW_SCHEMAS["raw_reviews"]]
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(rows, key=str)


def test_load_raw_files_counts_and_types(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    for table in RAW_TABLES:
        write_csv(spark.read.parquet(f"{src}/{table}.parquet"), str(scratch / "csv" / table))
    counts = {r["table_name"]: r["row_count"] for r in
              load_raw_files(spark, str(scratch / "csv"), str(scratch / "raw")).collect()}
    for table in RAW_TABLES:
        original = spark.read.parquet(f"{src}/{table}.parquet")
        loaded = spark.read.parquet(str(scratch / "raw" / f"{table}.parquet"))
        assert counts[table] == original.count()
        assert loaded.exceptAll(original.select(*loaded.columns)).count() == 0


def test_malformed_number_fails_the_job(spark, scratch):
    rows = [("c1", "u1", "01037", "city", "SP"), ("c2", "u2", "12x45", "city", "SP")]
    spark.createDataFrame(rows, RAW_SCHEMAS["raw_customers"]).write.parquet(str(scratch / "raw_customers.parquet"))
    with pytest.raises(Exception, match="malformed"):
        jobs.core_customers(spark, str(scratch)).collect()


def test_unparseable_time_becomes_null(spark):
    # Made-up deadline texts, valid and malformed.
    texts = ["2022-03-07 10:11:12", " 2022-3-7 1:2:3 ", "2022-03-07", "2022-03-07 10:11:12.5", "2022/03/07 10:11:12",
             "2022-13-01 00:00:00", "2021-02-29 00:00:00", "n/a", "", "2022-03-07T10:11:12", "22-03-07 10:11:12",
             "2022-03-07 10:11:60", "2022-03-07 10:11:12\n", "2022-03-07 10:11:12\r\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time_text("s")).collect()]
    assert got[:2] == [dt.datetime(2022, 3, 7, 10, 11, 12), dt.datetime(2022, 3, 7, 1, 2, 3)]
    assert all(v is None for v in got[2:])


def test_core_refresh_replaces_tables(spark, data_dir, scratch):
    raw = str(data_dir / "sf0.001")
    first = {r["table_name"]: r["row_count"] for r in refresh.core_layer_refresh(spark, raw, str(scratch)).collect()}
    second = {r["table_name"]: r["row_count"] for r in refresh.core_layer_refresh(spark, raw, str(scratch)).collect()}
    assert first == second
    assert first["core_orders"] == spark.read.parquet(f"{raw}/raw_orders.parquet").count()
    assert first["core_order_items"] == spark.read.parquet(f"{raw}/raw_order_items.parquet").count()


def test_full_refresh_writes_and_exports(spark, data_dir, scratch):
    raw = str(data_dir / "sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in refresh.full_refresh(spark, raw, str(scratch)).collect()}
    assert len(counts) == 12
    assert counts["customer_scores"] == jobs.customer_scores(spark, raw).count()
    assert counts["sales_with_distance"] == jobs.sales_with_distance(spark, raw).count()
    exported = spark.read.option("header", True).csv(str(scratch / "exports" / "customer_scores.csv"))
    assert exported.count() == counts["customer_scores"]
    assert "customer_value_score" in exported.columns


def test_register_views_for_sql(spark, data_dir):
    layers = Layers(spark, str(data_dir / "sf0.001"))
    names = layers.register_views(prefix="mk_")
    assert "mk_sales_with_distance" in names
    via_sql = spark.sql("SELECT count(*) AS n FROM mk_sales").first()["n"]
    assert via_sql == layers.sales.count()


def test_malformed_zip_is_counted_in_the_quality_report(spark, data_dir, scratch):
    raw = RawTables(spark, str(data_dir / "sf0.001"))
    # A made-up customer whose zip prefix is no number.
    extra = spark.createDataFrame([("c", "u", "12x45", "city", "SP")], RAW_SCHEMAS["raw_customers"])
    tables = {name: raw[name] for name in RAW_TABLES}
    unlocated = lambda report: {(r["table_name"], r["check_name"]): r["bad_rows"] for r in report.collect()}[("raw_customers", "unlocated_zip")]
    before = unlocated(quality.raw_quality_report(tables))
    tables["raw_customers"] = tables["raw_customers"].unionByName(extra)
    assert unlocated(quality.raw_quality_report(tables)) == before + 1
