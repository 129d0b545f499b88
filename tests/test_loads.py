"""Loads that must be safe to rerun, and the catalog CSV round trip."""

from __future__ import annotations

import decimal
import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from cartwheel.plans import features, loads
from cartwheel.schemas import PRODUCTS, TABLES
from cartwheel.sources import catalog, lake
from cartwheel.sources.tables import read_table, scan_interactions


def test_daily_refresh_retry_is_harmless(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="cartwheel-refresh-")
    first = spark_rows(loads.refresh(spark, sf_small, "2026-11-23", f"{folder}/wh", f"{folder}/features"))
    second = spark_rows(loads.refresh(spark, sf_small, "2026-11-23", f"{folder}/wh", f"{folder}/features"))
    assert first == second == spark_rows(features.user_features_wide(spark, sf_small))


def test_catalog_csv_round_trip_keeps_text(spark):
    # Catalog rows made up for the test: commas, quotes, newlines, non-ASCII text and blanks.
    rows = [(1, 'Mug, "big"', "Kitchen ", "12.50", "line one\nline two, with \"quotes\"", '{"color": "red"}'),
            (1, "Mug", "Kitchen", "0.00", None, None),
            (2, "Tasse à café", None, None, "Ünïcödé", "{broken")]
    df = spark.createDataFrame([(r[0], r[1], r[2], None if r[3] is None else decimal.Decimal(r[3]),
                                 r[4], r[5]) for r in rows], PRODUCTS)
    folder = tempfile.mkdtemp(prefix="cartwheel-catalog-")
    catalog.write_catalog_csv(df, os.path.join(folder, "export"))
    with open(os.path.join(folder, "export", "bad.csv"), "w", encoding="utf-8") as f:
        f.write("product_id,product_name,category,price,description,attributes\nx12,A,B,1.00,d,\n")
    products, rejects = loads.load_catalog(spark, os.path.join(folder, "export"), os.path.join(folder, "lake"))
    assert spark_rows(products) == spark_rows(df)
    assert rejects.count() == 1
    copy, _ = catalog.read_catalog_csv(spark, os.path.join(folder, "lake", "products_csv"))
    assert spark_rows(copy) == spark_rows(df)


def test_declared_tables_hold_each_key_once_and_are_replaced(spark, sf_small, odd_dir, tmp_path):
    for source in (sf_small, odd_dir):
        for _ in range(2):
            report = loads.build_warehouse(spark, source, "test_warehouse", str(tmp_path / "wh"))
            assert_same(report, source, loads.BUILD_WAREHOUSE_SQL)
        for name, key in loads.WAREHOUSE_KEYS.items():
            table, given = spark.table(f"test_warehouse.{name}"), spark_rows(read_table(spark, source, name))
            assert [(f.name, f.dataType) for f in table.schema][: len(TABLES[name])] == [
                (f.name, f.dataType) for f in TABLES[name]]
            kept = spark_rows(table.select(*TABLES[name].names))
            rejects = spark_rows(spark.read.parquet(f"{tmp_path}/wh/rejects/{name}"))
            assert kept + rejects == given
            assert not key or table.select(key).distinct().count() == table.where(f"{key} IS NOT NULL").count() == sum(kept.values())
    joined = spark.sql("SELECT count(*) AS n FROM test_warehouse.user_interactions i "
                       "LEFT JOIN test_warehouse.products USING (product_id) LEFT JOIN test_warehouse.users u USING (user_id)")
    assert joined.first().n == spark.table("test_warehouse.user_interactions").count()


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    counts = lake.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    assert not shuffle_files() - before
    assert counts.count() == 7


def test_tables_are_written_by_small_tasks_unless_the_session_sets_a_size(spark):
    def size():
        return spark.conf.get(lake.TASK_SIZE_CONF, None)

    with lake.small_tasks(spark):
        assert size() == lake.TASK_SIZE
    assert size() is None
    spark.conf.set(lake.TASK_SIZE_CONF, "32k")
    try:
        with lake.small_tasks(spark):
            assert size() == "32k"
        assert size() == "32k"
    finally:
        spark.conf.unset(lake.TASK_SIZE_CONF)


def test_a_large_table_is_written_by_more_tasks_than_cores(spark, monkeypatch):
    monkeypatch.setattr(lake, "TASK_SIZE", "64k")
    changed = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k", "spark.sql.shuffle.partitions": "32"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        counts = spark.range(400_000).groupBy(F.xxhash64("id").alias("id")).count().withColumn("task", F.spark_partition_id())
        assert lake.stored(counts, "small_tasks").select("task").distinct().count() > 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
