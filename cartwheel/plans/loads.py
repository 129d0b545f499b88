"""Scheduled loads: the daily warehouse partition, the feature rebuild and the catalog.

Every step replaces what it owns (one date partition, the whole feature
table, the whole catalog copy), so a retry after a failure at any step, or a
second run for the same day, leaves the same tables as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.features import USER_FEATURES_WIDE_SQL, build_user_features_wide, write_feature_table
from cartwheel.schemas import TABLES
from cartwheel.session import run_folder, work_root
from cartwheel.sources import catalog, warehouse
from cartwheel.sources.lake import read_back
from cartwheel.sources.tables import read_table, scan_interactions, scan_products

RUN_DATE = "2026-11-23"


def load_warehouse_by_date(spark: SparkSession, data_dir: str, day: str = RUN_DATE,
                           table: str | None = None) -> DataFrame:
    """Load one day of lake interactions into its warehouse partition, replacing it."""
    table = table or f"{run_folder(spark, 'warehouse')}/user_interactions"
    warehouse.load_date(scan_interactions(spark, data_dir), table, day)
    return warehouse.read_date(spark, table, day)


def refresh(spark: SparkSession, data_dir: str, day: str, warehouse_table: str, feature_table: str) -> DataFrame:
    """Step one loads the day into the warehouse; step two rebuilds the feature table."""
    warehouse.load_date(scan_interactions(spark, data_dir), warehouse_table, day)
    features = build_user_features_wide(scan_interactions(spark, data_dir), scan_products(spark, data_dir))
    return write_feature_table(features, feature_table)


def daily_recommendation_refresh(spark: SparkSession, data_dir: str, day: str = RUN_DATE) -> DataFrame:
    """The daily chain for ``day``; returns the rebuilt feature table."""
    folder = run_folder(spark, "daily_refresh")
    return refresh(spark, data_dir, day, f"{folder}/warehouse", f"{folder}/features")


def load_catalog(spark: SparkSession, csv_path: str, lake_folder: str) -> tuple[DataFrame, DataFrame]:
    """Load a catalog CSV export and replace the lake copies (CSV and Parquet).

    Returns the Parquet copy read back and the rejected rows.
    """
    products, rejects = catalog.read_catalog_csv(spark, csv_path)
    catalog.write_catalog_csv(products, f"{lake_folder}/products_csv")
    catalog.write_catalog_parquet(products, f"{lake_folder}/products")
    return read_back(spark, f"{lake_folder}/products"), rejects


#: The keys of the declared tables.
WAREHOUSE_KEYS = {"user_interactions": None, "products": "product_id", "users": "user_id"}


def build_warehouse(spark: SparkSession, data_dir: str, database: str = "warehouse", folder: str | None = None) -> DataFrame:
    """Declare the three warehouse tables in ``database`` and fill them from the lake, the catalog and the user list.

    Tables and rejects lie in a fixed folder, so building again replaces them.
    One row per table: its rows and its rejects.
    """
    folder = folder or f"{work_root(spark)}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    report = []
    for name, key in WAREHOUSE_KEYS.items():
        schema = TABLES[name] if key else warehouse.WAREHOUSE_SCHEMA
        warehouse.declare_table(spark, f"{database}.{name}", schema, f"{folder}/{name}", None if key else "event_date", key)
        warehouse.fill_table(read_table(spark, data_dir, name), f"{database}.{name}", f"{folder}/rejects/{name}", key)
        report.append((name, spark.table(f"{database}.{name}").count(), read_back(spark, f"{folder}/rejects/{name}").count()))
    return spark.createDataFrame(report, "table_name string, loaded bigint, rejected bigint")


BUILD_WAREHOUSE_SQL = """
    SELECT 'user_interactions' AS table_name, count("timestamp") AS loaded, count(*) - count("timestamp") AS rejected
    FROM user_interactions
    UNION ALL SELECT 'products', count(DISTINCT product_id), count(*) - count(DISTINCT product_id) FROM products
    UNION ALL SELECT 'users', count(DISTINCT user_id), count(*) - count(DISTINCT user_id) FROM users"""

LOAD_WAREHOUSE_BY_DATE_SQL = f"""
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, user_id, product_id, event_type,
           "timestamp", session_id, metadata
    FROM user_interactions WHERE CAST(timezone('UTC', "timestamp") AS DATE) = DATE '{RUN_DATE}'"""

DAILY_RECOMMENDATION_REFRESH_SQL = USER_FEATURES_WIDE_SQL
