"""Scans of the lake and log tables with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Reading with a declared schema keeps planning free of footer inference and lets
Catalyst push filters and the column projection into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; known tables are read with their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_interactions")


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")
