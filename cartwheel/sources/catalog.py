"""The product catalog export: a headed CSV file, loaded into the lake.

Text fields may hold commas, double quotes (doubled inside quotes), newlines
and non-ASCII letters, so the reader parses quoted multi-line records. A row
whose id or price will not parse goes to the rejects output instead of
failing the load or being silently nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schemas import PRODUCTS
from cartwheel.sources.lake import overwrite_table

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_catalog_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(products, rejects)`` of a catalog CSV export.

    The file is read with a declared all-text schema and each field is then
    converted to its declared type; a row whose present id or price does not
    convert is a reject, with its text kept for inspection.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in PRODUCTS.fields])
    raw = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").schema(text_schema).csv(path)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in PRODUCTS.fields]
    staged = raw.select(*typed, *[F.col(f.name).alias(f"_text_{f.name}") for f in PRODUCTS.fields])
    failed = None
    for name in ("product_id", "price"):
        bad = F.col(f"_text_{name}").isNotNull() & F.col(name).isNull()
        failed = bad if failed is None else failed | bad
    products = staged.where(~failed).select(*PRODUCTS.fieldNames())
    rejects = staged.where(failed).select(
        *[F.col(f"_text_{f.name}").alias(f.name) for f in PRODUCTS.fields],
        F.lit("unparsable id or price").alias("reason"))
    return products, rejects


def write_catalog_csv(products: DataFrame, path: str) -> None:
    """Replace the CSV copy of the catalog: header, no index column, quotes doubled."""
    overwrite_table(products, path, fmt="csv", **CSV_OPTIONS)


def write_catalog_parquet(products: DataFrame, path: str) -> None:
    overwrite_table(products, path)
